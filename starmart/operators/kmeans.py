"""Lloyd's k-means, initialised from a given cluster assignment.

Each iteration reduces the sum of squared distances, so the result is never worse than the initial
assignment. MLlib's k-means doesn't accept an initial assignment, so it can't guarantee this.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, count_if, expr, lit

from starmart.frames import collect_bounded

MAX_CLUSTERS = 100


class Cluster(NamedTuple):
    """A cluster's row count and centroid."""

    size: int
    mean: tuple[float, ...]


class Clustering(NamedTuple):
    """Rows with their ``cluster`` and ``distance`` to its centroid, plus the clusters by id."""

    rows: DataFrame
    clusters: dict[int, Cluster]


def kmeans(
    df: DataFrame, features: Sequence[str], start: Column, tolerance: float = 0.01
) -> Clustering:
    """Refine the assignment ``start`` until at most a ``tolerance`` fraction of rows would move.

    Each iteration is one scan with a partial aggregate; only cluster summaries are collected.
    Assignments never repeat, so the loop terminates without an iteration limit.
    """
    assignment = start
    clusters, _ = _run_iteration(df, features, assignment, assignment)
    if not clusters:
        return Clustering(df.withColumns({"cluster": lit(0), "distance": lit(0.0)}), {})

    max_reassigned = tolerance * sum(cluster.size for cluster in clusters.values())
    while True:
        next_assignment = _nearest_cluster(features, clusters)
        next_clusters, num_reassigned = _run_iteration(
            df, features, next_assignment, assignment
        )
        if num_reassigned <= max_reassigned:
            break
        assignment, clusters = next_assignment, next_clusters

    labelled_df = df.withColumn("cluster", assignment.cast("int"))
    return Clustering(
        labelled_df.withColumn("distance", _distance_to_centroid(features, clusters)),
        clusters,
    )


def _run_iteration(
    df: DataFrame, features: Sequence[str], assignment: Column, prev_assignment: Column
) -> tuple[dict[int, Cluster], int]:
    """Return the clusters for ``assignment`` and the number of reassigned rows."""
    summary_df = (
        df.select(
            *features, assignment.alias("number"), prev_assignment.alias("before")
        )
        .groupBy("number")
        .agg(
            count("*").alias("size"),
            array(*map(avg, features)).alias("mean"),
            count_if(expr("number != before")).alias("moved"),
        )
    )
    summary_rows = sorted(collect_bounded(summary_df, MAX_CLUSTERS, "clusters"))
    clusters = {row.number: Cluster(row.size, tuple(row.mean)) for row in summary_rows}
    return clusters, sum(row.moved for row in summary_rows)


def _nearest_cluster(features: Sequence[str], clusters: dict[int, Cluster]) -> Column:
    """Return the id of the nearest centroid.

    The row's squared norm is omitted from the distance because it is the same for every centroid.
    """

    def build_distance_sql(centroid: tuple[float, ...]) -> str:
        terms = (f"{-2 * coord!r}D * {name}" for name, coord in zip(features, centroid))
        return " + ".join([f"{sum(coord * coord for coord in centroid)!r}D", *terms])

    candidates = (
        f"struct({build_distance_sql(c.mean)}, {cluster_id} AS n)"
        for cluster_id, c in clusters.items()
    )
    return expr(f"array_min(array({', '.join(candidates)})).n")


def _distance_to_centroid(
    features: Sequence[str], clusters: dict[int, Cluster]
) -> Column:
    def build_squared_distance_sql(centroid: tuple[float, ...]) -> str:
        return " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(features, centroid)
        )

    cases = (
        f"WHEN {cluster_id} THEN {build_squared_distance_sql(c.mean)}"
        for cluster_id, c in clusters.items()
    )
    return expr(f"sqrt(CASE cluster {' '.join(cases)} END)")
