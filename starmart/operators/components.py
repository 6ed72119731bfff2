"""Connected components, and clustering of rows transitively linked by shared keys.

The graph is reduced to stars by the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
path length. Between iterations, each task also runs a local union-find on its partition's edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from starmart.frames import union_all
from starmart.operators.duplicates import find_duplicate_keys
from starmart.operators.skew import salted_join
from starmart.sources.scratch import materialize

# Maximum number of Arrow batches of edges merged at once, to bound memory use per task.
BATCHES_PER_MERGE = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node id in its component.

    ``edges`` must have two bigint columns.
    """
    edges = edges.toDF("node", "root").filter("node != root")
    edges = materialize(_merge_within_partitions(edges.distinct()), "edges")
    steps = cycle((_large_star, lambda df: _merge_within_partitions(_small_star(df))))
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges), "edges")
    return edges


def cluster_by_shared_keys(
    df: DataFrame, id_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return each row's ``cluster_id`` (the minimum row id) and cluster size, ``cluster_rows``.

    Two rows are connected if they match on any of ``keys``; nulls never match. The graph has one
    node per duplicated key value, identified by its minimum row id, so no row pairs are generated.
    """
    df = materialize(df.select(id_col, *keys), "keyed-rows")
    for key in keys:
        first_ids_df = find_duplicate_keys(df.dropna(subset=key), [key], id_col).select(
            key, "first_id"
        )
        df = salted_join(df, first_ids_df, [key], id_col, "left").drop(key)
        df = materialize(df.withColumnRenamed("first_id", key), "keyed-rows")

    df = df.withColumn("node", coalesce(*keys))
    connected_df = df.filter(isnotnull("node"))
    roots_df = connected_components(connected_df.select("node", explode(array(*keys))))

    nodes_df = connected_df.groupBy("node").count().join(roots_df, "node", "left")
    nodes_df = nodes_df.select(
        "node", "count", coalesce("root", "node").alias("cluster_id")
    )
    nodes_df = materialize(nodes_df, "nodes")
    sizes_df = nodes_df.groupBy("cluster_id").agg(F.sum("count").alias("cluster_rows"))
    nodes_df = salted_join(nodes_df, sizes_df, ["cluster_id"], "node")

    singleton_cols = {"cluster_id": col(id_col), "cluster_rows": lit(1)}
    singletons_df = df.filter(isnull("node")).withColumns(singleton_cols)
    clustered_df = union_all(
        [salted_join(connected_df, nodes_df, ["node"], id_col), singletons_df]
    )
    return clustered_df.select(id_col, "cluster_id", "cluster_rows")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root points to another node."""
    endpoints_df = edges.unpivot([], ["node", "root"], "side", "end")
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("edges"), bool_or(col("side") == "node").alias("has_root")
    )
    return degrees_df.filter("has_root AND edges > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours_df = edges.groupBy("node").agg(
        least("node", F.min("root")).alias("least")
    )
    return salted_join(edges, min_neighbours_df, ["node"], "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    bidirectional_df = union_all([edges, edges.toDF("root", "node")])
    larger_neighbours_df = _with_min_neighbour(bidirectional_df).filter("root > node")
    return larger_neighbours_df.select("root", "least").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges)
        .select(source, "least")
        .toDF("node", "root")
        .distinct()
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Collapse each partition's edges into stars, preserving connectivity."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_MERGE)):
            columns = pa.Table.from_batches(chunk).columns
            endpoints = np.concatenate([column.to_numpy() for column in columns])
            nodes, indices = np.unique(endpoints, return_inverse=True)
            left, right = indices.reshape(2, -1)
            parent = np.arange(len(nodes))
            while len(left):
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                is_unmerged = parent[left] != parent[right]
                left = parent[left[is_unmerged]]
                right = parent[right[is_unmerged]]
            is_child = nodes != nodes[parent]
            yield pa.record_batch(
                {"node": nodes[is_child], "root": nodes[parent[is_child]]}
            )

    # Nodes with nearby ids tend to be connected, and range partitioning co-locates them.
    return edges.repartitionByRange("root", "node").mapInArrow(
        merge_batches, "node bigint, root bigint"
    )
