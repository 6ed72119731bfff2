"""Iterative sigma clipping of integers, using exact arithmetic.

The rows are aggregated once into counts per value. The remaining values of a group always form an
interval, so each iteration only sums the counts within the current bounds and then tightens them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from starmart.frames import collect_bounded, create_literal_df
from starmart.sources.scratch import materialize

MAX_GROUPS = 100_000

Interval = tuple[int, int]


def clipping_bounds(count: int, total: int, sum_sq: int, num_stddevs: int) -> Interval:
    """Return the min and max integer within ``num_stddevs`` population stddevs of the mean."""
    margin = isqrt(num_stddevs**2 * (count * sum_sq - total**2))
    return -((margin - total) // count), (total + margin) // count


def find_clipped_outliers(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    num_stddevs: int = 3,
) -> DataFrame:
    """Return the outlier rows, with the 1-based iteration that removed each in ``output_col``.

    An iteration removes values more than ``num_stddevs`` standard deviations from the mean of their
    group's remaining rows. A group has converged when an iteration removes nothing.
    """
    counts = materialize(df.groupBy(*group_cols, value_col).count(), "value-counts")
    bounds_schema = StructType.fromDDL("kept array<array<bigint>>")
    schema = StructType([*df.select(*group_cols).schema, *bounds_schema])
    in_bounds = f"transform(kept, ends -> {value_col} BETWEEN ends[0] AND ends[1])"
    removal_iteration = expr(
        f"CAST(array_position({in_bounds}, false) AS INT) AS {output_col}"
    )

    def apply_bounds(history: Mapping[tuple, list[Interval]]) -> DataFrame:
        """Return these groups' value counts, with the iteration that removed each (0 if none)."""
        records = (
            {**dict(zip(group_cols, key)), "kept": bounds}
            for key, bounds in history.items()
        )
        bounds_df = create_literal_df(df.sparkSession, records, schema)
        return counts.join(bounds_df, list(group_cols)).select(
            *counts.columns, removal_iteration
        )

    history: dict[tuple, list[Interval]] = {}
    remaining = counts
    while new_bounds := _next_clipping_bounds(
        remaining, group_cols, value_col, num_stddevs
    ):
        for key, interval in new_bounds.items():
            history.setdefault(key, []).append(interval)
        remaining = apply_bounds({key: history[key] for key in new_bounds}).filter(
            f"{output_col} = 0"
        )

    outliers = apply_bounds(history).filter(f"{output_col} > 0").drop("count")
    return df.join(materialize(outliers, "outlying-values"), [*group_cols, value_col])


def _next_clipping_bounds(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, num_stddevs: int
) -> dict[tuple, Interval]:
    """Return the next iteration's bounds for each group that still has outliers."""
    weighted = col("count").cast("decimal(14,0)") * col(value_col)
    moments = counts.groupBy(*group_cols).agg(
        F.sum("count"),
        F.sum(weighted),
        F.sum(weighted * col(value_col)),
        F.min(value_col),
        F.max(value_col),
    )
    new_bounds = {}
    for *key, count, total, sum_sq, min_value, max_value in collect_bounded(
        moments, MAX_GROUPS, "groups"
    ):
        lower, upper = clipping_bounds(count, int(total), int(sum_sq), num_stddevs)
        if min_value < lower or max_value > upper:
            new_bounds[tuple(key)] = (lower, upper)
    return new_bounds
