"""Approximate profiles that shuffle small sketches instead of the values themselves."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
)

from starmart.frames import create_literal_df, union_all

OVERALL = "all"
UNKNOWN = "unknown"

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# This sketch size gives a quantile rank error of about 0.1%.
_KLL_SIZE = 2_048
# Merge sketches per partition group first, so no task merges one from every input partition.
PARTITIONS_PER_LANE = 512


def _with_partition_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_lane", floor(spark_partition_id() / PARTITIONS_PER_LANE))


def distinct_counts(
    rows: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Return ``filled_rows`` and ``approx_distinct`` per ``column_name``, by period and overall.

    Null periods are labelled ``UNKNOWN``. The ``OVERALL`` estimate comes from the union of the
    per-period sketches, so each value is read once.
    """
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    hashes = (expr(f"if({c} IS NULL, NULL, xxhash64({c})) AS {c}") for c in columns)
    summaries = ", ".join(
        f"struct('{c}' AS column_name, count({c}) AS filled, "
        f"hll_sketch_agg({c}, {_HLL_PRECISION}) AS sketch)"
        for c in columns
    )
    periods = (
        f"explode(array(coalesce(CAST(period AS STRING), '{UNKNOWN}'), '{OVERALL}'))"
    )
    sketches = (
        _with_partition_group(rows.select(period.alias("period"), *hashes))
        .groupBy("period", "_lane")
        .agg(expr(f"array({summaries}) AS summaries"))
        .selectExpr("period", "inline(summaries)")
        .withColumn("period", expr(periods))
    )
    # A zero-count row keeps each column in the overall profile even if the table is empty.
    zero_counts = create_literal_df(
        rows.sparkSession,
        ({"column_name": name, "period": OVERALL, "filled": 0} for name in columns),
        "column_name string, period string, filled bigint",
    )
    return (
        union_all([sketches, zero_counts])
        .groupBy("column_name", "period")
        .agg(
            F.sum("filled").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return non-null values with a relative frequency of at least ``support``, per ``column_name``.

    There are no false negatives, and no value below ``support / 2`` is returned. ``approx_rows`` is
    within ``support * total_rows / 10`` of the true count: a partition group only omits values with
    a local frequency below ``support / 20``, and the sketch's own error is smaller still.
    """
    top_k = ceil(20 / support)
    max_tracked = 5 * top_k
    sketches = (
        expr(f"approx_top_k({c}, {top_k}, {max_tracked})").alias(c) for c in columns
    )
    return (
        _with_partition_group(rows)
        .groupBy("_lane")
        .agg(*sketches)
        .unpivot([], list(columns), "column_name", "items")
        .select("column_name", inline("items"))
        .filter(isnotnull("item"))
        .groupBy("column_name", col("item").alias("key_value"))
        .agg(F.sum("count").alias("approx_rows"))
        .withColumn("total_rows", rows.select(count("*")).scalar())
        .filter(col("approx_rows") >= 0.75 * support * col("total_rows"))
    )


def quantiles(
    rows: DataFrame, group: str, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``value_count`` and ``approx_value`` per group, measure and percentile, ignoring nulls."""
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("filled"),
            kll_sketch_agg_double(col(name).cast("double"), _KLL_SIZE).alias("sketch"),
        )
        for name in measures
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    merged_sketch = kll_merge_agg_double("sketch", _KLL_SIZE)
    values = kll_sketch_get_quantile_double(merged_sketch, probabilities)
    return (
        _with_partition_group(rows)
        .groupBy(group, "_lane")
        .agg(array(*summaries).alias("summaries"))
        .select(group, inline("summaries"))
        .filter("filled > 0")
        .groupBy(group, "measure")
        .agg(
            F.sum("filled").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), values).alias("by_percent"),
        )
        .select("*", explode("by_percent").alias("percent", "approx_value"))
        .select(group, "measure", "percent", "value_count", "approx_value")
    )
