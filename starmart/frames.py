"""Shared DataFrame utilities."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[object, DataFrame], label_column: str) -> DataFrame:
    """Union ``dfs`` with :func:`union_all`, prepending each one's key as ``label_column``."""
    return union_all(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return one row per DataFrame with its key in ``label_column`` and its ``total_rows``."""
    row_count = count("*").alias("total_rows")
    return union_with_label(
        {key: df.agg(row_count) for key, df in dfs.items()}, label_column
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from a query plan literal, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literal = from_json(lit(json.dumps(list(rows))), ArrayType(schema))
    return spark.range(0, 1, 1, 1).select(inline(literal))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return rows


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return max(input splits, cores) for a stored table, capped at the shuffle partition count."""
    parallelism = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return min(parallelism, get_shuffle_partitions(df))
