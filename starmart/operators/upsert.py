"""Upsert changes into a table, keeping the entire row from the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from starmart.operators.skew import null_safe_join

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def newest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``version_cols``, with nulls sorting lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    The keys stay outside the aggregate, so a later join on them doesn't shuffle the rows again.
    """
    non_key_cols = (name for name in df.columns if name not in keys)
    latest = max_by(struct(*non_key_cols), struct(*version_cols)).alias("winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "winner.*").select(df.columns)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return ``target`` with ``changes`` applied and the ``ACTION`` taken for each key.

    Both inputs must have one row per key (null-safe). A change is applied unless the target row has
    a higher version, so late-arriving data never overwrites a newer row. If the changed keys are
    few enough for Spark to broadcast, unmatched target rows are not shuffled.
    """
    changed_keys = changes.select(*keys)
    matched = null_safe_join(target, changed_keys, keys, "left_semi")
    unmatched = null_safe_join(target, changed_keys, keys, "left_anti")
    merged = _merge(matched, changes.select(target.columns), keys, version_cols)
    return unmatched.withColumn(ACTION, lit(KEPT)).unionByName(merged)


def _merge(
    old: DataFrame, new: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    def get_version(side: str) -> Column:
        return struct(*(f"{side}.{name}" for name in version_cols))

    join_condition = [col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys]
    action = (
        when(isnull("old"), INSERTED)
        .when(isnotnull("new") & (get_version("new") >= get_version("old")), UPDATED)
        .otherwise(KEPT)
    )
    return (
        old.select(struct("*").alias("old"))
        .join(new.select(struct("*").alias("new")), join_condition, "full")
        .withColumn(ACTION, action)
        .withColumn(
            "winner", when(col(ACTION) == KEPT, col("old")).otherwise(col("new"))
        )
        .select("winner.*", ACTION)
    )
