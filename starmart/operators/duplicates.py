"""Find, rank, compare and remove rows with duplicate keys.

Keys are compared with exact, null-safe equality. Duplicate groups may be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by

from starmart.operators.numbering import number_within_groups
from starmart.operators.skew import salted_join


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each duplicated key with its ``occurrences`` and minimum row id, ``first_id``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("occurrences"), F.min(id_col).alias("first_id"))
        .filter("occurrences > 1")
    )


def repeats(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the id, keys and ``repeat_rank`` (starting at 2) of all but the first row per key."""
    ranked_df = number_within_groups(
        df.select(id_col, *keys), keys, id_col, "repeat_rank"
    )
    return ranked_df.filter("repeat_rank > 1")


def with_duplicate_stats(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Annotate every row with the ``occurrences`` and ``first_id`` of its key."""
    joined_df = salted_join(
        df, find_duplicate_keys(df, keys, id_col), keys, id_col, "left"
    )
    return joined_df.withColumns(
        {
            "occurrences": coalesce("occurrences", lit(1)),
            "first_id": coalesce("first_id", id_col),
        }
    )


def find_column_conflicts(
    df: DataFrame, keys: Sequence[str], id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``column_name`` where duplicates have conflicting values.

    ``variants`` counts the distinct values, including null. ``differing_rows`` counts the rows
    whose value differs from the first row's.
    """
    duplicates_df = salted_join(
        df, find_duplicate_keys(df, keys, id_col), keys, id_col, "left_semi"
    )
    value_counts_df = (
        duplicates_df.unpivot([*keys, id_col], list(columns), "column_name", "value")
        .groupBy(*keys, "column_name", "value")
        .agg(count("*").alias("holders"), F.min(id_col).alias("first_id"))
    )
    return (
        value_counts_df.groupBy(*keys, "column_name")
        .agg(
            count("*").alias("variants"),
            (F.sum("holders") - min_by("holders", "first_id")).alias("differing_rows"),
        )
        .filter("variants > 1")
    )
