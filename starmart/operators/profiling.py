"""Exact profiles of text columns, each computed in one scan regardless of the column count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from starmart.frames import create_literal_df, union_all
from starmart.functions.text import is_blank, is_digits


def missing_counts(columns: Mapping[str, str]) -> list[Column]:
    """Return aggregates that count blank values. ``columns`` maps aliases to input columns."""
    return [
        count_if(is_blank(column)).alias(alias) for alias, column in columns.items()
    ]


def non_digit_counts(columns: Mapping[str, str]) -> list[Column]:
    """Return aggregates that count non-null values that aren't digit-only strings."""
    return [
        count_if(~is_digits(column)).alias(alias) for alias, column in columns.items()
    ]


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank, digit-only and distinct counts, max length and mode per ``column_name``.

    Ties for the mode resolve to the first value in code point order.
    """
    value_counts = df.unpivot([], list(columns), "column_name", "value")
    value_counts = value_counts.groupBy("column_name", "value").count()
    # A zero-count null row per column ensures every column is reported even if the table is empty.
    zero_counts = create_literal_df(
        df.sparkSession,
        ({"column_name": name, "count": 0} for name in columns),
        "column_name string, count bigint",
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    sort_key = struct((-col("count")).alias("negated_count"), "value")
    most_frequent = F.min(when(isnotnull("value"), sort_key))
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            count_where(isnull("value")).alias("null_rows"),
            count_where(trim("value") == "").alias("blank_rows"),
            count_where(is_digits("value")).alias("digit_rows"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated_count"], lit(0)).alias("top_rows"),
        )
    )
