"""Build, extend and look up dimensions with a sequential surrogate key per distinct name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.operators.numbering import number_rows


def build_dimension(names_df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Deduplicate a single-column DataFrame and assign a surrogate ``key`` in code point order."""
    return number_rows(names_df.distinct(), names_df.columns, key, after).select(
        key, *names_df.columns
    )


def merge_dimension(existing_df: DataFrame, names_df: DataFrame, key: str) -> DataFrame:
    """Append names missing from ``existing_df``, assigning ids after the current maximum."""
    new_names_df = names_df.distinct().join(existing_df, names_df.columns, "left_anti")
    return existing_df.unionByName(
        build_dimension(new_names_df, key, after=get_max_id(existing_df, key))
    )


def get_max_id(df: DataFrame, key: str) -> int:
    """Return the maximum id as the offset for new ids, or 0 if no id is positive."""
    return max(df.agg(F.max(key)).first()[0] or 0, 0)


def lookup_dimension(
    df: DataFrame,
    join_key: str,
    dim_df: DataFrame,
    dim_key: str,
    *columns: str,
    **aliases: str,
) -> DataFrame:
    """Add columns from ``dim_df`` by left joining ``join_key`` to its unique ``dim_key``.

    ``columns`` keep their names, and ``aliases`` maps output names to dimension columns. Unmatched
    rows are kept with nulls, so failed lookups stay visible.
    """
    aliased_cols = (col(source).alias(name) for name, source in aliases.items())
    lookup_df = dim_df.select(col(dim_key).alias("_match"), *columns, *aliased_cols)
    return df.join(lookup_df, col(join_key) == col("_match"), "left").drop("_match")
