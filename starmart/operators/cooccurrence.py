"""Co-occurrence counts for the members of a small dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)


def build_member_sets(
    bridge_df: DataFrame, owner_col: str, member_col: str
) -> DataFrame:
    """Collect each owner's ``members`` into a sorted set and count ``owners`` per distinct set.

    ``member_col`` must be the key of a small dimension, whose cardinality bounds the set size.
    """
    sets_df = bridge_df.groupBy(owner_col).agg(
        sort_array(collect_set(member_col)).alias("members")
    )
    return sets_df.groupBy("members").agg(count("*").alias("owners"))


def count_members(sets_df: DataFrame) -> DataFrame:
    """Count ``owners`` per ``member`` in the output of :func:`build_member_sets`."""
    members_df = sets_df.select(explode("members").alias("member"), "owners")
    return members_df.groupBy("member").agg(F.sum("owners").alias("owners"))


def count_pairs(sets_df: DataFrame) -> DataFrame:
    """Count ``owners`` for each pair of members, where ``first`` < ``second``.

    Each distinct set is exploded once, regardless of its owner count, and feeds directly into a
    partial aggregate. Each task therefore shuffles at most one count per pair of members.
    """
    exploded_df = sets_df.select("*", posexplode("members").alias("place", "first"))
    remaining_members = F.slice("members", col("place") + 2, size("members"))
    pairs_df = exploded_df.select(
        "first", explode(remaining_members).alias("second"), "owners"
    )
    return pairs_df.groupBy("first", "second").agg(F.sum("owners").alias("owners"))
