"""Ranking with ties, computed from row counts per score instead of individual rows.

A rank window over the rows would sort a whole group in one task, and there are few groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    when,
)

from starmart.frames import collect_bounded
from starmart.functions.logic import all_of, any_of
from starmart.sources.scratch import materialize

MAX_LEADING_SCORES = 1_000_000
# Top-N candidates are counted before the join and only broadcast up to this row count.
MAX_BROADCAST_LEADERS = 100_000

_BLOCK_BITS = 16
_RESERVE_FACTOR = 4

# Maps each group to {score: row count} for its top scores, in descending score order.
_ScoreRanks = dict[tuple, dict[int, int]]


def rank_scores(
    counts: DataFrame, score: str, name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add rank column ``name`` to (``per``, ``score``, count): 1 + the count of higher-scoring rows.

    ``score`` must be a 32-bit integer. Counts are accumulated within blocks of 2^16 scores and then
    across blocks, so no window partition holds more than 2^16 scores.
    """

    def count_higher(order_col: str, *partition_cols: str) -> Column:
        ordered_window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("count").over(window), lit(0))

    block_keys = [*per, "_block"]
    counts = counts.withColumn("_block", shiftright(score, _BLOCK_BITS))
    blocks = counts.groupBy(*block_keys).agg(F.sum("count").alias("count"))
    blocks = blocks.select(
        *block_keys, count_higher("_block", *per).alias("_in_greater_blocks")
    )
    rank = 1 + col("_in_greater_blocks") + count_higher(score, *block_keys)
    return (
        counts.join(blocks, block_keys)
        .withColumn(name, rank)
        .drop("_block", "_in_greater_blocks")
    )


def leaders(
    rows: DataFrame, score: str, places: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``places`` rows per group, including ties, with their ``rank``.

    The number of groups must be small, since cutoff scores and ranks become query plan literals.
    """
    return _filter_and_rank(
        rows, _top_score_ranks(rows, score, places, per), score, per
    )


def top_n_with_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    score: str,
    places: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the :func:`leaders` of ``rows`` joined to ``lookup_df``, which is unique on ``key``.

    Only top-scoring candidates are joined, to avoid shuffling two large tables. Extra candidates
    make up for unmatched rows, and the join is retried with a higher limit if too few match.
    """
    limit = places
    while True:
        limit *= _RESERVE_FACTOR
        top_scores = _top_score_ranks(rows, score, limit, per)
        candidates = rows.filter(_meets_cutoff(top_scores, score, per))
        group_sizes = {
            group: sum(counts.values()) for group, counts in top_scores.items()
        }
        if sum(group_sizes.values()) <= MAX_BROADCAST_LEADERS:
            candidates = broadcast(candidates)
        joined = materialize(candidates.join(lookup_df, key), "leaders")
        joined_scores = _top_score_ranks(joined, score, places, per)
        truncated_groups = (
            group for group, size in group_sizes.items() if size >= limit
        )
        if all(
            sum(joined_scores.get(group, {}).values()) >= places
            for group in truncated_groups
        ):
            return _filter_and_rank(joined, joined_scores, score, per)


def _top_score_ranks(
    rows: DataFrame, score: str, places: int, per: Sequence[str]
) -> _ScoreRanks:
    """Collect each group's scores with a rank of at most ``places``, and their row counts."""
    window = Window.partitionBy(*per).orderBy(desc(score))
    # Filtering on row_number lets each task keep only its local top scores before the shuffle.
    top_counts = (
        rows.dropna(subset=[*per, score])
        .groupBy(*per, score)
        .count()
        .withColumn("_place", row_number().over(window))
        .filter(col("_place") <= places)
    )
    collected = collect_bounded(top_counts, MAX_LEADING_SCORES, "leading scores")
    top_scores = defaultdict(dict)
    running_counts = defaultdict(int)
    for *group, value, count, _ in sorted(collected, key=lambda row: row["_place"]):
        if running_counts[tuple(group)] < places:
            top_scores[tuple(group)][value] = count
        running_counts[tuple(group)] += count
    return top_scores


def _matches_group(per: Sequence[str], group: tuple) -> Column:
    return all_of(col(name) == value for name, value in zip(per, group))


def _meets_cutoff(top_scores: _ScoreRanks, score: str, per: Sequence[str]) -> Column:
    """Build a pushdown-friendly predicate for rows scoring at or above their group's cutoff."""
    cutoffs = {group: min(counts) for group, counts in top_scores.items()}
    return any_of(
        _matches_group(per, group) & (col(score) >= cutoff)
        for group, cutoff in cutoffs.items()
    )


def _filter_and_rank(
    rows: DataFrame, top_scores: _ScoreRanks, score: str, per: Sequence[str]
) -> DataFrame:
    def look_up_rank(counts: dict[int, int]) -> Column:
        ranks = zip(counts, accumulate(counts.values(), initial=1))
        entries = ", ".join(f"{value}, {rank}L" for value, rank in ranks)
        return expr(f"map({entries})[{score}]")

    ranks = (
        when(_matches_group(per, group), look_up_rank(counts))
        for group, counts in top_scores.items()
    )
    rank = coalesce(*ranks, lit(None).cast("long"))
    return rows.filter(_meets_cutoff(top_scores, score, per)).withColumn("rank", rank)
