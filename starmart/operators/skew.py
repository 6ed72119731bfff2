"""Joins that stay balanced on skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
doesn't hold for the usual case here, rows joined to their own per-key aggregate, so it is salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.frames import get_shuffle_partitions
from starmart.functions.logic import all_of

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 8

_SIGHTINGS_OF_A_HOT_KEY = 20


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys, identified by hash, with their counts in a sample.

    They only affect how work is distributed, never the result. Falsy if there are no hot keys.
    """

    fingerprint: Column
    sightings: dict[int, int]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Sample ``rows`` to find keys with roughly ``HOT_KEY_ROWS`` rows or more.

        Only the top ``MAX_HOT_KEYS`` are kept; any other key has too small a share to matter.
        """
        fingerprint = xxhash64(*keys)
        top_counts = (
            rows.sample(min(1.0, _SIGHTINGS_OF_A_HOT_KEY / HOT_KEY_ROWS), seed=0)
            .groupBy(fingerprint)
            .count()
            .filter(col("count") >= min(_SIGHTINGS_OF_A_HOT_KEY, HOT_KEY_ROWS))
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(fingerprint, dict(top_counts))

    def __bool__(self) -> bool:
        return bool(self.sightings)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self.fingerprint.isin(list(self.sightings))

    def salts(self, in_all: int) -> Column:
        """Return each row's salt count: its hot key's share of ``in_all``, or 1 for other keys."""
        scale = in_all / sum(self.sightings.values())
        entries = (
            f"{key}L, {ceil(count * scale)}" for key, count in self.sightings.items()
        )
        salts_by_key = expr(f"map({', '.join(entries)})")
        return when(self.is_hot(), salts_by_key[self.fingerprint]).otherwise(1)


def deduplicate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate only hot keys, so a later shuffle doesn't send all their rows to one task."""
    hot_keys = HotKeys.find(rows.select(*keys), keys)
    if not hot_keys:
        return rows
    deduplicated = rows.filter(hot_keys.is_hot()).dropDuplicates(list(keys))
    return rows.filter(~hot_keys.is_hot()).union(deduplicated)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left-sided join, keeping one copy of the join keys."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted :func:`null_safe_join` to ``lookup_df``, which has at most one row per key.

    A hot key's rows are spread across tasks by a hash of ``id_col``, and its lookup row is
    replicated for each salt; the replicas total a few per shuffle partition. ``rows`` is read twice,
    so it should be cheap to compute.
    """
    hot_keys = HotKeys.find(rows, keys)
    if not hot_keys:
        return null_safe_join(rows, lookup_df, keys, how)
    num_salts = hot_keys.salts(SALTS_PER_PARTITION * get_shuffle_partitions(rows))
    salted = rows.withColumn("_salt", pmod(F.hash(id_col), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")
