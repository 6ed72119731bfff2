"""Build validity periods (SCD Type 2) from timestamped row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct

from starmart.operators.numbering import number_within_groups
from starmart.sources.scratch import materialize


def build_validity_periods(
    versions: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with equal ``tracked_cols`` (null-safe) into one period.

    Expects one version per key and ``time_col``. Each period gets a 1-based ``version_no``,
    ``valid_from`` and an exclusive ``valid_to``, which is null for a key's last period. Adjacent
    versions are paired by a self-join rather than a window, so a key may have any number of them.
    """

    def join_adjacent(df: DataFrame, offset: int, value: Column) -> DataFrame:
        df = materialize(df.select(*keys, time_col, *tracked_cols), "versions")
        numbered = number_within_groups(df, keys, time_col, "version_no")
        shifted = (col("version_no") - offset).alias("version_no")
        adjacent = numbered.select(*keys, shifted, value.alias("neighbour"))
        return numbered.join(adjacent, [*keys, "version_no"], "left")

    state = struct(*tracked_cols)
    changes = join_adjacent(versions, -1, state).filter(
        ~state.eqNullSafe(col("neighbour"))
    )
    renames = {time_col: "valid_from", "neighbour": "valid_to"}
    return join_adjacent(changes, 1, col(time_col)).withColumnsRenamed(renames)


def filter_valid_at(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the periods that are valid at ``as_of``."""
    has_not_ended = isnull("valid_to") | (as_of < col("valid_to"))
    return history.filter((col("valid_from") <= as_of) & has_not_ended)
