"""Assign sequential row numbers without an unpartitioned window.

Rows are range-partitioned, sorted and materialized with their position in each partition. Row
counts per partition then provide the offsets that turn those positions into consecutive numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from starmart.operators.skew import HotKeys, null_safe_join
from starmart.sources.scratch import materialize

POSITION = "_position"

# monotonically_increasing_id puts the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def with_position(df: DataFrame) -> DataFrame:
    """Add ``POSITION``, which increases in the current row order, with gaps between partitions."""
    return df.withColumn(POSITION, monotonically_increasing_id())


def sort_with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by ``order_by`` and add ``POSITION``."""
    return with_position(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def sequential_id(materialized_df: DataFrame, after: int = 0) -> Column:
    """Convert ``POSITION`` to a gapless sequential id starting at ``after`` + 1.

    ``materialized_df`` must contain every row that was assigned a position and be read back from
    storage, as recomputation could change the positions. A partition's trailing positions may be
    null.
    """
    partition_id = shiftright(POSITION, _ROW_BITS).cast("int")
    sizes = dict(
        materialized_df.dropna(subset=POSITION).groupBy(partition_id).count().collect()
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=after + 1
    )
    first_id = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return first_id + col(POSITION).bitwiseAND((1 << _ROW_BITS) - 1)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers starting at ``after`` + 1 as ``output_col``. ``order_by`` must be unique."""
    materialized_df = materialize(sort_with_position(df, order_by), "numbered")
    return materialized_df.withColumn(
        output_col, sequential_id(materialized_df, after)
    ).drop(POSITION)


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group as ``output_col``. ``order_by`` must be unique.

    A window sorts each group in a single task, so rows with hot keys are range-partitioned instead.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(order_by)).cast("long")
    )
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return df.withColumn(output_col, row_number)

    hot_df = number_rows(df.filter(hot_keys.is_hot()), [*keys, order_by], output_col)
    offsets_df = materialize(
        hot_df.groupBy(*keys).agg(F.min(output_col).alias("_start")), "group-starts"
    )
    hot_df = null_safe_join(hot_df, offsets_df, keys, "inner")
    hot_df = hot_df.withColumn(output_col, col(output_col) - col("_start") + 1).drop(
        "_start"
    )
    return (
        df.filter(~hot_keys.is_hot())
        .withColumn(output_col, row_number)
        .unionByName(hot_df)
    )
