"""Partitioning, clustering and bucketing, which speed up lookups and joins in place of indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starmart.frames import get_shuffle_partitions
from starmart.sources.snapshots import Snapshots
from starmart.sources.tables import save_parquet
from starmart.spec import Table

# Even a small table is split into this many ranges, so that lookups benefit from data skipping.
MIN_RANGE_PARTITIONS = 8


def write_table(df: DataFrame, table: Table, target: Snapshots) -> str:
    """Write a new version in the table's declared layout and return its path."""
    partition_cols = table.partitioned_by
    sort_cols = table.sorted_by
    path = target.next_path()
    if partition_cols or sort_cols:
        # Innermost partition column first, to spread rare outer values' small files across tasks.
        df = _range_partition(
            df, [*reversed(partition_cols), *sort_cols]
        ).sortWithinPartitions(*partition_cols, *sort_cols)
    save_parquet(df, path, partition_cols)
    return path


def write_clustered(
    df: DataFrame, target: Snapshots, folders: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Write ``df`` partitioned by the ``folders`` columns and range-clustered by ``order``.

    A filter on ``folders`` prunes partitions, and one on a prefix of ``order`` prunes row groups
    by their statistics. End ``order`` with a unique key so that ranges are evenly sized and a
    skewed value is written by many tasks.
    """
    return target.write(_range_partition(df, [*folders, *order]), partition_by=folders)


def _range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``keys`` and sort within each partition.

    Uses one partition per core or input file, whichever gives more, capped at the shuffle
    partition count but never fewer than ``MIN_RANGE_PARTITIONS``.
    """
    parallelism = max(
        len(df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = max(
        min(parallelism, get_shuffle_partitions(df)), MIN_RANGE_PARTITIONS
    )
    return df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)


def write_bucketed(
    df: DataFrame, table_name: str, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Create a catalog table at ``path``, bucketed by ``key`` with one sorted file per bucket.

    Tables with the same key and bucket count can be joined and grouped on it without a shuffle.
    """
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    return df.sparkSession.table(table_name)


def shard_id(key: Column, num_shards: int) -> Column:
    """Hash a high-cardinality key to a shard for partitioning. Constant for a literal key."""
    return pmod(xxhash64(key), lit(num_shards)).cast("int")
