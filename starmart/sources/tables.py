"""Write Parquet tables and read them with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from starmart.frames import create_literal_df
from starmart.model import INCOMING_TABLES, Star
from starmart.spec import Table

MIN_ROWS_TO_REPARTITION = 50_000
# Allows reading several root paths together when each has its own partition directories.
MULTI_ROOT_READ_OPTIONS = {"ignoreInvalidPartitionPaths": "true"}


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the Parquet data under ``paths``, or return an empty DataFrame if none are given."""
    if not paths:
        return create_literal_df(spark, [], schema).limit(0)
    return spark.read.schema(schema).options(**MULTI_ROOT_READ_OPTIONS).parquet(*paths)


def save_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new directory with a ``_SUCCESS`` marker."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, partitionBy=list(partition_by) or None)


def save_and_read_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` with :func:`save_parquet` and read it back."""
    save_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, df.schema, path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from the file or directory ``<name>.parquet`` in ``data_dir``."""
    return read_parquet(spark, table.schema, f"{data_dir}/{table.name}.parquet")


def read_on_all_cores(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Like :func:`read_table`, but with enough parallelism for expensive per-row work.

    A Parquet row group can't be split, so a table with very few would leave most cores idle and is
    repartitioned by its primary key. A large table has enough row groups and is not shuffled.
    """
    df = read_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > 2 * num_cores:
        return df
    partition_sizes = df.groupBy(spark_partition_id()).count().collect()
    if 2 * len(partition_sizes) < num_cores and any(
        size >= MIN_ROWS_TO_REPARTITION for _, size in partition_sizes
    ):
        return df.repartition(num_cores, *table.primary_key)
    return df


def read_star_schema(spark: SparkSession, data_dir: str) -> Star:
    """Lazily read the star schema from ``data_dir``. Only the tables a job uses need to exist."""
    return Star(lambda table: read_table(spark, data_dir, table))


def read_incoming_tables(
    spark: SparkSession, data_dir: str, *targets: Table
) -> dict[Table, DataFrame]:
    """Read the incoming rows for ``targets``, by default for every table that accepts them."""
    return {
        table: read_table(spark, data_dir, INCOMING_TABLES[table])
        for table in targets or INCOMING_TABLES
    }
