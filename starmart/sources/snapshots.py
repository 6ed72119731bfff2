"""Versioned datasets, replaced by writing a new snapshot alongside the previous one.

Overwriting a directory deletes it first, so an interrupted write would lose data. Each snapshot is
written to a new directory instead and becomes current once Spark writes its success marker.
Versions are never deleted, so readers of an earlier version are unaffected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.concurrency import map_concurrently
from starmart.sources import files
from starmart.sources.tables import read_parquet, save_and_read_parquet

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PREFIX = "version-"


class Snapshots:
    """The versions of one dataset, stored under ``folder``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def current_path(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        for version_dir in reversed(
            files.list_names(self.spark, self.folder, _VERSION_PREFIX)
        ):
            if files.exists(
                self.spark, f"{self.folder}/{version_dir}/{SUCCESS_MARKER}"
            ):
                return f"{self.folder}/{version_dir}"
        return None

    def next_path(self) -> str:
        """Return the next version's path, numbered after all existing ones, committed or not."""
        version_dirs = files.list_names(self.spark, self.folder, _VERSION_PREFIX)
        latest_version = (
            int(version_dirs[-1].removeprefix(_VERSION_PREFIX)) if version_dirs else 0
        )
        return f"{self.folder}/{_VERSION_PREFIX}{latest_version + 1:08d}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the new current version and read it back."""
        return save_and_read_parquet(df, self.next_path(), partition_by)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version."""
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"{self.folder} has no complete version")
        return (
            read_parquet(self.spark, schema, path)
            if schema
            else self.spark.read.parquet(path)
        )


def write_snapshots(
    spark: SparkSession, folder: str, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write a snapshot of each dataset to ``<folder>/<name>`` and read each one back."""
    return map_concurrently(
        spark,
        lambda name: Snapshots(spark, f"{folder}/{name}").write(datasets[name]),
        datasets,
    )
