"""Scratch storage in the directory shared by all executors."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import TemporaryFolder
from starmart.sources.tables import save_and_read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


class BucketSpec(NamedTuple):
    """The ``number`` of buckets and the ``key`` column that rows are hashed on."""

    number: int
    key: str


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A local session without one falls back to a temporary directory. On a cluster the setting is
    required, because other nodes could not read a directory local to the driver.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    local_temp_dir = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(TemporaryFolder(spark, local_temp_dir, "starmart").path)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path for a job run, under the shared directory."""
    output_dir = f"{shared_folder(spark)}/starmart/{label}-{uuid.uuid4().hex}"
    _log.info("Outputs go to %s", output_dir)
    return output_dir


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the :func:`scratch_scope` or application exits."""
    temp_dir = TemporaryFolder(spark, f"{shared_folder(spark)}/starmart/scratch", label)
    _scoped_folders.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete temporary directories created in the block, so they don't accumulate in long jobs."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the table if it is small and shuffles it otherwise.
    """
    return save_and_read_parquet(
        rows, f"{temporary_folder(rows.sparkSession, label)}/rows", partition_by
    )


def materialize_in_buckets(
    rows: DataFrame, label: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Like :func:`materialize`, but tables with the same ``bucket_spec`` join without a shuffle.

    The join must be on the bucket key. The write needs no shuffle either, because each task writes
    its own file to each bucket.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    path = f"{temporary_folder(spark, label)}/rows"
    rows.write.bucketBy(bucket_spec.number, bucket_spec.key).saveAsTable(
        table_name, format="parquet", path=path
    )
    # Spark reads bucketing metadata only from the catalog. The DataFrame stays valid after the drop.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
