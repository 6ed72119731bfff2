"""Utilities for Arrow batch functions: code distribution, batching and executor file access."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Lock
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from starmart.llm.ragged import lengths_to_offsets, run_offsets
from starmart.sources import files
from starmart.sources.scratch import shared_folder

# Intermediate arrays use tens of bytes per byte of text; this keeps them near the CPU cache size.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's batch functions.

    Sets a small Arrow batch size unless one is already configured. Spark's default would buffer
    64 MB of text per task, in both the JVM and Python, with no benefit.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        # If the library was imported from an archive, it was submitted with the application.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = files.TemporaryFolder(
            spark, f"{shared_folder(spark)}/starmart", "library"
        )
        files.write_bytes(
            spark, f"{folder.path}/starmart-library.zip", buffer.getvalue()
        )
        sc.addPyFile(f"{folder.path}/starmart-library.zip")
        _shipped_app_ids.add(sc.applicationId)


@contextmanager
def without_lingering_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Intended for steps that materialise their results. At worst, other queries in the session
    recompute a shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` each, never splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // slice_bytes).tolist())
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts, which must not be null."""
    prepare_session(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    return arrow_udf(apply_to_slices, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors."""
    prepare_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        _release_memory()
        return func(batches)

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused memory that the allocators have retained from a worker's earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of ``column``, using :func:`iter_slices`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch[column], slice_bytes)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches so that all except the last have at least ``min_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal integer ``keys``."""
    buffer, current_key = [], None
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        offsets = run_offsets(*key_arrays)
        run_keys = np.column_stack(key_arrays)[offsets[:-1]].tolist()
        for key, (start, end) in zip(run_keys, pairwise(offsets.tolist())):
            if buffer and key != current_key:
                yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
                buffer = []
            buffer.append(batch[start:end])
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))
