"""Backfill a streaming job from existing data."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from starmart.frames import estimate_num_partitions
from starmart.sources import files
from starmart.sources.scratch import temporary_folder
from starmart.sources.tables import save_and_read_parquet
from starmart.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

MAX_BYTES_PER_BATCH = 256 * 2**30


def read_inbox(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from anywhere under ``input_dir`` in size-limited micro-batches."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def backfill(df: DataFrame, job_factory: Callable[[], Job], num_chunks: int = 3) -> Job:
    """Replay ``df`` through a job in chunks, and return the job so its outputs can be read.

    A new job instance runs to completion for each chunk, as it would on a schedule, so all of its
    state is restored from its directory. Its outputs are compacted at the end.
    """
    spark = df.sparkSession
    temp_dir = temporary_folder(spark, "backfill")
    pending_dir = f"{temp_dir}/waiting"
    input_dir = f"{temp_dir}/inbox"
    chunked_df = df.withColumn("instalment", monotonically_increasing_id() % num_chunks)
    num_partitions = estimate_num_partitions(
        save_and_read_parquet(chunked_df, pending_dir, partition_by=["instalment"])
    )

    files.make_folder(spark, input_dir)
    for index, chunk_dir in enumerate(
        files.list_names(spark, pending_dir, "instalment=")
    ):
        files.move(spark, f"{pending_dir}/{chunk_dir}", f"{input_dir}/{index}")
        stream_df = read_inbox(spark, input_dir, df.schema)
        job_factory().start(stream_df, partitions=num_partitions).awaitTermination()
    job = job_factory()
    job.compact()
    return job
