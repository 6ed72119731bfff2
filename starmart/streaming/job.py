"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

import uuid
import zlib
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.frames import SHUFFLE_PARTITIONS
from starmart.sources.scratch import scratch_scope

# For state that grows with the data: use RocksDB to keep it on executor disks, not on the heap.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For low-cardinality aggregations: each state partition writes a checkpoint file per micro-batch.
SMALL_STATE_CONFIG = {SHUFFLE_PARTITIONS: "4"}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under ``folder``.

    Restarting with the same directory resumes the job. Spark then replays at most the last
    micro-batch, so :meth:`write_batch` must be idempotent.
    No job sets a watermark, so late data is never dropped.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def default_view(self, prefix: str) -> str:
        """Return a deterministic view name derived from the job's directory."""
        return f"{prefix}_{zlib.crc32(self.folder.encode()):08x}"

    def compact(self) -> None:
        """Compact the outputs after a run. This is a no-op for most jobs."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. Its temporary tables are deleted afterwards."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggered every ``interval`` or by default with ``availableNow``.

        For a job with large state, the first start permanently fixes the number of state
        ``partitions``. It defaults to the session's number of shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        partition_config = {SHUFFLE_PARTITIONS: str(partitions)} if partitions else {}
        return (
            _with_cloned_session(
                self.transform(stream_df), {**partition_config, **self.settings}
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(scratch_scope()(self.write_batch))
            .start()
        )


def _with_cloned_session(
    stream_df: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Bind the stream to a cloned session with config ``overrides``; the original is unchanged."""
    spark = stream_df.sparkSession
    cloned_session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - cloned_session.conf.getAll.items()),
        *overrides.items(),
    ]:
        cloned_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return cloned_session.readStream.table(
            f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
