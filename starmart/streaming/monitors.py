"""Streaming reports that are updated incrementally as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from starmart.model import FACTS, NATURAL_KEY, STAGING
from starmart.operators.profiling import missing_counts
from starmart.plans.audit import REQUIRED_COLUMNS, metric_names
from starmart.plans.reports import type_power
from starmart.sources.snapshots import Snapshots
from starmart.sources.tables import read_parquet
from starmart.spec import Table
from starmart.streaming.job import LARGE_STATE_CONFIG, SMALL_STATE_CONFIG, StreamJob
from starmart.streaming.sinks import UpsertSink


class CompleteModeReport(StreamJob):
    """A low-cardinality running aggregate of ``source``, written in full after each micro-batch."""

    output_mode = "complete"
    settings = SMALL_STATE_CONFIG
    source: Table

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._versions = Snapshots(spark, f"{folder}/report")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._versions.write(batch_df)

    def report(self) -> DataFrame:
        """Return the report as of the latest micro-batch. It is empty before the first one."""
        empty_df = self.transform(read_parquet(self.spark, self.source.schema))
        return (
            self._versions.read(empty_df.schema)
            if self._versions.current_path()
            else empty_df
        )


class LoadAudit(CompleteModeReport):
    """Count staged rows and missing required values per load date."""

    source = STAGING
    columns = ("loaded_at", *REQUIRED_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(to_date("loaded_at").alias("load_day")).agg(
            count("*").alias("loaded_rows"),
            *missing_counts(metric_names("missing", REQUIRED_COLUMNS)),
        )


class TypePower(CompleteModeReport):
    """Aggregate power by type over a fact stream. The state holds exact sums, not rounded means."""

    source = FACTS

    def __init__(self, spark: SparkSession, folder: str, types: DataFrame):
        super().__init__(spark, folder)
        self._types = types

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return type_power(stream_df, self._types)


class DuplicateMonitor(StreamJob):
    """Track duplicate natural keys (raw catalogue number and name) in staging, with no time limit.

    The state holds one small row per key ever seen, and each micro-batch writes only the keys it
    updated. The current duplicates are exposed in the catalog as ``view``.
    """

    output_mode = "update"
    settings = LARGE_STATE_CONFIG
    columns = ("raw_id", *NATURAL_KEY, "loaded_at")

    def __init__(self, spark: SparkSession, folder: str, view: str | None = None):
        super().__init__(spark, folder)
        self.view = view or self.default_view("duplicates")
        empty_df = self.transform(read_parquet(spark, STAGING.schema))
        self._list = UpsertSink(
            spark, f"{folder}/report", self.view, empty_df, NATURAL_KEY, ["occurrences"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        key_counts_df = stream_df.groupBy(*NATURAL_KEY).agg(
            count("*").alias("occurrences"),
            F.min("raw_id").alias("first_raw_id"),
            F.max("raw_id").alias("last_raw_id"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        return key_counts_df.filter("occurrences > 1")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._list.merge(batch_df, batch_id)

    def compact(self) -> None:
        self._list.compact()

    def report(self) -> DataFrame:
        """Return the duplicate keys as of the latest micro-batch."""
        return self._list.read()
