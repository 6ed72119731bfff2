"""Streaming jobs, each backfilled from a stored table in batches with restarts in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.frames import union_with_label
from starmart.model import (
    BANDS,
    CSV_RECORDS,
    FACTS,
    GENERATIONS,
    INCOMING_TABLES,
    INCOMING_ROW_ID,
    STAGING,
    TYPES,
)
from starmart.plans.modelling import reconstruct_creatures
from starmart.sources.scratch import run_folder
from starmart.sources.tables import read_on_all_cores, read_star_schema, read_table
from starmart.streaming.backfill import backfill
from starmart.streaming.loads import CsvLanding, ModelLoad, StatsUpsert
from starmart.streaming.monitors import DuplicateMonitor, LoadAudit, TypePower


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV record exactly once and report whether it was staged or quarantined."""
    job_factory = partial(CsvLanding, spark, run_folder(spark, "csv-landing"))
    job = backfill(read_table(spark, data_dir, CSV_RECORDS), job_factory)
    rejected = job.quarantine().withColumnRenamed("delivered_at", "loaded_at")
    return union_with_label({True: job.staging(), False: rejected}, "landed").select(
        "file_name",
        "record_no",
        "landed",
        "catalog_number",
        "name",
        "flavor_text",
        "loaded_at",
    )


def stream_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staging rows into the star schema and return the loaded and quarantined rows."""
    seeds = read_star_schema(spark, data_dir)
    folder = run_folder(spark, "model-load")
    job_factory = partial(ModelLoad, spark, folder, seeds[GENERATIONS], seeds[BANDS])
    job = backfill(read_on_all_cores(spark, data_dir, STAGING), job_factory)
    loaded = reconstruct_creatures(job.star()).withColumnRenamed(
        "source_raw_id", "raw_id"
    )
    rejected = job.quarantine().select("raw_id")
    return union_with_label({True: loaded, False: rejected}, "loaded").select(
        "raw_id",
        "loaded",
        "type_1",
        "type_2",
        "stat_total",
        "band_name",
        "ability_count",
    )


def stream_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stats as they arrive, keeping the latest version for each creature."""
    facts = read_table(spark, data_dir, FACTS)
    job_factory = partial(StatsUpsert, spark, run_folder(spark, "stats-upsert"), facts)
    job = backfill(read_table(spark, data_dir, INCOMING_TABLES[FACTS]), job_factory)
    value_columns = facts.drop("stat_id", "creature_id").columns
    return job.facts().select("creature_id", INCOMING_ROW_ID, *value_columns)


def stream_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of rows and missing values per load date."""
    staging = read_table(spark, data_dir, STAGING).select(*LoadAudit.columns)
    return backfill(
        staging, partial(LoadAudit, spark, run_folder(spark, "load-audit"))
    ).report()


def stream_duplicate_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate (catalog_number, name) keys, regardless of the time between arrivals."""
    staging = read_table(spark, data_dir, STAGING).select(*DuplicateMonitor.columns)
    return backfill(
        staging, partial(DuplicateMonitor, spark, run_folder(spark, "duplicates"))
    ).report()


def stream_power_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the power-by-type report incrementally as facts arrive."""
    star = read_star_schema(spark, data_dir)
    folder = run_folder(spark, "type-power")
    return backfill(
        star[FACTS], partial(TypePower, spark, folder, star[TYPES])
    ).report()
