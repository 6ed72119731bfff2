"""Staging cleanup and model maintenance queries, each run on a copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from starmart.model import (
    ABILITIES,
    BANDS,
    FACTS,
    INCOMING_TABLES,
    MODEL_TABLES,
    INCOMING_ROW_ID,
    STAGING,
    STATS_HISTORY,
)
from starmart.plans import cleaning, history, maintenance, merging
from starmart.queries.inputs import LOAD_TIME, create_output, copy_to_new_warehouse
from starmart.sources.tables import read_on_all_cores, read_table
from starmart.sources.warehouse import Warehouse


def impute_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank habitats in the staging table with 'Desconocido'."""
    return cleaning.impute_staging_habitats(
        copy_to_new_warehouse(spark, data_dir, "habitats", STAGING)
    )


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first staging row per (catalog_number, name) and store duplicates separately."""
    staging = read_table(spark, data_dir, STAGING)
    deduplicated, _ = cleaning.deduplicate_staging(
        staging, create_output(spark, "dedup")
    )
    return deduplicated


def stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming stats into the fact table; late-arriving rows never overwrite newer ones."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "upsert", FACTS)
    incoming = read_table(spark, data_dir, INCOMING_TABLES[FACTS])
    return maintenance.merge_stats(warehouse, incoming).drop("stat_id")


def ability_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new abilities from staging into the ability dimension, preserving existing ids."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "abilities", ABILITIES)
    return maintenance.merge_abilities(warehouse, read_table(spark, data_dir, STAGING))


def band_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign facts to the power bands matching their stat totals and return the changes."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "bands", FACTS)
    return maintenance.repair_bands(warehouse, read_table(spark, data_dir, BANDS))


def model_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into the model, preserving existing keys, and return a per-creature report."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "merge", *MODEL_TABLES)
    staging = read_on_all_cores(spark, data_dir, STAGING)
    actions = merging.merge_delivery(warehouse, staging, LOAD_TIME)
    return merging.build_merge_report(warehouse.star(), actions)


def stats_history(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Build the SCD Type 2 stats history, applying the incoming rows in ``loads`` batches."""
    warehouse = Warehouse.for_run(spark, "history")
    history.begin_history(warehouse, read_table(spark, data_dir, FACTS))
    incoming = read_table(spark, data_dir, INCOMING_TABLES[FACTS])
    for batch in range(loads):
        history.record_revisions(
            warehouse, incoming.filter(pmod(F.hash(INCOMING_ROW_ID), loads) == batch)
        )
    return warehouse.read(STATS_HISTORY)
