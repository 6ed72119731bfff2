"""Update the published model without a full refresh.

Each job writes a new version of one table before publishing it, so an interruption loses no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from starmart.concurrency import run_concurrently
from starmart.functions.logic import any_of, first_matching_label
from starmart.model import ABILITIES, FACTS, INCOMING_TABLES, INCOMING_ROW_ID
from starmart.operators.bands import Bands
from starmart.operators.constraints import row_checks
from starmart.operators.dimensions import merge_dimension
from starmart.operators.upsert import newest, upsert
from starmart.plans.modelling import extract_ability_names
from starmart.sources.layout import write_table
from starmart.sources.tables import read_parquet
from starmart.sources.warehouse import Warehouse

FACT_KEY = ("creature_id",)
# The latest timestamp wins. On a tie, the last incoming row takes precedence over earlier ones
# and over the existing fact.
FACT_VERSION = ("loaded_at", INCOMING_ROW_ID)


def validate_stats(incoming_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split incoming stats into valid rows and rejected rows tagged with the violated ``rule``."""
    rule = first_matching_label(
        {name: any_of(checks.values()) for name, checks in row_checks(FACTS).items()}
    )
    return incoming_df.filter(rule.isNull()), incoming_df.withColumn(
        "rule", rule
    ).dropna(subset="rule")


def merge_stats(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming stats into the fact table and return it with each row's ``action``.

    Rows with missing or out-of-range values are quarantined. Foreign keys are not checked.
    """
    valid_df, rejected_df = validate_stats(incoming_df)
    latest_df = newest(valid_df, FACT_KEY, FACT_VERSION)
    merged_df = upsert(warehouse.read(FACTS), latest_df, FACT_KEY, ["loaded_at"])
    # The action column is kept in the files as an audit trail but is not part of the table schema.
    output_path, _ = run_concurrently(
        warehouse.spark,
        lambda: write_table(merged_df, FACTS, warehouse.versions(FACTS)),
        lambda: warehouse.quarantine(INCOMING_TABLES[FACTS]).write(rejected_df),
    )
    warehouse.publish({FACTS: [output_path]})
    return read_parquet(warehouse.spark, merged_df.schema, output_path).select(
        merged_df.columns
    )


def merge_abilities(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Insert new abilities from staging into the dimension, preserving existing surrogate keys.

    Returns the merged dimension, where ``stored_id`` is null for the new members.
    """
    stored_df = warehouse.read(ABILITIES)
    warehouse.replace(
        {
            ABILITIES: merge_dimension(
                stored_df, extract_ability_names(staging), "ability_id"
            )
        }
    )
    previous_ids = stored_df.withColumnRenamed("ability_id", "stored_id")
    return warehouse.read(ABILITIES).join(previous_ids, "ability_name", "left")


def repair_bands(warehouse: Warehouse, bands_df: DataFrame) -> DataFrame:
    """Reassign each fact to the band covering its stat total, if any, and return the changes."""
    bands = Bands.read(bands_df)
    facts = warehouse.read(FACTS)
    expected_band_id = bands.id_of("stat_total")
    warehouse.replace(
        {FACTS: facts.withColumn("band_id", coalesce(expected_band_id, "band_id"))}
    )
    return facts.filter(expected_band_id != col("band_id")).select(
        "stat_id",
        "creature_id",
        "stat_total",
        col("band_id").alias("old_band_id"),
        expected_band_id.alias("new_band_id"),
        bands.name_of("stat_total").alias("new_band_name"),
    )
