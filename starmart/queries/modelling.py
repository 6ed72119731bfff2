"""Standalone queries for each step from raw staging data to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import (
    ABILITIES,
    BANDS,
    CREATURES,
    FLAGS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    STAGING,
    TYPES,
)
from starmart.operators.dimensions import build_dimension
from starmart.operators.numbering import number_rows
from starmart.plans import modelling
from starmart.queries.inputs import LOAD_TIME, create_output
from starmart.sources.scratch import run_folder
from starmart.sources.snapshots import write_snapshots
from starmart.sources.tables import (
    read_incoming_tables,
    read_on_all_cores,
    read_star_schema,
    read_table,
)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1, since catalogue numbers repeat across forms."""
    staging = read_table(spark, data_dir, STAGING).select("raw_id", "catalog_number")
    return number_rows(staging, ["raw_id"], "creature_id")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null flags and timestamps with defaults in the staging and incoming tables."""
    staging = read_table(spark, data_dir, STAGING)
    incoming = read_incoming_tables(spark, data_dir)
    filled = modelling.apply_defaults(staging, incoming, LOAD_TIME)
    return filled.select("table_name", "row_id", *FLAGS, "is_hidden", "loaded_at")


def typed_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staging strings to integers, decimals and booleans, and count the failed casts."""
    return modelling.cast_staging_rows(read_table(spark, data_dir, STAGING))


def creature_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the creature dimension from staging and quarantine invalid rows."""
    creatures, rejected = modelling.validate_creatures(
        read_on_all_cores(spark, data_dir, STAGING)
    )
    outputs = {CREATURES.name: creatures, "quarantine": rejected}
    return write_snapshots(spark, run_folder(spark, "creatures"), outputs)[
        CREATURES.name
    ]


def type_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the type dimension from the values of both staging type columns."""
    names = modelling.extract_type_names(read_table(spark, data_dir, STAGING))
    return create_output(spark, TYPES.name).write(build_dimension(names, "type_id"))


def ability_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ability dimension from the ability lists and hidden abilities in staging."""
    names = modelling.extract_ability_names(read_table(spark, data_dir, STAGING))
    return create_output(spark, ABILITIES.name).write(
        build_dimension(names, "ability_id")
    )


def generation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's generation, keeping rows with a missing or unknown label."""
    staging = read_table(spark, data_dir, STAGING)
    return modelling.resolve_generations(
        staging, read_table(spark, data_dir, GENERATIONS)
    )


def band_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staging row to the power band whose range contains its reported stat total."""
    staging = read_table(spark, data_dir, STAGING)
    return modelling.assign_bands(staging, read_table(spark, data_dir, BANDS))


def bridge_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ability dimension and the bridge table that links staging rows to it."""
    abilities = ability_dimension_build(spark, data_dir)
    links = modelling.resolve_ability_links(
        read_table(spark, data_dir, STAGING), abilities
    )
    return create_output(spark, CREATURE_ABILITY_BRIDGE.name).write(links)


def fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fact per staging row with existing dimension keys, partitioned by lookup status."""
    staging = read_on_all_cores(spark, data_dir, STAGING)
    facts = modelling.build_candidate_facts(
        staging, read_star_schema(spark, data_dir), LOAD_TIME
    )
    return create_output(spark, "facts").write(facts, partition_by=["lookup_failed"])
