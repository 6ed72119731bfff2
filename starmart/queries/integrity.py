"""Validate staged, incoming and stored rows against the model's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import (
    CREATURES,
    FACTS,
    MODEL_TABLES,
    RESTORED_TABLES,
    STAGING,
    Star,
)
from starmart.plans import integrity, modelling
from starmart.queries.inputs import copy_to_new_warehouse
from starmart.sources.tables import read_incoming_tables, read_star_schema, read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every NOT NULL violation in the incoming rows."""
    return integrity.find_null_violations(read_incoming_tables(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows whose primary key is null, already stored or duplicated in the batch."""
    return integrity.find_primary_key_violations(
        read_incoming_tables(spark, data_dir), read_star_schema(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alternate keys that would have duplicates after inserting the incoming rows."""
    incoming_tables = read_incoming_tables(spark, data_dir, CREATURES, FACTS)
    return integrity.find_unique_violations(
        incoming_tables, read_star_schema(spark, data_dir)
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations in the incoming fact and bridge rows."""
    return integrity.find_foreign_key_violations(
        read_incoming_tables(spark, data_dir), read_star_schema(spark, data_dir)
    )


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report range violations in the incoming rows and the generation and band dimensions."""
    incoming_tables = read_incoming_tables(spark, data_dir, CREATURES, FACTS)
    return integrity.find_range_violations(
        incoming_tables, read_star_schema(spark, data_dir)
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged values that fail to cast, overflow or exceed the target column's length."""
    return modelling.find_domain_violations(read_table(spark, data_dir, STAGING))


def model_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored model against every constraint, since Parquet enforces none of them."""
    return integrity.rule_report(read_star_schema(spark, data_dir))


def restored_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a model restored from backup against every constraint before it is used."""
    restored_star = Star(
        lambda table: read_table(spark, data_dir, RESTORED_TABLES.get(table, table))
    )
    return integrity.rule_report(restored_star)


def constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a batch's constraint violations and append it to a copy of the model if it has none."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "gate", *MODEL_TABLES)
    return integrity.gate(warehouse, read_incoming_tables(spark, data_dir))


def constrained_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid rows into a copy of the model and return each incoming row's outcome."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "insert", *MODEL_TABLES)
    return integrity.insert(warehouse, read_incoming_tables(spark, data_dir))
