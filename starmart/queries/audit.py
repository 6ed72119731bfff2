"""Audit and profile the delivered files, the staging table and the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from starmart.model import BANDS, CSV_RECORDS, GENERATIONS, STAGED_COLUMNS, STAGING
from starmart.operators import profiling, sketches
from starmart.plans import audit, cleaning, landing, reconciliation
from starmart.sources.tables import read_on_all_cores, read_star_schema, read_table
from starmart.sources.warehouse import Warehouse

KEY_COLUMNS = ("catalog_number", "name", "type_1", "generation", "hidden_ability")


def staging_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full staging audit, write each report, and return one scorecard."""
    staging = read_table(spark, data_dir, STAGING)
    return audit.audit_staging(Warehouse.for_run(spark, "audit"), staging)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of the staging table, the creature dimension and the fact table."""
    staging = read_table(spark, data_dir, STAGING)
    return reconciliation.layer_row_counts(staging, read_star_schema(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows per load date."""
    return audit.load_audit(read_table(spark, data_dir, STAGING))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank values in the five critical staging columns."""
    return audit.missing_profile(read_table(spark, data_dir, STAGING))


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging values that aren't plain digits in four numeric columns."""
    return audit.format_profile(read_table(spark, data_dir, STAGING))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging rows with an out-of-range stat, height or weight."""
    return audit.range_violations(read_table(spark, data_dir, STAGING))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog number and name pairs that occur more than once in staging."""
    return audit.duplicate_groups(read_table(spark, data_dir, STAGING))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging rows that duplicate the catalog number and name of an earlier row."""
    return audit.duplicate_rows(read_table(spark, data_dir, STAGING))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that conflict among staging rows with the same catalog number and name."""
    return audit.duplicate_conflicts(read_table(spark, data_dir, STAGING))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicates, variant forms and renumbered copies linked by catalog number or name."""
    return cleaning.duplicate_clusters(read_table(spark, data_dir, STAGING))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incomplete, malformed and duplicate rows across load dates."""
    return audit.daily_quality_trend(read_table(spark, data_dir, STAGING))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging text column exactly: missing values, digits, cardinality, length, mode."""
    return profiling.profile_text(
        read_on_all_cores(spark, data_dir, STAGING), STAGED_COLUMNS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every staging column, per load year and overall."""
    staging = read_table(spark, data_dir, STAGING)
    return sketches.distinct_counts(staging, STAGED_COLUMNS, year("loaded_at"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that make up at least 1% of a staging key column."""
    return sketches.frequent_values(read_table(spark, data_dir, STAGING), KEY_COLUMNS)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file: its header, and its rejected, retried and missing records."""
    return landing.delivery_audit(read_table(spark, data_dir, CSV_RECORDS))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many staging rows a refresh would quarantine, by column and problem."""
    inputs = (
        read_table(spark, data_dir, table) for table in (STAGING, GENERATIONS, BANDS)
    )
    return reconciliation.quarantine_summary(*inputs)


def staging_model_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify creatures as new, changed, unchanged or absent in staging relative to the model."""
    staging = read_table(spark, data_dir, STAGING)
    return reconciliation.staging_model_diff(staging, read_star_schema(spark, data_dir))


def model_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect totals and bands, duplicate types, and creatures without facts or abilities."""
    return reconciliation.model_consistency(read_star_schema(spark, data_dir))
