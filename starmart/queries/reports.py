"""Standard reports on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import reports
from starmart.sources.scratch import run_folder
from starmart.sources.tables import read_star_schema


def analysis_report_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write or overwrite all fourteen standard reports and return their row counts."""
    return reports.write_reports(
        read_star_schema(spark, data_dir), folder or run_folder(spark, "reports")
    )


def global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and the means of its main stats."""
    return reports.global_summary(read_star_schema(spark, data_dir))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature count and mean stat total per power band."""
    return reports.band_distribution(read_star_schema(spark, data_dir))


def power_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean stats per type, counting both primary and secondary types."""
    return reports.power_by_type(read_star_schema(spark, data_dir))


def power_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature count and the mean, maximum and minimum stat total per generation."""
    return reports.power_by_generation(read_star_schema(spark, data_dir))


def flag_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stat totals of legendary, mythical, baby and normal creatures."""
    return reports.flag_category_summary(read_star_schema(spark, data_dir))


def single_vs_dual_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean stat total and speed of single-type and dual-type creatures."""
    return reports.single_vs_dual_type(read_star_schema(spark, data_dir))


def above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the creatures whose stat total is above the overall mean."""
    return reports.above_average(read_star_schema(spark, data_dir))


def top_per_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five creatures by stat total in each generation, including ties."""
    return reports.top_per_generation(read_star_schema(spark, data_dir))


def type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the types by mean stat total."""
    return reports.type_ranking(read_star_schema(spark, data_dir))


def top_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top twenty abilities by creature count."""
    return reports.top_abilities(read_star_schema(spark, data_dir))


def size_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean creature height and weight per power band."""
    return reports.size_by_band(read_star_schema(spark, data_dir))


def top_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top fifty creatures by stat total, with their type names."""
    return reports.top_with_types(read_star_schema(spark, data_dir))


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the creatures of type 'Dragon', matched case-insensitively."""
    return reports.type_summary(read_star_schema(spark, data_dir))


def generation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generation's percentage of all creatures."""
    return reports.generation_share(read_star_schema(spark, data_dir))
