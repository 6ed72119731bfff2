"""Advanced analytics and statistical models on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import insights, learning
from starmart.queries.inputs import create_output
from starmart.sources.snapshots import Snapshots
from starmart.sources.tables import read_star_schema


def creature_wide_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write or overwrite a denormalized export with one row per creature for reporting tools."""
    export = Snapshots(spark, folder) if folder else create_output(spark, "export")
    return export.write(
        insights.denormalize_creatures(read_star_schema(spark, data_dir))
    )


def power_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power by generation, primary type and band, including all subtotals."""
    return insights.power_cube(read_star_schema(spark, data_dir))


def type_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank single- and dual-type combinations by mean power."""
    return insights.type_pair_summary(read_star_schema(spark, data_dir))


def top_abilities_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common abilities for each type, including ties."""
    return insights.top_abilities_per_type(read_star_schema(spark, data_dir))


def ability_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate creature power by ability, with separate means for regular and hidden abilities."""
    return insights.ability_power(read_star_schema(spark, data_dir))


def ability_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for ability pairs."""
    return insights.ability_pairs(read_star_schema(spark, data_dir))


def above_type_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatures whose power exceeds the mean for their primary type and generation."""
    return insights.above_type_average(read_star_schema(spark, data_dir))


def overall_power_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank creatures by power, overall and within each generation."""
    return insights.overall_power_rank(read_star_schema(spark, data_dir))


def alternate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power range and strongest form of each species with multiple forms."""
    return insights.alternate_forms(read_star_schema(spark, data_dir))


def size_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between height, weight and power, overall and per band."""
    return insights.size_power_correlation(read_star_schema(spark, data_dir))


def size_power_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of power on height and weight for each primary type."""
    return insights.size_power_regression(read_star_schema(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the nine measures for each generation."""
    return insights.measure_quantiles(read_star_schema(spark, data_dir))


def suspicious_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stat outliers within each power band, iterating until no more are found."""
    return learning.suspicious_stats(read_star_schema(spark, data_dir))


def stat_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into six archetypes by stat distribution and write the cluster profiles."""
    return _report_model_result(
        learning.stat_archetypes(read_star_schema(spark, data_dir)), "archetypes"
    )


def special_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score creatures with a legendary/mythical classifier and write the holdout ROC AUC."""
    return _report_model_result(
        learning.special_class_scores(read_star_schema(spark, data_dir)),
        "special-class",
    )


def habitat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each creature's habitat from other species and write the holdout accuracy."""
    return _report_model_result(
        learning.habitat_suggestions(read_star_schema(spark, data_dir)),
        "habitat-accuracy",
    )


def _report_model_result(result: learning.ModelResult, label: str) -> DataFrame:
    create_output(result.rows.sparkSession, label).write(result.summary)
    return result.rows
