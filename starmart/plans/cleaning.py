"""Clean up the data quality issues that the audit finds in the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from starmart.functions.conversion import to_integer
from starmart.functions.text import is_blank, trim_to_null
from starmart.model import NATURAL_KEY, STAGING
from starmart.operators.components import cluster_by_shared_keys
from starmart.operators.duplicates import with_duplicate_stats
from starmart.sources.snapshots import Snapshots
from starmart.sources.warehouse import Warehouse

UNKNOWN_HABITAT = "Desconocido"


def with_imputed_habitat(df: DataFrame) -> DataFrame:
    """Replace blank habitats with ``UNKNOWN_HABITAT``. Other values are left as is, untrimmed."""
    return df.withColumn(
        "habitat", when(is_blank("habitat"), UNKNOWN_HABITAT).otherwise(col("habitat"))
    )


def impute_staging_habitats(warehouse: Warehouse) -> DataFrame:
    """Impute blank habitats in the stored staging table and return it. The model is unchanged."""
    warehouse.replace({STAGING: with_imputed_habitat(warehouse.read(STAGING))})
    return warehouse.read(STAGING)


def deduplicate_staging(
    staging: DataFrame, target: Snapshots
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate on raw catalogue number and name, keeping the first row of each key.

    A single pass writes the partitions ``part=cleaned`` and ``part=removed`` to ``target``. They
    are returned in that order: the retained rows with their ``occurrences``, and the removed
    duplicates with their ``kept_raw_id``.
    """
    df = with_duplicate_stats(staging.select(STAGING.columns), NATURAL_KEY, "raw_id")
    partition = when(col("raw_id") == col("first_id"), "cleaned").otherwise("removed")
    df = df.withColumn("part", partition).withColumnRenamed("first_id", "kept_raw_id")
    written = target.write(df, partition_by=["part"])
    return (
        written.filter("part = 'cleaned'").select(*STAGING.columns, "occurrences"),
        written.filter("part = 'removed'").select(*STAGING.columns, "kept_raw_id"),
    )


def duplicate_clusters(staging: DataFrame) -> DataFrame:
    """Cluster rows that are transitively connected by a shared catalogue number or name.

    Numbers are compared as positive integers; names are trimmed and compared case-insensitively.
    """
    number = to_integer("catalog_number")
    match_keys = staging.select(
        "raw_id",
        when(number > 0, number).alias("number"),
        lower(trim_to_null("name")).alias("name"),
    )
    return cluster_by_shared_keys(match_keys, "raw_id", ["number", "name"])
