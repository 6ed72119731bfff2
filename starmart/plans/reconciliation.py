"""Reconcile the model with staging, and run consistency checks that its constraints don't cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    explode_outer,
    expr,
    isnull,
    lit,
    max_by,
    size,
    substring_index,
    when,
)

from starmart.frames import row_counts, union_all
from starmart.functions.conversion import to_integer
from starmart.functions.logic import first_matching_label, holds
from starmart.functions.text import trim_to_null
from starmart.model import (
    BANDS,
    CREATURES,
    FACTS,
    CREATURE_ABILITY_BRIDGE,
    NATURAL_KEY,
    STAGING,
    STATS,
    Star,
)
from starmart.operators.bands import Bands
from starmart.operators.constraints import find_failed_checks
from starmart.operators.screening import violated_rules
from starmart.plans.modelling import screen


def layer_row_counts(staging: DataFrame, star: Star) -> DataFrame:
    """Count the rows in the staging table, the creature dimension and the fact table."""
    tables = {STAGING: staging, CREATURES: star[CREATURES], FACTS: star[FACTS]}
    return row_counts(
        {f"{t.layer}.{t.name}": df for t, df in tables.items()}, "table_name"
    )


def quarantine_summary(
    staging: DataFrame, generations: DataFrame, bands: DataFrame
) -> DataFrame:
    """Count the staging rows that a refresh would quarantine, by column and problem.

    ``only_problem_rows`` counts the rows that would pass validation if just that problem were fixed.
    """
    # A filter pushed below the explode would repeat the casts, and a plain explode implies one.
    rules = violated_rules()
    violations = screen(staging, generations, Bands.read(bands)).select(
        "raw_id", size(rules).alias("problems"), explode_outer(rules).alias("rule")
    )
    return (
        violations.dropna(subset="rule")
        .groupBy(
            substring_index("rule", ":", 1).alias("column_name"),
            substring_index("rule", ":", -1).alias("problem"),
        )
        .agg(
            count("*").alias("affected_rows"),
            count_if(col("problems") == 1).alias("only_problem_rows"),
            F.min("raw_id").alias("first_raw_id"),
        )
    )


def staging_model_diff(staging: DataFrame, star: Star) -> DataFrame:
    """Compare the latest staging and model rows per natural key (catalog number, trimmed name)."""
    name = trim_to_null("name").alias("name")
    latest_staged = (
        staging.select(
            "raw_id",
            to_integer("catalog_number").alias("catalog_number"),
            name,
            to_integer("base_stat_total").alias("total"),
        )
        .groupBy(*NATURAL_KEY)
        .agg(
            F.max("raw_id").alias("raw_id"),
            max_by("total", "raw_id").alias("staged_total"),
        )
        .dropna(subset=NATURAL_KEY)
    )
    totals = star[FACTS].select("creature_id", col("stat_total").alias("stored_total"))
    latest_stored = (
        star[CREATURES]
        .groupBy("catalog_number", name)
        .agg(F.max("creature_id").alias("creature_id"))
        .dropna(subset=NATURAL_KEY)
        .join(totals, "creature_id", "left")
    )
    status = first_matching_label(
        {
            "new": isnull("creature_id"),
            "absent": isnull("raw_id"),
            "same": equal_null("staged_total", "stored_total"),
        },
        otherwise="changed",
    )
    return (
        latest_staged.join(latest_stored, list(NATURAL_KEY), "full")
        .select(*NATURAL_KEY, "raw_id", "creature_id", "staged_total", "stored_total")
        .withColumn("status", status)
    )


def model_consistency(star: Star) -> DataFrame:
    """Return one row per creature and ``issue`` that the model's constraints don't catch."""
    difference = col("stat_total") - sum(col(stat).cast("long") for stat in STATS)
    issue_conditions = {
        "total_mismatch": difference != 0,
        "wrong_band": ~holds(expr("stat_total BETWEEN stat_min AND stat_max")),
        "equal_types": col("type_1_id") == col("type_2_id"),
    }
    failed_checks = find_failed_checks(
        star[FACTS].join(star[BANDS], "band_id", "left"), issue_conditions, "issue"
    )
    mismatch_difference = when(col("issue") == "total_mismatch", difference).alias(
        "difference"
    )

    def find_unmatched_creatures(df: DataFrame, issue: str) -> DataFrame:
        unmatched = star[CREATURES].join(df, "creature_id", "left_anti")
        return unmatched.select("creature_id", lit(issue).alias("issue"))

    return union_all(
        [
            failed_checks.select("creature_id", "issue", mismatch_difference),
            find_unmatched_creatures(star[FACTS], "no_fact"),
            find_unmatched_creatures(star[CREATURE_ABILITY_BRIDGE], "no_ability"),
        ]
    )
