"""Data quality audit of the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    format_string,
    min_by,
    raise_error,
    to_date,
    when,
    year,
)

from starmart.concurrency import run_concurrently
from starmart.frames import union_all
from starmart.functions.conversion import is_decimal, is_negative_decimal, to_integer
from starmart.functions.exact import percent
from starmart.functions.logic import any_of, first_matching_label, holds
from starmart.functions.text import is_blank, is_digits
from starmart.model import NATURAL_KEY, SIZES, STAGED_COLUMNS, STAGING
from starmart.operators import duplicates
from starmart.operators.profiling import missing_counts, non_digit_counts
from starmart.plans.cleaning import with_imputed_habitat
from starmart.sources.snapshots import write_snapshots
from starmart.sources.warehouse import Warehouse

REQUIRED_COLUMNS = ("name", "type_1", "generation", "base_stat_total")
# A missing type_2 is not an error, but is worth monitoring.
MONITORED_COLUMNS = ("name", "type_1", "type_2", "generation", "base_stat_total")
DIGIT_COLUMNS = ("hp", "attack", "defense", "base_stat_total")
MIN_VALID_VALUES = {"hp": 1, "attack": 0, "defense": 0, "base_stat_total": 1}


def metric_names(prefix: str, columns: tuple[str, ...]) -> dict[str, str]:
    """Map each report metric name to its source column."""
    return {
        f"{prefix}_{column.removeprefix('base_stat_')}": column for column in columns
    }


def load_audit(staging: DataFrame) -> DataFrame:
    """Count rows per load date, oldest first, with null timestamps last."""
    daily_counts = staging.groupBy(to_date("loaded_at").alias("load_day")).count()
    return daily_counts.select(
        "load_day",
        year("load_day").cast("long").alias("load_year"),
        col("count").alias("loaded_rows"),
    ).orderBy(asc_nulls_last("load_day"))


def missing_profile(staging: DataFrame) -> DataFrame:
    """Return one row with the count of blank values in each monitored column."""
    return staging.agg(*missing_counts(metric_names("missing", MONITORED_COLUMNS)))


def format_profile(staging: DataFrame) -> DataFrame:
    """Return one row with the count of values that aren't digit-only in each numeric column."""
    return staging.agg(*non_digit_counts(metric_names("non_numeric", DIGIT_COLUMNS)))


def duplicate_groups(staging: DataFrame) -> DataFrame:
    """Return duplicated natural keys (raw catalogue number and name), most frequent first."""
    groups = duplicates.find_duplicate_keys(staging, NATURAL_KEY, "raw_id").drop(
        "first_id"
    )
    return groups.orderBy(desc("occurrences"), asc_nulls_last("name"), "catalog_number")


def duplicate_rows(staging: DataFrame) -> DataFrame:
    """Return rows that duplicate the raw catalogue number and name of an earlier row."""
    return duplicates.repeats(staging, NATURAL_KEY, "raw_id")


def duplicate_conflicts(staging: DataFrame) -> DataFrame:
    """Report the text columns with conflicting values among rows that share a natural key."""
    non_key_cols = [name for name in STAGED_COLUMNS if name not in NATURAL_KEY]
    return duplicates.find_column_conflicts(
        staging, NATURAL_KEY, "raw_id", non_key_cols
    )


def range_violations(staging: DataFrame, strict: bool = False) -> DataFrame:
    """Return the raw values of rows with an out-of-range stat or a negative height or weight.

    Non-numeric text is not a range violation. If ``strict``, it fails the job unless it is blank.
    """
    out_of_range = any_of(
        [
            *(
                to_integer(name) < min_value
                for name, min_value in MIN_VALID_VALUES.items()
            ),
            *map(is_negative_decimal, SIZES),
        ]
    )
    if strict:
        is_numeric = {name: to_integer(name).isNotNull() for name in MIN_VALID_VALUES}
        is_numeric |= {name: is_decimal(name) for name in SIZES}
        invalid_col = first_matching_label(
            {name: ~is_blank(name) & ~ok for name, ok in is_numeric.items()}
        )
        message = format_string(
            "The %s of staged row %d is not a number", invalid_col, "raw_id"
        )
        out_of_range = when(invalid_col.isNull(), out_of_range).otherwise(
            raise_error(message)
        )
    return staging.filter(out_of_range).select("name", *MIN_VALID_VALUES, *SIZES)


def daily_quality_trend(staging: DataFrame) -> DataFrame:
    """Summarize incomplete, malformed, duplicate and clean rows per load date.

    A day's duplicate count is its row count minus the first occurrences of keys, so the rows are
    only aggregated and never joined back to their groups.
    """
    flagged = staging.select(
        "raw_id",
        *NATURAL_KEY,
        to_date("loaded_at").alias("load_day"),
        any_of(map(is_blank, REQUIRED_COLUMNS)).alias("incomplete"),
        holds(any_of(~is_digits(name) for name in DIGIT_COLUMNS)).alias("malformed"),
    )
    first_occurrences = flagged.groupBy(*NATURAL_KEY).agg(
        min_by("load_day", "raw_id").alias("load_day"),
        min_by(expr("NOT (incomplete OR malformed)"), "raw_id").alias("first_is_clean"),
    )
    daily_metrics = (
        union_all([flagged, first_occurrences])
        .groupBy("load_day")
        .agg(
            count("raw_id").alias("loaded_rows"),
            count_if("incomplete").alias("incomplete_rows"),
            count_if("malformed").alias("malformed_rows"),
            (count("raw_id") - count("first_is_clean")).alias("repeated_rows"),
            percent("count_if(first_is_clean)", "count(raw_id)").alias("clean_percent"),
        )
    )
    # The unpartitioned window only holds one row per day.
    day_order = asc_nulls_last("load_day")
    running_total = F.sum("loaded_rows").over(Window.orderBy(day_order))
    return daily_metrics.withColumn("rows_to_date", running_total).orderBy(day_order)


AUDITS = {
    audit.__name__: audit
    for audit in (
        load_audit,
        missing_profile,
        format_profile,
        duplicate_groups,
        duplicate_rows,
        range_violations,
    )
}


def audit_staging(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Write every audit report for ``staging`` and return a scorecard of their findings.

    Also overwrites the warehouse's staging table with these rows, with blank habitats imputed.
    """
    findings = {name: audit(staging) for name, audit in AUDITS.items()}
    reports, _ = run_concurrently(
        warehouse.spark,
        lambda: write_snapshots(warehouse.spark, warehouse.folder("audit"), findings),
        lambda: warehouse.replace({STAGING: with_imputed_habitat(staging)}),
    )

    row_count = count("*")
    metrics = [
        staging.agg(
            row_count.alias("total_rows"), *missing_counts({"blank_habitat": "habitat"})
        ),
        reports["load_audit"].agg(row_count.alias("load_days")),
        reports["missing_profile"].toDF(
            *(f"missing_{name}" for name in MONITORED_COLUMNS)
        ),
        reports["format_profile"].toDF(
            *(f"non_numeric_{name}" for name in DIGIT_COLUMNS)
        ),
        reports["duplicate_groups"].agg(row_count.alias("duplicate_groups")),
        reports["duplicate_rows"].agg(row_count.alias("duplicate_rows")),
        reports["range_violations"].agg(row_count.alias("out_of_range")),
    ]
    return union_all(
        df.unpivot([], df.columns, "check_name", "findings") for df in metrics
    )
