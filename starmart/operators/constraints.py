"""Validate declared table constraints: not-null, range, length, primary, unique and foreign key.

As in SQL, nulls never violate range, uniqueness or foreign key constraints.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmart.concurrency import map_concurrently
from starmart.frames import union_all
from starmart.functions.logic import any_of
from starmart.operators.skew import salted_join
from starmart.spec import Field, Table

NOT_NULL = "not_null"
PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
CHECK = "check"
RULES = (NOT_NULL, PRIMARY_KEY, UNIQUE, FOREIGN_KEY, CHECK)


def null_checks(table: Table) -> dict[str, Column]:
    """Return an IS NULL predicate for each required column."""
    return _conditions_to_columns(_null_conditions(table))


def range_checks(table: Table) -> dict[str, Column]:
    """Return a violation predicate for each column with a range constraint."""
    return _conditions_to_columns(_range_conditions(table))


def row_checks(table: Table) -> dict[str, dict[str, Column]]:
    """Return the row-level violation predicates, keyed by rule and then by column."""
    return {
        rule: _conditions_to_columns(by_column)
        for rule, by_column in _row_conditions(table).items()
    }


def find_failed_checks(
    df: DataFrame, checks: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Return one row per input row and failed check, with the check's name in ``output_col``.

    A check fails when its predicate is true.
    """
    failed_names = array(*(when(check, name) for name, check in checks.items()))
    invalid_df = df.filter(any_of(checks.values()))
    return invalid_df.withColumn(output_col, explode(failed_names)).filter(
        isnotnull(output_col)
    )


def find_conflicting_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the non-null keys that are duplicated in the union of incoming and existing rows.

    The result includes ``stored_rows``, ``offered_rows`` and ``first_offer`` (minimum ``id_col``).
    """
    keys_df = union_all([incoming_df.select(*keys, id_col), existing_df.select(*keys)])
    return (
        keys_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count_if(isnull(id_col)).alias("stored_rows"),
            count(id_col).alias("offered_rows"),
            F.min(id_col).alias("first_offer"),
        )
        .filter("stored_rows + offered_rows > 1")
    )


def find_conflicting_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return incoming rows with a key conflict, plus stats from :func:`find_conflicting_keys`."""
    keys_df = incoming_df.select(*keys, id_col).dropna()
    return salted_join(
        keys_df, find_conflicting_keys(keys_df, existing_df, keys, id_col), keys, id_col
    )


def find_orphans(
    df: DataFrame, field: Field, parent_df: DataFrame, id_col: str
) -> DataFrame:
    """Return ``id_col`` and ``field`` for rows whose foreign key has no match in ``parent_df``.

    A key may repeat any number of times in ``df``, but should be unique in ``parent_df``.
    """
    child_df = df.select(id_col, field.name).dropna()
    parent_keys_df = _select_parent_keys(field, parent_df)
    if field.parent.grows:
        return salted_join(child_df, parent_keys_df, [field.name], id_col, "left_anti")
    return child_df.join(parent_keys_df, field.name, "left_anti")


def count_violations(table: Table, table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return (rule, column_name, violations, checked_rows) for each constraint on ``table``.

    ``violations`` is the number of violating rows. ``table_dfs`` must contain the table and its
    parents. One scan covers row-level checks and foreign keys to small parents. Each primary or
    unique key needs another scan, which also covers foreign keys on its columns and is partially
    aggregated before the shuffle.
    """

    def read_table(source: Table) -> DataFrame:
        # Coalesce fixed-size lookup tables to one partition so that their checks need no shuffle.
        return table_dfs[source] if source.grows else table_dfs[source].coalesce(1)

    def count_failures(
        df: DataFrame, checks: dict[str, str], fk_fields: Sequence[Field]
    ) -> DataFrame:
        for field in fk_fields:
            parent_key = f"_parent_{field.name}"
            parent_df = (
                _select_parent_keys(field, read_table(field.parent))
                .distinct()
                .toDF(parent_key)
            )
            df = df.join(parent_df, expr(f"{field.name} = {parent_key}"), "left")
            checks[f"{FOREIGN_KEY}:{field.name}"] = (
                f"{field.name} IS NOT NULL AND {parent_key} IS NULL"
            )
        # A SQL string needs one JVM call for all checks; the Column API needs dozens per check.
        sums = ", ".join(
            f"'{name}', {_count_where_sql(check)}" for name, check in checks.items()
        )
        counts_df = df.selectExpr(
            f"{_count_where_sql('true')} AS checked_rows", f"map({sums}) AS sums"
        )
        return counts_df.selectExpr(
            "checked_rows", "explode(sums) AS (name, violations)"
        )

    keys = {f"{PRIMARY_KEY}:{', '.join(table.primary_key)}": table.primary_key}
    keys |= {f"{UNIQUE}:{column}": (column,) for column in table.unique_columns}
    results, fk_fields = [], table.foreign_keys
    for name, key in keys.items():
        fks_in_key = [
            field for field in fk_fields if field.parent.grows and field.name in key
        ]
        fk_fields = [field for field in fk_fields if field not in fks_in_key]
        is_duplicate = " AND ".join(
            ["count > 1", *(f"{column} IS NOT NULL" for column in key)]
        )
        results.append(
            count_failures(
                read_table(table).groupBy(*key).count(),
                {name: is_duplicate},
                fks_in_key,
            )
        )

    row_level_checks = {
        f"{rule}:{column}": check
        for rule, by_column in _row_conditions(table).items()
        for column, check in by_column.items()
    }
    results.append(
        count_failures(
            read_table(table).withColumn("count", lit(1)), row_level_checks, fk_fields
        )
    )
    return union_all(results).selectExpr(
        "substring_index(name, ':', 1) AS rule",
        "substring_index(name, ':', -1) AS column_name",
        "violations",
        "checked_rows",
    )


class ValidationResult(NamedTuple):
    """Row counts by table, and violation counts keyed by the failed constraint's description."""

    sizes: dict[Table, int]
    breaches: Counter[str]


def validate_tables(table_dfs: Mapping[Table, DataFrame]) -> ValidationResult:
    """Eagerly validate all constraints on the given tables."""
    spark = next(iter(table_dfs.values())).sparkSession
    results = map_concurrently(
        spark, lambda table: count_violations(table, table_dfs).collect(), table_dfs
    )
    violations = {
        f"{table.name} fails {row.rule} on {row.column_name}": row.violations
        for table, rows in results.items()
        for row in rows
        if row.violations
    }
    return ValidationResult(
        {t: rows[0].checked_rows for t, rows in results.items()}, Counter(violations)
    )


def _null_conditions(table: Table) -> dict[str, str]:
    return {f.name: f"{f.name} IS NULL" for f in table.fields if f.required}


def _range_conditions(table: Table) -> dict[str, str]:
    return {f.name: f"NOT ({f.check})" for f in table.fields if f.check}


def _length_conditions(table: Table) -> dict[str, str]:
    return {
        f.name: f"length({f.name}) > {f.max_length}"
        for f in table.fields
        if f.max_length
    }


def _row_conditions(table: Table) -> dict[str, dict[str, str]]:
    checks = _range_conditions(table) | _length_conditions(table)
    return {NOT_NULL: _null_conditions(table), CHECK: checks}


def _conditions_to_columns(conditions: Mapping[str, str]) -> dict[str, Column]:
    return {name: expr(condition) for name, condition in conditions.items()}


def _count_where_sql(condition: str) -> str:
    return f"coalesce(sum(if({condition}, count, 0)), 0)"


def _select_parent_keys(field: Field, parent_df: DataFrame) -> DataFrame:
    (key,) = field.parent.primary_key
    return parent_df.select(col(key).alias(field.name))
