"""Validate incoming rows against the model's constraints and load only those that pass.

``offers`` maps a model table to its incoming rows, each with a unique ``offer_id`` in arrival
order. Column defaults are not applied before validation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count_if, expr, isnull, lit

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.frames import union_all, union_with_label
from starmart.functions.logic import any_of, first_matching_label
from starmart.model import (
    CREATURES,
    INCOMING_TABLES,
    MODEL_TABLES,
    INCOMING_ROW_ID,
    Star,
)
from starmart.operators import constraints
from starmart.operators.constraints import (
    CHECK,
    FOREIGN_KEY,
    NOT_NULL,
    PRIMARY_KEY,
    RULES,
    UNIQUE,
)
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import TablePaths, Warehouse
from starmart.spec import Field, Table

IncomingTables = Mapping[Table, DataFrame]

DUPLICATE = "duplicate"
INSERTED = "inserted"


def find_null_violations(offers: IncomingTables) -> DataFrame:
    """Return one row per null value in a required column of the incoming data."""

    def check_table(table: Table) -> DataFrame:
        nulls = constraints.find_failed_checks(
            offers[table], constraints.null_checks(table), "column_name"
        )
        return nulls.select(INCOMING_ROW_ID, "column_name")

    return _union_with_table_name({table: check_table(table) for table in offers})


def find_range_violations(offers: IncomingTables, star: Star) -> DataFrame:
    """Return one row per out-of-range value in the incoming data and the small dimensions."""

    def check_table(df: DataFrame, table: Table) -> DataFrame:
        checks = constraints.range_checks(table)
        values = (
            expr(f"if(column_name = '{name}', double({name}), NULL)") for name in checks
        )
        return constraints.find_failed_checks(df, checks, "column_name").select(
            col(df.columns[0]).alias("row_id"),
            "column_name",
            coalesce(*values).alias("bad_value"),
        )

    tables_with_checks = [
        table for table in MODEL_TABLES if any(field.check for field in table.fields)
    ]
    incoming_violations = {
        INCOMING_TABLES[t].name: check_table(offers[t], t)
        for t in tables_with_checks
        if t in offers
    }
    stored_violations = {
        t.name: check_table(star[t], t) for t in tables_with_checks if not t.grows
    }
    return union_with_label(incoming_violations | stored_violations, "table_name")


def find_primary_key_violations(offers: IncomingTables, star: Star) -> DataFrame:
    """Report each incoming row whose primary key is null, already stored or duplicated."""

    def check_table(table: Table) -> DataFrame:
        incoming_df = offers[table]
        key_columns = table.primary_key
        nulls = incoming_df.filter(any_of(map(isnull, key_columns))).select(
            INCOMING_ROW_ID
        )
        conflicts = constraints.find_conflicting_rows(
            incoming_df, star[table], key_columns, INCOMING_ROW_ID
        ).select(
            INCOMING_ROW_ID,
            first_matching_label({"stored": col("stored_rows") > 0}, "repeated").alias(
                "problem"
            ),
            col("offered_rows").alias("offers"),
        )
        return union_all([conflicts, nulls.withColumn("problem", lit("null_key"))])

    return _union_with_table_name(
        map_concurrently(_get_session(offers), check_table, offers)
    )


def find_unique_violations(offers: IncomingTables, star: Star) -> DataFrame:
    """Return one row per duplicated value of a unique column, across stored and incoming rows."""

    def check_column(table: Table, column: str) -> DataFrame:
        empty_df = star[table].limit(0).withColumn(INCOMING_ROW_ID, lit(0))
        incoming_df = offers.get(table, empty_df)
        return constraints.find_conflicting_keys(
            incoming_df, star[table], [column], INCOMING_ROW_ID
        ).select(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("key_value"),
            "stored_rows",
            "offered_rows",
        )

    return union_all(
        check_column(table, name)
        for table in MODEL_TABLES
        for name in table.unique_columns
    )


def find_foreign_key_violations(offers: IncomingTables, star: Star) -> DataFrame:
    """Report each incoming row and foreign key that has no stored or incoming parent."""
    parents = _stored_and_incoming_keys(offers, star)

    def check_foreign_key(table: Table, field: Field) -> DataFrame:
        orphans = constraints.find_orphans(
            offers[table], field, parents[field.parent], INCOMING_ROW_ID
        )
        return orphans.unpivot(INCOMING_ROW_ID, field.name, "column_name", "missing_id")

    def check_table(table: Table) -> DataFrame:
        return union_all(
            check_foreign_key(table, field) for field in table.foreign_keys
        )

    child_tables = [table for table in offers if table.foreign_keys]
    return _union_with_table_name(
        map_concurrently(_get_session(offers), check_table, child_tables)
    )


def rule_report(star: Star) -> DataFrame:
    """Count the ``violations`` of each constraint in the model itself, including zero counts."""
    tables = star.frames()
    counts = {
        table.name: constraints.count_violations(table, tables) for table in tables
    }
    return union_with_label(counts, "table_name").drop("checked_rows")


def gate(warehouse: Warehouse, offers: IncomingTables) -> DataFrame:
    """Append the whole batch if it satisfies every constraint; otherwise append nothing.

    Invalid rows are quarantined with each rule they violate. The result counts ``violations`` per
    incoming table and constraint type, and indicates whether the batch was ``published``.
    """
    spark, star = warehouse.spark, warehouse.star()
    parents = _stored_and_incoming_keys(offers, star)

    def quarantine_invalid_rows(table: Table) -> DataFrame:
        violations = _find_violations(
            offers[table], table, star[table], parents
        ).select(INCOMING_ROW_ID, "rule")
        invalid_df = offers[table].join(violations.distinct(), INCOMING_ROW_ID)
        return warehouse.quarantine(INCOMING_TABLES[table]).write(invalid_df)

    quarantined = map_concurrently(spark, quarantine_invalid_rows, offers)
    is_batch_valid = all(df.isEmpty() for df in quarantined.values())
    if is_batch_valid:
        warehouse.append(offers)

    count_exprs = [count_if(col("rule") == rule).alias(rule) for rule in RULES]
    counts = _union_with_table_name(
        {table: df.agg(*count_exprs) for table, df in quarantined.items()}
    )
    counts = counts.unpivot("table_name", list(RULES), "rule", "violations")
    return counts.withColumn("published", lit(is_batch_valid))


def insert(warehouse: Warehouse, offers: IncomingTables) -> DataFrame:
    """Insert valid incoming rows, quarantine the rest, and return each row's ``outcome``.

    Among rows with the same key, only the first can be inserted. Creatures are loaded first, so
    rejecting a creature also rejects its facts and bridge rows. All inserts are published
    atomically, and replaying a batch adds no rows.
    """
    rejection_conditions = {
        NOT_NULL: col("rule") == NOT_NULL,
        CHECK: col("rule") == CHECK,
        DUPLICATE: col("key_is_taken"),
        FOREIGN_KEY: col("rule") == FOREIGN_KEY,
    }
    rejection_reason = first_matching_label(
        {name: bool_or(cond) for name, cond in rejection_conditions.items()}
    )

    prepared_paths: TablePaths = {}

    def insert_into(table: Table) -> DataFrame:
        star = warehouse.star(prepared_paths)
        violations = _find_violations(offers[table], table, star[table], star)
        rejections = violations.groupBy(INCOMING_ROW_ID).agg(
            rejection_reason.alias("outcome")
        )
        outcomes_df = (
            offers[table]
            .join(rejections, INCOMING_ROW_ID, "left")
            .fillna({"outcome": INSERTED})
        )
        outcomes_df = materialize(outcomes_df, "outcomes")
        is_accepted = col("outcome") == INSERTED
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(INCOMING_TABLES[table]).write(
                outcomes_df.filter(~is_accepted)
            ),
            lambda: prepared_paths.update(
                warehouse.prepare_additions({table: outcomes_df.filter(is_accepted)})
            ),
        )
        return outcomes_df.select(INCOMING_ROW_ID, "outcome")

    outcomes_by_table = _run_in_dependency_order(warehouse.spark, offers, insert_into)
    warehouse.publish(prepared_paths)
    return _union_with_table_name(outcomes_by_table)


def _find_violations(
    incoming_df: DataFrame, table: Table, stored_df: DataFrame, parents: Star
) -> DataFrame:
    """Return an (offer_id, rule) row for every constraint violation.

    For duplicate keys, ``key_is_taken`` is true if a stored or earlier incoming row has the key.
    """
    checks = {
        rule: any_of(rule_checks.values())
        for rule, rule_checks in constraints.row_checks(table).items()
    }
    checks[PRIMARY_KEY] = any_of(map(isnull, table.primary_key))
    key_exists = (col("stored_rows") > 0) | (col("first_offer") < col(INCOMING_ROW_ID))

    def check_uniqueness(key_columns: Sequence[str], rule: str) -> DataFrame:
        conflicts = constraints.find_conflicting_rows(
            incoming_df, stored_df, key_columns, INCOMING_ROW_ID
        )
        return conflicts.select(
            INCOMING_ROW_ID, lit(rule).alias("rule"), key_exists.alias("key_is_taken")
        )

    def check_foreign_key(field: Field) -> DataFrame:
        orphans = constraints.find_orphans(
            incoming_df, field, parents[field.parent], INCOMING_ROW_ID
        )
        return orphans.select(INCOMING_ROW_ID, lit(FOREIGN_KEY).alias("rule"))

    key_violations = run_concurrently(
        incoming_df.sparkSession,
        partial(check_uniqueness, table.primary_key, PRIMARY_KEY),
        *(
            partial(check_uniqueness, [column], UNIQUE)
            for column in table.unique_columns
        ),
        *(partial(check_foreign_key, field) for field in table.foreign_keys),
    )
    row_violations = constraints.find_failed_checks(incoming_df, checks, "rule").select(
        INCOMING_ROW_ID, "rule"
    )
    return union_all([row_violations, *key_violations])


def _stored_and_incoming_keys(offers: IncomingTables, star: Star) -> Star:
    """Union each table's stored and incoming primary keys, including those of invalid rows."""

    def get_keys(table: Table) -> DataFrame:
        stored_keys = star[table].select(*table.primary_key)
        if table not in offers:
            return stored_keys
        return stored_keys.unionByName(
            offers[table].select(*table.primary_key).distinct()
        )

    return Star(get_keys)


def _run_in_dependency_order(
    spark: SparkSession, tables: Iterable[Table], action: Callable
) -> dict:
    """Run ``action`` on the creature dimension first, then on the tables that reference it."""
    results = map_concurrently(
        spark, action, (table for table in tables if table is CREATURES)
    )
    return results | map_concurrently(
        spark, action, (t for t in tables if t is not CREATURES)
    )


def _union_with_table_name(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    return union_with_label(
        {INCOMING_TABLES[t].name: df for t, df in dfs_by_table.items()}, "table_name"
    )


def _get_session(offers: IncomingTables) -> SparkSession:
    return next(iter(offers.values())).sparkSession
