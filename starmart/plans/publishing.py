"""Publish tables, views and functions to the catalog for SQL users."""

from __future__ import annotations

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.frames import union_all
from starmart.model import ANALYSIS_LAYER, FACTS, GENERATIONS, TYPES, WAREHOUSE_TABLES
from starmart.plans import reports
from starmart.sources.warehouse import Warehouse
from starmart.spec import Table

VIEWS = {
    "power_by_type": (
        reports.POWER_BY_TYPE,
        "Mean power of each type, counting primary and secondary types alike.",
    ),
    "power_by_generation": (
        reports.POWER_BY_GENERATION,
        "Number of creatures and their mean, greatest and least total in each generation.",
    ),
}
TYPE_FUNCTION = "type_summary"

_CURRENT_DATABASE_LOCK = Lock()


def qualified_analysis_name(warehouse: Warehouse, name: str) -> str:
    """Return the qualified name of a view or function in the analysis layer."""
    return f"{warehouse.layer(ANALYSIS_LAYER)}.{name}"


def open_warehouse(spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
    """Restore the layers, tables, views and function from ``root`` alone. No files are written."""
    warehouse = Warehouse.open(spark, root, prefix)
    if {FACTS, TYPES, GENERATIONS} <= warehouse.published().keys():
        publish_analyses(warehouse)
    return warehouse


def publish_analyses(warehouse: Warehouse) -> None:
    """Create or replace the analysis layer's views and table function."""
    publish_views(warehouse)
    publish_type_function(warehouse)


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the views with their comments. They aren't materialized, so stay current."""
    for name, (query, description) in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_analysis_name(warehouse, name)} COMMENT :description "
            f"AS {query.format(**_table_names(warehouse))}",
            args={"description": description},
        )


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the current contents of a published view."""
    return warehouse.spark.sql(
        f"SELECT * FROM {qualified_analysis_name(warehouse, name)}"
    )


def publish_type_function(warehouse: Warehouse) -> None:
    """Create or replace the table function that summarizes a given type."""
    body = reports.TYPE_SUMMARY.format(wanted="wanted_type", **_table_names(warehouse))
    warehouse.spark.sql(
        f"CREATE OR REPLACE FUNCTION {qualified_analysis_name(warehouse, TYPE_FUNCTION)}(wanted_type STRING) "
        f"RETURNS TABLE COMMENT :description RETURN {body}",
        args={
            "description": "One row of figures on the creatures of a type, named in any case."
        },
    )


def call_type_function(warehouse: Warehouse, type_name: str | None) -> DataFrame:
    """Call the published table function in SQL."""
    return _run_sql_in_analysis_layer(
        warehouse, f"SELECT * FROM {TYPE_FUNCTION}(?)", type_name
    )


def call_type_function_for_all(warehouse: Warehouse) -> DataFrame:
    """Call the published table function in SQL, once per distinct type name."""
    type_names_sql = (
        f"SELECT DISTINCT type_name AS chosen FROM {warehouse.qualified(TYPES)}"
    )
    query = f"SELECT summary.* FROM ({type_names_sql}), LATERAL {TYPE_FUNCTION}(chosen) AS summary"
    return _run_sql_in_analysis_layer(warehouse, query)


def _run_sql_in_analysis_layer(
    warehouse: Warehouse, query: str, *args: object
) -> DataFrame:
    # Spark rejects a qualified table function name, so its layer must be the current database.
    catalog = warehouse.spark.catalog
    with _CURRENT_DATABASE_LOCK:
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(warehouse.layer(ANALYSIS_LAYER))
        try:
            return warehouse.spark.sql(query, args=list(args))
        finally:
            catalog.setCurrentDatabase(previous_database)


def drop_objects(warehouse: Warehouse) -> None:
    """Drop the function, views and tables from the catalog, dependents first. Files are kept."""
    sql = warehouse.spark.sql
    catalog = warehouse.spark.catalog
    names = map(warehouse.qualified, reversed(WAREHOUSE_TABLES))
    tables = [name for name in names if catalog.tableExists(name)]
    for name in tables:
        if catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not the warehouse's own, and dropping it could lose data"
            )

    sql(f"DROP FUNCTION IF EXISTS {qualified_analysis_name(warehouse, TYPE_FUNCTION)}")
    for name in VIEWS:
        sql(f"DROP VIEW IF EXISTS {qualified_analysis_name(warehouse, name)}")
    for name in tables:
        sql(f"DROP TABLE {name}")


def replace_published_tables(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame]
) -> None:
    """Replace all published objects with ``tables``, dropping nothing until they are written."""
    table_paths = warehouse.prepare(tables)
    drop_objects(warehouse)
    warehouse.publish(table_paths)


def column_inventory(warehouse: Warehouse) -> DataFrame:
    """Count ``total_rows`` and non-null ``filled_rows`` for each column of each published table."""

    def profile_table(table: Table) -> DataFrame:
        non_null_counts = (f"count({name}) AS {name}" for name in table.columns)
        counts = warehouse.read(table).selectExpr(
            "count(*) AS total_rows", *non_null_counts
        )
        return counts.unpivot(
            "total_rows", table.columns, "column_name", "filled_rows"
        ).select(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            "column_name",
            "total_rows",
            "filled_rows",
        )

    return union_all(map(profile_table, warehouse.published()))


def _table_names(warehouse: Warehouse) -> dict[str, str]:
    tables = {"facts": FACTS, "types": TYPES, "generations": GENERATIONS}
    return {
        placeholder: warehouse.qualified(table) for placeholder, table in tables.items()
    }
