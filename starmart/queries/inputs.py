"""Input and output helpers shared by the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.model import STAGING
from starmart.sources.scratch import run_folder
from starmart.sources.snapshots import Snapshots
from starmart.sources.tables import read_on_all_cores, read_table
from starmart.sources.warehouse import Warehouse
from starmart.spec import Table

# Queries use a fixed load timestamp instead of the current time so that runs are comparable.
LOAD_TIME = datetime(2025, 7, 1)


def tables_to_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read ``tables`` for copying. Only staging is wide enough to benefit from using all cores."""
    readers = {
        table: read_on_all_cores if table is STAGING else read_table for table in tables
    }
    return {table: reader(spark, data_dir, table) for table, reader in readers.items()}


def copy_to_new_warehouse(
    spark: SparkSession, data_dir: str, label: str, *tables: Table
) -> Warehouse:
    """Copy ``tables`` into a new warehouse for a job that modifies stored data."""
    warehouse = Warehouse.for_run(spark, label)
    warehouse.replace(tables_to_copy(spark, data_dir, *tables))
    return warehouse


def create_output(spark: SparkSession, label: str) -> Snapshots:
    """Create a dedicated snapshot store for one output dataset."""
    return Snapshots(spark, run_folder(spark, label))
