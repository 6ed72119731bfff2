"""Job entry points, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables as ``<table name>.parquet`` and is never written to. A job that
writes data uses its own directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    audit,
    insights,
    integrity,
    loading,
    modelling,
    reports,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    modelling,
    integrity,
    audit,
    upkeep,
    reports,
    insights,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
