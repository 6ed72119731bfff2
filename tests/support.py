"""Test helpers for building small tables and comparing results."""

import math
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.model import (
    ABILITIES,
    BANDS,
    CSV_RECORDS,
    CORRUPT_RECORDS,
    FLAGS,
    GENERATIONS,
    INCOMING_TABLES,
    RESTORED_TABLES,
    STAGED_COLUMNS,
    STATS,
    TYPES,
    WAREHOUSE_TABLES,
    Star,
)

FEED_TABLES = (
    CSV_RECORDS,
    CORRUPT_RECORDS,
    *INCOMING_TABLES.values(),
    *RESTORED_TABLES.values(),
)
ALL_TABLES = (*WAREHOUSE_TABLES, *FEED_TABLES)
NOON = datetime(2024, 3, 1, 12)
# Hot key threshold, set low so that small tables exercise the skew-handling code paths.
HOT_KEY_ROWS = 3

LOOKUPS = {
    TYPES: [
        (1, "Moss"),
        (2, "Ember"),
        (3, "Dragon"),
        (4, "dragon"),
        (5, "Éter"),
        (7, "Unused"),
    ],
    ABILITIES: [
        (1, "grow"),
        (2, "blaze"),
        (3, "Blaze"),
        (4, "flow"),
        (5, "ébano"),
        (9, "scale"),
    ],
    GENERATIONS: [
        (1, "Gen I", "North"),
        (2, "Gen II", "South"),
        (3, "Gen III", "Isles"),
    ],
    BANDS: [
        (1, "Bajo", 0, 330),
        (2, "Medio", 331, 450),
        (3, "Alto", 451, 580),
        (4, "Muy alto", 581, 2**31 - 1),
    ],
}


def make_staged_row(raw_id, **changes):
    """Build a staging row with valid defaults, overridden by ``changes``."""
    return {
        "raw_id": raw_id,
        "catalog_number": str(abs(raw_id) or 1),
        "name": f"creature-{raw_id}",
        "type_1": "Moss",
        **dict.fromkeys(STATS, "50"),
        "base_stat_total": "300",
        "generation": "Gen I",
        "loaded_at": NOON,
        **changes,
    }


def make_creature(creature_id, /, **changes):
    return {
        "creature_id": creature_id,
        "source_raw_id": creature_id,
        "catalog_number": creature_id,
        "name": f"creature-{creature_id}",
        **dict.fromkeys(FLAGS, False),
        **changes,
    }


def fact(creature_id, /, **changes):
    return {
        "stat_id": creature_id,
        "creature_id": creature_id,
        "type_1_id": 1,
        "generation_id": 1,
        "band_id": 1,
        **dict.fromkeys(STATS, 50),
        "stat_total": 300,
        "height_m": Decimal("1.00"),
        "weight_kg": Decimal("10.00"),
        "loaded_at": NOON,
        **changes,
    }


def make_link(creature_id, ability_id, is_hidden=False):
    return {
        "creature_id": creature_id,
        "ability_id": ability_id,
        "is_hidden": is_hidden,
    }


def make_incoming_rows(rows):
    """Return the rows with a sequential ``offer_id`` starting at 1."""
    return [{"offer_id": offer_id, **row} for offer_id, row in enumerate(rows, start=1)]


def csv_field(value):
    if value is None:
        return ""
    needs_quotes = value == "" or any(char in value for char in ',"\r\n')
    return '"{}"'.format(value.replace('"', '""')) if needs_quotes else value


def csv_body(row):
    """Format the string columns of a staging row as a single CSV record."""
    return ",".join(csv_field(row.get(name)) for name in STAGED_COLUMNS)


def make_arrow_table(schema, rows):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, table_or_ddl, rows):
    """Create a DataFrame from dicts or tuples, using a table definition or DDL string as the schema."""
    schema = (
        StructType.fromDDL(table_or_ddl)
        if isinstance(table_or_ddl, str)
        else table_or_ddl.schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_star_schema(spark, rows_by_table):
    """Build a star schema from the given rows and the default lookups. All other tables are empty."""
    return Star(
        lambda table: make_df(spark, table, {**LOOKUPS, **rows_by_table}.get(table, []))
    )


def write_tables(data_dir, rows_by_table):
    """Write all tables to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sort_rows(rows):
    def sort_key(row):
        return [
            (v is None, float(f"{v:.6e}") if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    """Collect a DataFrame, or only the given columns, as sorted tuples with nulls last."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )


def assert_matches_sql(df, data_dir, sql):
    columns, expected = query_duckdb(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)
    return left == right
