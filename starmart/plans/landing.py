"""Validate a CSV delivery and load it into the staging table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ltrim

from starmart.functions.logic import timestamp_ntz_literal
from starmart.model import REJECTED_RECORDS, STAGED_COLUMNS, STAGING, PROCESSED_RECORDS
from starmart.sources.csv_files import (
    RECORD_KEY,
    Delivery,
    InvalidDeliveryError,
    is_well_formed,
    parse_records,
)
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.warehouse import Warehouse
from starmart.spec import Table

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def build_landing_tables(
    delivery: Delivery,
    load_time: datetime | None = None,
    strict: bool = False,
    id_offset: int = 0,
) -> dict[Table, DataFrame]:
    """Build the staging, rejected-records and processed-records tables for a delivery.

    Rows get sequential ids after ``id_offset`` in delivery order and share one load timestamp,
    which defaults to the current time. If ``strict``, any rejected record fails the whole delivery.
    """
    if strict and (bad_record := delivery.rejected.drop("body").first()):
        raise InvalidDeliveryError(
            f"Record {bad_record.record_no} of {bad_record.file_name} fails on {bad_record.reason}"
        )
    metadata_columns = {
        "raw_id": col("row_no") + id_offset,
        "loaded_at": timestamp_ntz_literal(load_time or datetime.now()),
    }
    return {
        STAGING: delivery.rows.withColumns(metadata_columns),
        REJECTED_RECORDS: delivery.rejected,
        PROCESSED_RECORDS: delivery.keys,
    }


def land_delivery(
    warehouse: Warehouse, delivery: Delivery, load_time: datetime | None = None
) -> DataFrame:
    """Overwrite the tables from :func:`build_landing_tables` and return the new staging table."""
    warehouse.replace(build_landing_tables(delivery, load_time))
    return warehouse.read(STAGING)


@scratch_scope()
def append(
    warehouse: Warehouse,
    records: DataFrame,
    load_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append unprocessed records to staging and return the updated staging table.

    The next id and the processed keys come from the current release, and the load is published as
    one new release. This makes it idempotent: a rerun, even after an interruption, neither loses
    nor duplicates records.
    """
    new_records = filter_new_records(
        records.select(*RECORD_KEY, "body"), warehouse.stored(PROCESSED_RECORDS)
    )
    last_id = warehouse.stored(STAGING).agg(F.max("raw_id")).first()[0] or 0
    warehouse.append(
        build_landing_tables(
            parse_records(new_records, STAGED_COLUMNS), load_time, strict, last_id
        )
    )
    return warehouse.read(STAGING)


def filter_new_records(records: DataFrame, processed_keys: DataFrame) -> DataFrame:
    """Return records not in ``processed_keys``, anti-joining only keys from the same files."""
    file_names = materialize(records.select("file_name").distinct(), "file-names")
    same_file_keys = materialize(
        processed_keys.join(file_names, "file_name", "semi"), "taken"
    )
    return records.join(same_file_keys, list(RECORD_KEY), "anti")


def delivery_audit(records: DataFrame) -> DataFrame:
    """Report loadable record counts and data quality metrics for each delivered file.

    Landing skips the header without validating it, so only this audit detects reordered columns.
    """
    is_header = ltrim("body", lit(_BYTE_ORDER_MARK)) == ",".join(STAGED_COLUMNS)
    record_counts = records.groupBy(
        "file_name",
        "record_no",
        "delivered_at",
        is_header.alias("is_header"),
        is_well_formed("body", len(STAGED_COLUMNS)).alias("well_formed"),
    ).count()
    agg_exprs = (
        "min(delivered_at) AS delivered_at",
        "bool_or(record_no = 0 AND is_header) AS header_matches",
        "count_if(record_no != 0 AND well_formed) AS landed_records",
        "count_if(record_no != 0 AND NOT well_formed) AS rejected_records",
        "count_if(record_no != 0 AND is_header) AS repeated_headers",
        "sum(count - 1) AS retried_records",
        "max(record_no) + 1 - count(*) AS missing_records",
    )
    return record_counts.groupBy("file_name").agg(*map(expr, agg_exprs))
