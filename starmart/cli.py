"""Command-line interface. See ``python -m starmart --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.model import BANDS, GENERATIONS, STAGED_COLUMNS, STAGING
from starmart.plans import audit, landing, reconciliation, reports
from starmart.plans.directory import NAMED_REPORTS, run_report
from starmart.plans.full_run import run_full_pipeline
from starmart.plans.publishing import open_warehouse, publish_analyses
from starmart.plans.refresh import Refresh, RefreshValidationError
from starmart.queries import all_queries
from starmart.session import build_session
from starmart.sources.csv_files import (
    InvalidDeliveryError,
    read_csv_files,
    records_in_files,
)
from starmart.sources.tables import read_star_schema
from starmart.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or write it as Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:26} {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        result = args.job(build_session(args.master), args)
    except (InvalidDeliveryError, RefreshValidationError) as error:
        raise SystemExit(f"Nothing was published. {error}") from None
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return all_queries()[args.query](spark, args.data_dir)


def _load_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = open_warehouse(spark, args.warehouse, args.prefix)
    delivery = read_csv_files(
        spark, args.files, STAGED_COLUMNS, multi_line=not args.single_line
    )
    options = {
        "load_time": args.load_time,
        "strict": args.strict,
        "buckets": args.buckets,
    }
    return run_full_pipeline(
        warehouse, delivery, *_load_seed_tables(spark, args), **options
    )


def _append_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = open_warehouse(spark, args.warehouse, args.prefix)
    records = records_in_files(spark, args.files, multi_line=not args.single_line)
    return audit.load_audit(
        landing.append(warehouse, records, args.load_time, args.strict)
    )


def _refresh_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = open_warehouse(spark, args.warehouse, args.prefix)
    staging = warehouse.read(STAGING)
    options = {"load_time": args.load_time, "strict": args.strict}
    star_schema = Refresh(
        warehouse, staging, *_load_seed_tables(spark, args), **options
    ).run()
    publish_analyses(warehouse)
    return reconciliation.layer_row_counts(staging, star_schema)


def _report_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_report(Warehouse(spark, args.warehouse), args.report, args.type)


def _load_seed_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    seeds = read_star_schema(spark, args.seeds)
    return seeds[GENERATIONS], seeds[BANDS]


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(4)]
    common_args, read_args, write_args, model_args = parent_parsers
    common_args.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    common_args.add_argument(
        "--output", help="a new folder to write the whole result to as Parquet"
    )
    common_args.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    read_args.add_argument("files", help="a CSV file, or a folder or pattern of them")
    read_args.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so split the files",
    )
    write_args.add_argument("warehouse", help="the warehouse's root folder")
    write_args.add_argument(
        "--prefix", default="", help="put before the layers' names in the catalog"
    )
    write_args.add_argument(
        "--strict", action="store_true", help="stop on any bad record or row"
    )
    write_args.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="the load's stamp; by default the time now",
    )
    model_args.add_argument(
        "--seeds", required=True, help="a folder with the generations and bands"
    )

    parser = argparse.ArgumentParser(
        prog="starmart", description="A star-schema warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and what they do")

    def add_command(name: str, job, help_text: str, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=[common_args, *parents], help=help_text
        )
        subparser.set_defaults(job=job)
        return subparser

    run_parser = add_command(
        "run", _run_query_command, "run a query on a folder of tables"
    )
    run_parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="a name from 'list'"
    )
    run_parser.add_argument(
        "data_dir", help="a folder with the tables as <name>.parquet"
    )

    load_parser = add_command(
        "load",
        _load_command,
        "build a warehouse from CSV files",
        read_args,
        write_args,
        model_args,
    )
    load_parser.add_argument(
        "--buckets", type=int, help="report on a copy bucketed by creature"
    )
    add_command(
        "append",
        _append_command,
        "add the new records of CSV files to staging",
        read_args,
        write_args,
    )
    add_command(
        "refresh",
        _refresh_command,
        "rebuild the model from staging, or resume",
        write_args,
        model_args,
    )

    report_parser = add_command(
        "report", _report_command, "run an audit or analysis on a loaded warehouse"
    )
    report_parser.add_argument("report", choices=NAMED_REPORTS)
    report_parser.add_argument("warehouse", help="the warehouse's root folder")
    report_parser.add_argument(
        "--type", default=reports.FEATURED_TYPE, help="the type of type_summary"
    )
    return parser
