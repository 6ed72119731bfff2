"""End-to-end CLI tests, from CSV ingestion to reports. The malformed records are synthetic."""

import uuid

import pytest

from starmart import cli
from starmart.model import FACTS, REJECTED_RECORDS, STAGED_COLUMNS, STAGING
from starmart.plans.directory import NAMED_REPORTS, run_report
from starmart.plans.refresh import Refresh
from starmart.sources.warehouse import Warehouse
from tests.support import (
    LOOKUPS,
    csv_body,
    collect_sorted,
    make_staged_row,
    write_tables,
)

VALID_CSV_RECORDS = [
    csv_body(make_staged_row(1)),
    csv_body(make_staged_row(2, type_1="Ember")),
]


class CliHarness:
    """Runs CLI commands against a test warehouse with seed tables and input CSV files."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.warehouse = Warehouse(
            spark, f"{folder}/warehouse", f"cli_{uuid.uuid4().hex}_"
        )
        self.target = [self.warehouse.root, "--prefix", self.warehouse.prefix]
        self.seeds = ["--seeds", write_tables(folder, LOOKUPS)]

    def deliver(self, file_name, records):
        (self.folder / file_name).write_text(
            "\n".join([",".join(STAGED_COLUMNS), *records, ""])
        )
        return str(self.folder / file_name)

    def run(self, *args):
        output_path = f"{self.folder}/{uuid.uuid4().hex}"
        cli.main([*args, "--output", output_path])
        return self.warehouse.spark.read.parquet(output_path)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    harness = CliHarness(spark, tmp_path_factory.mktemp("site"))
    csv_path = harness.deliver(
        "first.csv", [VALID_CSV_RECORDS[0], '"unclosed', "", VALID_CSV_RECORDS[1]]
    )
    harness.run(
        "load",
        csv_path,
        *harness.target,
        *harness.seeds,
        "--single-line",
        "--buckets",
        "2",
    )
    return harness


def test_load_stages_valid_records_and_rejects_malformed_records(loaded):
    assert collect_sorted(loaded.warehouse.read(STAGING), "name") == [
        ("creature-1",),
        ("creature-2",),
    ]
    assert collect_sorted(loaded.warehouse.read(REJECTED_RECORDS), "body") == [
        ("",),
        ('"unclosed',),
    ]


@pytest.mark.parametrize(
    ("record", "options", "message"),
    [
        ('"unclosed', [], "Record 1 of .*later.csv has bad quoting"),
        ("too,few", ["--strict"], "Record 1 of .*later.csv .* field_count"),
        (csv_body(make_staged_row(3, hp="0")), ["--strict"], "hp:out_of_range"),
    ],
)
def test_failed_load_leaves_all_tables_unchanged(loaded, record, options, message):
    published_before = loaded.warehouse.published()
    csv_path = loaded.deliver("later.csv", [record, *VALID_CSV_RECORDS])
    with pytest.raises(SystemExit, match=message):
        loaded.run("load", csv_path, *loaded.target, *loaded.seeds, *options)
    assert loaded.warehouse.published() == published_before
    assert loaded.warehouse.read(STAGING).count() == 2


def test_runs_audit_and_type_reports_by_name(loaded):
    root = loaded.warehouse.root
    summary_df = loaded.run("report", "type_summary", root, "--type", "EMBER")
    assert collect_sorted(summary_df, "type_name", "creatures") == [("EMBER", 1)]
    assert collect_sorted(loaded.run("report", "load_audit", root), "loaded_rows") == [
        (2,)
    ]
    assert all(run_report(loaded.warehouse, name).columns for name in NAMED_REPORTS)


def test_refresh_of_appended_files_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    harness = CliHarness(spark, tmp_path)
    for file_name, record in zip(("b.csv", "a.csv"), VALID_CSV_RECORDS):
        harness.deliver(file_name, [record])
        harness.run("append", f"{tmp_path}/*.csv", *harness.target)
    assert collect_sorted(harness.warehouse.read(STAGING), "raw_id", "type_1") == [
        (1, "Moss"),
        (2, "Ember"),
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Refresh, "build_facts", raise_interrupted)
        harness.run("refresh", *harness.target, *harness.seeds)
    harness.run("refresh", *harness.target, *harness.seeds)
    assert harness.warehouse.read(FACTS).count() == 2
    assert len(list(tmp_path.glob("warehouse/builds/*/dim_creature/version-*"))) == 1
