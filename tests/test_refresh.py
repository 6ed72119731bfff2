"""Tests for the full refresh: quarantine, default values, validation failures and resuming."""

from datetime import datetime
from pathlib import Path

import pytest

from starmart.model import (
    BANDS,
    CREATURES,
    FACTS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    MODEL_TABLES,
    STAGING,
)
from starmart.operators.bands import OverlappingBandsError
from starmart.plans import modelling, reconciliation
from starmart.plans.refresh import Refresh, RefreshValidationError
from starmart.sources.warehouse import Warehouse
from tests.support import LOOKUPS, NOON, make_df, collect_sorted, make_staged_row

LOAD_TIME = datetime(2025, 1, 2, 3, 4, 5)
# Synthetic test data. The last three rows are intentionally invalid.
ROWS = [
    make_staged_row(1, abilities="grow; sun", hidden_ability="sun", is_baby="yes"),
    make_staged_row(2, type_2=" Ember ", habitat=" ", loaded_at=None),
    make_staged_row(3, hp="0", name=" ", height_m="10000", loaded_at=None),
    make_staged_row(4, hp="0"),
    make_staged_row(
        5,
        generation="Gen X",
        abilities="a;" + "x" * 121,
        is_baby="maybe",
        type_1="Rust",
    ),
]


def refresh(warehouse, rows=ROWS, lookups=LOOKUPS, **options):
    inputs = {STAGING: rows, GENERATIONS: lookups[GENERATIONS], BANDS: lookups[BANDS]}
    input_dfs = (
        make_df(warehouse.spark, table, table_rows)
        for table, table_rows in inputs.items()
    )
    return Refresh(warehouse, *input_dfs, load_time=LOAD_TIME, **options)


def read_model_tables(warehouse):
    return {table: collect_sorted(warehouse.read(table)) for table in MODEL_TABLES}


@pytest.fixture(scope="module")
def loaded(spark):
    warehouse = Warehouse.for_run(spark, "test")
    refresh(warehouse).run()
    return warehouse


def test_invalid_rows_are_quarantined_unchanged_with_violated_rules(loaded):
    quarantined = {
        row.raw_id: row for row in loaded.quarantine(STAGING).read().collect()
    }
    assert {raw_id: set(row.broken_rules) for raw_id, row in quarantined.items()} == {
        3: {"hp:out_of_range", "name:missing", "height_m:overflow"},
        4: {"hp:out_of_range"},
        5: {"generation:unknown", "abilities:too_long", "is_baby:not_convertible"},
    }
    assert quarantined[3][:-1] == tuple(map(ROWS[2].get, STAGING.columns))


def test_valid_rows_are_loaded_with_defaults(loaded):
    creatures = collect_sorted(
        loaded.read(CREATURES), "source_raw_id", "is_baby", "habitat"
    )
    assert creatures == [(1, True, None), (2, False, None)]
    assert collect_sorted(loaded.read(FACTS), "creature_id", "loaded_at") == [
        (1, NOON),
        (2, LOAD_TIME),
    ]
    assert collect_sorted(loaded.read(CREATURE_ABILITY_BRIDGE)) == [
        (1, 1, False),
        (1, 2, True),
    ]


def test_strict_mode_fails_on_invalid_row(loaded):
    before = loaded.published()
    with pytest.raises(RefreshValidationError, match="row 4 breaks hp:out_of_range"):
        refresh(loaded, [ROWS[0], ROWS[3]], strict=True).run()
    assert loaded.published() == before


def test_constraint_violation_leaves_published_model_unchanged(loaded):
    before = read_model_tables(loaded)
    lookups = {**LOOKUPS, GENERATIONS: [(10, "Gen I", "Beyond")]}
    with pytest.raises(
        RefreshValidationError, match="dim_generation .* check on generation_id"
    ):
        refresh(loaded, [make_staged_row(9)], lookups).run()
    assert read_model_tables(loaded) == before


def test_interrupted_refresh_publishes_nothing_and_resumes_to_same_result(
    spark, loaded, warehouse
):
    interrupted = refresh(warehouse)
    interrupted.build_dimensions(interrupted.screen())
    build_dir = Path(
        warehouse.root.removeprefix("file:"), "builds", interrupted.build_id
    )
    partial_output_dir = build_dir / FACTS.name / "version-00000001"
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-00000.parquet").write_text("cut off")
    assert warehouse.published() == {}
    assert not spark.catalog.tableExists(warehouse.qualified(CREATURES))

    reopened = Warehouse.open(spark, warehouse.root, f"again_{warehouse.prefix}")
    refresh(reopened).run()
    assert read_model_tables(reopened) == read_model_tables(loaded)
    assert collect_sorted(reopened.quarantine(STAGING).read(), "raw_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert len(list((build_dir / CREATURES.name).iterdir())) == 1


@pytest.mark.parametrize(
    ("rows", "lookups"),
    [
        ([*ROWS, make_staged_row(6)], LOOKUPS),
        ([{**ROWS[0], "hp": "99"}, *ROWS[1:]], LOOKUPS),
        (ROWS, {**LOOKUPS, BANDS: LOOKUPS[BANDS][:2]}),
    ],
)
def test_build_cannot_resume_with_different_inputs(warehouse, rows, lookups):
    refresh(warehouse, build_id="nightly").screen()
    with pytest.raises(RefreshValidationError, match="begun on other inputs"):
        refresh(warehouse, rows, lookups, build_id="nightly").run()
    assert warehouse.published() == {}
    assert refresh(warehouse, rows, lookups).build_id != "nightly"


def test_build_with_missing_rows_is_not_published(warehouse):
    lossy_refresh = refresh(warehouse)
    lossy_refresh.build_dimensions(lossy_refresh.screen())
    lossy_refresh.build_facts(lossy_refresh.screen().filter("raw_id != 2"))
    with pytest.raises(RefreshValidationError, match="don't reconcile"):
        lossy_refresh.run()
    assert warehouse.published() == {}


def test_quarantine_summary_reports_violations_before_refresh(spark):
    overlapping_bands_df = make_df(
        spark, BANDS, [(1, "low", 0, 400), (2, "high", 400, 500)]
    )
    boundary_rows = [
        make_staged_row(6, base_stat_total="400"),
        make_staged_row(7, base_stat_total="501"),
    ]
    staging_df = make_df(spark, STAGING, [*ROWS[:4], *boundary_rows])
    generations_df = make_df(spark, GENERATIONS, LOOKUPS[GENERATIONS])
    assert collect_sorted(
        reconciliation.quarantine_summary(
            staging_df, generations_df, overlapping_bands_df
        )
    ) == [
        ("base_stat_total", "not_in_one_band", 2, 2, 6),
        ("height_m", "overflow", 1, 0, 3),
        ("hp", "out_of_range", 2, 1, 3),
        ("name", "missing", 1, 0, 3),
    ]
    with pytest.raises(OverlappingBandsError):
        modelling.assign_bands(staging_df, overlapping_bands_df)
