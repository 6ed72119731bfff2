"""Test query results and outputs against hand-computed values for a small synthetic catalogue."""

import logging
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from starmart.model import (
    CREATURES,
    CSV_RECORDS,
    FACTS,
    INCOMING_TABLES,
    CREATURE_ABILITY_BRIDGE,
    STAGED_COLUMNS,
    STAGING,
)
from starmart.plans import audit, modelling
from starmart.queries import all_queries
from tests.support import (
    LOOKUPS,
    NOON,
    assert_same_rows,
    make_creature,
    csv_body,
    fact,
    make_df,
    make_link,
    make_incoming_rows,
    collect_sorted,
    make_staged_row,
    write_tables,
)

QUERIES = all_queries()
NEXT_DAY = NOON + timedelta(days=1)
LONG_NAME = "x" * 121
HEADER = ",".join(STAGED_COLUMNS)
RECORD = csv_body(make_staged_row(1))


def make_size_fields(height, weight):
    return {"height_m": Decimal(height), "weight_kg": Decimal(weight)}


TABLES = {
    **LOOKUPS,
    CREATURES: [
        make_creature(1, name="ana"),
        make_creature(2, catalog_number=1, name="ana-mega"),
        make_creature(3),
        make_creature(4),
    ],
    FACTS: [
        fact(1),
        fact(
            2, type_2_id=2, hp=150, stat_total=400, band_id=2, **make_size_fields(2, 30)
        ),
        fact(
            3,
            type_1_id=2,
            type_2_id=2,
            stat_total=500,
            generation_id=2,
            **make_size_fields(3, 20),
        ),
    ],
    CREATURE_ABILITY_BRIDGE: [
        make_link(1, 1),
        make_link(2, 1),
        make_link(2, 2, is_hidden=True),
        make_link(3, 2),
    ],
    STAGING: [
        make_staged_row(1, name="ana"),
        make_staged_row(
            2, catalog_number="1", name="ana", hp="n/a", loaded_at=NEXT_DAY
        ),
        make_staged_row(3, generation="Gen X"),
        make_staged_row(
            4, catalog_number="9", name=LONG_NAME, type_1=None, loaded_at=None
        ),
    ],
    INCOMING_TABLES[CREATURES]: make_incoming_rows(
        [
            make_creature(1, source_raw_id=50),
            make_creature(5, source_raw_id=50, name=None),
            make_creature(6, creature_id=None, catalog_number=0),
        ]
    ),
    INCOMING_TABLES[FACTS]: make_incoming_rows(
        [fact(5, type_2_id=99), fact(1, stat_id=5, hp=0)]
    ),
    INCOMING_TABLES[CREATURE_ABILITY_BRIDGE]: make_incoming_rows([make_link(77, 1)]),
    CSV_RECORDS: [
        ("a.csv", record_number, body, NOON)
        for record_number, body in [
            (0, HEADER),
            (1, RECORD),
            (1, RECORD),
            (3, "too,few"),
            (4, HEADER),
        ]
    ],
}

EXPECTED = {
    "check_not_null": [
        ("incoming_creatures", 2, "name"),
        ("incoming_creatures", 3, "creature_id"),
    ],
    "check_primary_key": [
        ("incoming_creatures", 1, "stored", 1),
        ("incoming_creatures", 3, "null_key", None),
        ("incoming_stats", 1, "repeated", 2),
        ("incoming_stats", 2, "repeated", 2),
    ],
    "check_unique": [
        ("dim_creature", "source_raw_id", "50", 0, 2),
        ("fact_stats", "creature_id", "1", 1, 1),
    ],
    "check_foreign_key": [
        ("incoming_links", 1, "creature_id", 77),
        ("incoming_stats", 1, "type_2_id", 99),
    ],
    "check_predicate": [
        ("incoming_creatures", 3, "catalog_number", 0.0),
        ("incoming_stats", 2, "hp", 0.0),
    ],
    "check_domain": [
        (2, "hp", "not_convertible", "n/a"),
        (4, "name", "too_long", LONG_NAME),
    ],
    "delivery_audit": [("a.csv", NOON, True, 2, 1, 1, 1, 1)],
    "duplicate_conflicts": [("1", "ana", "hp", 2, 1)],
    "daily_quality_trend": [
        (NOON.date(), 2, 0, 0, 0, 100.0, 2),
        (NEXT_DAY.date(), 1, 0, 1, 1, 0.0, 3),
        (None, 1, 1, 0, 0, 0.0, 4),
    ],
    "staging_column_profile": [
        ("hp", 0, 0, 3, 2, 3, "50", 3),
        ("type_2", 4, 0, 0, 0, None, None, 0),
    ],
    "staging_model_diff": [
        (1, "ana", 2, 1, 300, 300, "same"),
        (1, "ana-mega", None, 2, None, 400, "absent"),
        (3, "creature-3", 3, 3, 300, 500, "changed"),
        (4, "creature-4", None, 4, None, None, "absent"),
        (9, LONG_NAME, 4, None, 300, None, "new"),
    ],
    "model_consistency_audit": [
        (3, "equal_types", None),
        (3, "total_mismatch", 200),
        (3, "wrong_band", None),
        (4, "no_ability", None),
        (4, "no_fact", None),
    ],
    "power_cube": [
        ("Gen I", None, None, 2, 350.0, 300, 400, 66.67),
        ("Gen II", None, None, 1, 500.0, 500, 500, 33.33),
        (None, None, None, 3, 400.0, 300, 500, 100.0),
    ],
    "type_pair_summary": [
        ("Ember", "Ember", 1, 500.0, 500, 1),
        ("Ember", "Moss", 1, 400.0, 400, 2),
        ("Moss", None, 1, 300.0, 300, 3),
    ],
    "top_abilities_per_type": [
        ("Ember", "blaze", 2, 100.0, 1),
        ("Ember", "grow", 1, 50.0, 2),
        ("Moss", "grow", 2, 100.0, 1),
        ("Moss", "blaze", 1, 50.0, 2),
    ],
    "ability_power": [
        ("blaze", 2, 1, 450.0, 500.0, 400.0, 1),
        ("grow", 2, 0, 350.0, 350.0, None, 0),
    ],
    "ability_pairs": [("blaze", "grow", 1, 2, 2, 0.75)],
    "above_type_average": [(2, "ana-mega", 1, 1, 400, 2, 350.0, 50.0)],
    "overall_power_rank": [
        (1, 1, 300, 3, 2, 0.0),
        (2, 1, 400, 2, 1, 33.33),
        (3, 2, 500, 1, 1, 66.67),
    ],
    "alternate_forms": [(1, 2, 2, 300, 400, 2, "ana-mega")],
    "size_power_correlation": [(None, 3, 1.0, 0.5, 0.5)],
}
# For larger results, EXPECTED covers only the rows matching these filters.
RESULT_FILTERS = {
    "staging_column_profile": "column_name IN ('hp', 'type_2')",
    "power_cube": "type_name IS NULL AND band_name IS NULL",
    "size_power_correlation": "band_name IS NULL",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture
def folder_written_by(spark, data_dir, caplog):
    """Return a function that runs a query and extracts its output directory from the logs."""

    def run_query(name):
        with caplog.at_level(logging.INFO, "starmart.sources.scratch"):
            QUERIES[name](spark, data_dir)
        return [
            record.args[0] for record in caplog.records if "Outputs go to" in record.msg
        ][-1]

    return run_query


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir).filter(RESULT_FILTERS.get(name, "true"))
    assert_same_rows(result_df.collect(), EXPECTED[name])


def test_wide_export_lists_regular_and_hidden_abilities(spark, data_dir):
    export_df = QUERIES["creature_wide_export"](spark, data_dir)
    assert collect_sorted(
        export_df, "creature_id", "secondary_type", "abilities", "hidden_abilities"
    ) == [
        (1, None, "grow", None),
        (2, "Ember", "grow", "blaze"),
        (3, "Ember", "blaze", None),
        (4, None, None, None),
    ]


def test_creature_dimension_build_quarantines_invalid_rows(spark, folder_written_by):
    quarantined_df = spark.read.parquet(
        f"{folder_written_by('creature_dimension_build')}/quarantine/*"
    )
    assert collect_sorted(quarantined_df, "raw_id", "name", "broken_rules") == [
        (4, LONG_NAME, ["name:too_long"])
    ]


def test_fact_build_writes_failed_lookups_to_separate_partition(
    spark, folder_written_by
):
    failed_df = spark.read.parquet(
        f"{folder_written_by('fact_build')}/*/lookup_failed=true"
    )
    assert collect_sorted(failed_df, "raw_id") == [(3,), (4,)]


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("stat_archetypes", "creatures", [3]),
        ("special_class_model", "ranked_by", ["score", "stat_total"]),
        ("habitat_prediction", "known_rows", [0]),
    ],
)
def test_ml_query_writes_model_summary(spark, folder_written_by, name, column, values):
    summary_df = spark.read.parquet(f"{folder_written_by(name)}/*")
    assert collect_sorted(summary_df, column) == [(value,) for value in values]


def test_null_timestamps_default_to_same_current_timestamp(spark):
    staging_df = make_df(spark, STAGING, [make_staged_row(1, loaded_at=None)])
    incoming_dfs = {
        FACTS: make_df(
            spark, INCOMING_TABLES[FACTS], make_incoming_rows([fact(1, loaded_at=None)])
        )
    }
    started_at = datetime.now()
    (first_ts,), (second_ts,) = collect_sorted(
        modelling.apply_defaults(staging_df, incoming_dfs), "loaded_at"
    )
    assert started_at <= first_ts == second_ts <= datetime.now()


def test_load_audit_and_duplicate_groups_are_sorted(spark, as_on_a_cluster):
    days = [*(NOON + timedelta(days=offset) for offset in range(6)), None]
    groups = [("z", 4), ("a", 3), ("b", 3), (None, 3), ("B", 2), ("c", 2), ("d", 2)]
    rows = [
        make_staged_row(1, name=name, loaded_at=day)
        for day, (name, row_count) in zip(days, groups)
        for _ in range(row_count)
    ]
    staging_df = make_df(spark, STAGING, rows[::-1])
    load_days = [row.load_day for row in audit.load_audit(staging_df).collect()]
    assert load_days == [day and day.date() for day in days]
    assert [row[1:] for row in audit.duplicate_groups(staging_df).collect()] == groups
