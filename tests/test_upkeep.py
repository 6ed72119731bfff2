"""Test the persisted output and idempotency of the audit, cleaning and maintenance jobs."""

from datetime import timedelta

import pytest

from starmart.model import (
    ABILITIES,
    BANDS,
    CREATURES,
    FACTS,
    INCOMING_TABLES,
    CREATURE_ABILITY_BRIDGE,
    MODEL_TABLES,
    REJECTED_STATS,
    STAGING,
    STAT_VERSIONS,
    STATS_HISTORY,
)
from starmart.plans import audit, cleaning, history, maintenance, merging, reports
from starmart.plans.refresh import RefreshValidationError
from starmart.sources.snapshots import Snapshots
from tests.support import (
    LOOKUPS,
    NOON,
    make_creature,
    fact,
    make_df,
    make_link,
    make_incoming_rows,
    collect_sorted,
    make_staged_row,
    make_star_schema,
)


def test_habitat_imputation_updates_only_staging_and_is_idempotent(spark, warehouse):
    rows = [
        make_staged_row(i, habitat=habitat)
        for i, habitat in enumerate([None, " ", "\t", " cave "])
    ]
    creatures_df = make_df(spark, CREATURES, [make_creature(1)])
    warehouse.replace({STAGING: make_df(spark, STAGING, rows), CREATURES: creatures_df})
    for _ in range(2):
        cleaning.impute_staging_habitats(warehouse)
        assert collect_sorted(warehouse.read(STAGING), "raw_id", "habitat") == list(
            enumerate(["Desconocido", "Desconocido", "\t", " cave "])
        )
    assert collect_sorted(warehouse.read(CREATURES), "habitat") == [(None,)]


def test_removed_duplicates_reference_retained_row(spark, tmp_path):
    keys_by_id = {
        5: ("1", "a"),
        3: ("1", "a"),
        4: ("01", "a"),
        8: (None, None),
        9: (None, None),
    }
    rows = [
        make_staged_row(i, catalog_number=number, name=name)
        for i, (number, name) in keys_by_id.items()
    ]
    target = Snapshots(spark, str(tmp_path))
    deduplicated_df, duplicates_df = cleaning.deduplicate_staging(
        make_df(spark, STAGING, rows), target
    )
    assert collect_sorted(deduplicated_df, "raw_id", "occurrences") == [
        (3, 2),
        (4, 1),
        (8, 2),
    ]
    assert collect_sorted(duplicates_df, "raw_id", "kept_raw_id") == [(5, 3), (9, 8)]

    rerun_deduplicated_df, rerun_duplicates_df = cleaning.deduplicate_staging(
        deduplicated_df, target
    )
    assert rerun_deduplicated_df.count() == 3 and rerun_duplicates_df.isEmpty()


def test_merge_stats_quarantines_invalid_rows_and_is_idempotent(spark, warehouse):
    warehouse.replace({FACTS: make_df(spark, FACTS, [fact(1), fact(2)])})
    stale_timestamp = NOON - timedelta(microseconds=1)
    updates = [
        fact(1, hp=61),
        fact(1, hp=62),
        fact(2, hp=9, loaded_at=stale_timestamp),
        fact(3, hp=70),
    ]
    invalid_rows = [fact(1, hp=0), fact(4, speed=None)]
    for _ in range(2):
        maintenance.merge_stats(
            warehouse,
            make_df(
                spark,
                INCOMING_TABLES[FACTS],
                make_incoming_rows(updates + invalid_rows),
            ),
        )
        assert collect_sorted(warehouse.read(FACTS), "creature_id", "hp") == [
            (1, 62),
            (2, 50),
            (3, 70),
        ]
    assert warehouse.read(FACTS).schema == FACTS.schema
    rejected_df = warehouse.quarantine(INCOMING_TABLES[FACTS]).read()
    assert collect_sorted(rejected_df, "offer_id", "rule") == [
        (5, "check"),
        (6, "not_null"),
    ]


def test_merge_abilities_is_idempotent(spark, warehouse):
    warehouse.replace({ABILITIES: make_df(spark, ABILITIES, [(4, "grow")])})
    staging_df = make_df(spark, STAGING, [make_staged_row(1, abilities="grow;Grow")])
    first_run_df, second_run_df = (
        maintenance.merge_abilities(warehouse, staging_df) for _ in range(2)
    )
    assert collect_sorted(first_run_df) == [("Grow", 5, None), ("grow", 4, 4)]
    assert collect_sorted(second_run_df) == [("Grow", 5, 5), ("grow", 4, 4)]


def test_repair_bands_updates_only_band_id_and_is_idempotent(spark, warehouse):
    facts = [fact(1, stat_total=331), fact(2, stat_total=330), fact(3, stat_total=999)]
    bands_df = make_df(spark, BANDS, LOOKUPS[BANDS][:2])
    warehouse.replace({FACTS: make_df(spark, FACTS, facts)})
    assert collect_sorted(maintenance.repair_bands(warehouse, bands_df)) == [
        (1, 1, 331, 1, 2, "Medio")
    ]

    expected_df = make_df(spark, FACTS, [{**facts[0], "band_id": 2}, *facts[1:]])
    assert collect_sorted(warehouse.read(FACTS)) == collect_sorted(expected_df)
    assert maintenance.repair_bands(warehouse, bands_df).isEmpty()


def test_audit_writes_reports_and_preserves_all_rows(spark, warehouse):
    rows = [
        make_staged_row(1, name="a", hp="0"),
        make_staged_row(2, name="a", catalog_number="1", habitat="sea"),
    ]
    scorecard = dict(
        audit.audit_staging(warehouse, make_df(spark, STAGING, rows)).collect()
    )

    def read_report(name):
        return warehouse.output("audit", name).read()

    assert scorecard["blank_habitat"] == scorecard["out_of_range"] == 1
    assert collect_sorted(read_report("load_audit")) == [(NOON.date(), 2024, 2)]
    assert collect_sorted(read_report("missing_profile")) == [(0, 0, 2, 0, 0)]
    assert collect_sorted(read_report("format_profile")) == [(0, 0, 0, 0)]
    assert collect_sorted(read_report("duplicate_groups")) == [("1", "a", 2)]
    assert collect_sorted(read_report("duplicate_rows")) == [(2, "1", "a", 2)]
    assert collect_sorted(read_report("range_violations"), "name", "hp") == [("a", "0")]
    assert collect_sorted(warehouse.read(STAGING), "habitat") == [
        ("Desconocido",),
        ("sea",),
    ]


def test_strict_range_check_raises_on_non_numeric_value(spark):
    rows = [make_staged_row(1, attack="-1", height_m=" "), make_staged_row(2)]
    assert (
        audit.range_violations(make_df(spark, STAGING, rows), strict=True).count() == 1
    )
    malformed_df = make_df(spark, STAGING, [*rows, make_staged_row(3, weight_kg="1,5")])
    assert audit.range_violations(malformed_df).count() == 1
    with pytest.raises(Exception, match="weight_kg of staged row 3"):
        audit.range_violations(malformed_df, strict=True).count()


def test_merge_delivery_is_atomic_and_preserves_keys_on_rerun(spark, warehouse):
    def collect_model_tables():
        return {table: collect_sorted(warehouse.read(table)) for table in MODEL_TABLES}

    initial_tables = {
        CREATURES: [make_creature(1), make_creature(2)],
        FACTS: [fact(1, stat_id=70)],
    }
    warehouse.replace(
        make_star_schema(
            spark,
            {
                **initial_tables,
                CREATURE_ABILITY_BRIDGE: [make_link(1, 1), make_link(2, 1)],
            },
        ).frames()
    )
    initial_release = warehouse.published()
    # This row's raw_id is already another creature's source_raw_id.
    with pytest.raises(RefreshValidationError, match="unique on source_raw_id"):
        merging.merge_delivery(
            warehouse, make_df(spark, STAGING, [make_staged_row(2, name="other")])
        )
    assert warehouse.published() == initial_release

    existing_key = {"catalog_number": "1", "name": "creature-1"}
    rows = [
        make_staged_row(10, **existing_key),
        make_staged_row(11, **existing_key, hp="61", abilities="dive"),
        make_staged_row(12),
    ]
    batch_df = make_df(
        spark, STAGING, [*rows, make_staged_row(13, **existing_key, hp="0")]
    )
    assert collect_sorted(merging.merge_delivery(warehouse, batch_df)) == [
        (1, "updated"),
        (4, "inserted"),
    ]
    assert collect_sorted(warehouse.read(FACTS), "stat_id", "hp") == [
        (70, 61),
        (72, 50),
    ]
    assert collect_sorted(warehouse.quarantine(STAGING).read(), "raw_id") == [(13,)]

    merged_tables = collect_model_tables()
    assert merged_tables[CREATURE_ABILITY_BRIDGE] == [(1, 10, False), (2, 1, False)]
    merging.merge_delivery(warehouse, batch_df)
    assert collect_model_tables() == merged_tables


def test_merge_delivery_deduplicates_and_does_not_inherit_orphaned_links(
    spark, warehouse
):
    existing_key = {"catalog_number": "1", "name": "creature-1"}
    initial_tables = {
        CREATURES: [
            make_creature(1),
            make_creature(2, catalog_number=1, name="creature-1"),
        ],
        FACTS: [fact(1, stat_id=70)],
        # Orphaned bridge row: no creature has this ID until the merge inserts one.
        CREATURE_ABILITY_BRIDGE: [make_link(4, 1)],
    }
    warehouse.replace(make_star_schema(spark, initial_tables).frames())
    catalog_tables = spark.catalog.listTables()
    batch_df = make_df(
        spark, STAGING, [make_staged_row(10, **existing_key), make_staged_row(11)] * 2
    )
    assert collect_sorted(merging.merge_delivery(warehouse, batch_df)) == [
        (2, "updated"),
        (4, "inserted"),
    ]
    assert collect_sorted(warehouse.read(FACTS), "creature_id", "stat_id") == [
        (1, 70),
        (2, 71),
        (4, 72),
    ]
    assert warehouse.read(CREATURE_ABILITY_BRIDGE).isEmpty()
    assert spark.catalog.listTables() == catalog_tables


def test_late_arriving_update_corrects_history_idempotently(spark, warehouse):
    def get_timestamp(day_offset):
        return NOON + timedelta(days=day_offset)

    updates = make_incoming_rows(
        [
            fact(1, loaded_at=get_timestamp(4)),
            fact(1, hp=60, loaded_at=get_timestamp(2)),
            fact(1, hp=0),
        ]
    )
    history.begin_history(warehouse, make_df(spark, FACTS, [fact(1), fact(2, hp=10)]))
    history.record_revisions(
        warehouse, make_df(spark, INCOMING_TABLES[FACTS], updates[:1])
    )
    assert collect_sorted(warehouse.read(STATS_HISTORY), "valid_to") == [
        (None,),
        (None,),
    ]

    for _ in range(2):
        history.record_revisions(
            warehouse, make_df(spark, INCOMING_TABLES[FACTS], updates[1:])
        )
    assert collect_sorted(
        warehouse.read(STATS_HISTORY), *STATS_HISTORY.columns[:4], "hp"
    ) == [
        (1, 1, get_timestamp(0), get_timestamp(2), 50),
        (1, 2, get_timestamp(2), get_timestamp(4), 60),
        (1, 3, get_timestamp(4), None, 50),
        (2, 1, get_timestamp(0), None, 10),
    ]
    assert warehouse.read(STAT_VERSIONS).count() == 4
    assert collect_sorted(warehouse.read(REJECTED_STATS), "offer_id", "rule") == [
        (3, "check")
    ]
    assert (
        reports.global_summary(history.star_as_of(warehouse, get_timestamp(2)))
        .first()
        .mean_hp
        == 35
    )
