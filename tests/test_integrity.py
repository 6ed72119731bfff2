"""Tests for the quality gate, constrained inserts and the constraint violation report."""

from collections import Counter

import pytest

from starmart.model import (
    BANDS,
    CREATURES,
    FACTS,
    INCOMING_TABLES,
    CREATURE_ABILITY_BRIDGE,
    RESTORED_TABLES,
    TYPES,
)
from starmart.plans import integrity
from starmart.queries.integrity import model_rule_report, restored_rule_report
from starmart.sources.layout import write_table
from tests.support import (
    LOOKUPS,
    make_creature,
    fact,
    make_df,
    make_link,
    make_incoming_rows,
    read_rows,
    collect_sorted,
    make_star_schema,
)

EXISTING_ROWS = {
    CREATURES: [make_creature(1)],
    FACTS: [fact(1)],
    CREATURE_ABILITY_BRIDGE: [make_link(1, 1)],
}
VALID_BATCH = {
    CREATURES: [make_creature(2)],
    FACTS: [fact(2)],
    CREATURE_ABILITY_BRIDGE: [make_link(2, 1), make_link(1, 2)],
}
IDS_AFTER_VALID_BATCH = {
    CREATURES: [1, 2],
    FACTS: [1, 2],
    CREATURE_ABILITY_BRIDGE: [1, 1, 2],
}


@pytest.fixture
def model(spark, warehouse):
    warehouse.replace(make_star_schema(spark, EXISTING_ROWS).frames())
    return warehouse


def offers(spark, batch):
    return {
        table: make_df(spark, INCOMING_TABLES[table], make_incoming_rows(rows))
        for table, rows in batch.items()
    }


def read_creature_ids(warehouse):
    return {
        t: [row[0] for row in collect_sorted(warehouse.read(t), "creature_id")]
        for t in INCOMING_TABLES
    }


def test_gate_publishes_valid_batch(spark, model):
    counts = integrity.gate(model, offers(spark, VALID_BATCH))
    assert collect_sorted(counts, "violations", "published") == [(0, True)] * 15
    assert read_creature_ids(model) == IDS_AFTER_VALID_BATCH


@pytest.mark.parametrize("load", [integrity.gate, integrity.insert])
def test_interrupted_load_is_atomic_and_retry_succeeds(spark, model, monkeypatch, load):
    def fail_on_bridge_write(df, table, target):
        if table is CREATURE_ABILITY_BRIDGE:
            raise InterruptedError
        return write_table(df, table, target)

    snapshot = model.star()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("starmart.sources.warehouse.write_table", fail_on_bridge_write)
        load(model, offers(spark, VALID_BATCH))
    assert read_creature_ids(model) == {
        CREATURES: [1],
        FACTS: [1],
        CREATURE_ABILITY_BRIDGE: [1],
    }

    load(model, offers(spark, VALID_BATCH))
    assert read_creature_ids(model) == IDS_AFTER_VALID_BATCH
    assert [snapshot[table].count() for table in EXISTING_ROWS] == [1, 1, 1]


def test_gate_rejects_entire_batch_with_one_invalid_row(spark, model):
    batch = {
        **VALID_BATCH,
        CREATURE_ABILITY_BRIDGE: [make_link(2, 1), make_link(2, 99, is_hidden=None)],
    }
    counts = integrity.gate(model, offers(spark, batch))
    assert collect_sorted(counts.filter("violations > 0 OR published")) == [
        ("incoming_links", "foreign_key", 1, False),
        ("incoming_links", "not_null", 1, False),
    ]
    assert collect_sorted(
        model.quarantine(INCOMING_TABLES[CREATURE_ABILITY_BRIDGE]).read(),
        "offer_id",
        "ability_id",
        "rule",
    ) == [
        (2, 99, "foreign_key"),
        (2, 99, "not_null"),
    ]
    assert read_creature_ids(model) == {
        CREATURES: [1],
        FACTS: [1],
        CREATURE_ABILITY_BRIDGE: [1],
    }


def test_insert_loads_only_valid_rows_and_is_idempotent(spark, model):
    batch = {
        CREATURE_ABILITY_BRIDGE: [
            *VALID_BATCH[CREATURE_ABILITY_BRIDGE],
            make_link(3, 1),
        ],
        FACTS: [*VALID_BATCH[FACTS], fact(3)],
        CREATURES: [
            make_creature(2),
            make_creature(3, catalog_number=0),
            make_creature(3),
        ],
    }
    first = integrity.insert(model, offers(spark, batch))
    rejected = {
        t: collect_sorted(model.quarantine(INCOMING_TABLES[t]).read(), "outcome")
        for t in INCOMING_TABLES
    }
    assert rejected == {
        CREATURES: [("check",), ("duplicate",)],
        FACTS: [("foreign_key",)],
        CREATURE_ABILITY_BRIDGE: [("foreign_key",)],
    }
    assert read_creature_ids(model) == IDS_AFTER_VALID_BATCH

    second = integrity.insert(model, offers(spark, batch))
    assert [df.filter("outcome = 'inserted'").count() for df in (first, second)] == [
        4,
        0,
    ]
    assert read_creature_ids(model) == IDS_AFTER_VALID_BATCH


def test_sample_model_has_no_violations(spark, sample_dir):
    report = model_rule_report(spark, sample_dir).collect()
    assert {row.violations for row in report} == {0}
    rules = Counter(row.rule for row in report)
    assert (rules["primary_key"], rules["unique"], rules["foreign_key"]) == (7, 6, 7)


def test_restored_model_is_validated_against_restored_creatures(spark, sample_dir):
    creatures, facts, _ = (
        read_rows(sample_dir, table) for table in RESTORED_TABLES.values()
    )
    creature_ids = {row["creature_id"] for row in creatures}
    key_counts = Counter(
        row["creature_id"] for row in facts if row["creature_id"] is not None
    )
    report = {
        row[:3]: row.violations
        for row in restored_rule_report(spark, sample_dir).collect()
    }
    orphan_count = sum(
        count for key, count in key_counts.items() if key not in creature_ids
    )
    assert report[FACTS.name, "foreign_key", "creature_id"] == orphan_count > 0
    assert report[FACTS.name, "unique", "creature_id"] == sum(
        n for n in key_counts.values() if n > 1
    )


def test_rule_report_counts_each_violation_type(spark):
    invalid_rows = {
        TYPES: [*LOOKUPS[TYPES], (8, "Moss")],
        BANDS: [(1, "narrow", 5, 5)],
        CREATURES: [make_creature(1, name="x" * 121), make_creature(2, name=None)],
        FACTS: [fact(1, type_2_id=99), fact(2, stat_id=1, hp=0)],
        CREATURE_ABILITY_BRIDGE: [
            make_link(1, 1),
            make_link(1, 2),
            make_link(3, 1),
            make_link(3, 1),
            make_link(None, 1),
            make_link(None, 1),
        ],
    }
    assert collect_sorted(
        integrity.rule_report(make_star_schema(spark, invalid_rows)).filter(
            "violations > 0"
        )
    ) == [
        ("bridge_creature_ability", "foreign_key", "creature_id", 2),
        ("bridge_creature_ability", "not_null", "creature_id", 2),
        ("bridge_creature_ability", "primary_key", "creature_id, ability_id", 2),
        ("dim_creature", "check", "name", 1),
        ("dim_creature", "not_null", "name", 1),
        ("dim_power_band", "check", "stat_max", 1),
        ("dim_type", "unique", "type_name", 2),
        ("fact_stats", "check", "hp", 1),
        ("fact_stats", "foreign_key", "type_2_id", 1),
        ("fact_stats", "primary_key", "stat_id", 2),
    ]
