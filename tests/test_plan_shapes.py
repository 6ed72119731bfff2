"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from starmart.model import (
    BANDS,
    CREATURES,
    CSV_RECORDS,
    FACTS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    STAGING,
)
from starmart.operators.bands import Bands
from starmart.operators.upsert import newest
from starmart.plans import maintenance, merging, modelling
from starmart.plans.access_paths import colocate_by_creature
from starmart.queries import all_queries
from starmart.sources import csv_files
from starmart.sources.tables import read_star_schema, read_table
from tests.support import (
    make_creature,
    fact,
    make_df,
    make_link,
    collect_sorted,
    make_staged_row,
    make_star_schema,
)

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name, run=False):
        result = QUERIES[name](spark, sample_dir)
        if run:
            result.collect()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def get_scan_metrics(df):
    """Run a single-table filter query and return the number of files and rows scanned."""
    df.collect()
    metrics = get_physical_plan(df).collectLeaves().head().metrics()
    return [metrics.apply(name).value() for name in ("numFiles", "numOutputRows")]


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "name",
    [
        "band_assign",
        "check_domain",
        "check_not_null",
        "check_predicate",
        "fill_defaults",
        "generation_lookup",
        "range_violations",
        "typed_conversion",
    ],
)
def test_row_level_queries_avoid_shuffles_range_joins_and_python_udfs(plan_of, name):
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python", plan_of(name))


def test_overall_power_rank_avoids_sort_and_shuffle(plan_of):
    assert not re.search(r"\bExchange|Window|Sort", plan_of("overall_power_rank"))


def test_power_by_type_reads_six_fact_columns_once(plan_of):
    plan = plan_of("power_by_type")
    assert get_scanned_columns(plan) == [
        {"type_1_id", "type_2_id", "attack", "defense", "speed", "stat_total"},
        {"type_id", "type_name"},
    ]
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "above_average",
        "approx_hot_keys",
        "check_domain",
        "check_foreign_key",
        "check_primary_key",
        "daily_quality_trend",
        "duplicate_groups",
        "duplicate_rows",
        "model_consistency_audit",
        "staging_model_diff",
        "top_with_types",
        "typed_conversion",
    ],
)
def test_unused_flavor_text_column_is_pruned(plan_of, name):
    assert "flavor_text" not in set().union(*get_scanned_columns(plan_of(name)))


def test_null_checks_are_pushed_down_to_scan(plan_of):
    assert (
        len(re.findall(r"PushedFilters: \[Or\(.*IsNull", plan_of("check_not_null")))
        == 3
    )


def test_matching_either_type_column_uses_equi_join(plan_of):
    assert not re.search("NestedLoop|Cartesian", plan_of("type_summary"))


def test_type_function_calls_reuse_exchange(plan_of):
    assert "ReusedExchange" in plan_of("type_summary_function", run=True)


def test_colocated_tables_are_joined_without_a_shuffle(
    spark, warehouse, as_on_a_cluster, capsys
):
    rows = {
        CREATURES: [make_creature(1)],
        FACTS: [fact(1)],
        CREATURE_ABILITY_BRIDGE: [make_link(1, 1), make_link(1, 2)],
    }
    warehouse.replace(make_star_schema(spark, rows).frames())
    star = colocate_by_creature(warehouse, buckets=4)
    link_counts = star[CREATURE_ABILITY_BRIDGE].groupBy("creature_id").count()
    joined = (
        star[CREATURES]
        .join(star[FACTS], "creature_id")
        .join(link_counts, "creature_id")
    )
    joined.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted(joined, "name", "stat_total", "count") == [
        ("creature-1", 300, 2)
    ]


def test_fact_lookups_prune_partitions(plan_of):
    filters = re.findall(r"PartitionFilters: (.*)", plan_of("fact_layout_lookup"))
    pruning_columns = [set(re.findall(r"(\w+)#\d+L = \d+", text)) for text in filters]
    assert pruning_columns == [
        {"generation_id"},
        {"type_1_id"},
        {"generation_id", "type_1_id"},
    ]


def test_bridge_lookups_prune_partitions_and_row_groups(plan_of):
    plan = plan_of("bridge_layout_lookup")
    assert len(re.findall(r"PartitionFilters: .*shelf#\d+ = \d+", plan)) == 2
    assert len(re.findall(r"PushedFilters: .*EqualTo\(ability_id", plan)) == 2


def test_rule_report_scans_fact_table_three_times(plan_of):
    assert (
        len(re.findall(rf"Location: .*{FACTS.name}", plan_of("model_rule_report"))) == 3
    )


def test_landing_shuffles_and_validates_each_record_once(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(csv_files, "materialize", lambda df, label: df)
    validated_df = csv_files.validate_records(
        read_table(spark, sample_dir, CSV_RECORDS), 31
    )
    plan = get_physical_plan(validated_df).toString()
    assert plan.count("Exchange") == plan.count("FileScan") == plan.count("{30}") == 1


def test_staged_text_is_converted_once(spark, sample_dir, plan_of, capsys):
    tables = read_star_schema(spark, sample_dir)
    validated_df = modelling.screen(
        tables[STAGING], tables[GENERATIONS], Bands.read(tables[BANDS])
    )
    validated_df.explain("formatted")
    validation_regex_count = capsys.readouterr().out.count("RLIKE")
    assert 0 < plan_of("quarantine_summary").count("RLIKE") <= validation_regex_count
    for result_df in modelling.validate_creatures(tables[STAGING]):
        assert STAGING.name not in "".join(result_df.inputFiles())


def test_latest_records_join_on_key_without_extra_shuffle(spark, as_on_a_cluster):
    revisions = make_df(
        spark, "version int, id long", [(1, 0), (2, 0), (1, 1), (3, None)]
    )
    joined = newest(revisions, ["id"], ["version"]).join(spark.range(2), "id", "left")
    assert get_physical_plan(joined).toString().count("Exchange") == 2
    assert collect_sorted(joined) == [(0, 2), (1, 1), (None, 3)]


def test_merge_does_not_shuffle_flavor_text(
    spark, warehouse, monkeypatch, request, capsys
):
    num_rows = 10_000
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    warehouse.replace(
        make_star_schema(
            spark, {CREATURES: [make_creature(1)], FACTS: [fact(1)]}
        ).frames()
    )
    delivery = make_df(
        spark,
        STAGING,
        [make_staged_row(n + 1, flavor_text=f"text {n}") for n in range(num_rows)],
    )
    get_writer = type(delivery).write.fget

    def explain_and_get_writer(df):
        df.explain("formatted")
        return get_writer(df)

    monkeypatch.setattr(type(delivery), "write", property(explain_and_get_writer))
    # The lookup tables fit under this broadcast threshold, but the delivery's keys do not.
    spark.conf.set(threshold_key, "20k")
    request.addfinalizer(lambda: spark.conf.unset(threshold_key))
    merging.merge_delivery(warehouse, delivery)

    plans = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans)
    assert shuffle_inputs and not any(
        "flavor_text" in columns for columns in shuffle_inputs
    )
    assert "Bucketed: true" in plans
    assert collect_sorted(warehouse.read(CREATURES), "creature_id", "flavor_text") == [
        (1, "text 0"),
        *((n + 2, f"text {n}") for n in range(1, num_rows)),
    ]


def test_published_model_preserves_data_skipping_after_writes(spark, warehouse):
    def make_facts_df(ids):
        partition_columns = {
            "generation_id": ids.id % 3 + 1,
            "type_1_id": ids.id % 4 + 1,
        }
        df = ids.join(make_star_schema(spark, {FACTS: [fact(1)]})[FACTS])
        return df.withColumns(
            {"stat_id": ids.id, "creature_id": ids.id, **partition_columns}
        )

    def make_model_tables(ids):
        bridge_df = ids.selectExpr(
            "id AS creature_id", "id % 50 AS ability_id", "false AS is_hidden"
        )
        return {FACTS: make_facts_df(ids), CREATURE_ABILITY_BRIDGE: bridge_df}

    def assert_lookups_skip_data():
        for table, key in (
            (FACTS, "generation_id"),
            (FACTS, "type_1_id"),
            (CREATURE_ABILITY_BRIDGE, "ability_id"),
        ):
            unfiltered_df = spark.sql(
                f"SELECT creature_id, {key} FROM {warehouse.qualified(table)}"
            )
            total_files, total_rows = get_scan_metrics(unfiltered_df)
            scanned_files, scanned_rows = get_scan_metrics(
                unfiltered_df.filter(f"{key} = 2")
            )
            assert 0 < scanned_rows < 0.4 * total_rows
            assert table is CREATURE_ABILITY_BRIDGE or scanned_files < total_files / 2

    warehouse.replace(make_model_tables(spark.range(600)))
    assert_lookups_skip_data()
    warehouse.append(make_model_tables(spark.range(600, 1800)))
    assert_lookups_skip_data()
    maintenance.merge_stats(
        warehouse, make_facts_df(spark.range(5)).withColumnRenamed("id", "offer_id")
    )
    assert_lookups_skip_data()
    maintenance.repair_bands(warehouse, make_star_schema(spark, {})[BANDS])
    assert_lookups_skip_data()


def test_listing_many_fact_partitions_runs_at_most_one_job(spark, warehouse):
    facts = (fact(n, type_1_id=n % 40, generation_id=n // 40) for n in range(120))
    warehouse.replace({FACTS: make_star_schema(spark, {FACTS: facts})[FACTS]})
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    assert len(warehouse.stored(FACTS).inputFiles()) == 120
    assert len(set(tracker.getJobIdsForGroup()) - job_ids_before) <= 1


def test_skewed_generation_partition_is_written_by_multiple_tasks(spark, warehouse):
    warehouse.replace(
        {FACTS: make_star_schema(spark, {FACTS: map(fact, range(100))})[FACTS]}
    )
    assert len(warehouse.read(FACTS).inputFiles()) > 4
