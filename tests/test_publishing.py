"""Tests for the tables, views and function published to the SQL catalog."""

from pathlib import Path

import pytest

from starmart.model import ANALYSIS_LAYER, FACTS, LAYERS, STAGING, WAREHOUSE_TABLES
from starmart.plans import publishing, reports
from tests.support import (
    fact,
    make_df,
    collect_sorted,
    make_staged_row,
    make_star_schema,
)


def publish_everything(warehouse, facts):
    spark = warehouse.spark
    model_dfs = make_star_schema(spark, {FACTS: facts}).frames()
    publishing.replace_published_tables(
        warehouse, {**model_dfs, STAGING: make_df(spark, STAGING, [make_staged_row(1)])}
    )
    publishing.publish_analyses(warehouse)


def test_republishing_replaces_catalog_objects_and_keeps_descriptions(spark, warehouse):
    publish_everything(warehouse, [fact(1), fact(2)])
    publish_everything(warehouse, [fact(3)])

    descriptions = {
        (layer, entry.name): entry.description
        for layer in LAYERS
        for entry in spark.catalog.listTables(warehouse.layer(layer))
    }
    assert descriptions == {
        **{(table.layer, table.name): table.description for table in WAREHOUSE_TABLES},
        **{
            (ANALYSIS_LAYER, name): text for name, (_, text) in publishing.VIEWS.items()
        },
    }
    assert all(
        warehouse.read(table).schema == table.schema for table in WAREHOUSE_TABLES
    )
    assert collect_sorted(warehouse.read(FACTS), "creature_id") == [(3,)]


def test_reopening_restores_views_and_function_without_writing_files(spark, warehouse):
    def get_file_mtimes():
        paths = Path(warehouse.root.removeprefix("file:")).rglob("*")
        return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}

    publish_everything(warehouse, [fact(1, type_1_id=2)])
    before = get_file_mtimes()
    for _ in range(2):
        reopened = publishing.open_warehouse(
            spark, warehouse.root, f"new_{warehouse.prefix}"
        )
    assert collect_sorted(
        publishing.read_view(reopened, "power_by_type"), "type_name"
    ) == [("Ember",)]
    assert publishing.call_type_function(reopened, "ember").first().creatures == 1
    assert get_file_mtimes() == before


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.qualified(FACTS))
    with pytest.raises(ValueError, match="could lose data"):
        publishing.drop_objects(warehouse)
    assert spark.table(warehouse.qualified(FACTS)).count() == 3


def test_views_and_function_reflect_fact_table_changes(spark, warehouse):
    def assert_up_to_date(dragon_count):
        star = warehouse.star()
        for name in publishing.VIEWS:
            view = publishing.read_view(warehouse, name)
            assert collect_sorted(view) == collect_sorted(reports.REPORTS[name](star))
        summary = publishing.call_type_function(warehouse, "DRAGON")
        assert collect_sorted(summary, "type_name", "creatures") == [
            ("DRAGON", dragon_count)
        ]

    publish_everything(warehouse, [fact(1)])
    assert_up_to_date(dragon_count=0)
    warehouse.append(
        {FACTS: make_df(spark, FACTS, [fact(2, type_1_id=3, type_2_id=4)])}
    )
    assert_up_to_date(dragon_count=2)
    warehouse.replace(
        {FACTS: make_df(spark, FACTS, [fact(3, type_1_id=3, type_2_id=3)])}
    )
    assert_up_to_date(dragon_count=1)

    assert spark.catalog.currentDatabase() == "default"
    assert (
        publishing.call_type_function(warehouse, "it's {x}").first().type_name
        == "it's {x}"
    )
