"""Ingest CSV deliveries, then rebuild and publish the star schema."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.frames import row_counts, union_all, union_with_label
from starmart.functions.logic import timestamp_ntz_literal
from starmart.model import (
    BANDS,
    CSV_RECORDS,
    CORRUPT_RECORDS,
    FACTS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    MODEL_TABLES,
    STAGED_COLUMNS,
    STAGING,
    TYPES,
    WAREHOUSE_TABLES,
)
from starmart.plans import access_paths, landing, maintenance, publishing
from starmart.plans.full_run import run_full_pipeline
from starmart.plans.modelling import reconstruct_creatures
from starmart.plans.refresh import Refresh
from starmart.queries.inputs import (
    LOAD_TIME,
    create_output,
    copy_to_new_warehouse,
    tables_to_copy,
)
from starmart.sources.csv_files import Delivery, read_csv_records
from starmart.sources.scratch import materialize, temporary_folder
from starmart.sources.tables import read_on_all_cores, read_star_schema, read_table
from starmart.sources.warehouse import Warehouse

TYPE_ARGUMENTS = ("Dragon", "dRaGoN", "ÉTER", " Dragon", "Nothing", None)


def csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV records into staging as strings, with a row ID and load timestamp."""
    return landing.land_delivery(
        Warehouse.for_run(spark, "landing"), _read_delivery(spark, data_dir), LOAD_TIME
    )


def staging_append(
    spark: SparkSession, data_dir: str, second_delivery: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Append three daily CSV batches to staging, skipping records that were already ingested."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "append", STAGING)
    records = read_table(spark, data_dir, CSV_RECORDS)
    initial_batch = records.filter(
        col("delivered_at") < timestamp_ntz_literal(second_delivery)
    )
    for day_offset, batch in enumerate(
        (initial_batch, records, read_table(spark, data_dir, CORRUPT_RECORDS))
    ):
        landing.append(warehouse, batch, LOAD_TIME + timedelta(days=day_offset))
    return warehouse.read(STAGING)


def full_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging, modelling, audit and reporting steps from CSV and return power by type."""
    seeds = read_star_schema(spark, data_dir)
    warehouse = Warehouse.for_run(spark, "full-run")
    return run_full_pipeline(
        warehouse, _read_delivery(spark, data_dir), seeds[GENERATIONS], seeds[BANDS]
    )


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the star schema from staging, then join it back into creature rows."""
    return reconstruct_creatures(
        _create_refresh(Warehouse.for_run(spark, "rebuild"), data_dir).run()
    )


def rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh after the dimension load, resume from storage and return row counts."""
    warehouse = Warehouse.for_run(spark, "rebuild")
    interrupted_refresh = _create_refresh(warehouse, data_dir)
    interrupted_refresh.build_dimensions(interrupted_refresh.screen())

    reopened = Warehouse.open(spark, warehouse.root, warehouse.prefix)
    _create_refresh(reopened, data_dir).run()
    return row_counts(
        {table.name: reopened.read(table) for table in MODEL_TABLES}, "table_name"
    )


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight documented tables to their layers and count non-null values per column."""
    warehouse = Warehouse.for_run(spark, "layers")
    publishing.replace_published_tables(
        warehouse, tables_to_copy(spark, data_dir, *WAREHOUSE_TABLES)
    )
    return publishing.column_inventory(warehouse)


def publish_views(
    spark: SparkSession, data_dir: str, second_load: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Publish the two summary views and read them before and after an incremental fact load."""
    star = read_star_schema(spark, data_dir)
    warehouse = Warehouse.for_run(spark, "views")
    is_initial_load = col("loaded_at") < timestamp_ntz_literal(second_load)
    warehouse.replace(
        {
            FACTS: star[FACTS].filter(is_initial_load),
            TYPES: star[TYPES],
            GENERATIONS: star[GENERATIONS],
        }
    )
    publishing.publish_views(warehouse)
    before_append = materialize(_read_views(warehouse, "view_name"), "views")
    warehouse.append({FACTS: star[FACTS].filter(~is_initial_load)})
    return union_with_label(
        {"before": before_append, "after": _read_views(warehouse, "view_name")}, "stage"
    )


def type_summary_function(
    spark: SparkSession,
    data_dir: str,
    arguments: tuple[str | None, ...] = TYPE_ARGUMENTS,
) -> DataFrame:
    """Publish the type summary as a SQL table function and call it with each argument."""
    warehouse = copy_to_new_warehouse(spark, data_dir, "function", FACTS, TYPES)
    publishing.publish_type_function(warehouse)
    results = (
        publishing.call_type_function(warehouse, argument) for argument in arguments
    )
    return union_with_label(dict(enumerate(results, start=1)), "call_no")


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse, reopen it using only its stored files and query every object by name."""
    original = copy_to_new_warehouse(spark, data_dir, "reopen", *WAREHOUSE_TABLES)
    publishing.publish_analyses(original)
    publishing.drop_objects(original)

    # Sessions share a catalog, so a new prefix is needed for the layers to start unregistered too.
    warehouse = publishing.open_warehouse(
        spark, original.root, f"reopened_{original.prefix}"
    )
    table_counts = row_counts(
        {t.name: warehouse.read(t) for t in WAREHOUSE_TABLES}, "object_name"
    )
    summaries = _select_member_summary(
        publishing.call_type_function_for_all(warehouse), "type_name"
    )
    results = [
        _read_views(warehouse, "object_name"),
        union_with_label({publishing.TYPE_FUNCTION: summaries}, "object_name"),
        table_counts.withColumnRenamed("total_rows", "creatures"),
    ]
    return union_all(results).withColumnRenamed("creatures", "counted")


def access_path_upkeep(
    spark: SparkSession,
    data_dir: str,
    second_load: datetime = datetime(2024, 1, 1),
    generation: str = "Gen III",
    primary_type: str = "Dragon",
) -> DataFrame:
    """Publish, append to and update the model, then look up facts by generation, type and ability."""
    star = read_star_schema(spark, data_dir)
    warehouse = Warehouse.for_run(spark, "access-paths")
    initial_filters = {
        FACTS: col("loaded_at") < timestamp_ntz_literal(second_load),
        CREATURE_ABILITY_BRIDGE: ~col("is_hidden"),
    }
    warehouse.replace(
        star.frames()
        | {t: star[t].filter(predicate) for t, predicate in initial_filters.items()}
    )
    warehouse.append(
        {t: star[t].filter(~predicate) for t, predicate in initial_filters.items()}
    )
    maintenance.repair_bands(warehouse, warehouse.read(BANDS))
    most_common_ability_id, _ = access_paths.most_and_least_common_abilities(
        warehouse.read(CREATURE_ABILITY_BRIDGE)
    )
    return access_paths.look_up_facts(
        warehouse, generation, primary_type, most_common_ability_id
    )


def fact_layout_lookup(
    spark: SparkSession,
    data_dir: str,
    generation: str = "Gen III",
    primary_type: str = "Dragon",
) -> DataFrame:
    """Write facts partitioned by generation and primary type, then filter on each key and on both."""
    star = read_star_schema(spark, data_dir)
    partitioned_facts = access_paths.write_partitioned_facts(
        star[FACTS], create_output(spark, "fact-layout")
    )
    partitioned_facts = partitioned_facts.select(
        "stat_id", "creature_id", "generation_id", "type_1_id", "stat_total"
    )
    generation_filter = access_paths.matches_dimension_member(
        "generation_id", star[GENERATIONS], generation
    )
    type_filter = access_paths.matches_dimension_member(
        "type_1_id", star[TYPES], primary_type
    )
    lookups = {
        "generation": generation_filter,
        "type": type_filter,
        "both": generation_filter & type_filter,
    }
    return union_with_label(
        {
            name: partitioned_facts.filter(predicate)
            for name, predicate in lookups.items()
        },
        "lookup",
    )


def bridge_layout_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table sharded by ability, then look up the most and least common abilities."""
    links = read_table(spark, data_dir, CREATURE_ABILITY_BRIDGE)
    sharded_links = access_paths.write_sharded_links(
        links, create_output(spark, "bridge-layout")
    )
    lookups = zip(
        ("commonest", "rarest"),
        access_paths.most_and_least_common_abilities(sharded_links),
    )
    results = {
        name: access_paths.filter_links_by_ability(sharded_links, ability_id)
        for name, ability_id in lookups
    }
    return union_with_label(results, "lookup")


def _read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    folder = f"{temporary_folder(spark, 'delivery')}/csv"
    return read_csv_records(
        read_table(spark, data_dir, CSV_RECORDS), STAGED_COLUMNS, folder
    )


def _select_member_summary(summary: DataFrame, member_column: str) -> DataFrame:
    return summary.select(
        col(member_column).alias("member_name"), "creatures", "mean_total"
    )


def _read_views(warehouse: Warehouse, label: str) -> DataFrame:
    member_columns = {
        "power_by_type": "type_name",
        "power_by_generation": "generation_name",
    }
    summaries = {
        view: _select_member_summary(publishing.read_view(warehouse, view), column)
        for view, column in member_columns.items()
    }
    return union_with_label(summaries, label)


def _create_refresh(warehouse: Warehouse, data_dir: str) -> Refresh:
    staging = read_on_all_cores(warehouse.spark, data_dir, STAGING)
    seeds = read_star_schema(warehouse.spark, data_dir)
    return Refresh(
        warehouse, staging, seeds[GENERATIONS], seeds[BANDS], load_time=LOAD_TIME
    )
