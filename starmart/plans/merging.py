"""Incrementally merge a staged delivery into the published star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    monotonically_increasing_id,
    when,
)

from starmart.concurrency import run_concurrently
from starmart.frames import estimate_num_partitions, union_all
from starmart.functions.logic import first_matching_label
from starmart.model import (
    ABILITIES,
    BANDS,
    CREATURES,
    FACTS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    NATURAL_KEY,
    STAGING,
    TYPES,
    Star,
)
from starmart.operators.bands import Bands
from starmart.operators.constraints import validate_tables
from starmart.operators.dimensions import get_max_id, merge_dimension
from starmart.operators.numbering import number_rows
from starmart.operators.screening import invalid_rows, materialize_validated, valid_rows
from starmart.operators.upsert import ACTION, INSERTED, KEPT, UPDATED, newest
from starmart.plans import modelling
from starmart.plans.refresh import RefreshValidationError
from starmart.sources.scratch import BucketSpec, materialize, materialize_in_buckets
from starmart.sources.warehouse import Warehouse
from starmart.spec import Table

# Uniquely identifies each validated row, even if a delivery contains duplicate raw_id values.
_ROW = "_row"


def merge_delivery(
    warehouse: Warehouse, staging: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Upsert the staged creatures and publish all changes atomically.

    Valid rows are deduplicated by natural key (catalogue number and name), keeping the latest. Each
    reuses the surrogate keys of the matching stored creature (the highest id if several match) and
    replaces its fact and bridge rows. Invalid rows are quarantined. The merge fails if it increases
    the violation count of any constraint. Returns each upserted row's ``creature_id`` and ``action``.

    Deduplication and key assignment use only the identifying columns. The keys are then joined back
    to the validated rows with a bucketed join, which avoids shuffling the wide rows.
    """
    star = warehouse.star()
    validated_df = modelling.screen(
        staging, star[GENERATIONS], Bands.read(star[BANDS]), load_time
    )
    bucket_spec = BucketSpec(estimate_num_partitions(staging.select("raw_id")), _ROW)
    validated_df = materialize_validated(
        validated_df.withColumn(_ROW, monotonically_increasing_id()), bucket_spec
    )
    valid_df = valid_rows(validated_df)
    keys = _assign_keys(
        newest(valid_df.select(*NATURAL_KEY, "raw_id", _ROW), NATURAL_KEY, ["raw_id"]),
        star,
    )
    keys = materialize_in_buckets(keys, "keys", bucket_spec)
    latest_df = valid_df.join(keys, _ROW)
    replaced_ids = _replaced_ids(keys, star)

    types, abilities = run_concurrently(
        warehouse.spark,
        lambda: merge_dimension(
            star[TYPES], modelling.extract_type_names(latest_df), "type_id"
        ),
        lambda: merge_dimension(
            star[ABILITIES], modelling.extract_ability_names(latest_df), "ability_id"
        ),
    )
    upserts = {
        CREATURES: latest_df.withColumnRenamed("raw_id", "source_raw_id"),
        FACTS: modelling.with_type_ids(latest_df, types),
        CREATURE_ABILITY_BRIDGE: modelling.build_link_rows(
            latest_df.withColumn("raw_id", col("creature_id")), abilities
        ),
    }

    def merge_table(table: Table) -> DataFrame:
        unchanged_df = star[table].join(replaced_ids, "creature_id", "anti")
        return unchanged_df.unionByName(upserts[table].select(table.columns))

    merged_tables = {TYPES: types, ABILITIES: abilities} | {
        table: merge_table(table) for table in upserts
    }
    prepared_paths = warehouse.prepare(merged_tables)
    _raise_on_new_violations(star, warehouse.star(prepared_paths))
    warehouse.quarantine(STAGING).write(invalid_rows(validated_df))
    warehouse.publish(prepared_paths)
    return keys.select("creature_id", ACTION)


def build_merge_report(star: Star, actions: DataFrame) -> DataFrame:
    """Return every creature in the merged model with its joined attributes and merge action."""
    ability_counts = (
        star[CREATURE_ABILITY_BRIDGE]
        .groupBy("creature_id")
        .agg(count("*").alias("ability_count"))
    )
    return (
        star[CREATURES]
        .join(actions, "creature_id", "left")
        .join(modelling.facts_with_dimension_names(star), "creature_id", "left")
        .join(ability_counts, "creature_id", "left")
        .fillna({ACTION: KEPT, "ability_count": 0})
        .select(
            "source_raw_id",
            "creature_id",
            when(col(ACTION) != INSERTED, col("creature_id")).alias("stored_id"),
            *(
                ACTION,
                *NATURAL_KEY,
                "habitat",
                "type_1",
                "type_2",
                "generation_name",
                "band_name",
            ),
            *("hp", "stat_total", "ability_count"),
        )
    )


def _assign_keys(latest_df: DataFrame, star: Star) -> DataFrame:
    """Assign ``creature_id``, ``stat_id`` and ``action``; new ids exceed the current maximum."""
    facts = star[FACTS].groupBy("creature_id").agg(F.max("stat_id").alias("stat_id"))
    creatures = star[CREATURES].join(facts, "creature_id", "left")
    stored_keys = creatures.groupBy(*NATURAL_KEY).agg(
        F.max("creature_id").alias("stored_id"),
        max_by("stat_id", "creature_id").alias("stored_stat_id"),
    )
    joined_df = latest_df.join(stored_keys, list(NATURAL_KEY), "left").drop(
        *NATURAL_KEY
    )

    def resolve_surrogate_key(table: Table, stored_id_column: str) -> Column:
        return coalesce(
            stored_id_column,
            col("serial") + get_max_id(star[table], *table.primary_key),
        )

    return number_rows(joined_df, ["raw_id"], "serial").select(
        _ROW,
        resolve_surrogate_key(CREATURES, "stored_id").alias("creature_id"),
        resolve_surrogate_key(FACTS, "stored_stat_id").alias("stat_id"),
        first_matching_label({INSERTED: isnull("stored_id")}, otherwise=UPDATED).alias(
            ACTION
        ),
    )


def _replaced_ids(keys: DataFrame, star: Star) -> DataFrame:
    """Return the upserted ids that may match stored rows. Spark can broadcast a small result."""
    stored_ids = union_all(
        star[table].select("creature_id")
        for table in (CREATURES, FACTS, CREATURE_ABILITY_BRIDGE)
    )
    may_exist = col("creature_id") <= get_max_id(stored_ids, "creature_id")
    return materialize(keys.select("creature_id").filter(may_exist), "replaced")


def _raise_on_new_violations(before: Star, after: Star) -> None:
    violations = validate_tables(after.frames()).breaches
    if violations and (
        new_violations := violations - validate_tables(before.frames()).breaches
    ):
        raise RefreshValidationError(
            f"The delivery would break rules: {'; '.join(sorted(new_violations))}"
        )
