"""Lookups on the published model, and copies of its large tables optimized for lookups and joins."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starmart.concurrency import map_concurrently
from starmart.frames import collect_bounded, union_with_label
from starmart.model import (
    BANDS,
    CREATURES,
    FACTS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    TYPES,
    Star,
)
from starmart.sources.layout import shard_id, write_bucketed, write_clustered
from starmart.sources.snapshots import Snapshots
from starmart.sources.warehouse import Warehouse
from starmart.spec import Table

ABILITY_SHARDS = 16
MAX_NAME_MATCHES = 1_000


def look_up_facts(
    warehouse: Warehouse, generation: str, primary_type: str, ability_id: int | None
) -> DataFrame:
    """Look up facts by generation, by primary type and by ability, labelling each in ``lookup``.

    Queries the published tables with SQL. Names are resolved to ids first, since a literal id
    guarantees partition and file pruning.
    """
    sql = warehouse.spark.sql
    qualify = warehouse.qualified

    def resolve_ids(table: Table, name: str) -> str:
        id_col, name_col = table.columns[:2]
        members = sql(
            f"SELECT {id_col} FROM {qualify(table)} WHERE {name_col} = ?", [name]
        )
        matches = collect_bounded(members, MAX_NAME_MATCHES, f"members called {name}")
        return ", ".join(f"{row[id_col]}L" for row in matches) or "NULL"

    ability_subquery = f"SELECT creature_id FROM {qualify(CREATURE_ABILITY_BRIDGE)} WHERE ability_id = :ability"
    conditions = {
        "generation": f"generation_id IN ({resolve_ids(GENERATIONS, generation)})",
        "type": f"type_1_id IN ({resolve_ids(TYPES, primary_type)})",
        "ability": f"creature_id IN ({ability_subquery})",
    }
    query = f"""
        SELECT stat_id, creature_id, name, band_name, stat_total FROM {qualify(FACTS)}
        LEFT JOIN {qualify(CREATURES)} USING (creature_id)
        LEFT JOIN {qualify(BANDS)} USING (band_id)
    """
    results = {
        lookup: sql(f"{query} WHERE {condition}", {"ability": ability_id})
        for lookup, condition in conditions.items()
    }
    return union_with_label(results, "lookup")


def colocate_by_creature(warehouse: Warehouse, buckets: int) -> Star:
    """Copy the published model, bucketing creatures, facts and the bridge for shuffle-free joins.

    This costs one shuffle per table, so it is worthwhile before several analyses that join them.
    """
    star = warehouse.star()
    suffix = f"by_creature_{uuid.uuid4().hex[:8]}"

    def write_table(table: Table) -> DataFrame:
        name = f"{warehouse.qualified(table)}_{suffix}"
        path = warehouse.output("layouts", suffix, table.name).next_path()
        return write_bucketed(star[table], name, path, "creature_id", buckets)

    return Star.of(
        star.frames()
        | map_concurrently(
            warehouse.spark, write_table, (CREATURES, FACTS, CREATURE_ABILITY_BRIDGE)
        )
    )


def write_partitioned_facts(facts: DataFrame, target: Snapshots) -> DataFrame:
    """Write the facts partitioned by generation and primary type, to allow pruning on either."""
    return write_clustered(
        facts, target, folders=["generation_id", "type_1_id"], order=["stat_id"]
    )


def matches_dimension_member(key: str, dimension: DataFrame, name: str) -> Column:
    """Return whether ``key`` is the id of the member with that unique name; false if none exists.

    The first two columns of ``dimension`` must be its id and name. The id is resolved eagerly,
    because a literal guarantees partition pruning.
    """
    member = dimension.filter(col(dimension.columns[1]) == name).first()
    return col(key) == member[0] if member else lit(False)


def write_sharded_links(links: DataFrame, target: Snapshots) -> DataFrame:
    """Write the links to a fixed number of shards, sorted by ability."""
    sharded = links.withColumn("shelf", shard_id(col("ability_id"), ABILITY_SHARDS))
    return write_clustered(
        sharded, target, folders=["shelf"], order=["ability_id", "creature_id"]
    )


def filter_links_by_ability(
    sharded_links: DataFrame, ability_id: int | None
) -> DataFrame:
    """Return the links for one ability, reading only the relevant part of its shard."""
    ability_literal = lit(ability_id).cast("long")
    return (
        sharded_links.filter(col("shelf") == shard_id(ability_literal, ABILITY_SHARDS))
        .filter(col("ability_id") == ability_literal)
        .select("ability_id", "creature_id", "is_hidden")
    )


def most_and_least_common_abilities(links: DataFrame) -> list[int | None]:
    """Return the ability ids with the most and the fewest links, breaking ties by lowest id."""
    counts = links.groupBy("ability_id").count()
    least_common = F.min(struct("count", "ability_id"))
    most_common = F.min(struct((-col("count")).alias("lag"), "ability_id"))
    return list(
        counts.agg(most_common["ability_id"], least_common["ability_id"]).first()
    )
