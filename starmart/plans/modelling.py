"""Transform raw staging strings into star schema rows.

Apart from finding the distinct types and abilities, all transformations are row-level: a creature
and its fact take their key from the staging row, and names are looked up in small dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from starmart.frames import union_with_label
from starmart.functions.conversion import to_integer
from starmart.functions.logic import any_of, first_matching_label
from starmart.functions.text import (
    has_item_longer_than,
    is_blank,
    split_list,
    trim_to_null,
)
from starmart.model import (
    ABILITIES,
    BANDS,
    CREATURES,
    FACTS,
    FLAGS,
    GENERATIONS,
    INCOMING_TABLES,
    CREATURE_ABILITY_BRIDGE,
    MEASURES,
    INCOMING_ROW_ID,
    SIZES,
    STAGED_COLUMNS,
    STAGING,
    STATS,
    TYPE_SLOTS,
    TYPES,
    Star,
)
from starmart.operators.bands import Bands
from starmart.operators.dimensions import lookup_dimension
from starmart.operators.screening import (
    convert_columns,
    domain_errors,
    invalid_rows,
    original,
    validate_rows,
    materialize_validated,
    valid_rows,
    with_defaults,
)
from starmart.spec import Table

_TYPE_NAME = TYPES.field("type_name")
_ABILITY_NAME = ABILITIES.field("ability_name")

# Map each staging column to its target model field.
CREATURE_FIELD_MAP = {
    field.name: field for field in CREATURES.fields if field.name in STAGED_COLUMNS
}
MEASURE_FIELD_MAP = dict(
    zip((*STATS, "base_stat_total", *SIZES), map(FACTS.field, MEASURES))
)
NAME_FIELD_MAP = {
    "type_1": replace(_TYPE_NAME, name="type_1"),
    "type_2": replace(_TYPE_NAME, name="type_2", required=False),
    "generation": replace(GENERATIONS.field("generation_name"), name="generation"),
    "hidden_ability": replace(_ABILITY_NAME, name="hidden_ability", required=False),
}
FIELD_MAP = CREATURE_FIELD_MAP | MEASURE_FIELD_MAP | NAME_FIELD_MAP


def apply_defaults(
    staging: DataFrame,
    incoming: Mapping[Table, DataFrame],
    load_time: datetime | None = None,
) -> DataFrame:
    """Apply defaults to every staging and incoming row, and return the columns that have one.

    All missing timestamps get the same load time, which defaults to the current time.
    """
    load_time = load_time or datetime.now()

    def fill_defaults(df: DataFrame, id_column: str, target: Table) -> DataFrame:
        default_columns = (field.name for field in target.fields if field.default)
        return with_defaults(df, target, load_time).select(
            col(id_column).alias("row_id"), *default_columns
        )

    tables = {
        INCOMING_TABLES[t].name: fill_defaults(df, INCOMING_ROW_ID, t)
        for t, df in incoming.items()
    }
    tables[STAGING.name] = fill_defaults(staging, "raw_id", STAGING)
    return union_with_label(tables, "table_name")


def cast_staging_rows(staging: DataFrame) -> DataFrame:
    """Cast each staging row's catalog number, name, measures and flags, counting ``failed_values``.

    A blank flag becomes false, while a value that fails to cast becomes null.
    """
    field_map = {
        name: FIELD_MAP[name]
        for name in ("catalog_number", "name", *MEASURE_FIELD_MAP, *FLAGS)
    }
    errors = domain_errors(
        {name: field_map[name] for name in field_map if name != "name"}
    )
    error_count = sum(error.isNotNull().cast("int") for error in errors.values())
    flags = {
        flag: coalesce(flag, when(is_blank(original(flag)), False)) for flag in FLAGS
    }
    return (
        convert_columns(staging, field_map, keep=["raw_id"])
        .withColumns({**flags, "failed_values": error_count})
        .select(
            "raw_id", *(field.name for field in field_map.values()), "failed_values"
        )
    )


def find_domain_violations(staging: DataFrame) -> DataFrame:
    """Return one row per staging value outside its model column's domain, with the ``problem``."""
    errors = domain_errors(FIELD_MAP) | {"abilities": _ability_length_error()}
    check_results = (
        struct(
            lit(name).alias("column_name"),
            error.alias("problem"),
            col(original(name)).alias("raw_value"),
        )
        for name, error in errors.items()
    )
    converted = convert_columns(staging, FIELD_MAP, keep=["raw_id", "abilities"])
    return converted.select("raw_id", inline(array(*check_results))).filter(
        isnotnull("problem")
    )


def resolve_generations(staging: DataFrame, generations: DataFrame) -> DataFrame:
    """Look up each staging row's generation ``label`` and return the match with a ``status``."""
    labels = staging.select("raw_id", trim_to_null("generation").alias("label"))
    resolved = lookup_dimension(
        labels, "label", generations, "generation_name", "generation_id", "main_region"
    )
    failures = {"missing": isnull("label"), "unknown": isnull("generation_id")}
    return resolved.withColumn(
        "status", first_matching_label(failures, otherwise="matched")
    )


def assign_bands(staging: DataFrame, band_table: DataFrame) -> DataFrame:
    """Assign each staging row to a band by its reported stat total. Raise if bands overlap."""
    bands = Bands.read(band_table)
    bands.refuse_overlap()
    totals = staging.select("raw_id", to_integer("base_stat_total").alias("stat_total"))
    return totals.withColumns(
        {"band_id": bands.id_of("stat_total"), "band_name": bands.name_of("stat_total")}
    )


def extract_type_names(df: DataFrame) -> DataFrame:
    """Return a ``type_name`` row for every valid value of ``type_1`` and ``type_2``."""
    name = explode(array(trim_to_null("type_1"), trim_to_null("type_2"))).alias(
        "type_name"
    )
    return df.select(name).filter(length("type_name") <= _TYPE_NAME.max_length)


def extract_ability_links(df: DataFrame) -> DataFrame:
    """Return (raw_id, ability_name, is_hidden) for each distinct valid ability of each row.

    An ability that is both listed and hidden yields one hidden link. Abilities are deduplicated
    within each row's array, which avoids a shuffle.
    """
    hidden = trim_to_null("hidden_ability")
    name = explode(array_union(split_list("abilities"), array(hidden))).alias(
        "ability_name"
    )
    return (
        df.select("raw_id", "hidden_ability", name)
        .filter(length("ability_name") <= _ABILITY_NAME.max_length)
        .select(
            "raw_id",
            "ability_name",
            equal_null("ability_name", hidden).alias("is_hidden"),
        )
    )


def extract_ability_names(df: DataFrame) -> DataFrame:
    """Return an ``ability_name`` row for every valid listed or hidden ability."""
    return extract_ability_links(df).select("ability_name")


def resolve_ability_links(df: DataFrame, abilities: DataFrame) -> DataFrame:
    """Return the links from :func:`extract_ability_links` with each ``ability_id`` looked up."""
    links = lookup_dimension(
        extract_ability_links(df),
        "ability_name",
        abilities,
        "ability_name",
        "ability_id",
    )
    return links.select("raw_id", "ability_name", "ability_id", "is_hidden")


def validate_creatures(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate only the creature columns, and return the dimension and the invalid rows."""
    converted = convert_columns(staging, CREATURE_FIELD_MAP, keep=["raw_id"])
    validated = materialize_validated(validate_rows(converted, CREATURE_FIELD_MAP))
    creatures = build_creature_rows(with_defaults(valid_rows(validated), CREATURES))
    id_offset = validated.select(greatest(1 - F.min("raw_id"), lit(0))).scalar()
    positive_id = col("creature_id") + id_offset
    return creatures.withColumn("creature_id", positive_id), invalid_rows(validated)


def build_candidate_facts(
    staging: DataFrame, star: Star, load_time: datetime | None = None
) -> DataFrame:
    """Build one fact per staging row, with dimension keys from ``star`` and ``lookup_failed``."""
    df = convert_columns(
        staging, MEASURE_FIELD_MAP | NAME_FIELD_MAP, keep=["raw_id", "loaded_at"]
    )
    df = with_type_ids(df, star[TYPES])
    df = _with_generation_and_band(df, star[GENERATIONS], Bands.read(star[BANDS]))
    lookup_failed = any_of(map(isnull, ("type_1_id", "generation_id", "band_id")))
    lookup_failed |= isnotnull("type_2") & isnull("type_2_id")
    return with_defaults(df, FACTS, load_time).select(
        "raw_id",
        *TYPE_SLOTS,
        "generation_id",
        "band_id",
        *MEASURES,
        "loaded_at",
        lookup_failed.alias("lookup_failed"),
    )


def screen(
    staging: DataFrame,
    generations: DataFrame,
    bands: Bands,
    load_time: datetime | None = None,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Cast staging rows for the whole model, apply defaults and list each row's violated rules.

    ``keep`` columns are computed from the raw strings and passed through; only invalid rows retain
    the raw strings. Materialize the result before filtering it, or each filter repeats the casts.
    """
    df = convert_columns(
        staging, FIELD_MAP, keep=["raw_id", "abilities", "loaded_at", *keep]
    )
    df = _with_generation_and_band(df, generations, bands)
    extra_checks = {
        "abilities": _ability_length_error(),
        "generation": when(isnull("generation_id"), "unknown"),
        "base_stat_total": when(
            bands.count_holding("stat_total") != 1, "not_in_one_band"
        ),
    }
    df = validate_rows(df, FIELD_MAP, extra_checks)
    return with_defaults(with_defaults(df, CREATURES), FACTS, load_time)


def build_creature_rows(valid_df: DataFrame) -> DataFrame:
    """Build creature dimension rows from rows that passed validation."""
    keys = {"creature_id": col("raw_id"), "source_raw_id": col("raw_id")}
    return valid_df.withColumns(keys).select(CREATURES.columns)


def build_fact_rows(valid_df: DataFrame, types: DataFrame) -> DataFrame:
    """Build fact rows from rows that passed validation."""
    keys = {"stat_id": col("raw_id"), "creature_id": col("raw_id")}
    return with_type_ids(valid_df, types).withColumns(keys).select(FACTS.columns)


def build_link_rows(valid_df: DataFrame, abilities: DataFrame) -> DataFrame:
    """Build creature-ability bridge rows from rows that passed validation."""
    links = resolve_ability_links(valid_df, abilities)
    return links.withColumnRenamed("raw_id", "creature_id").select(
        CREATURE_ABILITY_BRIDGE.columns
    )


def facts_with_dimension_names(star: Star) -> DataFrame:
    """Enrich every fact with ``type_1``, ``type_2``, ``generation_name`` and ``band_name``."""
    facts = lookup_dimension(
        star[FACTS], "type_1_id", star[TYPES], "type_id", type_1="type_name"
    )
    facts = lookup_dimension(
        facts, "type_2_id", star[TYPES], "type_id", type_2="type_name"
    )
    facts = lookup_dimension(facts, "band_id", star[BANDS], "band_id", "band_name")
    return lookup_dimension(
        facts, "generation_id", star[GENERATIONS], "generation_id", "generation_name"
    )


def reconstruct_creatures(star: Star) -> DataFrame:
    """Denormalize the star schema into one row per creature that has a fact."""
    ability_counts = star[CREATURE_ABILITY_BRIDGE].groupBy("creature_id").count()
    return (
        star[CREATURES]
        .join(facts_with_dimension_names(star), "creature_id")
        .join(ability_counts, "creature_id", "left")
        .select(
            "source_raw_id",
            "catalog_number",
            "name",
            "type_1",
            "type_2",
            "generation_name",
            "band_name",
            *MEASURES,
            coalesce("count", lit(0)).alias("ability_count"),
        )
    )


def with_type_ids(df: DataFrame, types: DataFrame) -> DataFrame:
    """Add the ids of the types named in ``type_1`` and ``type_2``."""
    df = lookup_dimension(df, "type_1", types, "type_name", type_1_id="type_id")
    return lookup_dimension(df, "type_2", types, "type_name", type_2_id="type_id")


def _ability_length_error() -> Column:
    return when(has_item_longer_than("abilities", _ABILITY_NAME.max_length), "too_long")


def _with_generation_and_band(
    df: DataFrame, generations: DataFrame, bands: Bands
) -> DataFrame:
    df = lookup_dimension(
        df, "generation", generations, "generation_name", "generation_id"
    )
    return df.withColumn("band_id", bands.id_of("stat_total"))
