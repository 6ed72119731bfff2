"""Table definitions for the creature catalogue: source feeds, staging and the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starmart.spec import Default, Field, Table

BIGINT = LongType()
BOOLEAN = BooleanType()
INT = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
TEXT = StringType()

RAW_LAYER = "carga"
MODEL_LAYER = "modelo"
ANALYSIS_LAYER = "analisis"
LAYERS = {
    RAW_LAYER: "Records as they were delivered, in unconverted text.",
    MODEL_LAYER: "The validated star schema.",
    ANALYSIS_LAYER: "Views and functions over the star schema.",
}

STATS = ("hp", "attack", "defense", "sp_attack", "sp_defense", "speed")
SIZES = ("height_m", "weight_kg")
MEASURES = (*STATS, "stat_total", *SIZES)
FLAGS = ("is_legendary", "is_mythical", "is_baby")
TYPE_SLOTS = ("type_1_id", "type_2_id")
NATURAL_KEY = ("catalog_number", "name")

# Source CSV columns, in file order.
STAGED_COLUMNS = (
    "catalog_number",
    "name",
    "type_1",
    "type_2",
    *STATS,
    "base_stat_total",
    *SIZES,
    "base_experience",
    "abilities",
    "hidden_ability",
    "generation",
    *FLAGS,
    "color",
    "shape",
    "egg_groups",
    "habitat",
    "growth_rate",
    "capture_rate",
    "base_happiness",
    "genus",
    "evolution_chain_id",
    "flavor_text",
    "sprite_url",
)

CSV_RECORDS = Table(
    name="csv_records",
    description="One record of a delivered CSV file; a retried upload lists it again.",
    primary_key=("file_name", "record_no"),
    fields=(
        Field("file_name", TEXT, required=True),
        Field("record_no", BIGINT, required=True),
        Field("body", TEXT, required=True),
        Field("delivered_at", TIMESTAMP_NTZ, required=True),
    ),
)

CORRUPT_RECORDS = replace(
    CSV_RECORDS,
    name="damaged_records",
    description="One record of a file damaged on its way.",
)

PROCESSED_RECORDS = Table(
    name="taken_records",
    layer=RAW_LAYER,
    description="One record that a load has landed or rejected, and that later loads skip.",
    primary_key=CSV_RECORDS.primary_key,
    fields=tuple(map(CSV_RECORDS.field, CSV_RECORDS.primary_key)),
)

REJECTED_RECORDS = Table(
    name="rejected_records",
    layer=RAW_LAYER,
    description="One malformed record in quarantine, as it was delivered.",
    primary_key=CSV_RECORDS.primary_key,
    fields=(
        *PROCESSED_RECORDS.fields,
        CSV_RECORDS.field("body"),
        Field("reason", TEXT, required=True),
    ),
)

STAGING = Table(
    name="stg_creature_raw",
    layer=RAW_LAYER,
    description="One landed record, kept as text so that it can be audited before conversion.",
    primary_key=("raw_id",),
    fields=(
        Field("raw_id", BIGINT, required=True),
        *(Field(name, TEXT) for name in STAGED_COLUMNS),
        Field("loaded_at", TIMESTAMP_NTZ, default=Default.LOAD_TIME),
    ),
)

CREATURES = Table(
    name="dim_creature",
    layer=MODEL_LAYER,
    description="One creature or form; the forms of a species share its catalogue number.",
    primary_key=("creature_id",),
    fields=(
        Field("creature_id", BIGINT, required=True),
        Field("source_raw_id", BIGINT, required=True, unique=True),
        Field("catalog_number", INT, required=True, check="catalog_number > 0"),
        Field("name", TEXT, required=True, max_length=120),
        *(Field(flag, BOOLEAN, required=True, default=Default.FALSE) for flag in FLAGS),
        Field("color", TEXT, max_length=50),
        Field("shape", TEXT, max_length=80),
        Field("egg_groups", TEXT, max_length=200),
        Field("habitat", TEXT, max_length=80),
        Field("growth_rate", TEXT, max_length=80),
        Field("genus", TEXT, max_length=120),
        Field("flavor_text", TEXT),
        Field("sprite_url", TEXT),
    ),
)

TYPES = Table(
    name="dim_type",
    layer=MODEL_LAYER,
    description="One type, which a creature can have in its primary or its secondary slot.",
    primary_key=("type_id",),
    grows=False,
    fields=(
        Field("type_id", BIGINT, required=True),
        Field("type_name", TEXT, required=True, unique=True, max_length=50),
    ),
)

GENERATIONS = Table(
    name="dim_generation",
    layer=MODEL_LAYER,
    description="One generation of the catalogue, with its main region.",
    primary_key=("generation_id",),
    grows=False,
    fields=(
        Field(
            "generation_id",
            BIGINT,
            required=True,
            check="generation_id BETWEEN 1 AND 9",
        ),
        Field("generation_name", TEXT, required=True, unique=True, max_length=30),
        Field("main_region", TEXT, required=True, max_length=50),
    ),
)

BANDS = Table(
    name="dim_power_band",
    layer=MODEL_LAYER,
    description="One power band, which holds the stat totals between its bounds, both included.",
    primary_key=("band_id",),
    grows=False,
    fields=(
        Field("band_id", BIGINT, required=True),
        Field("band_name", TEXT, required=True, unique=True, max_length=30),
        Field("stat_min", INT, required=True, check="stat_min >= 0"),
        Field("stat_max", INT, required=True, check="stat_max > stat_min"),
    ),
)

ABILITIES = Table(
    name="dim_ability",
    layer=MODEL_LAYER,
    description="One ability, whether creatures have it as a regular or as a hidden one.",
    primary_key=("ability_id",),
    grows=False,
    fields=(
        Field("ability_id", BIGINT, required=True),
        Field("ability_name", TEXT, required=True, unique=True, max_length=120),
    ),
)

FACTS = Table(
    name="fact_stats",
    layer=MODEL_LAYER,
    description="The stats, height and weight of one creature, keyed to its dimensions.",
    primary_key=("stat_id",),
    # Partition by type first: Spark runs a listing job for each directory with many subdirectories.
    partitioned_by=("type_1_id", "generation_id"),
    sorted_by=("stat_id",),
    fields=(
        Field("stat_id", BIGINT, required=True),
        Field("creature_id", BIGINT, required=True, unique=True, parent=CREATURES),
        Field("type_1_id", BIGINT, required=True, parent=TYPES),
        Field("type_2_id", BIGINT, parent=TYPES),
        Field("generation_id", BIGINT, required=True, parent=GENERATIONS),
        Field("band_id", BIGINT, required=True, parent=BANDS),
        Field("hp", INT, required=True, check="hp > 0"),
        *(Field(stat, INT, required=True, check=f"{stat} >= 0") for stat in STATS[1:]),
        Field("stat_total", INT, required=True, check="stat_total > 0"),
        Field("height_m", DecimalType(6, 2), check="height_m >= 0"),
        Field("weight_kg", DecimalType(8, 2), check="weight_kg >= 0"),
        Field("loaded_at", TIMESTAMP_NTZ, required=True, default=Default.LOAD_TIME),
    ),
)

CREATURE_ABILITY_BRIDGE = Table(
    name="bridge_creature_ability",
    layer=MODEL_LAYER,
    description="One ability of one creature.",
    primary_key=("creature_id", "ability_id"),
    sorted_by=("ability_id", "creature_id"),
    fields=(
        Field("creature_id", BIGINT, required=True, parent=CREATURES),
        Field("ability_id", BIGINT, required=True, parent=ABILITIES),
        Field("is_hidden", BOOLEAN, required=True, default=Default.FALSE),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
MODEL_TABLES = (
    TYPES,
    GENERATIONS,
    BANDS,
    ABILITIES,
    CREATURES,
    FACTS,
    CREATURE_ABILITY_BRIDGE,
)
WAREHOUSE_TABLES = (STAGING, *MODEL_TABLES)

INCOMING_ROW_ID = "offer_id"


def _make_incoming_table(target: Table, name: str) -> Table:
    return Table(
        name=name,
        description=f"Rows offered to {target.name} and not yet checked, numbered by arrival.",
        primary_key=(INCOMING_ROW_ID,),
        fields=(
            Field(INCOMING_ROW_ID, BIGINT, required=True),
            *(Field(field.name, field.type) for field in target.fields),
        ),
    )


# Maps each model table that accepts new rows to its table of unvalidated incoming rows.
INCOMING_TABLES = {
    CREATURES: _make_incoming_table(CREATURES, "incoming_creatures"),
    FACTS: _make_incoming_table(FACTS, "incoming_stats"),
    CREATURE_ABILITY_BRIDGE: _make_incoming_table(
        CREATURE_ABILITY_BRIDGE, "incoming_links"
    ),
}

# Unvalidated copies of the large model tables, restored from a backup.
RESTORED_TABLES = {
    CREATURES: replace(CREATURES, name="restored_creatures"),
    FACTS: replace(FACTS, name="restored_stats"),
    CREATURE_ABILITY_BRIDGE: replace(CREATURE_ABILITY_BRIDGE, name="restored_links"),
}

# A change in any of these columns opens a new SCD Type 2 version in a creature's stats history.
TRACKED_COLUMNS = (*TYPE_SLOTS, "generation_id", "band_id", *MEASURES)

STAT_VERSIONS = Table(
    name="stat_versions",
    layer=RAW_LAYER,
    description="One version of a creature's stats: an offer, or one of the first facts.",
    primary_key=("stat_id", INCOMING_ROW_ID),
    fields=(Field(INCOMING_ROW_ID, BIGINT), *FACTS.fields),
)

REJECTED_STATS = Table(
    name="rejected_stats",
    layer=RAW_LAYER,
    description="One offer of stats that was kept out of the history, with the rule it breaks.",
    primary_key=(INCOMING_ROW_ID,),
    fields=(*INCOMING_TABLES[FACTS].fields, Field("rule", TEXT, required=True)),
)

STATS_HISTORY = Table(
    name="stats_history",
    layer=MODEL_LAYER,
    description="The stats of one creature during one period; the current period has no end.",
    primary_key=("creature_id", "version_no"),
    fields=(
        Field("creature_id", BIGINT, required=True),
        Field("version_no", BIGINT, required=True),
        Field("valid_from", TIMESTAMP_NTZ, required=True),
        Field("valid_to", TIMESTAMP_NTZ),
        *map(FACTS.field, TRACKED_COLUMNS),
    ),
)

# All tables that can be published to a warehouse.
PUBLISHABLE_TABLES = (
    *WAREHOUSE_TABLES,
    *(PROCESSED_RECORDS, REJECTED_RECORDS),
    *(STAT_VERSIONS, REJECTED_STATS, STATS_HISTORY),
)


class Star:
    """Storage-agnostic access to the seven model tables, each opened once on first use."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self._read = read
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def of(cls, table_dfs: Mapping[Table, DataFrame]) -> Star:
        """Create a star schema from existing DataFrames."""
        return cls(table_dfs.__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    def frames(self) -> dict[Table, DataFrame]:
        """Open all seven model tables and return their DataFrames."""
        return {table: self[table] for table in MODEL_TABLES}
