"""DuckDB reference SQL for the integrity queries."""

from starmart.queries.shared_sql import (
    CREATURE_LENGTHS,
    DECIMAL,
    FLAG_NAMES,
    INTEGER,
    REQUIRED_COLUMNS,
    STAT_NAMES,
    STAT_OUT_OF_RANGE,
    is_blank,
    decimal,
    format_each,
    to_boolean,
    to_integer,
    matches,
    text,
    too_long,
)

_UNION = "\nUNION ALL\n"

# (incoming table, target table, constraint type, key columns)
_KEYS = (
    ("incoming_creatures", "dim_creature", "primary_key", ("creature_id",)),
    ("incoming_stats", "fact_stats", "primary_key", ("stat_id",)),
    (
        "incoming_links",
        "bridge_creature_ability",
        "primary_key",
        ("creature_id", "ability_id"),
    ),
    ("incoming_creatures", "dim_creature", "unique", ("source_raw_id",)),
    ("incoming_stats", "fact_stats", "unique", ("creature_id",)),
)

# (incoming table, foreign key column, SQL fragment selecting the parent keys)
_FOREIGN_KEYS = (
    ("incoming_stats", "creature_id", "creature_id FROM parents"),
    ("incoming_stats", "type_1_id", "type_id FROM dim_type"),
    ("incoming_stats", "type_2_id", "type_id FROM dim_type"),
    ("incoming_stats", "generation_id", "generation_id FROM dim_generation"),
    ("incoming_stats", "band_id", "band_id FROM dim_power_band"),
    ("incoming_links", "creature_id", "creature_id FROM parents"),
    ("incoming_links", "ability_id", "ability_id FROM dim_ability"),
)

# (table, row ID column, checked column, violation condition)
_RANGES = (
    ("incoming_creatures", "offer_id", "catalog_number", "<= 0"),
    *(
        ("incoming_stats", "offer_id", column, "<= 0")
        for column in ("hp", "stat_total")
    ),
    *(("incoming_stats", "offer_id", column, "< 0") for column in STAT_NAMES[1:]),
    *(
        ("incoming_stats", "offer_id", column, "< 0")
        for column in ("height_m", "weight_kg")
    ),
    ("dim_generation", "generation_id", "generation_id", "NOT BETWEEN 1 AND 9"),
    ("dim_power_band", "band_id", "stat_min", "< 0"),
    ("dim_power_band", "band_id", "stat_max", "<= stat_min"),
)

_KEY_USES = _UNION.join(
    f"""SELECT '{table}' AS table_name, offer_id, '{rule}' AS rule,
           {format_each("{0} IS NULL", key, " OR ")} AS is_null,
           EXISTS (FROM {target} s WHERE {format_each("s.{0} = o.{0}", key, " AND ")}) AS is_stored,
           count(*) OVER same AS offers, min(offer_id) OVER same AS first_offer
    FROM {table} o WINDOW same AS (PARTITION BY {", ".join(key)})"""
    for table, target, rule, key in _KEYS
)

_ORPHANS = _UNION.join(
    f"""SELECT '{table}' AS table_name, offer_id, '{column}' AS column_name, {column} AS missing_id
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys})"""
    for table, column, parent_keys in _FOREIGN_KEYS
)

CHECK_NOT_NULL = _UNION.join(
    f"""SELECT '{table}' AS table_name, offer_id, '{column}' AS column_name
    FROM {table} WHERE {column} IS NULL"""
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_PRIMARY_KEY = f"""
SELECT table_name, offer_id,
       CASE WHEN is_null THEN 'null_key' WHEN is_stored THEN 'stored'
            ELSE 'repeated' END AS problem,
       CASE WHEN NOT is_null THEN offers END AS offers
FROM ({_KEY_USES}) WHERE rule = 'primary_key' AND (is_null OR is_stored OR offers > 1)
"""

_INCOMING_VALUES = _UNION.join(
    f"""SELECT '{target}', '{column}', CAST({column} AS VARCHAR), false FROM {target}
    UNION ALL SELECT '{target}', '{column}', CAST({column} AS VARCHAR), true FROM {table}"""
    for table, target, rule, (column, *_) in _KEYS
    if rule == "unique"
)

CHECK_UNIQUE = f"""
SELECT table_name, column_name, key_value,
       count(*) FILTER (NOT offered) AS stored_rows, count(*) FILTER (offered) AS offered_rows
FROM (
    {_INCOMING_VALUES}
    UNION ALL SELECT 'dim_type', 'type_name', type_name, false FROM dim_type
    UNION ALL SELECT 'dim_ability', 'ability_name', ability_name, false FROM dim_ability
    UNION ALL SELECT 'dim_generation', 'generation_name', generation_name, false FROM dim_generation
    UNION ALL SELECT 'dim_power_band', 'band_name', band_name, false FROM dim_power_band
) AS uses(table_name, column_name, key_value, offered)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY = f"""
WITH parents AS (
    SELECT creature_id FROM dim_creature
    UNION SELECT creature_id FROM incoming_creatures WHERE creature_id IS NOT NULL
)
{_ORPHANS}
"""

CHECK_PREDICATE = _UNION.join(
    f"""SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name,
           CAST({column} AS DOUBLE) AS bad_value
    FROM {table} WHERE {column} {violation_condition}"""
    for table, row_id, column, violation_condition in _RANGES
)


def _numeric_error(column: str, pattern: str, cast_expr: str) -> str:
    return f"""CASE WHEN NOT {matches(column, pattern)} THEN 'not_convertible'
                    WHEN {cast_expr} IS NULL THEN 'overflow' END"""


_LENGTHS = {
    **CREATURE_LENGTHS,
    "type_1": 50,
    "type_2": 50,
    "generation": 30,
    "hidden_ability": 120,
}
_LONGEST_ABILITY = (
    "list_max([length(trim(a, ' ')) FOR a IN string_split(abilities, ';')])"
)
_DOMAIN_ERRORS = {
    **{
        column: _numeric_error(column, INTEGER, to_integer(column))
        for column in ("catalog_number", *STAT_NAMES, "base_stat_total")
    },
    "height_m": _numeric_error("height_m", DECIMAL, decimal("height_m", 6)),
    "weight_kg": _numeric_error("weight_kg", DECIMAL, decimal("weight_kg", 8)),
    **{
        column: f"if({to_boolean(column)} IS NULL, 'not_convertible', NULL)"
        for column in FLAG_NAMES
    },
    **{
        column: f"if(length({text(column)}) > {n}, 'too_long', NULL)"
        for column, n in _LENGTHS.items()
    },
    "abilities": f"if({_LONGEST_ABILITY} > 120, 'too_long', NULL)",
}

CHECK_DOMAIN = _UNION.join(
    f"""SELECT raw_id, '{column}' AS column_name, {error_expr} AS problem, {column} AS raw_value
    FROM stg_creature_raw WHERE NOT {is_blank(column)} AND problem IS NOT NULL"""
    for column, error_expr in _DOMAIN_ERRORS.items()
)

_ROW_VIOLATIONS = f"""
    SELECT table_name, offer_id, 'not_null' AS rule FROM ({CHECK_NOT_NULL})
    UNION SELECT 'incoming_creatures', offer_id, 'check' FROM incoming_creatures
          WHERE catalog_number <= 0 OR {too_long(CREATURE_LENGTHS)}
    UNION SELECT 'incoming_stats', offer_id, 'check' FROM incoming_stats WHERE {STAT_OUT_OF_RANGE}
"""

CONSTRAINT_GATE = f"""
WITH breaches AS (
    {_ROW_VIOLATIONS}
    UNION SELECT table_name, offer_id, rule FROM ({_KEY_USES})
          WHERE if(is_null, rule = 'primary_key', is_stored OR offers > 1)
    UNION SELECT table_name, offer_id, 'foreign_key' FROM ({CHECK_FOREIGN_KEY})
), rules AS (
    SELECT table_name, unnest(['not_null', 'primary_key', 'unique', 'foreign_key', 'check']) AS rule
    FROM (SELECT unnest({list(REQUIRED_COLUMNS)}) AS table_name)
)
SELECT table_name, rule, count(offer_id) AS violations, NOT EXISTS (FROM breaches) AS published
FROM rules LEFT JOIN breaches USING (table_name, rule)
GROUP BY table_name, rule
"""

CONSTRAINED_INSERT = f"""
WITH own_faults AS (
    {_ROW_VIOLATIONS}
    UNION SELECT table_name, offer_id, 'duplicate' FROM ({_KEY_USES})
          WHERE NOT is_null AND (is_stored OR first_offer < offer_id)
), parents AS (
    SELECT creature_id FROM dim_creature
    UNION SELECT creature_id FROM incoming_creatures WHERE offer_id NOT IN (
        SELECT offer_id FROM own_faults WHERE table_name = 'incoming_creatures')
), faults AS (
    FROM own_faults UNION SELECT table_name, offer_id, 'foreign_key' FROM ({_ORPHANS})
)
SELECT table_name, offer_id, coalesce(
           arg_min(rule, list_position(['not_null', 'check', 'duplicate', 'foreign_key'], rule)),
           'inserted') AS outcome
FROM ({format_each("SELECT '{0}' AS table_name, offer_id FROM {0}", REQUIRED_COLUMNS, _UNION)})
LEFT JOIN faults USING (table_name, offer_id)
GROUP BY table_name, offer_id
"""
