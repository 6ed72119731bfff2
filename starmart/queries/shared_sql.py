"""DuckDB SQL fragments shared by the reference queries.

The reference SQL defines each query's expected result, favouring clarity over scalability. It
imports nothing from the Spark code, so a bug there can't affect both sides and go undetected.
"""

STAT_NAMES = ("hp", "attack", "defense", "sp_attack", "sp_defense", "speed")
FLAG_NAMES = ("is_legendary", "is_mythical", "is_baby")
MEASURE_LIST = f"{', '.join(STAT_NAMES)}, stat_total, height_m, weight_kg"
TEXT_NAMES = tuple("""
    catalog_number name type_1 type_2 hp attack defense sp_attack sp_defense speed base_stat_total
    height_m weight_kg base_experience abilities hidden_ability generation is_legendary is_mythical
    is_baby color shape egg_groups habitat growth_rate capture_rate base_happiness genus
    evolution_chain_id flavor_text sprite_url
    """.split())
CREATURE_LENGTHS = {
    "name": 120,
    "color": 50,
    "shape": 80,
    "egg_groups": 200,
    "habitat": 80,
    "growth_rate": 80,
    "genus": 120,
}
LOAD_TIME = "TIMESTAMP '2025-07-01 00:00:00'"

INTEGER = "[+-]?[0-9]+"
DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def format_each(template: str, names, separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def text(column: str) -> str:
    """Return SQL that trims spaces and converts blank strings to null."""
    return f"nullif(trim({column}, ' '), '')"


def is_blank(column: str) -> str:
    """Return a predicate for values that are null, empty or only spaces."""
    return f"({text(column)} IS NULL)"


def is_not_digits(column: str) -> str:
    """Return a predicate for non-null values that are not a string of digits."""
    return f"coalesce(NOT regexp_full_match({column}, '[0-9]+'), false)"


def trim_whitespace(column: str) -> str:
    """Return SQL that trims leading and trailing spaces, tabs and line breaks."""
    return f"trim({column}, ' ' || chr(9) || chr(10) || chr(13))"


def matches(column: str, pattern: str) -> str:
    """Return a predicate for values that fully match ``pattern`` after trimming."""
    return f"regexp_full_match({trim_whitespace(column)}, '{pattern}')"


def to_integer(column: str) -> str:
    """Return SQL that casts a string to an integer, or null if invalid."""
    return f"CASE WHEN {matches(column, INTEGER)} THEN TRY_CAST({trim_whitespace(column)} AS INT) END"


def to_wide_decimal(column: str) -> str:
    """Return SQL that casts a string to DECIMAL(38, 20), or null if invalid."""
    cast = f"TRY_CAST({trim_whitespace(column)} AS DECIMAL(38, 20))"
    return f"CASE WHEN {matches(column, DECIMAL)} THEN {cast} END"


def decimal(column: str, precision: int) -> str:
    """Return SQL that casts a string to a decimal with scale 2, or null if invalid."""
    return f"TRY_CAST(round({to_wide_decimal(column)}, 2) AS DECIMAL({precision}, 2))"


def to_boolean(column: str) -> str:
    """Return SQL that casts a string to a boolean: false if blank, null if invalid."""
    return f"""CASE WHEN {is_blank(column)} THEN false
        WHEN lower({trim_whitespace(column)}) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower({trim_whitespace(column)}) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that rounds a ratio to two places, half away from zero, in integer arithmetic."""
    num = f"CAST({numerator} AS HUGEINT)"
    denom = f"nullif({denominator}, 0)"
    return f"CAST(sign({num}) * ((200 * abs({num}) + {denom}) // (2 * {denom})) AS DOUBLE) / 100"


def mean(column: str) -> str:
    """Return SQL for the exact mean of values with scale up to 2, rounded to two places."""
    hundredths = f"CAST(CAST({column} AS DECIMAL(20, 2)) * 100 AS BIGINT)"
    return rounded_ratio(f"sum({hundredths})", f"100 * count({column})")


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def too_long(max_lengths: dict[str, int]) -> str:
    """Return a predicate for rows in which any column exceeds its maximum length."""
    checks = " OR ".join(
        f"length({name}) > {limit}" for name, limit in max_lengths.items()
    )
    return f"coalesce({checks}, false)"


_TRIMMED = (
    *CREATURE_LENGTHS,
    "flavor_text",
    "sprite_url",
    "type_1",
    "type_2",
    "generation",
)

# All staging rows, cast to the model's data types.
TYPED_CTE = f"""typed AS (
    SELECT raw_id, loaded_at,
           {format_each(to_integer("{0}") + " AS {0}", ("catalog_number", *STAT_NAMES))},
           {to_integer("base_stat_total")} AS stat_total,
           {decimal("height_m", 6)} AS height_m, {decimal("weight_kg", 8)} AS weight_kg,
           {format_each(to_boolean("{0}") + " AS {0}", FLAG_NAMES)},
           {format_each(text("{0}") + " AS {0}", _TRIMMED)}
    FROM stg_creature_raw
)"""

# Distinct ability names per staging row, with no length limit applied.
ABILITY_LINKS_CTE = """named AS (
    SELECT raw_id, trim(item, ' ') AS ability_name, bool_or(hidden) AS is_hidden
    FROM (
        SELECT raw_id, unnest(string_split(abilities, ';')) AS item, false AS hidden
        FROM stg_creature_raw
        UNION ALL
        SELECT raw_id, hidden_ability, true FROM stg_creature_raw
    )
    WHERE trim(item, ' ') != ''
    GROUP BY ALL
)"""

IS_VALID_CREATURE = f"""catalog_number > 0 AND name IS NOT NULL AND NOT {too_long(CREATURE_LENGTHS)}
    AND {format_each("{0} IS NOT NULL", FLAG_NAMES, " AND ")}"""

# Staging rows that satisfy all model constraints.
VALID_CTES = f"""{TYPED_CTE}, {ABILITY_LINKS_CTE}, valid AS (
    SELECT typed.*, band_name,
           (SELECT count(*) FROM named WHERE named.raw_id = typed.raw_id) AS ability_count
    FROM typed JOIN dim_power_band ON stat_total BETWEEN stat_min AND stat_max
    WHERE {IS_VALID_CREATURE}
      AND hp > 0 AND stat_total > 0 AND {format_each("{0} >= 0", STAT_NAMES, " AND ")}
      AND type_1 IS NOT NULL AND NOT {too_long({"type_1": 50, "type_2": 50, "generation": 30})}
      AND generation IN (SELECT generation_name FROM dim_generation)
      AND raw_id NOT IN (SELECT raw_id FROM named WHERE length(ability_name) > 120)
      AND raw_id IN (
          SELECT raw_id FROM stg_creature_raw
          WHERE ({is_blank("height_m")} OR {decimal("height_m", 6)} >= 0)
            AND ({is_blank("weight_kg")} OR {decimal("weight_kg", 8)} >= 0))
    QUALIFY count(*) OVER (PARTITION BY raw_id) = 1
)"""

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*),'
_FIELDS_BY_NAME = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(TEXT_NAMES, start=1)
)


def records_cte(source: str) -> str:
    """Return CTEs that deduplicate the records in ``source`` and parse the well-formed ones."""
    return f"""split AS (
        SELECT *, regexp_extract_all(body || ',', '{_FIELD}', 1) AS written
        FROM (SELECT DISTINCT * FROM {source} WHERE record_no != 0)
    ), unquoted AS (
        SELECT *, len(written) = 31 AND array_to_string(written, ',') = body AS landed,
               CASE WHEN landed THEN [
                   if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), nullif(f, ''))
                   FOR f IN written] END AS fields
        FROM split
    ), records AS (
        SELECT file_name, record_no, delivered_at, landed, {_FIELDS_BY_NAME} FROM unquoted
    )"""


RECORDS_CTE = records_cte("csv_records")

# One row per fact and non-null type (primary or secondary), joined to the type name.
SLOTS = """slots AS (
    SELECT f.*, type_name FROM fact_stats f JOIN dim_type ON type_id = type_1_id
    UNION ALL
    SELECT f.*, type_name FROM fact_stats f JOIN dim_type ON type_id = type_2_id
)"""

POWER_BY_TYPE_SELECT = f"""
SELECT type_name, count(*) AS creatures, {mean("stat_total")} AS mean_total,
       {format_each(mean("{0}") + " AS mean_{0}", ("attack", "defense", "speed"))}
FROM slots GROUP BY type_name
"""

REQUIRED_COLUMNS = {
    "incoming_creatures": (
        "creature_id",
        "source_raw_id",
        "catalog_number",
        "name",
        *FLAG_NAMES,
    ),
    "incoming_stats": (
        *("stat_id", "creature_id", "type_1_id", "generation_id", "band_id"),
        *(*STAT_NAMES, "stat_total", "loaded_at"),
    ),
    "incoming_links": ("creature_id", "ability_id", "is_hidden"),
}
STAT_OUT_OF_RANGE = (
    f"coalesce(least(hp, stat_total) < 1 OR least({MEASURE_LIST}) < 0, false)"
)

# Union of the existing facts and the valid incoming rows.
STAT_VERSIONS = f"""
    SELECT CAST(NULL AS BIGINT) AS offer_id, * FROM fact_stats
    UNION ALL
    SELECT * FROM incoming_stats
    WHERE NOT {STAT_OUT_OF_RANGE} AND {format_each("{0} IS NOT NULL", REQUIRED_COLUMNS["incoming_stats"], " AND ")}
"""

# The latest version of each creature's stats.
LATEST_STATS_CTE = f"""newest AS (
    SELECT *, bool_or(offer_id IS NULL) OVER (PARTITION BY creature_id) AS was_stored
    FROM ({STAT_VERSIONS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY creature_id ORDER BY loaded_at DESC, offer_id DESC NULLS LAST)
)"""
