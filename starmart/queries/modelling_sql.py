"""DuckDB reference SQL for the modelling queries."""

from starmart.queries.shared_sql import (
    IS_VALID_CREATURE,
    FLAG_NAMES,
    LOAD_TIME,
    MEASURE_LIST,
    ABILITY_LINKS_CTE,
    STAT_NAMES,
    TYPED_CTE,
    is_blank,
    format_each,
)

SURROGATE_KEYS = """
SELECT raw_id, catalog_number, row_number() OVER (ORDER BY raw_id) AS creature_id
FROM stg_creature_raw
"""

FILL_DEFAULTS = f"""
SELECT 'incoming_creatures' AS table_name, offer_id AS row_id,
       {format_each("coalesce({0}, false) AS {0}", FLAG_NAMES)}
FROM incoming_creatures
UNION ALL BY NAME
SELECT 'incoming_links' AS table_name, offer_id AS row_id, coalesce(is_hidden, false) AS is_hidden
FROM incoming_links
UNION ALL BY NAME
SELECT table_name, row_id, coalesce(loaded_at, {LOAD_TIME}) AS loaded_at
FROM (
    SELECT 'incoming_stats' AS table_name, offer_id AS row_id, loaded_at FROM incoming_stats
    UNION ALL
    SELECT 'stg_creature_raw', raw_id, loaded_at FROM stg_creature_raw
)
"""

_CAST_FAILED = f"CAST(t.{{0}} IS NULL AND NOT {is_blank('s.{0}')} AS INT)"
_CONVERTED = (
    "catalog_number",
    *STAT_NAMES,
    "stat_total",
    "height_m",
    "weight_kg",
    *FLAG_NAMES,
)

TYPED_CONVERSION = f"""
WITH {TYPED_CTE}
SELECT raw_id, t.catalog_number, t.name, {format_each("t.{0}", _CONVERTED[1:])},
       {format_each(_CAST_FAILED, _CONVERTED, " + ")} AS failed_values
FROM typed t JOIN (SELECT *, base_stat_total AS stat_total FROM stg_creature_raw) s USING (raw_id)
"""

CREATURE_DIMENSION_BUILD = f"""
WITH {TYPED_CTE}
SELECT raw_id + (SELECT greatest(1 - min(raw_id), 0) FROM typed) AS creature_id,
       raw_id AS source_raw_id, catalog_number, name, {", ".join(FLAG_NAMES)},
       color, shape, egg_groups, habitat, growth_rate, genus, flavor_text, sprite_url
FROM typed WHERE {IS_VALID_CREATURE}
"""

TYPE_DIMENSION_BUILD = f"""
WITH {TYPED_CTE}
SELECT row_number() OVER (ORDER BY type_name) AS type_id, type_name
FROM (SELECT type_1 AS type_name FROM typed UNION SELECT type_2 FROM typed)
WHERE length(type_name) <= 50
"""

ABILITY_DIMENSION_BUILD = f"""
WITH {ABILITY_LINKS_CTE}
SELECT DISTINCT dense_rank() OVER (ORDER BY ability_name) AS ability_id, ability_name
FROM named WHERE length(ability_name) <= 120
"""

GENERATION_LOOKUP = f"""
WITH {TYPED_CTE}
SELECT raw_id, generation AS label, generation_id, main_region,
       CASE WHEN generation IS NULL THEN 'missing'
            WHEN generation_id IS NULL THEN 'unknown' ELSE 'matched' END AS status
FROM typed LEFT JOIN dim_generation ON generation = generation_name
"""

BAND_ASSIGN = f"""
WITH {TYPED_CTE}
SELECT raw_id, stat_total, band_id, band_name
FROM typed LEFT JOIN dim_power_band ON stat_total BETWEEN stat_min AND stat_max
"""

BRIDGE_BUILD = f"""
WITH {ABILITY_LINKS_CTE}
SELECT raw_id, ability_name, dense_rank() OVER (ORDER BY ability_name) AS ability_id, is_hidden
FROM named WHERE length(ability_name) <= 120
"""

FACT_BUILD = f"""
WITH {TYPED_CTE}, keyed AS (
    SELECT *,
        (SELECT type_id FROM dim_type WHERE type_name = type_1) AS type_1_id,
        (SELECT type_id FROM dim_type WHERE type_name = type_2) AS type_2_id,
        (SELECT generation_id FROM dim_generation WHERE generation_name = generation)
            AS generation_id,
        (SELECT min(band_id) FROM dim_power_band WHERE stat_total BETWEEN stat_min AND stat_max)
            AS band_id
    FROM typed
)
SELECT raw_id, type_1_id, type_2_id, generation_id, band_id, {MEASURE_LIST},
       coalesce(loaded_at, {LOAD_TIME}) AS loaded_at,
       type_1_id IS NULL OR generation_id IS NULL OR band_id IS NULL
           OR (type_2 IS NOT NULL AND type_2_id IS NULL) AS lookup_failed
FROM keyed
"""
