"""DuckDB reference SQL for the loading queries."""

from starmart.queries.shared_sql import (
    LOAD_TIME,
    MEASURE_LIST,
    POWER_BY_TYPE_SELECT,
    RECORDS_CTE,
    SLOTS,
    TEXT_NAMES,
    VALID_CTES,
    format_each,
    mean,
    records_cte,
)

_TABLES = (
    *("stg_creature_raw", "dim_creature", "fact_stats", "bridge_creature_ability"),
    *("dim_type", "dim_ability", "dim_generation", "dim_power_band"),
)

CSV_TO_STAGING = f"""
WITH {RECORDS_CTE}
SELECT row_number() OVER (ORDER BY file_name, record_no) AS raw_id,
       {", ".join(TEXT_NAMES)}, {LOAD_TIME} AS loaded_at
FROM records WHERE landed
"""

STAGING_APPEND = f"""
WITH listed AS (
    SELECT *, if(delivered_at < TIMESTAMP '2025-01-01', 0, 1) AS day FROM csv_records
    UNION ALL
    SELECT *, 2 FROM damaged_records
), taken AS (
    SELECT file_name, record_no, arg_min(body, day) AS body,
           {LOAD_TIME} + to_days(min(day)) AS delivered_at
    FROM listed GROUP BY file_name, record_no
), {records_cte("taken")}
SELECT * FROM stg_creature_raw
UNION ALL
SELECT row_number() OVER (ORDER BY delivered_at, file_name, record_no)
           + (SELECT coalesce(max(raw_id), 0) FROM stg_creature_raw),
       {", ".join(TEXT_NAMES)}, delivered_at
FROM records WHERE landed
"""

FULL_RUN_FROM_CSV = f"""
WITH stg_creature_raw AS MATERIALIZED ({CSV_TO_STAGING}), {VALID_CTES}, slots AS (
    SELECT *, type_1 AS type_name FROM valid
    UNION ALL
    SELECT *, type_2 FROM valid WHERE type_2 IS NOT NULL
)
{POWER_BY_TYPE_SELECT}
"""

WAREHOUSE_REBUILD = f"""
WITH {VALID_CTES}
SELECT raw_id AS source_raw_id, catalog_number, name, type_1, type_2,
       generation AS generation_name, band_name, {MEASURE_LIST}, ability_count
FROM valid
"""

REBUILD_AFTER_STOP = f"""
WITH {VALID_CTES}, links AS (SELECT * FROM named SEMI JOIN valid USING (raw_id))
SELECT 'dim_creature' AS table_name, count(*) AS total_rows FROM valid
UNION ALL SELECT 'fact_stats', count(*) FROM valid
UNION ALL SELECT 'dim_type', count(DISTINCT t) FROM (SELECT unnest([type_1, type_2]) t FROM valid)
UNION ALL SELECT 'dim_ability', count(DISTINCT ability_name) FROM links
UNION ALL SELECT 'bridge_creature_ability', count(*) FROM links
UNION ALL SELECT 'dim_generation', count(*) FROM dim_generation
UNION ALL SELECT 'dim_power_band', count(*) FROM dim_power_band
"""

PUBLISH_LAYERS = format_each(
    """
    SELECT if('{0}' = 'stg_creature_raw', 'carga', 'modelo') AS layer, '{0}' AS table_name,
           column_name, (SELECT count(*) FROM {0}) AS total_rows, filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM {0}) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
    """,
    _TABLES,
    "UNION ALL",
)

PUBLISH_VIEWS = f"""
WITH {SLOTS}, members AS (
    SELECT 'power_by_type' AS view_name, type_name AS member_name, stat_total, loaded_at FROM slots
    UNION ALL
    SELECT 'power_by_generation', generation_name, stat_total, loaded_at
    FROM fact_stats JOIN dim_generation USING (generation_id)
)
SELECT stage, view_name, member_name, count(*) AS creatures, {mean("stat_total")} AS mean_total
FROM (
    SELECT 'before' AS stage, * FROM members WHERE loaded_at < TIMESTAMP '2024-01-01'
    UNION ALL
    SELECT 'after', * FROM members
)
GROUP BY ALL
"""

TYPE_SUMMARY_FUNCTION = f"""
SELECT call_no, wanted AS type_name, count(stat_id) AS creatures,
       {format_each(mean("{0}") + " AS mean_{0}", ("hp", "attack", "defense"))},
       {mean("stat_total")} AS mean_total, max(stat_total) AS max_total
FROM (VALUES (1, 'Dragon'), (2, 'dRaGoN'), (3, 'ÉTER'), (4, ' Dragon'), (5, 'Nothing'), (6, NULL))
     AS calls(call_no, wanted)
LEFT JOIN dim_type t ON lower(t.type_name) = lower(wanted)
LEFT JOIN fact_stats ON type_id IN (type_1_id, type_2_id)
GROUP BY call_no, wanted
"""

_TABLE_ROW_COUNTS = format_each(
    "SELECT '{0}', NULL, count(*), NULL FROM {0}", _TABLES, " UNION ALL "
)

WAREHOUSE_REOPEN = f"""
WITH {SLOTS}, members AS (
    SELECT 'power_by_type' AS object_name, type_name AS member_name, stat_total FROM slots
    UNION ALL
    SELECT 'power_by_generation', generation_name, stat_total
    FROM fact_stats JOIN dim_generation USING (generation_id)
    UNION ALL
    SELECT 'type_summary', wanted, stat_total
    FROM (SELECT DISTINCT type_name AS wanted FROM dim_type)
    JOIN dim_type ON lower(type_name) = lower(wanted)
    LEFT JOIN fact_stats ON type_id IN (type_1_id, type_2_id)
)
SELECT object_name, member_name, count(stat_total) AS counted, {mean("stat_total")} AS mean_total
FROM members GROUP BY ALL
UNION ALL {_TABLE_ROW_COUNTS}
"""

ACCESS_PATH_UPKEEP = """
WITH found AS (
    SELECT 'generation' AS lookup, * FROM fact_stats WHERE generation_id IN (
        SELECT generation_id FROM dim_generation WHERE generation_name = 'Gen III')
    UNION ALL
    SELECT 'type', * FROM fact_stats WHERE type_1_id IN (
        SELECT type_id FROM dim_type WHERE type_name = 'Dragon')
    UNION ALL
    SELECT 'ability', * FROM fact_stats WHERE creature_id IN (
        SELECT creature_id FROM bridge_creature_ability WHERE ability_id = (
            SELECT ability_id FROM bridge_creature_ability
            GROUP BY ability_id ORDER BY count(*) DESC, ability_id LIMIT 1))
), repaired AS (
    SELECT * REPLACE (coalesce(
        (SELECT min(band_id) FROM dim_power_band WHERE stat_total BETWEEN stat_min AND stat_max),
        band_id) AS band_id)
    FROM found
)
SELECT lookup, stat_id, creature_id, name, band_name, stat_total
FROM repaired LEFT JOIN dim_creature USING (creature_id) LEFT JOIN dim_power_band USING (band_id)
"""

FACT_LAYOUT_LOOKUP = """
WITH facts AS (
    SELECT stat_id, creature_id, generation_id, type_1_id, stat_total FROM fact_stats
), of_generation AS (
    SELECT * FROM facts WHERE generation_id IN (
        SELECT generation_id FROM dim_generation WHERE generation_name = 'Gen III')
), of_type AS (
    SELECT * FROM facts WHERE type_1_id IN (SELECT type_id FROM dim_type WHERE type_name = 'Dragon')
)
SELECT 'generation' AS lookup, * FROM of_generation
UNION ALL SELECT 'type', * FROM of_type
UNION ALL SELECT 'both', * FROM of_type SEMI JOIN of_generation USING (stat_id)
"""

BRIDGE_LAYOUT_LOOKUP = """
WITH used AS (
    SELECT ability_id, count(*) AS links FROM bridge_creature_ability GROUP BY ability_id
), wanted AS (
    (SELECT 'commonest' AS lookup, ability_id FROM used ORDER BY links DESC, ability_id LIMIT 1)
    UNION ALL
    (SELECT 'rarest', ability_id FROM used ORDER BY links, ability_id LIMIT 1)
)
SELECT lookup, ability_id, creature_id, is_hidden
FROM wanted JOIN bridge_creature_ability USING (ability_id)
"""
