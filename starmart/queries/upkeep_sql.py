"""DuckDB reference SQL for the cleanup and maintenance queries."""

from starmart.queries.shared_sql import (
    MEASURE_LIST,
    ABILITY_LINKS_CTE,
    LATEST_STATS_CTE,
    STAT_VERSIONS,
    VALID_CTES,
    is_blank,
)

IMPUTE_HABITAT = f"""
SELECT * REPLACE (if({is_blank("habitat")}, 'Desconocido', habitat) AS habitat) FROM stg_creature_raw
"""

STAGING_DEDUP = """
SELECT *, count(*) OVER same AS occurrences FROM stg_creature_raw
WINDOW same AS (PARTITION BY catalog_number, name)
QUALIFY raw_id = min(raw_id) OVER same
"""

STATS_UPSERT = f"""
WITH {LATEST_STATS_CTE}
SELECT creature_id, type_1_id, type_2_id, generation_id, band_id, {MEASURE_LIST}, loaded_at,
       CASE WHEN offer_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated'
            ELSE 'inserted' END AS action
FROM newest
"""

ABILITY_DIMENSION_MERGE = f"""
WITH {ABILITY_LINKS_CTE}, unseen AS (
    SELECT ability_name FROM named WHERE length(ability_name) <= 120
    EXCEPT SELECT ability_name FROM dim_ability
)
SELECT ability_name, ability_id, ability_id AS stored_id FROM dim_ability
UNION ALL
SELECT ability_name,
       row_number() OVER (ORDER BY ability_name)
           + (SELECT greatest(max(ability_id), 0) FROM dim_ability),
       NULL
FROM unseen
"""

BAND_REPAIR = """
SELECT stat_id, creature_id, stat_total, f.band_id AS old_band_id,
       min(b.band_id) AS new_band_id, arg_min(band_name, b.band_id) AS new_band_name
FROM fact_stats f JOIN dim_power_band b ON stat_total BETWEEN stat_min AND stat_max
GROUP BY stat_id, creature_id, stat_total, f.band_id
HAVING new_band_id != old_band_id
"""

MODEL_DELIVERY_MERGE = f"""
WITH {VALID_CTES}, winners AS (
    SELECT * FROM valid QUALIFY raw_id = max(raw_id) OVER (PARTITION BY catalog_number, name)
), known AS (
    SELECT catalog_number, name, max(creature_id) AS stored_id FROM dim_creature GROUP BY ALL
), merged AS (
    SELECT *, row_number() OVER (ORDER BY raw_id)
                  + (SELECT greatest(max(creature_id), 0) FROM dim_creature) AS new_id
    FROM winners LEFT JOIN known USING (catalog_number, name)
)
SELECT raw_id AS source_raw_id, coalesce(stored_id, new_id) AS creature_id, stored_id,
       if(stored_id IS NULL, 'inserted', 'updated') AS action, catalog_number, name, habitat,
       type_1, type_2, generation AS generation_name, band_name, hp, stat_total, ability_count
FROM merged
UNION ALL
SELECT source_raw_id, c.creature_id, c.creature_id, 'kept', catalog_number, name, habitat,
       one.type_name, two.type_name, generation_name, band_name, hp, stat_total,
       (SELECT count(*) FROM bridge_creature_ability b WHERE b.creature_id = c.creature_id)
FROM dim_creature c
LEFT JOIN fact_stats USING (creature_id)
LEFT JOIN dim_type one ON one.type_id = type_1_id
LEFT JOIN dim_type two ON two.type_id = type_2_id
LEFT JOIN dim_generation USING (generation_id)
LEFT JOIN dim_power_band USING (band_id)
WHERE c.creature_id NOT IN (SELECT stored_id FROM merged WHERE stored_id IS NOT NULL)
"""

_TRACKED_COLUMNS = f"type_1_id, type_2_id, generation_id, band_id, {MEASURE_LIST}"

STATS_HISTORY = f"""
WITH counted AS (
    SELECT * FROM ({STAT_VERSIONS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY creature_id, loaded_at ORDER BY offer_id DESC NULLS LAST, stat_id DESC)
), changes AS (
    SELECT * FROM counted
    QUALIFY ({_TRACKED_COLUMNS}) IS DISTINCT FROM
        lag(({_TRACKED_COLUMNS})) OVER (PARTITION BY creature_id ORDER BY loaded_at)
)
SELECT creature_id, row_number() OVER in_time AS version_no, loaded_at AS valid_from,
       lead(loaded_at) OVER in_time AS valid_to, {_TRACKED_COLUMNS}
FROM changes WINDOW in_time AS (PARTITION BY creature_id ORDER BY loaded_at)
"""
