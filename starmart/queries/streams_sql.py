"""DuckDB reference SQL for the streaming queries' final results, computed over the full tables."""

from starmart.queries.shared_sql import (
    MEASURE_LIST,
    LATEST_STATS_CTE,
    POWER_BY_TYPE_SELECT,
    RECORDS_CTE,
    SLOTS,
    VALID_CTES,
    is_blank,
    count_where,
    format_each,
)

STREAM_CSV_LANDING = f"""
WITH {RECORDS_CTE}
SELECT file_name, record_no, landed, catalog_number, name, flavor_text, delivered_at AS loaded_at
FROM records
"""

STREAM_MODEL_LOAD = f"""
WITH {VALID_CTES}
SELECT raw_id, band_name IS NOT NULL AS loaded, type_1, type_2, stat_total, band_name, ability_count
FROM (SELECT raw_id FROM stg_creature_raw) LEFT JOIN valid USING (raw_id)
"""

STREAM_STATS_UPSERT = f"""
WITH {LATEST_STATS_CTE}
SELECT creature_id, offer_id, type_1_id, type_2_id, generation_id, band_id,
       {MEASURE_LIST}, loaded_at
FROM newest
"""

STREAM_LOAD_AUDIT = f"""
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS loaded_rows,
       {format_each(count_where(is_blank("{0}")) + " AS missing_{0}", ("name", "type_1", "generation"))},
       {count_where(is_blank("base_stat_total"))} AS missing_total
FROM stg_creature_raw GROUP BY ALL
"""

STREAM_DUPLICATE_WATCH = """
SELECT catalog_number, name, count(*) AS occurrences, min(raw_id) AS first_raw_id,
       max(raw_id) AS last_raw_id, max(loaded_at) AS last_loaded_at
FROM stg_creature_raw GROUP BY ALL HAVING occurrences > 1
"""

STREAM_POWER_BY_TYPE = f"WITH {SLOTS} {POWER_BY_TYPE_SELECT}"
