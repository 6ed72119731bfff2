"""DuckDB reference SQL for the audit queries."""

from starmart.queries.shared_sql import (
    RECORDS_CTE,
    STAT_NAMES,
    TEXT_NAMES,
    TYPED_CTE,
    is_blank,
    count_where,
    format_each,
    to_integer,
    is_not_digits,
    rounded_ratio,
    text,
    to_wide_decimal,
)

LAYER_ROW_COUNTS = """
SELECT * FROM (VALUES
    ('carga.stg_creature_raw', (SELECT count(*) FROM stg_creature_raw)),
    ('modelo.dim_creature', (SELECT count(*) FROM dim_creature)),
    ('modelo.fact_stats', (SELECT count(*) FROM fact_stats))
) AS counted(table_name, total_rows)
"""

LOAD_AUDIT = """
SELECT CAST(loaded_at AS DATE) AS load_day, year(loaded_at) AS load_year, count(*) AS loaded_rows
FROM stg_creature_raw GROUP BY ALL
"""

_MISSING = count_where(is_blank("{0}")) + " AS missing_{0}"
_NON_NUMERIC = count_where(is_not_digits("{0}")) + " AS non_numeric_{0}"
_WITH_TOTAL = "(SELECT *, base_stat_total AS total FROM stg_creature_raw)"

MISSING_PROFILE = f"""
SELECT {format_each(_MISSING, ("name", "type_1", "type_2", "generation", "total"))} FROM {_WITH_TOTAL}
"""

FORMAT_PROFILE = f"""
SELECT {format_each(_NON_NUMERIC, ("hp", "attack", "defense", "total"))} FROM {_WITH_TOTAL}
"""

RANGE_VIOLATIONS = f"""
SELECT name, hp, attack, defense, base_stat_total, height_m, weight_kg
FROM stg_creature_raw
WHERE least({to_integer("hp")}, {to_integer("base_stat_total")}) < 1
   OR least({to_integer("attack")}, {to_integer("defense")}) < 0
   OR least({to_wide_decimal("height_m")}, {to_wide_decimal("weight_kg")}) < 0
"""

DUPLICATE_GROUPS = """
SELECT catalog_number, name, count(*) AS occurrences
FROM stg_creature_raw GROUP BY ALL HAVING occurrences > 1
"""

DUPLICATE_ROWS = """
SELECT raw_id, catalog_number, name,
       row_number() OVER (PARTITION BY catalog_number, name ORDER BY raw_id) AS repeat_rank
FROM stg_creature_raw QUALIFY repeat_rank > 1
"""

STAGING_QUALITY_AUDIT = f"""
UNPIVOT (
    SELECT count(*) AS total_rows,
           (SELECT count(*) FROM ({LOAD_AUDIT})) AS load_days,
           {format_each(_MISSING, ("name", "type_1", "type_2", "generation", "base_stat_total"))},
           {count_where(is_blank("habitat"))} AS blank_habitat,
           (SELECT count(*) FROM ({DUPLICATE_GROUPS})) AS duplicate_groups,
           (SELECT count(*) FROM ({DUPLICATE_ROWS})) AS duplicate_rows,
           {format_each(_NON_NUMERIC, ("hp", "attack", "defense", "base_stat_total"))},
           (SELECT count(*) FROM ({RANGE_VIOLATIONS})) AS out_of_range
    FROM stg_creature_raw
) ON COLUMNS(*) INTO NAME check_name VALUE findings
"""

DUPLICATE_CONFLICTS = f"""
WITH cells AS (
    SELECT *, first_value(cell) OVER (
               PARTITION BY catalog_number, name, column_name ORDER BY raw_id) AS first_cell
    FROM stg_creature_raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(TEXT_NAMES[2:])}))
)
SELECT catalog_number, name, column_name, count(DISTINCT [cell]) AS variants,
       {count_where("cell IS DISTINCT FROM first_cell")} AS differing_rows
FROM cells GROUP BY ALL HAVING variants > 1
"""

_CLEAN_ROWS = count_where("NOT (incomplete OR malformed OR repeated)")

DAILY_QUALITY_TREND = f"""
WITH flagged AS (
    SELECT CAST(loaded_at AS DATE) AS load_day,
           {format_each(is_blank("{0}"), ("name", "type_1", "generation", "base_stat_total"), " OR ")}
               AS incomplete,
           {format_each(is_not_digits("{0}"), ("hp", "attack", "defense", "base_stat_total"), " OR ")}
               AS malformed,
           raw_id > min(raw_id) OVER (PARTITION BY catalog_number, name) AS repeated
    FROM stg_creature_raw
)
SELECT load_day, count(*) AS loaded_rows,
       {format_each(count_where("{0}") + " AS {0}_rows", ("incomplete", "malformed", "repeated"))},
       {rounded_ratio(f"100 * {_CLEAN_ROWS}", "count(*)")} AS clean_percent,
       CAST(sum(count(*)) OVER (ORDER BY load_day NULLS LAST) AS BIGINT) AS rows_to_date
FROM flagged GROUP BY load_day
"""

STAGING_COLUMN_PROFILE = format_each(
    """
    SELECT '{0}' AS column_name, count(*) - count({0}) AS null_rows,
           count(*) FILTER (trim({0}, ' ') = '') AS blank_rows,
           count(*) FILTER (regexp_full_match({0}, '[0-9]+')) AS digit_rows,
           count(DISTINCT {0}) AS distinct_values, CAST(max(length({0})) AS INT) AS max_length,
           any_value(commonest) AS top_value, count(*) FILTER ({0} = commonest) AS top_rows
    FROM (
        SELECT {0}, (SELECT {0} FROM stg_creature_raw WHERE {0} IS NOT NULL
                     GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1) AS commonest
        FROM stg_creature_raw
    )
    """,
    TEXT_NAMES,
    "UNION ALL",
)

DELIVERY_AUDIT = f"""
WITH {RECORDS_CTE}, listed AS (
    SELECT *, ltrim(body, chr(65279)) = '{",".join(TEXT_NAMES)}' AS is_header
    FROM csv_records LEFT JOIN records USING (file_name, record_no, delivered_at)
)
SELECT file_name, min(delivered_at) AS delivered_at,
       bool_or(is_header AND record_no = 0) AS header_matches,
       count(DISTINCT record_no) FILTER (landed) AS landed_records,
       count(DISTINCT record_no) FILTER (NOT landed) AS rejected_records,
       count(DISTINCT record_no) FILTER (is_header AND record_no > 0) AS repeated_headers,
       count(*) - count(DISTINCT record_no) AS retried_records,
       max(record_no) + 1 - count(DISTINCT record_no) AS missing_records
FROM listed GROUP BY file_name
"""

STAGING_MODEL_DIFF = f"""
WITH {TYPED_CTE}, staged AS (
    SELECT catalog_number, name, raw_id, stat_total AS staged_total
    FROM typed WHERE catalog_number IS NOT NULL AND name IS NOT NULL
    QUALIFY raw_id = max(raw_id) OVER (PARTITION BY catalog_number, name)
), held AS (
    SELECT catalog_number, name, creature_id, stat_total AS stored_total
    FROM (SELECT * REPLACE ({text("name")} AS name) FROM dim_creature)
    LEFT JOIN fact_stats USING (creature_id)
    WHERE name IS NOT NULL
    QUALIFY creature_id = max(creature_id) OVER (PARTITION BY catalog_number, name)
)
SELECT catalog_number, name, raw_id, creature_id, staged_total, stored_total,
       CASE WHEN creature_id IS NULL THEN 'new' WHEN raw_id IS NULL THEN 'absent'
            WHEN staged_total IS DISTINCT FROM stored_total THEN 'changed' ELSE 'same' END AS status
FROM staged FULL JOIN held USING (catalog_number, name)
"""

MODEL_CONSISTENCY_AUDIT = f"""
SELECT creature_id, 'total_mismatch' AS issue,
       stat_total - ({format_each("CAST({0} AS BIGINT)", STAT_NAMES, " + ")}) AS difference
FROM fact_stats WHERE difference != 0
UNION ALL
SELECT creature_id, 'wrong_band', NULL FROM fact_stats f
ANTI JOIN dim_power_band b ON f.band_id = b.band_id AND stat_total BETWEEN stat_min AND stat_max
UNION ALL
SELECT creature_id, 'equal_types', NULL FROM fact_stats WHERE type_1_id = type_2_id
UNION ALL
SELECT creature_id, 'no_fact', NULL FROM dim_creature ANTI JOIN fact_stats USING (creature_id)
UNION ALL
SELECT creature_id, 'no_ability', NULL
FROM dim_creature ANTI JOIN bridge_creature_ability USING (creature_id)
"""
