"""DuckDB reference SQL for the standard reports."""

from starmart.queries.shared_sql import (
    POWER_BY_TYPE_SELECT,
    SLOTS,
    format_each,
    mean,
    rounded_ratio,
)

_COUNT_AND_MEAN = f"count(*) AS creatures, {mean('stat_total')} AS mean_total"
_MEAN = mean("{0}") + " AS mean_{0}"

GLOBAL_SUMMARY = f"""
SELECT count(*) AS creatures, {format_each(_MEAN, ("hp", "attack", "defense", "speed"))},
       {mean("stat_total")} AS mean_total
FROM fact_stats
"""

BAND_DISTRIBUTION = f"""
SELECT band_name, {_COUNT_AND_MEAN} FROM fact_stats JOIN dim_power_band USING (band_id) GROUP BY ALL
"""

POWER_BY_TYPE = f"WITH {SLOTS} {POWER_BY_TYPE_SELECT}"

POWER_BY_GENERATION = f"""
SELECT generation_id, generation_name, main_region, {_COUNT_AND_MEAN},
       max(stat_total) AS max_total, min(stat_total) AS min_total
FROM fact_stats JOIN dim_generation USING (generation_id) GROUP BY ALL
"""

FLAG_CATEGORY_SUMMARY = f"""
SELECT ['Legendario', 'Mitico', 'Bebe', 'Normal']
           [list_position([is_legendary, is_mythical, is_baby, true], true)] AS category,
       {_COUNT_AND_MEAN}, max(stat_total) AS max_total
FROM fact_stats JOIN dim_creature USING (creature_id) GROUP BY ALL
"""

SINGLE_VS_DUAL_TYPE = f"""
SELECT if(type_2_id IS NULL, 'Un solo tipo', 'Doble tipo') AS type_class,
       {_COUNT_AND_MEAN}, {mean("speed")} AS mean_speed
FROM fact_stats GROUP BY ALL
"""

ABOVE_AVERAGE = """
SELECT name, stat_total
FROM (FROM fact_stats QUALIFY stat_total * count(*) OVER () > sum(stat_total) OVER ())
JOIN dim_creature USING (creature_id)
"""

TOP_PER_GENERATION = """
SELECT generation_name, name, stat_total,
       rank() OVER (PARTITION BY generation_id ORDER BY stat_total DESC) AS generation_rank
FROM fact_stats JOIN dim_creature USING (creature_id) JOIN dim_generation USING (generation_id)
QUALIFY generation_rank <= 5
"""

TYPE_RANKING = f"""
SELECT type_name, creatures, mean_total, rank() OVER (ORDER BY mean_total DESC) AS type_rank
FROM ({POWER_BY_TYPE})
"""

TOP_ABILITIES = """
SELECT ability_name, count(*) AS creatures
FROM bridge_creature_ability JOIN dim_ability USING (ability_id)
GROUP BY ALL ORDER BY creatures DESC, ability_name LIMIT 20
"""

SIZE_BY_BAND = f"""
SELECT band_name, count(*) AS creatures, {format_each(_MEAN, ("height_m", "weight_kg"))},
       {mean("stat_total")} AS mean_total
FROM fact_stats JOIN dim_power_band USING (band_id) GROUP BY ALL
"""

TOP_WITH_TYPES = """
SELECT name, type_name AS primary_type,
       coalesce((SELECT t.type_name FROM dim_type t WHERE t.type_id = type_2_id),
                'Sin segundo tipo') AS secondary_type,
       stat_total
FROM fact_stats JOIN dim_creature USING (creature_id) JOIN dim_type ON type_id = type_1_id
ORDER BY stat_total DESC, name, creature_id LIMIT 50
"""

TYPE_SUMMARY = f"""
SELECT 'Dragon' AS type_name, count(*) AS creatures, {format_each(_MEAN, ("hp", "attack", "defense"))},
       {mean("stat_total")} AS mean_total, max(stat_total) AS max_total
FROM fact_stats JOIN dim_type ON type_id IN (type_1_id, type_2_id) AND type_name ILIKE 'Dragon'
"""

GENERATION_SHARE = f"""
SELECT generation_name, count(*) AS creatures,
       {rounded_ratio("100 * count(*)", "(SELECT count(*) FROM fact_stats)")} AS percent_of_total
FROM fact_stats JOIN dim_generation USING (generation_id) GROUP BY generation_name
"""

ANALYSIS_REPORT_RUN = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, count(*) AS total_rows FROM ({statement})"
    for report, statement in {
        "global_summary": GLOBAL_SUMMARY,
        "band_distribution": BAND_DISTRIBUTION,
        "power_by_type": POWER_BY_TYPE,
        "power_by_generation": POWER_BY_GENERATION,
        "flag_category_summary": FLAG_CATEGORY_SUMMARY,
        "single_vs_dual_type": SINGLE_VS_DUAL_TYPE,
        "above_average": ABOVE_AVERAGE,
        "top_per_generation": TOP_PER_GENERATION,
        "type_ranking": TYPE_RANKING,
        "top_abilities": TOP_ABILITIES,
        "size_by_band": SIZE_BY_BAND,
        "top_with_types": TOP_WITH_TYPES,
        "type_summary": TYPE_SUMMARY,
        "generation_share": GENERATION_SHARE,
    }.items()
)
