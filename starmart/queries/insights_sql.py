"""DuckDB reference SQL for the analytics queries that can be expressed in SQL."""

from starmart.queries.shared_sql import (
    FLAG_NAMES,
    MEASURE_LIST,
    count_where,
    mean,
    rounded_ratio,
)

CREATURE_WIDE_EXPORT = f"""
WITH lists AS (
    SELECT creature_id,
           string_agg(ability_name, ';' ORDER BY ability_name) FILTER (NOT is_hidden) AS abilities,
           string_agg(ability_name, ';' ORDER BY ability_name) FILTER (is_hidden)
               AS hidden_abilities
    FROM bridge_creature_ability JOIN dim_ability USING (ability_id) GROUP BY creature_id
)
SELECT creature_id, catalog_number, name, {", ".join(FLAG_NAMES)},
       a.type_name AS primary_type, b.type_name AS secondary_type, generation_name, band_name,
       {MEASURE_LIST}, abilities, hidden_abilities
FROM dim_creature
LEFT JOIN fact_stats USING (creature_id) LEFT JOIN lists USING (creature_id)
LEFT JOIN dim_type a ON a.type_id = type_1_id LEFT JOIN dim_type b ON b.type_id = type_2_id
LEFT JOIN dim_generation USING (generation_id) LEFT JOIN dim_power_band USING (band_id)
"""

POWER_CUBE = f"""
WITH known AS (
    FROM fact_stats JOIN dim_generation USING (generation_id)
    JOIN dim_power_band USING (band_id) JOIN dim_type ON type_id = type_1_id
)
SELECT generation_name, type_name, band_name, count(*) AS creatures,
       {mean("stat_total")} AS mean_total,
       min(stat_total) AS min_total, max(stat_total) AS max_total,
       {rounded_ratio("100 * count(*)", "(SELECT count(*) FROM known)")} AS percent_of_total
FROM known GROUP BY CUBE (generation_name, type_name, band_name) HAVING creatures > 0
"""

TYPE_PAIR_SUMMARY = f"""
WITH pairs AS (
    SELECT stat_total, list_sort([a.type_name, b.type_name], 'ASC', 'NULLS LAST') AS pair
    FROM fact_stats
    JOIN dim_type a ON a.type_id = type_1_id LEFT JOIN dim_type b ON b.type_id = type_2_id
    WHERE type_2_id IS NOT DISTINCT FROM b.type_id
)
SELECT *, rank() OVER (ORDER BY mean_total DESC) AS pair_rank
FROM (
    SELECT pair[1] AS type_a, pair[2] AS type_b, count(*) AS creatures,
           {mean("stat_total")} AS mean_total, max(stat_total) AS max_total
    FROM pairs GROUP BY ALL
)
"""

TOP_ABILITIES_PER_TYPE = f"""
WITH members AS (
    SELECT type_name, creature_id, count(*) OVER (PARTITION BY type_name) AS of_type
    FROM fact_stats JOIN dim_type ON type_id IN (type_1_id, type_2_id)
)
SELECT type_name, ability_name, count(*) AS creatures,
       {rounded_ratio("100 * count(*)", "max(of_type)")} AS percent_of_type,
       rank() OVER (PARTITION BY type_name ORDER BY count(*) DESC) AS ability_rank
FROM members JOIN bridge_creature_ability USING (creature_id) JOIN dim_ability USING (ability_id)
GROUP BY type_name, ability_name QUALIFY ability_rank <= 5
"""

ABILITY_POWER = f"""
WITH facts AS (
    SELECT *, stat_total * count(*) OVER () > sum(stat_total) OVER () AS is_strong FROM fact_stats
)
SELECT ability_name, count(*) AS creatures, {count_where("is_hidden")} AS hidden_creatures,
       {mean("stat_total")} AS mean_total,
       {mean("CASE WHEN NOT is_hidden THEN stat_total END")} AS mean_total_regular,
       {mean("CASE WHEN is_hidden THEN stat_total END")} AS mean_total_hidden,
       {count_where("is_strong")} AS above_average
FROM bridge_creature_ability JOIN facts USING (creature_id) JOIN dim_ability USING (ability_id)
GROUP BY ability_name
"""

ABILITY_PAIRS = """
WITH links AS (
    SELECT creature_id, ability_name, count(*) OVER (PARTITION BY ability_name) AS holders
    FROM bridge_creature_ability JOIN dim_ability USING (ability_id)
)
SELECT a.ability_name AS ability_a, b.ability_name AS ability_b, count(*) AS creatures_both,
       a.holders AS creatures_a, b.holders AS creatures_b,
       count(*) / a.holders / b.holders * (SELECT count(DISTINCT creature_id) FROM links) AS lift
FROM links a JOIN links b ON a.creature_id = b.creature_id AND a.ability_name < b.ability_name
GROUP BY a.ability_name, b.ability_name, a.holders, b.holders
"""

ABOVE_TYPE_AVERAGE = f"""
WITH compared AS (
    SELECT *, count(*) OVER alike AS peers, sum(stat_total) OVER alike AS summed
    FROM fact_stats WINDOW alike AS (PARTITION BY type_1_id, generation_id)
)
SELECT creature_id, name, type_1_id, generation_id, stat_total, peers,
       {rounded_ratio("summed", "peers")} AS peer_mean,
       {rounded_ratio("stat_total * peers - summed", "peers")} AS margin
FROM compared LEFT JOIN dim_creature USING (creature_id)
WHERE stat_total * peers > summed
"""

OVERALL_POWER_RANK = f"""
SELECT creature_id, generation_id, stat_total,
       rank() OVER (ORDER BY stat_total DESC) AS overall_rank,
       rank() OVER (PARTITION BY generation_id ORDER BY stat_total DESC) AS generation_rank,
       {rounded_ratio("100 * (rank() OVER (ORDER BY stat_total) - 1)", "count(*) OVER ()")}
           AS percent_below
FROM fact_stats
"""

_STRONGEST_FIRST = (
    "ORDER BY stat_total DESC, creature_id) FILTER (stat_total IS NOT NULL"
)

ALTERNATE_FORMS = f"""
SELECT catalog_number, count(DISTINCT lower(trim(name, ' '))) AS forms, count(*) AS creatures,
       min(stat_total) AS min_total, max(stat_total) AS max_total,
       first(creature_id {_STRONGEST_FIRST}) AS strongest_id, first(name {_STRONGEST_FIRST}) AS strongest_name
FROM dim_creature LEFT JOIN fact_stats USING (creature_id)
GROUP BY catalog_number HAVING forms > 1
"""


def _correlation(x: str, y: str) -> str:
    return (
        f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL)"
    )


_CORRELATIONS = f"""count(*) AS creatures,
    {_correlation("height_m", "stat_total")} AS height_total,
    {_correlation("weight_kg", "stat_total")} AS weight_total,
    {_correlation("height_m", "weight_kg")} AS height_weight"""

SIZE_POWER_CORRELATION = f"""
WITH sized AS (FROM fact_stats WHERE height_m IS NOT NULL AND weight_kg IS NOT NULL)
SELECT band_name, {_CORRELATIONS} FROM sized JOIN dim_power_band USING (band_id) GROUP BY band_name
UNION ALL
SELECT NULL, {_CORRELATIONS} FROM sized
"""
