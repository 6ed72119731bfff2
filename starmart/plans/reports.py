"""The standard reports: two summaries and twelve analyses of the star schema.

Means and percentages are computed exactly, then rounded half away from zero to two decimal places.
Dimension members with no facts are omitted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, when

from starmart.concurrency import map_concurrently
from starmart.frames import row_counts
from starmart.functions.exact import (
    decimal_mean,
    floor_of_mean,
    mean,
    mean_sql,
    percent,
    ratio_sql,
    sum_sql,
)
from starmart.functions.logic import first_matching_label
from starmart.model import (
    ABILITIES,
    BANDS,
    CREATURES,
    FACTS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    TYPES,
    Star,
)
from starmart.operators.dimensions import lookup_dimension
from starmart.operators.ranking import top_n_with_join
from starmart.sources.snapshots import Snapshots

# Display labels for the reports. A creature's first true flag determines its category.
FLAG_CATEGORIES = {
    "is_legendary": "Legendario",
    "is_mythical": "Mitico",
    "is_baby": "Bebe",
}
DEFAULT_CATEGORY = "Normal"
SINGLE_TYPE = "Un solo tipo"
DUAL_TYPE = "Doble tipo"
NO_SECOND_TYPE = "Sin segundo tipo"
FEATURED_TYPE = "Dragon"


def _mean_name(measure: str) -> str:
    return f"mean_{measure.removeprefix('stat_')}"


def _means_sql(*measures: str) -> str:
    return ", ".join(
        f"{mean_sql(measure)} AS {_mean_name(measure)}" for measure in measures
    )


# Three reports are also published to SQL users, so they are defined once, in SQL. The table
# placeholders in braces take either table names or DataFrames.
POWER_BY_TYPE = f"""
    SELECT type_name, count(*) AS creatures,
           {_means_sql("stat_total", "attack", "defense", "speed")}
    FROM (SELECT *, explode(array(type_1_id, type_2_id)) AS type_id FROM {{facts}})
    JOIN {{types}} USING (type_id)
    GROUP BY type_name
"""

POWER_BY_GENERATION = f"""
    SELECT generation_id, generation_name, main_region, count(*) AS creatures,
           {_means_sql("stat_total")}, max(stat_total) AS max_total, min(stat_total) AS min_total
    FROM {{facts}} JOIN {{generations}} USING (generation_id)
    GROUP BY ALL
"""

_SUMMED_MEASURES = ("hp", "attack", "defense", "stat_total")
_SUMS = ", ".join(f"{sum_sql(measure)} AS {measure}" for measure in _SUMMED_MEASURES)
_MEANS_OF_SUMS = ", ".join(
    f"{ratio_sql(f'sum({measure})', 'sum(facts)')} AS {_mean_name(measure)}"
    for measure in _SUMMED_MEASURES
)

# The sums per type don't depend on the argument, so several calls in one query share their scan.
TYPE_SUMMARY = f"""
    SELECT {{wanted}} AS type_name, figures.*
    FROM (
        SELECT coalesce(sum(facts), 0) AS creatures, {_MEANS_OF_SUMS}, max(max_total) AS max_total
        FROM (
            SELECT type_id, count(*) AS facts, {_SUMS}, max(stat_total) AS max_total
            FROM {{facts}}
            LATERAL VIEW explode(array(type_1_id, nullif(type_2_id, type_1_id))) AS type_id
            GROUP BY type_id
        )
        JOIN {{types}} USING (type_id)
        WHERE lower(type_name) = lower({{wanted}})
    ) AS figures
"""


def count_and_means(*measures: str) -> list[Column]:
    """Return the common aggregates: a ``creatures`` count and a ``mean_`` column per measure."""
    return [
        count("*").alias("creatures"),
        *(mean(m).alias(_mean_name(m)) for m in measures),
    ]


def type_power(facts: DataFrame, types: DataFrame) -> DataFrame:
    """Compute :func:`power_by_type` without sorting. ``facts`` may be a streaming DataFrame."""
    return _run_sql(POWER_BY_TYPE, {"facts": facts, "types": types})


def global_summary(star: Star) -> DataFrame:
    """Return one row with the fact count and the means of the main stats."""
    return star[FACTS].agg(
        *count_and_means("hp", "attack", "defense", "speed", "stat_total")
    )


def band_distribution(star: Star) -> DataFrame:
    """Return the fact count and mean total, grouped by each fact's stored power band."""
    by_band = star[FACTS].join(star[BANDS], "band_id").groupBy("band_name")
    return _order_by_mean_total_desc(by_band.agg(*count_and_means("stat_total")))


def power_by_type(star: Star) -> DataFrame:
    """Return mean stats per type. A fact counts once per non-null type, twice if both are equal."""
    return _order_by_mean_total_desc(type_power(star[FACTS], star[TYPES]))


def power_by_generation(star: Star) -> DataFrame:
    """Return the fact count and the mean, maximum and minimum total per generation."""
    tables = {"facts": star[FACTS], "generations": star[GENERATIONS]}
    return _order_by_mean_total_desc(_run_sql(POWER_BY_GENERATION, tables))


def flag_category_summary(star: Star) -> DataFrame:
    """Summarize the stat totals of legendary, mythical, baby and normal creatures."""
    flags = {label: col(flag) for flag, label in FLAG_CATEGORIES.items()}
    return _order_by_mean_total_desc(
        star[FACTS]
        .join(star[CREATURES], "creature_id")
        .groupBy(
            first_matching_label(flags, otherwise=DEFAULT_CATEGORY).alias("category")
        )
        .agg(*count_and_means("stat_total"), F.max("stat_total").alias("max_total"))
    )


def single_vs_dual_type(star: Star) -> DataFrame:
    """Compare the mean total and speed of single-type and dual-type creatures."""
    type_class = when(isnull("type_2_id"), SINGLE_TYPE).otherwise(DUAL_TYPE)
    by_type_class = star[FACTS].groupBy(type_class.alias("type_class"))
    return by_type_class.agg(*count_and_means("stat_total", "speed"))


def above_average(star: Star) -> DataFrame:
    """Return the creatures whose total is strictly above the unrounded mean, highest first."""
    threshold = star[FACTS].select(floor_of_mean("stat_total")).scalar()
    above_mean = (
        star[FACTS]
        .filter(col("stat_total") > threshold)
        .join(star[CREATURES], "creature_id")
    )
    # Including the id in the sort key lets Spark spread tied rows across range partitions.
    return above_mean.orderBy(desc("stat_total"), "name", "creature_id").select(
        "name", "stat_total"
    )


def top_per_generation(star: Star, places: int = 5) -> DataFrame:
    """Return each generation's top creatures by total. Ties share a rank and are all kept."""
    facts = star[FACTS].select("creature_id", "generation_id", "stat_total")
    facts = facts.join(star[GENERATIONS].drop("main_region"), "generation_id")
    return (
        _top_n_with_names(facts, star, places, "generation_id")
        .orderBy("generation_name", "rank", "name", "creature_id")
        .select(
            "generation_name",
            "name",
            "stat_total",
            col("rank").alias("generation_rank"),
        )
    )


def type_ranking(star: Star) -> DataFrame:
    """Rank types by their rounded mean total, so means equal to two decimal places tie."""
    # The unpartitioned window holds only one row per type.
    rank = F.rank().over(Window.orderBy(desc("mean_total"))).cast("long")
    return (
        type_power(star[FACTS], star[TYPES])
        .select("type_name", "creatures", "mean_total", rank.alias("type_rank"))
        .orderBy("type_rank", "type_name")
    )


def top_abilities(star: Star, places: int = 20) -> DataFrame:
    """Return the abilities with the most links, hidden or not, breaking ties by name."""
    return (
        star[CREATURE_ABILITY_BRIDGE]
        .groupBy("ability_id")
        .count()
        .join(star[ABILITIES], "ability_id")
        .select("ability_name", col("count").alias("creatures"))
        .orderBy(desc("creatures"), "ability_name")
        .limit(places)
    )


def size_by_band(star: Star) -> DataFrame:
    """Return mean height, weight and total per power band. Nulls are ignored per column."""
    by_band = star[FACTS].join(star[BANDS], "band_id").groupBy("band_name")
    return _order_by_mean_total_desc(
        by_band.agg(
            count("*").alias("creatures"),
            decimal_mean("height_m").alias("mean_height_m"),
            decimal_mean("weight_kg").alias("mean_weight_kg"),
            mean("stat_total").alias("mean_total"),
        )
    )


def top_with_types(star: Star, places: int = 50) -> DataFrame:
    """Return the top creatures by total with their type names, breaking ties by name, then id."""
    types = star[TYPES]
    facts = star[FACTS].select("creature_id", "type_1_id", "type_2_id", "stat_total")
    facts = facts.join(types.toDF("type_1_id", "primary_type"), "type_1_id")
    top_creatures = _top_n_with_names(facts, star, places)
    return (
        lookup_dimension(
            top_creatures, "type_2_id", types, "type_id", secondary_type="type_name"
        )
        .fillna({"secondary_type": NO_SECOND_TYPE})
        .orderBy(desc("stat_total"), "name", "creature_id")
        .limit(places)
        .select("name", "primary_type", "secondary_type", "stat_total")
    )


def type_summary(star: Star, type_name: str | None = FEATURED_TYPE) -> DataFrame:
    """Summarize a type (case-insensitive) in one row. A fact with two equal types counts once."""
    query = TYPE_SUMMARY.replace("{wanted}", "CAST(:wanted AS STRING)")
    return _run_sql(
        query, {"facts": star[FACTS], "types": star[TYPES]}, wanted=type_name
    )


def generation_share(star: Star) -> DataFrame:
    """Return each generation's percentage of all facts, in descending order."""
    return (
        star[FACTS]
        .join(star[GENERATIONS], "generation_id")
        .groupBy("generation_name")
        .agg(count("*").alias("creatures"))
        .withColumn("facts", star[FACTS].select(count("*")).scalar())
        .withColumn("percent_of_total", percent("creatures", "facts"))
        .drop("facts")
        .orderBy(desc("percent_of_total"), "generation_name")
    )


REPORTS = {
    report.__name__: report
    for report in (
        global_summary,
        band_distribution,
        power_by_type,
        power_by_generation,
        flag_category_summary,
        single_vs_dual_type,
        above_average,
        top_per_generation,
        type_ranking,
        top_abilities,
        size_by_band,
        top_with_types,
        type_summary,
        generation_share,
    )
}


def write_reports(star: Star, output_dir: str) -> DataFrame:
    """Replace each standard report in its subdirectory of ``output_dir`` and return row counts.

    All tables are opened before the first report starts, so all reports read the same snapshot.
    """
    model = Star.of(star.frames())
    spark = model[FACTS].sparkSession

    def write_report(name: str) -> DataFrame:
        return Snapshots(spark, f"{output_dir}/{name}").write(REPORTS[name](model))

    return row_counts(map_concurrently(spark, write_report, REPORTS), "report")


def _run_sql(query: str, tables: Mapping[str, DataFrame], **args: object) -> DataFrame:
    # Spark uncaches a DataFrame passed to sql() as a keyword argument. A no-op filter prevents this.
    wrapped_tables = {name: df.filter("true") for name, df in tables.items()}
    return tables["facts"].sparkSession.sql(query, args or None, **wrapped_tables)


def _order_by_mean_total_desc(report: DataFrame) -> DataFrame:
    return report.orderBy(desc("mean_total"), report.columns[0])


def _top_n_with_names(
    facts: DataFrame, star: Star, places: int, *partition_by: str
) -> DataFrame:
    names = star[CREATURES].select("creature_id", "name")
    return top_n_with_join(
        facts, names, "creature_id", "stat_total", places, partition_by
    )
