"""Advanced analyses that extend the standard reports and use the same rounding rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    size,
    sort_array,
    struct,
    when,
)

from starmart.frames import union_all
from starmart.functions.exact import floor_of_mean, mean, percent, ratio, total
from starmart.functions.text import LIST_SEPARATOR, normalise_text
from starmart.model import (
    ABILITIES,
    BANDS,
    CREATURES,
    FACTS,
    FLAGS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    MEASURES,
    SIZES,
    TYPE_SLOTS,
    TYPES,
    Star,
)
from starmart.operators import cooccurrence, sketches
from starmart.operators.ranking import rank_scores
from starmart.operators.regression import correlation, fit_linear_regression
from starmart.plans.modelling import facts_with_dimension_names
from starmart.plans.reports import count_and_means
from starmart.sources.scratch import materialize

QUANTILE_PERCENTS = (5, 25, 50, 75, 95)


def denormalize_creatures(star: Star) -> DataFrame:
    """Denormalize the star schema to one row per creature, including those without a fact."""

    def concat_ability_names(hidden: bool) -> Column:
        # A creature has each ability at most once, so the dimension's size bounds the list.
        names = collect_list(when(col("is_hidden") == hidden, col("ability_name")))
        return when(size(names) > 0, array_join(sort_array(names), LIST_SEPARATOR))

    abilities = (
        star[CREATURE_ABILITY_BRIDGE]
        .join(star[ABILITIES], "ability_id")
        .groupBy("creature_id")
        .agg(
            concat_ability_names(False).alias("abilities"),
            concat_ability_names(True).alias("hidden_abilities"),
        )
    )
    return (
        star[CREATURES]
        .join(facts_with_dimension_names(star), "creature_id", "left")
        .join(abilities, "creature_id", "left")
        .select(
            "creature_id",
            "catalog_number",
            "name",
            *FLAGS,
            col("type_1").alias("primary_type"),
            col("type_2").alias("secondary_type"),
            "generation_name",
            "band_name",
            *MEASURES,
            "abilities",
            "hidden_abilities",
        )
    )


def power_cube(star: Star) -> DataFrame:
    """Build a cube of stat totals by generation, primary type and band; null marks a subtotal.

    Facts are pre-aggregated to the finest grain, so the cube's eightfold row expansion applies
    only to the aggregates.
    """
    base_aggregates = (
        star[FACTS]
        .groupBy("generation_id", col("type_1_id").alias("type_id"), "band_id")
        .agg(
            count("*").alias("facts"),
            total("stat_total").alias("summed"),
            F.min("stat_total").alias("least"),
            F.max("stat_total").alias("greatest"),
        )
        .join(star[GENERATIONS], "generation_id")
        .join(star[TYPES], "type_id")
        .join(star[BANDS], "band_id")
    )
    cube = base_aggregates.cube("generation_name", "type_name", "band_name").agg(
        F.sum("facts").alias("creatures"),
        ratio("sum(summed)", "sum(facts)").alias("mean_total"),
        F.min("least").alias("min_total"),
        F.max("greatest").alias("max_total"),
    )
    # The maximum count is the grand total. The cube is small enough for an unpartitioned window.
    return cube.withColumn(
        "percent_of_total", percent("creatures", "max(creatures) OVER ()")
    )


def type_pair_summary(star: Star) -> DataFrame:
    """Rank type combinations by rounded mean stat total, ignoring slot order."""
    resolved_facts = facts_with_dimension_names(star).filter(
        "type_1 IS NOT NULL AND (type_2 IS NULL) = (type_2_id IS NULL)"
    )
    pairs = resolved_facts.groupBy(
        least("type_1", "type_2").alias("type_a"),
        when(isnotnull("type_2"), greatest("type_1", "type_2")).alias("type_b"),
    ).agg(*count_and_means("stat_total"), F.max("stat_total").alias("max_total"))
    # An unpartitioned window is safe here: there is only one row per type pair.
    rank = F.rank().over(Window.orderBy(desc("mean_total")))
    return pairs.withColumn("pair_rank", rank.cast("long"))


def top_abilities_per_type(star: Star, top_n: int = 5) -> DataFrame:
    """Return each type's most frequent abilities, with ties. A type in both slots counts once."""
    type_id = explode(array_distinct(array(*TYPE_SLOTS))).alias("type_id")
    type_counts = (
        star[FACTS].select(type_id).groupBy("type_id").agg(count("*").alias("holders"))
    )
    rank = F.rank().over(Window.partitionBy("type_id").orderBy(desc("creatures")))
    return (
        star[FACTS]
        .join(star[CREATURE_ABILITY_BRIDGE], "creature_id")
        .select(type_id, "ability_id")
        .groupBy("type_id", "ability_id")
        .agg(count("*").alias("creatures"))
        .join(star[ABILITIES], "ability_id")
        .withColumn("rank", rank)
        .filter(col("rank") <= top_n)
        .join(type_counts, "type_id")
        .join(star[TYPES], "type_id")
        .select(
            "type_name",
            "ability_name",
            "creatures",
            percent("creatures", "holders").alias("percent_of_type"),
            col("rank").cast("long").alias("ability_rank"),
        )
    )


def ability_power(star: Star) -> DataFrame:
    """Aggregate stat totals per ability, overall and split by regular versus hidden."""
    return (
        star[CREATURE_ABILITY_BRIDGE]
        .join(star[FACTS], "creature_id")
        .join(star[ABILITIES], "ability_id")
        .withColumn(
            "threshold", star[FACTS].select(floor_of_mean("stat_total")).scalar()
        )
        .groupBy("ability_name")
        .agg(
            count("*").alias("creatures"),
            count_if("is_hidden").alias("hidden_creatures"),
            mean("stat_total").alias("mean_total"),
            mean("if(is_hidden, NULL, stat_total)").alias("mean_total_regular"),
            mean("if(is_hidden, stat_total, NULL)").alias("mean_total_hidden"),
            count_if(expr("stat_total > threshold")).alias("above_average"),
        )
    )


def ability_pairs(star: Star) -> DataFrame:
    """Compute co-occurrence counts and ``lift`` for pairs of abilities on the same creature."""
    valid_links = star[CREATURE_ABILITY_BRIDGE].join(
        star[ABILITIES], "ability_id", "left_semi"
    )
    ability_sets = materialize(
        cooccurrence.build_member_sets(valid_links, "creature_id", "ability_id"),
        "ability-sets",
    )
    ability_counts = cooccurrence.count_members(ability_sets).join(
        star[ABILITIES], expr("member = ability_id")
    )
    ability_counts = ability_counts.select("member", struct("ability_name", "owners"))
    return (
        cooccurrence.count_pairs(ability_sets)
        .join(ability_counts.toDF("first", "one"), "first")
        .join(ability_counts.toDF("second", "other"), "second")
        .withColumns(
            {
                "a": least("one", "other"),
                "b": greatest("one", "other"),
                "everyone": ability_sets.select(F.sum("owners")).scalar(),
            }
        )
        .select(
            col("a.ability_name").alias("ability_a"),
            col("b.ability_name").alias("ability_b"),
            col("owners").alias("creatures_both"),
            col("a.owners").alias("creatures_a"),
            col("b.owners").alias("creatures_b"),
            expr("double(owners) * everyone / (double(a.owners) * b.owners)").alias(
                "lift"
            ),
        )
    )


def above_type_average(star: Star) -> DataFrame:
    """Return facts strictly above the unrounded mean total of their primary type and generation."""
    group_keys = ["type_1_id", "generation_id"]
    peer_stats = (
        star[FACTS]
        .groupBy(*group_keys)
        .agg(
            count("*").alias("peers"),
            total("stat_total").alias("summed"),
            mean("stat_total").alias("peer_mean"),
            floor_of_mean("stat_total").alias("threshold"),
        )
    )
    margin = ratio("CAST(peers AS DECIMAL(14, 0)) * stat_total - summed", "peers")
    return (
        star[FACTS]
        .join(materialize(peer_stats, "peer-groups"), group_keys)
        .filter("stat_total > threshold")
        .withColumn("margin", margin)
        .join(star[CREATURES], "creature_id", "left")
        .select(
            "creature_id",
            "name",
            *group_keys,
            "stat_total",
            "peers",
            "peer_mean",
            "margin",
        )
    )


def overall_power_rank(star: Star) -> DataFrame:
    """Rank each fact by stat total, both overall and within its generation.

    Distinct totals are ranked and joined back, which avoids sorting the fact table.
    """
    join_keys = ["generation_id", "stat_total"]
    counts = materialize(star[FACTS].groupBy(*join_keys).count(), "total-counts")
    overall = counts.groupBy("stat_total").agg(F.sum("count").alias("count"))
    overall = (
        rank_scores(overall, "stat_total", "overall_rank")
        .withColumn("facts", counts.select(F.sum("count")).scalar())
        .withColumn(
            "percent_below", percent("facts - count - overall_rank + 1", "facts")
        )
        .drop("count", "facts")
    )
    ranks = rank_scores(counts, "stat_total", "generation_rank", per=["generation_id"])
    ranks = materialize(ranks.join(overall, "stat_total"), "total-ranks")
    return (
        star[FACTS]
        .join(ranks, join_keys)
        .select(
            "creature_id",
            *join_keys,
            "overall_rank",
            "generation_rank",
            "percent_below",
        )
    )


def alternate_forms(star: Star) -> DataFrame:
    """Return the stat total range and strongest form for catalogue numbers with multiple names."""
    # Negate the total so that min() picks the strongest creature, breaking ties by lowest id.
    sort_key = struct(
        (-col("stat_total").cast("long")).alias("lag"), "creature_id", "name"
    )
    forms = (
        star[CREATURES]
        .join(star[FACTS], "creature_id", "left")
        .groupBy("catalog_number", normalise_text("name"))
        .agg(
            count("*").alias("creatures"),
            F.min("stat_total").alias("min_total"),
            F.max("stat_total").alias("max_total"),
            F.min(when(isnotnull("stat_total"), sort_key)).alias("strongest"),
        )
    )
    return (
        forms.groupBy("catalog_number")
        .agg(
            count("*").alias("forms"),
            F.sum("creatures").alias("creatures"),
            F.min("min_total").alias("min_total"),
            F.max("max_total").alias("max_total"),
            F.min("strongest")["creature_id"].alias("strongest_id"),
            F.min("strongest")["name"].alias("strongest_name"),
        )
        .filter("forms > 1")
    )


def size_power_correlation(star: Star) -> DataFrame:
    """Correlate height, weight and stat total per band and overall (the row with a null band)."""
    facts_with_sizes = star[FACTS].dropna(subset=SIZES)
    agg_exprs = [
        count("*").alias("creatures"),
        correlation("height_m", "stat_total").alias("height_total"),
        correlation("weight_kg", "stat_total").alias("weight_total"),
        correlation("height_m", "weight_kg").alias("height_weight"),
    ]
    by_band = facts_with_sizes.join(star[BANDS], "band_id").groupBy("band_name")
    return union_all([by_band.agg(*agg_exprs), facts_with_sizes.agg(*agg_exprs)])


def size_power_regression(star: Star) -> DataFrame:
    """Fit a linear regression of stat total on height and weight for each primary type."""
    facts_with_sizes = (
        star[FACTS].dropna(subset=SIZES).join(star[TYPES], expr("type_1_id = type_id"))
    )
    return fit_linear_regression(
        facts_with_sizes, ["type_name"], "stat_total", SIZES
    ).withColumnsRenamed(
        {"count": "creatures", "slope_1": "per_metre", "slope_2": "per_kg"}
    )


def measure_quantiles(star: Star) -> DataFrame:
    """Compute approximate quantiles of all nine measures per generation."""
    facts = star[FACTS].join(star[GENERATIONS], "generation_id")
    return sketches.quantiles(facts, "generation_name", MEASURES, QUANTILE_PERCENTS)
