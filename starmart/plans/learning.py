"""Statistical models that detect anomalies and suggest missing values in the catalogue."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    nullif,
    struct,
    try_divide,
)

from starmart.frames import create_literal_df, union_with_label
from starmart.functions.text import trim_to_null
from starmart.model import CREATURES, FACTS, MEASURES, STATS, TYPE_SLOTS, Star
from starmart.operators.classifiers import (
    area_under_roc,
    predict_with_decision_list,
    add_logistic_scores,
)
from starmart.operators.kmeans import kmeans
from starmart.operators.outliers import find_clipped_outliers
from starmart.plans.cleaning import UNKNOWN_HABITAT
from starmart.sources.scratch import materialize

_APPEARANCE_COLUMNS = ("color", "shape", "egg_groups")


class ModelResult(NamedTuple):
    """Per-creature predictions and a small ``summary`` of the fitted model."""

    rows: DataFrame
    summary: DataFrame


def suspicious_stats(star: Star) -> DataFrame:
    """Find outlier stats within each power band using iterative three-sigma clipping."""
    stat_values = star[FACTS].unpivot(
        ["stat_id", "band_id"], list(STATS), "measure", "stat_value"
    )
    outliers = find_clipped_outliers(
        stat_values, ["band_id", "measure"], "stat_value", "round_no"
    )
    return outliers.select("stat_id", "measure", "band_id", "stat_value", "round_no")


def stat_archetypes(star: Star) -> ModelResult:
    """Cluster facts with k-means on the relative shares of their six stats.

    Initial clusters are assigned by each fact's highest stat. The summary contains each cluster's
    size and centroid.
    """
    stat_sum = sum(col(stat).cast("long") for stat in STATS)
    shares = ((col(stat) / stat_sum).alias(stat) for stat in STATS)
    profiles = star[FACTS].filter(stat_sum > 0).select("creature_id", *shares)
    max_stat_index = array_position(array(*STATS), greatest(*STATS)) - 1
    clustering = kmeans(profiles, STATS, start=max_stat_index)

    summary = create_literal_df(
        profiles.sparkSession,
        (
            {
                "cluster": cluster_id,
                "creatures": cluster.size,
                **dict(zip(STATS, cluster.mean)),
            }
            for cluster_id, cluster in clustering.clusters.items()
        ),
        ", ".join(
            ["cluster int", "creatures bigint", *(f"{stat} double" for stat in STATS)]
        ),
    )
    return ModelResult(
        clustering.rows.select("creature_id", "cluster", "distance"), summary
    )


def special_class_scores(star: Star) -> ModelResult:
    """Score how likely each creature is to be legendary or mythical, based on its measures.

    To avoid leakage, no creature is scored by a model trained on its catalogue number. The summary
    compares the held-out ROC AUC with a baseline that ranks by stat total alone.
    """
    is_special = expr("is_legendary OR is_mythical").alias("is_special")
    examples = star[CREATURES].join(star[FACTS], "creature_id")
    examples = examples.select("creature_id", "catalog_number", is_special, *MEASURES)
    scored_df = add_logistic_scores(
        materialize(examples, "examples"),
        MEASURES,
        "is_special",
        group="catalog_number",
    )
    scored_df = scored_df.select("creature_id", "is_special", "score", "stat_total")
    scored_df = materialize(scored_df, "scores")

    score_exprs = {
        "score": (col("score") * 10**9).cast("int"),
        "stat_total": col("stat_total"),
    }
    aucs = {
        name: area_under_roc(scored_df, score, "is_special")
        for name, score in score_exprs.items()
    }
    summary = union_with_label(aucs, "ranked_by")
    return ModelResult(scored_df.drop("stat_total"), summary)


def habitat_suggestions(star: Star) -> ModelResult:
    """Predict a habitat for every creature from its appearance, types and measures.

    Predictions never use labels from the same catalogue number, so the summary's accuracy on known
    habitats is a held-out metric.
    """
    label = nullif(trim_to_null("habitat"), lit(UNKNOWN_HABITAT)).alias("known_habitat")
    examples = (
        star[CREATURES]
        .join(star[FACTS], "creature_id", "left")
        .select(
            "creature_id",
            "catalog_number",
            label,
            *_APPEARANCE_COLUMNS,
            *TYPE_SLOTS,
            *MEASURES,
        )
    )
    features = {
        **{name: col(name) for name in (*_APPEARANCE_COLUMNS, *TYPE_SLOTS)},
        "type_and_shape": struct("type_1_id", "shape"),
        **{name: _log2_bucket(name) for name in MEASURES},
    }
    predictions = predict_with_decision_list(
        materialize(examples, "examples"),
        features,
        "known_habitat",
        "catalog_number",
        "creature_id",
    )
    predictions = predictions.withColumnRenamed("prediction", "predicted_habitat")
    predictions = materialize(predictions, "suggestions")

    is_correct = col("known_habitat") == col("predicted_habitat")
    summary = predictions.agg(
        count("known_habitat").alias("known_rows"),
        try_divide(count_if(is_correct), count("known_habitat")).alias(
            "held_out_accuracy"
        ),
    )
    return ModelResult(predictions, summary)


def _log2_bucket(measure: str) -> Column:
    """Bin the measure on a base-2 logarithmic scale."""
    return floor(log2(measure))
