"""Cross-fitted classifiers: each row is scored by a model trained without its group.

Groups are assigned to folds by hash, and each fold's model is trained on the other folds. This
prevents label leakage between near-duplicates within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from starmart.concurrency import map_concurrently
from starmart.frames import union_all
from starmart.operators.ranking import rank_scores
from starmart.operators.skew import salted_join
from starmart.sources.scratch import materialize

# Features are clipped to these quantiles so that outliers can't dominate the fit.
_CLIP_LOW, _CLIP_HIGH = 0.01, 0.99
_QUANTILE_ERROR = 0.004
_RIDGE_PENALTY = 1e-3
_DEFAULT_SCORE = 0.5

# Pseudocount for rule reliability, equivalent to this many extra groups voting against the rule.
_RULE_SMOOTHING = 5.0


def assign_fold(group: str, num_folds: int) -> Column:
    """Return the zero-based fold index of each row's group."""
    return pmod(xxhash64(group), lit(num_folds)).cast("int")


def add_logistic_scores(
    df: DataFrame, features: Sequence[str], label: str, group: str, num_folds: int = 3
) -> DataFrame:
    """Add ``score``, the logistic regression probability that the boolean ``label`` is true.

    Missing feature values are imputed with the median. ``df`` is scanned several times.
    """
    fold = assign_fold(group, num_folds)

    def score_fold(fold_id: int) -> DataFrame:
        train_df = df.filter(fold != fold_id)
        holdout_df = df.filter(fold == fold_id)
        quantiles = train_df.approxQuantile(
            list(features), [_CLIP_LOW, 0.5, _CLIP_HIGH], _QUANTILE_ERROR
        )
        inputs = [
            _impute_and_clip(name, *q) for name, q in zip(features, quantiles) if q
        ]
        if not inputs:
            return holdout_df.withColumn("score", lit(_DEFAULT_SCORE))

        vector = array_to_vector(array(*inputs)).alias("features")
        estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
        model = estimator.fit(
            train_df.select(vector, col(label).cast("double").alias("label"))
        )
        scored_df = model.transform(holdout_df.select("*", vector))
        return scored_df.select(
            *df.columns, vector_to_array(col("probability"))[1].alias("score")
        )

    return union_all(
        map_concurrently(df.sparkSession, score_fold, range(num_folds)).values()
    )


def _impute_and_clip(column: str, low: float, median: float, high: float) -> Column:
    imputed_sql = f"coalesce(CAST({column} AS DOUBLE), {median!r}D)"
    return expr(f"least(greatest({imputed_sql}, {low!r}D), {high!r}D)")


def area_under_roc(df: DataFrame, score: Column, label: str) -> DataFrame:
    """Return one row with ``area_under_roc``, the probability that a positive outscores a negative.

    ``score`` must be a 32-bit integer. Ties count as half. The AUC is null if a class is missing.
    """
    counts_df = df.groupBy(score.alias("score")).agg(
        count_if(label).alias("count"), count_if(~col(label)).alias("false_rows")
    )
    return rank_scores(counts_df, "score", "rank").selectExpr(
        "try_divide(sum(false_rows * (rank - 1 + count / 2)), double(sum(count)) * sum(false_rows))"
        " AS area_under_roc"
    )


def predict_with_decision_list(
    df: DataFrame,
    features: Mapping[str, Column],
    label: str,
    group: str,
    id_col: str,
    num_folds: int = 5,
    max_features: int = 2,
) -> DataFrame:
    """Return ``id_col``, ``label`` (null if unknown) and ``prediction`` for every row.

    Each feature value defines a rule that predicts the most common label among groups with that
    value. Each fold selects the top ``max_features`` features by overall rule quality. A row is
    predicted by its most reliable rule among those features (Yarowsky, "Decision Lists for Lexical
    Ambiguity Resolution", 1994), or by the majority class if that is more reliable. The prediction
    is null only if no other group is labelled. ``df`` is scanned several times, but is never
    exploded or regrouped at prediction time.
    """
    # Feature 0 is a constant that yields the majority class. It is aggregated but never joined.
    hashes = [lit(0).cast("long"), *map(xxhash64, features.values())]
    df = df.withColumn("fold", assign_fold(group, num_folds))

    labelled_df = df.filter(isnotnull(label))
    # Weights sum to one per group, so a heavily duplicated group can't dominate the vote.
    weights_df = labelled_df.groupBy(group).agg((1 / count("*")).alias("votes"))
    exploded = posexplode(array(*hashes)).alias("clue", "value")
    votes_df = salted_join(labelled_df, weights_df, [group], id_col).select(
        label, "votes", "fold", exploded
    )
    rules_df = materialize(_fit_rules(votes_df, label, num_folds), "decision-rules")

    feature_score = F.sum(col("votes") * col("rule.reliability")).alias("merit")
    scores = (
        rules_df.groupBy("fold", "clue")
        .agg(feature_score, F.max("rule").alias("rule"))
        .collect()
    )
    scores.sort(key=lambda row: (-round(row.merit, 6), row.clue))
    candidates = [
        when(col("fold") == row.fold, _rule(*map(lit, row.rule)))
        for row in scores
        if row.clue == 0
    ]
    rankings = [
        [row.clue for row in scores if row.fold == n and row.clue]
        for n in range(num_folds)
    ]
    for rank in range(min(max_features, len(features))):
        feature_index = lit([ranking[rank] if ranking else 1 for ranking in rankings])[
            col("fold")
        ]
        keyed_df = df.withColumns(
            {"clue": feature_index, "value": array(*hashes)[feature_index]}
        )
        lookup_df = rules_df.drop("votes").withColumnRenamed("rule", f"rule_{rank}")
        df = salted_join(keyed_df, lookup_df, ["fold", "clue", "value"], id_col, "left")
        candidates.append(col(f"rule_{rank}"))

    best_label = array_max(array(*candidates))["prediction"]
    prediction = coalesce(best_label, _fallback_label(labelled_df, label, group))
    return df.select(id_col, label, prediction.alias("prediction"))


def _rule(reliability: Column, prediction: Column) -> Column:
    return struct(reliability.alias("reliability"), prediction.alias("prediction"))


def _fit_rules(votes_df: DataFrame, label: str, num_folds: int) -> DataFrame:
    """Return the out-of-fold ``rule`` and total ``votes`` for each fold, feature and value."""
    total_votes = F.sum("votes").alias("votes")
    other_folds = array_remove(lit(list(range(num_folds))), col("fold"))
    winner = F.max(struct("votes", label))
    rule = _rule(winner["votes"] / (F.sum("votes") + _RULE_SMOOTHING), winner[label])
    return (
        votes_df.groupBy("fold", "clue", "value", label)
        .agg(total_votes)
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "clue", "value", label)
        .agg(total_votes)
        .groupBy("fold", "clue", "value")
        .agg(rule.alias("rule"), total_votes)
    )


def _fallback_label(labelled_df: DataFrame, label: str, group: str) -> Column:
    """Return another group's label for rows with no rule, e.g. if all labels are in their fold."""
    example = struct(group, label)
    examples = labelled_df.agg(F.min(example), F.max(example)).first()
    candidates = (when(col(group) != e[group], lit(e[label])) for e in examples if e)
    return coalesce(*candidates, lit(None))
