"""Test queries with no SQL equivalent using brute force, error bounds or held-out accuracy."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from starmart.model import (
    CREATURES,
    FACTS,
    GENERATIONS,
    MEASURES,
    STAGED_COLUMNS,
    STAGING,
    STATS,
    TYPES,
)
from starmart.operators.kmeans import kmeans
from starmart.plans import insights, learning
from starmart.queries import all_queries
from starmart.queries.audit import KEY_COLUMNS
from starmart.sources.tables import read_star_schema
from tests import brute_force
from tests.support import (
    make_creature,
    fact,
    read_rows,
    collect_sorted,
    make_star_schema,
)

QUERIES = all_queries()


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(request.param)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.mark.parametrize(
    "name",
    [
        "approx_hot_keys",
        "approx_measure_quantiles",
        "duplicate_clusters",
        "habitat_prediction",
        "size_power_regression",
        "special_class_model",
        "stat_archetypes",
        "suspicious_stats",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_distinct_counts_are_zero_for_empty_input(spark, empty_dir):
    profile_df = QUERIES["approx_distinct_profile"](spark, empty_dir)
    assert collect_sorted(profile_df) == sorted(
        (name, "all", 0, 0) for name in STAGED_COLUMNS
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = read_rows(data_dir, STAGING)
    rows_by_period = group_rows(
        rows, lambda r: str(r["loaded_at"].year) if r["loaded_at"] else "unknown"
    )
    rows_by_period["all"] = rows
    result = collect_sorted(QUERIES["approx_distinct_profile"](spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (c, p) for c in STAGED_COLUMNS for p in rows_by_period
    )
    for column, period, non_null_count, estimate in result:
        values = [
            row[column] for row in rows_by_period[period] if row[column] is not None
        ]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_detects_all_hot_keys_with_bounded_count_error(spark, data_dir):
    rows = read_rows(data_dir, STAGING)
    counts = Counter(
        (c, row[c]) for row in rows for c in KEY_COLUMNS if row[c] is not None
    )
    result = collect_sorted(QUERIES["approx_hot_keys"](spark, data_dir))
    assert {row[:2] for row in result} >= {
        k for k, n in counts.items() if n >= len(rows) / 100
    }
    for column, value, estimate, total in result:
        assert total == len(rows)
        assert counts[column, value] >= total / 200
        assert abs(estimate - counts[column, value]) <= total / 1000


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    generation_names = {
        g["generation_id"]: g["generation_name"]
        for g in read_rows(data_dir, GENERATIONS)
    }
    facts_by_generation = group_rows(
        read_rows(data_dir, FACTS),
        lambda row: generation_names.get(row["generation_id"]),
    )
    result = collect_sorted(QUERIES["approx_measure_quantiles"](spark, data_dir))
    assert len(result) == len(facts_by_generation.keys() - {None}) * len(MEASURES) * 5
    for generation, measure, percentile, count, estimate in result:
        values = [
            float(row[measure])
            for row in facts_by_generation[generation]
            if row[measure] is not None
        ]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= count * (percentile + 1) / 100 + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= count * (percentile - 1) / 100 - 1
        )


def test_duplicate_clusters_match_brute_force(spark, data_dir):
    first_id_by_key, edges = {}, []
    for row in read_rows(data_dir, STAGING):
        number = re.fullmatch(
            r"[ \t\r\n]*(\+?[0-9]+)[ \t\r\n]*", row["catalog_number"] or ""
        )
        number = int(number[1]) if number and int(number[1]) < 2**31 else None
        match_keys = filter(
            None, [number, (row["name"] or "").strip(" ").lower(), (row["raw_id"],)]
        )
        edges += [
            (row["raw_id"], first_id_by_key.setdefault(key, row["raw_id"]))
            for key in match_keys
        ]
    clusters = brute_force.find_connected_components(edges)
    cluster_sizes = Counter(clusters.values())
    expected = sorted(
        (raw_id, cluster, cluster_sizes[cluster])
        for raw_id, cluster in clusters.items()
    )
    assert collect_sorted(QUERIES["duplicate_clusters"](spark, data_dir)) == expected


def test_suspicious_stats_match_brute_force(spark, data_dir):
    expected = []
    for band_id, facts in group_rows(
        read_rows(data_dir, FACTS), lambda row: row["band_id"]
    ).items():
        for stat in STATS:
            pass_by_value = brute_force.compute_clipping_passes(
                [row[stat] for row in facts]
            )
            outliers = (row for row in facts if row[stat] in pass_by_value)
            expected += [
                (r["stat_id"], stat, band_id, r[stat], pass_by_value[r[stat]])
                for r in outliers
            ]
    assert collect_sorted(QUERIES["suspicious_stats"](spark, data_dir)) == sorted(
        expected
    )


def test_stat_at_exactly_three_sigma_is_not_an_outlier(spark):
    at_threshold = [fact(i, band_id=1, hp=60 if i == 0 else 50) for i in range(10)]
    above_threshold = [
        fact(i, band_id=2, hp=60 if i == 10 else 50) for i in range(10, 21)
    ]
    outliers_df = learning.suspicious_stats(
        make_star_schema(spark, {FACTS: at_threshold + above_threshold})
    )
    assert collect_sorted(outliers_df) == [(10, "hp", 2, 60, 1)]


def test_regression_matches_numpy(spark, data_dir):
    type_names = {
        row["type_id"]: row["type_name"] for row in read_rows(data_dir, TYPES)
    }
    complete_rows = (
        r
        for r in read_rows(data_dir, FACTS)
        if None not in (r["height_m"], r["weight_kg"])
    )
    facts_by_type = group_rows(
        complete_rows, lambda row: type_names.get(row["type_1_id"])
    )
    result = collect_sorted(QUERIES["size_power_regression"](spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (t, len(rows)) for t, rows in facts_by_type.items() if t
    )
    for type_name, _, *fit in result:
        features = np.array(
            [
                (1, row["height_m"], row["weight_kg"])
                for row in facts_by_type[type_name]
            ],
            float,
        )
        totals = np.array(
            [row["stat_total"] for row in facts_by_type[type_name]], float
        )
        coefficients, _, rank, _ = np.linalg.lstsq(features, totals)
        if rank < 3:
            assert fit == [None] * 4
        else:
            r_squared = (
                1 - np.mean((features @ coefficients - totals) ** 2) / totals.var()
            )
            assert fit == pytest.approx([*coefficients, r_squared], rel=1e-6)


def test_regression_handles_rank_deficiency_and_constant_target(spark):
    def make_sample(creature_id, type_id, height, weight, total):
        measurements = {
            "height_m": Decimal(height) / 100,
            "weight_kg": Decimal(weight) / 100,
        }
        return fact(creature_id, type_1_id=type_id, stat_total=total, **measurements)

    collinear = [
        make_sample(i, 1, 10 * i + 1, 70 * i + 3, 300 + i * i) for i in range(9)
    ]
    underdetermined = [make_sample(i, 2, i, i * i, i) for i in (10, 11)]
    constant_target = [make_sample(i, 3, i, i * i, 400) for i in (20, 21, 22)]
    star = make_star_schema(
        spark, {FACTS: collinear + underdetermined + constant_target}
    )
    assert collect_sorted(insights.size_power_regression(star)) == [
        ("Dragon", 3, 400.0, 0.0, 0.0, None),
        ("Ember", 2, None, None, None, None),
        ("Moss", 9, None, None, None, None),
    ]


def test_archetypes_converge_and_match_or_beat_argmax_baseline(spark, data_dir):
    facts = sorted(read_rows(data_dir, FACTS), key=lambda row: row["creature_id"])
    stats = np.array([[row[stat] for stat in STATS] for row in facts], float)
    profiles = stats / stats.sum(axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in unique_labels]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return distances[np.arange(len(labels)), label_indices], distances.min(axis=1)

    result = learning.stat_archetypes(read_star_schema(spark, data_dir))
    ids, clusters, reported_distances = map(np.array, zip(*collect_sorted(result.rows)))
    assigned_distances, nearest_distances = compute_centroid_distances(clusters)
    assert list(ids) == [row["creature_id"] for row in facts]
    assert set(clusters) <= set(range(6))
    assert reported_distances == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    assert (
        np.sum(assigned_distances**2)
        <= np.sum(compute_centroid_distances(stats.argmax(axis=1))[0] ** 2) + 1e-9
    )
    assert collect_sorted(result.summary, "cluster", "creatures") == sorted(
        Counter(clusters).items()
    )


def test_special_class_scores_meet_auc_and_calibration_bounds(spark, larger_sample_dir):
    result = learning.special_class_scores(read_star_schema(spark, larger_sample_dir))
    ids, labels, scores = zip(*collect_sorted(result.rows))
    totals = {
        row["creature_id"]: row["stat_total"]
        for row in read_rows(larger_sample_dir, FACTS)
    }
    auc_by_predictor = {
        "score": brute_force.area_under_roc(scores, labels),
        "stat_total": brute_force.area_under_roc([totals[i] for i in ids], labels),
    }
    assert list(ids) == sorted(totals)
    assert auc_by_predictor["score"] >= auc_by_predictor["stat_total"] - 0.02
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.03)
    assert dict(result.summary.collect()) == pytest.approx(auc_by_predictor, abs=1e-5)


def test_special_class_scores_have_no_label_leakage_within_species(spark, awkward_dir):
    facts = read_rows(awkward_dir, FACTS)
    creatures = read_rows(awkward_dir, CREATURES)
    target_ids = {row["creature_id"] for row in creatures if row["catalog_number"] == 7}

    def compute_scores(is_special):
        flags = {"is_legendary": is_special, "is_mythical": False}
        relabelled_rows = [
            row | flags if row["creature_id"] in target_ids else row
            for row in creatures
        ]
        result = learning.special_class_scores(
            make_star_schema(spark, {CREATURES: relabelled_rows, FACTS: facts})
        )
        return dict(collect_sorted(result.rows, "creature_id", "score"))

    special_scores = compute_scores(True)
    normal_scores = compute_scores(False)
    changed_ids = {
        i for i in special_scores if abs(special_scores[i] - normal_scores[i]) > 1e-6
    }
    assert all(0 <= score <= 1 for score in special_scores.values())
    assert changed_ids and not changed_ids & target_ids


@pytest.mark.parametrize("species, score", [(1, 0.5), (12, 0.0)])
def test_scores_with_empty_or_single_class_training_set(spark, species, score):
    creatures = [make_creature(i, catalog_number=1 + i % species) for i in range(12)]
    facts = [fact(i, hp=i + 1, height_m=None) for i in range(12)]
    result = learning.special_class_scores(
        make_star_schema(spark, {CREATURES: creatures, FACTS: facts})
    )
    assert collect_sorted(result.rows, "score") == [(score,)] * 12


def test_habitat_accuracy_is_comparable_to_per_type_majority_baseline(
    spark, larger_sample_dir
):
    result = learning.habitat_suggestions(read_star_schema(spark, larger_sample_dir))
    rows = result.rows.collect()
    labelled_rows = [row for row in rows if row.known_habitat]
    type_by_creature = {
        row["creature_id"]: row["type_1_id"]
        for row in read_rows(larger_sample_dir, FACTS)
    }
    type_groups = group_rows(
        labelled_rows, lambda row: type_by_creature.get(row.creature_id)
    ).values()
    majority_count = sum(
        max(Counter(r.known_habitat for r in group).values()) for group in type_groups
    )
    accuracy = np.mean(
        [row.known_habitat == row.predicted_habitat for row in labelled_rows]
    )

    assert len(rows) == len(read_rows(larger_sample_dir, CREATURES))
    assert {row.predicted_habitat for row in rows} <= {
        row.known_habitat for row in labelled_rows
    }
    assert accuracy >= majority_count / len(labelled_rows) - 0.05
    assert collect_sorted(result.summary) == [
        (len(labelled_rows), pytest.approx(accuracy))
    ]


def test_habitat_predictions_have_no_label_leakage_within_species(spark):
    habitats = [(1, " cave "), (1, None), *((n, "Desconocido") for n in range(2, 30))]
    creatures = [
        make_creature(i, catalog_number=n, habitat=h)
        for i, (n, h) in enumerate(habitats)
    ]
    result = learning.habitat_suggestions(
        make_star_schema(spark, {CREATURES: creatures})
    )
    assert collect_sorted(result.rows) == [
        (0, "cave", None),
        (1, None, None),
        *((i, None, "cave") for i in range(2, 30)),
    ]


def test_heavily_duplicated_species_does_not_dominate_predictions(spark, hot_keys):
    duplicates = [
        make_creature(i, catalog_number=1000, habitat="sea") for i in range(100, 400)
    ]
    other_species = [make_creature(i, habitat="cave") for i in range(1, 30)]
    result = learning.habitat_suggestions(
        make_star_schema(spark, {CREATURES: duplicates + other_species})
    )
    assert collect_sorted(result.rows.select("predicted_habitat").distinct()) == [
        ("cave",)
    ]


def test_kmeans_iterates_until_convergence(spark):
    points_df = spark.range(0, 256, 1, 1).selectExpr("double(id) AS x")
    result = kmeans(points_df, ["x"], start=(points_df.x > 0).cast("int"), tolerance=0)
    assert [cluster.size for cluster in result.clusters.values()] == [128, 128]
