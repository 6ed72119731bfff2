"""Tests comparing the generic operators with brute-force results, using multiple partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from starmart.frames import collect_bounded
from starmart.operators import components, cooccurrence
from starmart.operators import ranking
from starmart.operators.bands import Band, Bands, OverlappingBandsError
from starmart.operators.dimensions import merge_dimension
from starmart.operators.numbering import number_rows, number_within_groups
from starmart.operators.ranking import leaders, top_n_with_join, rank_scores
from starmart.operators.skew import (
    HotKeys,
    null_safe_join,
    salted_join,
    deduplicate_hot_keys,
)
from starmart.operators.upsert import newest, upsert
from tests.brute_force import find_connected_components
from tests.support import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_skewed_df(spark, num_rows=150_000):
    """Build a DataFrame split evenly between one hot key, null keys and unique keys."""
    key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END")
    return spark.range(num_rows).select("id", key.alias("key"))


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_are_detected_as_hot(spark):
    df = make_skewed_df(spark)
    hot_keys_df = df.filter(HotKeys.find(df, ["key"]).is_hot()).select("key").distinct()
    assert collect_sorted(hot_keys_df) == [(-1,), (None,)]
    assert not HotKeys.find(df, ["id"])


def test_salts_are_allocated_in_proportion_to_key_frequency(spark, hot_keys):
    df = make_df(spark, "key int", [(1,)] * 30 + [(2,)] * 10 + [(3,)])
    salts = HotKeys.find(df, ["key"]).salts(in_all=8)
    assert collect_sorted(df.distinct(), "key", salts) == [(1, 6), (2, 2), (3, 1)]


def test_salted_join_reduces_partition_skew(spark):
    df = make_skewed_df(spark)
    key_counts = df.groupBy("key").count()
    assert (
        get_max_partition_fraction(null_safe_join(df, key_counts, ["key"], "inner"))
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(salted_join(df, key_counts, ["key"], "id")) < 1 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_keys, how):
    keys = [None, None, None, 1, 1, 1, 1, 2, 2, 2, 3, 4]
    left_df = make_df(spark, "id int, key int", enumerate(keys))
    right_df = make_df(
        spark, "key int, word string", [(None, "none"), (1, "one"), (3, "three")]
    )
    unsalted_df = null_safe_join(left_df, right_df, ["key"], how)
    assert collect_sorted(
        salted_join(left_df, right_df, ["key"], "id", how)
    ) == collect_sorted(unsalted_df)


def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark):
    values = random.Random(1).sample(range(-(2**61), 2**61), 500)
    df = make_df(spark, "value bigint", [(value,) for value in values])
    expected = [
        (value, number) for number, value in enumerate(sorted(values), start=2**40 + 1)
    ]
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert (
            collect_sorted(
                number_rows(partitioned_df, ["value"], "number", after=2**40)
            )
            == expected
        )


def test_group_row_numbers_are_consistent_for_hot_and_non_hot_keys(spark):
    numbered = number_within_groups(make_skewed_df(spark), ["key"], "id", "place")
    expected = expr("if(key = id, 1, id DIV 3 + 1)")
    assert (
        numbered.filter(col("place") == expected).count() == numbered.count() == 150_000
    )


def test_rank_scores_handles_full_integer_range(spark):
    rng = random.Random(2)
    scores = [
        -(2**31),
        2**31 - 1,
        -1,
        0,
        65535,
        65536,
        *rng.sample(range(-(10**6), 10**6), 40),
    ]
    rows = [(rng.randrange(3), rng.choice(scores)) for _ in range(300)]
    counts = (
        make_df(spark, "team int, score int", rows).groupBy("team", "score").count()
    )
    expected = {
        (t, s, 1 + sum(u == t and other > s for u, other in rows)) for t, s in rows
    }
    ranked = rank_scores(counts, "score", "rank", per=["team"])
    assert collect_sorted(ranked, "team", "score", "rank") == sorted(expected)


def test_deduplicate_hot_keys_keeps_one_row_per_key(spark):
    counts = deduplicate_hot_keys(make_skewed_df(spark), ["key"]).groupBy("key").count()
    assert collect_sorted(counts.groupBy("count").agg(count("*"))) == [(1, 50_002)]


def test_top_n_keeps_ties_and_leaves_rank_gaps(spark):
    df = make_df(spark, "id int, score int", enumerate([9, 9, 8, 8, 7]))
    ranked = leaders(df, "score", places=3)
    assert collect_sorted(ranked, "id", "rank") == [(0, 1), (1, 1), (2, 3), (3, 3)]


def test_top_n_with_join_excludes_unmatched_rows_from_ranking(spark):
    scores_df = make_df(spark, "id int, score int", enumerate([9, 8, 7, 6]))
    names_df = make_df(spark, "id int, name string", [(1, "b"), (2, "c"), (3, "d")])
    ranked = top_n_with_join(scores_df, names_df, "id", "score", places=2)
    assert collect_sorted(ranked, "name", "rank") == [("b", 1), ("c", 2)]


def test_top_n_with_join_expands_candidates_until_enough_match(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "int(id) AS score")
    ranked = top_n_with_join(
        df, spark.range(150), "id", "score", places=1, per=["side"]
    )
    assert collect_sorted(ranked, "id", "rank") == [(148, 1), (149, 1)]


def test_top_n_with_join_materializes_once_with_many_ties_at_cutoff(spark, monkeypatch):
    calls, materialize = [], ranking.materialize
    monkeypatch.setattr(
        ranking, "materialize", lambda *args: calls.append(args) or materialize(*args)
    )
    score = "CASE WHEN id < 3 THEN 1000 - int(id) WHEN id % 3 = 0 THEN 500 ELSE 1 END AS score"
    df = spark.range(30_000).selectExpr("id", score)
    ranked = top_n_with_join(df, spark.range(1, 30_000), "id", "score", places=5)
    assert collect_sorted(ranked.groupBy("rank").count()) == [
        (1, 1),
        (2, 1),
        (3, 9_999),
    ]
    assert len(calls) == 1


def test_bands_include_both_bounds_and_prefer_the_lowest_id(spark):
    bands = Bands([Band(7, "low", 0, 10), Band(3, "high", 10, 20)])
    values = make_df(spark, "v int", [(-1,), (0,), (10,), (20,), (None,)])
    assert collect_sorted(
        values, "v", bands.name_of("v"), bands.count_holding("v")
    ) == [
        (-1, None, 0),
        (0, "low", 1),
        (10, "high", 2),
        (20, "high", 1),
        (None, None, 0),
    ]


def test_overlapping_bands_are_rejected():
    Bands(
        [Band(1, "a", 0, 10), Band(2, "b", 11, 20), Band(3, "empty", 8, 2)]
    ).refuse_overlap()
    with pytest.raises(OverlappingBandsError, match="both hold 10"):
        Bands([Band(1, "a", 10, 20), Band(2, "b", 0, 10)]).refuse_overlap()


def test_merge_dimension_preserves_ids_and_is_idempotent(spark):
    existing_df = make_df(spark, "id bigint, name string", [(2, "m"), (9, "z")])
    names_df = make_df(spark, "name string", [("m",), ("b",), ("M",), ("b",)])
    merged_df = merge_dimension(existing_df, names_df, "id")
    assert collect_sorted(merged_df) == [(2, "m"), (9, "z"), (10, "M"), (11, "b")]
    assert collect_sorted(merge_dimension(merged_df, names_df, "id")) == collect_sorted(
        merged_df
    )


def test_upsert_keeps_entire_row_of_latest_version(spark):
    schema = "key int, version int, value string"
    existing_df = make_df(
        spark, schema, [(1, 5, "a"), (2, 5, "b"), (3, 5, "c"), (None, 5, "d")]
    )
    incoming_rows = [
        (1, 4, "late"),
        (2, 5, None),
        (4, 1, "first"),
        (4, 2, "second"),
        (None, 6, "e"),
    ]
    changes_df = newest(make_df(spark, schema, incoming_rows), ["key"], ["version"])
    assert collect_sorted(upsert(existing_df, changes_df, ["key"], ["version"])) == [
        (1, 5, "a", "kept"),
        (2, 5, None, "updated"),
        (3, 5, "c", "kept"),
        (4, 2, "second", "inserted"),
        (None, 6, "e", "updated"),
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-(10**12), 10**12), 1500)
    chain_nodes = ids[:600]
    star_nodes = ids[600:1000]
    random_nodes = ids[1000:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
        *((rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(300)),
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    actual = components.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert collect_sorted(actual) == sorted(expected)


def test_pair_counts(spark):
    rng = random.Random(4)
    links = {(rng.randrange(60), rng.randrange(7)) for _ in range(150)}
    members_by_owner = defaultdict(list)
    for owner, member in sorted(links):
        members_by_owner[owner].append(member)
    expected = Counter(
        pair
        for members in members_by_owner.values()
        for pair in combinations(members, 2)
    )
    member_sets = cooccurrence.build_member_sets(
        make_df(spark, "owner int, member int", links), "owner", "member"
    )
    assert collect_sorted(cooccurrence.count_pairs(member_sets)) == sorted(
        (*p, n) for p, n in expected.items()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
