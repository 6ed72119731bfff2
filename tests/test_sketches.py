"""Test sketch error bounds when sketches are at capacity and merged across partition groups."""

import pytest
from pyspark.sql.functions import expr

from starmart.operators import sketches
from tests.support import collect_sorted

NUM_ROWS = 600_000


@pytest.fixture
def numbers(spark, monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_LANE", 3)
    return spark.range(0, NUM_ROWS, 1, 12)


def test_distinct_counts(numbers):
    df = numbers.selectExpr(
        "id", "string(id) AS unique", "string(id % 50000) AS repeating"
    )
    counts_df = sketches.distinct_counts(
        df, ["unique", "repeating"], expr("id DIV 400000")
    )
    assert collect_sorted(counts_df) == [
        ("repeating", "0", 400_000, pytest.approx(50_000, rel=0.03)),
        ("repeating", "1", 200_000, pytest.approx(50_000, rel=0.03)),
        ("repeating", "all", NUM_ROWS, pytest.approx(50_000, rel=0.03)),
        ("unique", "0", 400_000, pytest.approx(400_000, rel=0.03)),
        ("unique", "1", 200_000, pytest.approx(200_000, rel=0.03)),
        ("unique", "all", NUM_ROWS, pytest.approx(NUM_ROWS, rel=0.03)),
    ]


def test_frequent_values_with_uniform_and_skewed_partitioning(numbers):
    value_expr = """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 6100 THEN 'bunched'
                    WHEN id % 210 = 1 THEN 'too rare' ELSE string(id) END AS v"""
    frequent_df = sketches.frequent_values(numbers.selectExpr(value_expr), ["v"])
    assert collect_sorted(frequent_df) == [
        ("v", "bunched", pytest.approx(6039, abs=NUM_ROWS / 1000), NUM_ROWS),
        ("v", "spread", pytest.approx(6000, abs=NUM_ROWS / 1000), NUM_ROWS),
    ]


def test_quantiles_of_sorted_input(numbers):
    df = numbers.selectExpr("'all' AS team", "id AS v", "double(NULL) AS absent")
    quantiles_df = sketches.quantiles(df, "team", ["v", "absent"], range(5, 100, 5))
    assert collect_sorted(quantiles_df) == [
        (
            "all",
            "v",
            percentile,
            NUM_ROWS,
            pytest.approx(NUM_ROWS * percentile / 100, abs=NUM_ROWS * 0.003),
        )
        for percentile in range(5, 100, 5)
    ]
