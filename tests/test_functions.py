"""Tests for column expressions against pure-Python references, using generated and hand-picked inputs.

The malformed strings are synthetic.
"""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import hour
from pyspark.sql.types import DateType, DecimalType

from starmart.functions import conversion, exact, text
from starmart.functions.logic import timestamp_ntz_literal
from tests.support import make_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
HEIGHT_TYPE = DecimalType(6, 2)


def evaluate(spark, expression, values):
    """Evaluate an expression over column ``v`` and return a dict mapping each input value to its result."""
    return dict(
        make_df(spark, "v string", [(v,) for v in values])
        .select("v", expression)
        .collect()
    )


def round_to_two_places(fraction):
    sign = -1 if fraction < 0 else 1
    return sign * floor(abs(fraction) * 100 + Fraction(1, 2)) / 100


def test_only_spaces_are_trimmed(spark):
    expected = {
        None: None,
        "": None,
        "  ": None,
        " a b ": "a b",
        "\t": "\t",
        " \xa0": "\xa0",
    }
    assert evaluate(spark, text.trim_to_null("v"), expected) == expected
    assert evaluate(spark, text.is_blank("v"), expected) == {
        v: not expected[v] for v in expected
    }


def test_is_digits_requires_full_match_of_ascii_digits(spark):
    expected = dict.fromkeys(["", " 12", "+5", "12.5", "12\n", "\u0664"], False)
    expected |= {"007": True, "9" * 40: True, None: None}
    assert evaluate(spark, text.is_digits("v"), expected) == expected


@few_examples
@given(st.lists(st.text("ab; \t\n\U0001f409", max_size=12), min_size=40))
def test_lists_are_split_and_trimmed(spark, values):
    expected_items = {
        v: [i.strip(" ") for i in v.split(";") if i.strip(" ")] for v in values
    }
    assert evaluate(spark, text.split_list("v"), values) == expected_items
    has_long_item = {
        v: any(len(item) > 3 for item in expected_items[v]) for v in values
    }
    assert evaluate(spark, text.has_item_longer_than("v", 3), values) == has_long_item


def test_to_integer_parses_or_returns_null(spark):
    expected = {
        "007": 7,
        "+5": 5,
        "\t-3\r\n": -3,
        "2147483647": 2**31 - 1,
        "0" * 50 + "1": 1,
    }
    expected |= dict.fromkeys(
        ["2147483648", "45.0", "1e2", "1 2", "\x0c1", "-", "", None]
    )
    assert evaluate(spark, conversion.to_integer("v"), expected) == expected


def test_decimal_parsing_handles_extreme_exponents_and_precision(spark):
    expected = {
        "1e-999999999": Decimal(0),
        "-1e-99999999999999": Decimal(0),
        "0e999": Decimal(0),
        "1e99999999999999": None,
        "1.004" + "9" * 60: Decimal("1.00"),
        "0." + "0" * 59 + "1e60": Decimal("1.00"),
        "9999.995": None,
        "-0.005": Decimal("-0.01"),
    }
    assert (
        evaluate(spark, conversion.to_decimal("v", HEIGHT_TYPE), expected) == expected
    )
    is_negative = {v: v.startswith("-") for v in expected} | {
        "-0.0e5": False,
        "-1x": False,
    }
    assert (
        evaluate(spark, conversion.is_negative_decimal("v"), is_negative) == is_negative
    )


@few_examples
@given(st.lists(st.text("0059..-+e", max_size=7), min_size=60))
def test_to_decimal_matches_python_decimal(spark, values):
    def parse_decimal(value):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value):
            return None
        number = Decimal(value)
        in_range = abs(number) < Decimal("9999.995")
        return number.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None

    expected = {value: parse_decimal(value) for value in values}
    assert evaluate(spark, conversion.to_decimal("v", HEIGHT_TYPE), values) == expected


def test_to_boolean_parses_or_returns_null(spark):
    expected = dict.fromkeys(["true", "T", " Yes\n", "y", "1"], True)
    expected |= dict.fromkeys(["FALSE", "f", "\tno", "N", "0"], False)
    expected |= dict.fromkeys(["maybe", "tru", "truefalse", "yeſ", "", None])
    assert evaluate(spark, conversion.to_boolean("v"), expected) == expected


def test_convert_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="date"):
        conversion.convert("v", DateType())


@few_examples
@given(st.lists(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=1), min_size=10))
def test_means_are_exact(spark, groups):
    groups = [*groups, [1] * 199 + [2], [1] * 200 + [2], [-1] * 199 + [-2]]
    df = make_df(
        spark, "g int, v int", [(g, v) for g, vs in enumerate(groups) for v in vs]
    )
    result_df = df.groupBy("g").agg(
        exact.total("v"), exact.mean("v"), exact.floor_of_mean("v")
    )
    for group, total, mean, floored_mean in result_df.collect():
        true_mean = Fraction(sum(groups[group]), len(groups[group]))
        assert total == sum(groups[group])
        assert (mean, floored_mean) == (
            round_to_two_places(true_mean),
            floor(true_mean),
        )


def test_ratio_avoids_double_rounding_for_large_row_counts(spark):
    row_count = 20 * 10**12
    midpoint_total = row_count * 201 // 200
    ratios = (
        exact.ratio(str(total), str(row_count))
        for total in (midpoint_total - 1, midpoint_total)
    )
    assert spark.range(1).select(*ratios, exact.ratio("1", "0")).first() == (
        1.0,
        1.01,
        None,
    )


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    result_df = new_york_session.range(1).select(
        timestamp_ntz_literal(dst_gap_time), hour(timestamp_ntz_literal(dst_gap_time))
    )
    assert result_df.first() == (dst_gap_time, 2)
