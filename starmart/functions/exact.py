"""Sums, means and percentages without intermediate rounding errors.

A floating-point mean rounds 201/200 to 1.00, and double rounding with Spark's decimal ``avg`` turns
202/201 into 1.01. These helpers sum in 64-bit integers and do a single decimal division per group,
with enough precision to round correctly for up to 10^14 rows.

Arguments are SQL expressions, and each metric has a SQL form, because catalog views and functions
are stored as SQL text and must match the DataFrame reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sum_sql(int_expr: str) -> str:
    """Build SQL to sum 32-bit integers, adding high and low bits separately to avoid overflow."""
    high_sum = f"sum(shiftright({int_expr}, 16))"
    low_sum = f"sum(({int_expr}) & 65535)"
    return f"(CAST({high_sum} AS DECIMAL(19, 0)) * 65536 + {low_sum})"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio as a double, rounded half away from zero to two decimal places.

    Division by zero returns null.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(24, 2)), CAST({denominator} AS DECIMAL(14, 0)))"
    return f"CAST(round({quotient}, 2) AS DOUBLE)"


def mean_sql(int_expr: str) -> str:
    """Build SQL for the mean of non-null 32-bit integers, rounded to two decimal places."""
    return ratio_sql(sum_sql(int_expr), f"count({int_expr})")


def total(int_expr: str) -> Column:
    """Return :func:`sum_sql` as a Column."""
    return expr(sum_sql(int_expr))


def ratio(numerator: str, denominator: str) -> Column:
    """Return :func:`ratio_sql` as a Column."""
    return expr(ratio_sql(numerator, denominator))


def mean(int_expr: str) -> Column:
    """Return :func:`mean_sql` as a Column."""
    return expr(mean_sql(int_expr))


def decimal_mean(decimal_expr: str) -> Column:
    """Return the mean of non-null decimals with scale 2 and precision up to 9."""
    scaled_sum = sum_sql(f"CAST({decimal_expr} * 100 AS INT)")
    return ratio(f"{scaled_sum} / 100", f"count({decimal_expr})")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimal places."""
    return ratio(f"100 * ({numerator})", denominator)


def floor_of_mean(int_expr: str) -> Column:
    """Return the floor of the mean. An integer exceeds it if and only if it exceeds the mean."""
    sum_expr = sum_sql(int_expr)
    count_expr = f"nullif(count({int_expr}), 0)"
    return expr(
        f"CAST(({sum_expr} - pmod({sum_expr}, {count_expr})) DIV {count_expr} AS INT)"
    )
