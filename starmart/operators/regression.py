"""Per-group correlation and least-squares regression, from sums aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    udf,
    when,
)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    has_variance = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(has_variance, try_divide(covar_pop(x_col, y_col), stddev_product))


def fit_linear_regression(
    df: DataFrame, group_cols: Sequence[str], target: str, predictors: tuple[str, str]
) -> DataFrame:
    """Regress ``target`` on two ``predictors`` in each group using ordinary least squares.

    The columns must be non-null integers or decimals of scale 2. The result has ``count``,
    ``intercept``, ``slope_1``, ``slope_2`` and ``r_squared``; the last four are null where the fit
    isn't unique. The sums and the solution use exact arithmetic, because doubles can't distinguish
    collinear predictors from nearly collinear ones.
    """
    a, b, y = (col(name).cast("decimal(12,2)") for name in (*predictors, target))
    terms = (a, b, y, a * a, a * b, b * b, a * y, b * y, y * y)

    # Runs once per group. Nested so that executors don't need this package installed.
    @udf(
        "intercept double, slope_1 double, slope_2 double, r_squared double",
        useArrow=True,
    )
    def solve(n: int, sums: Sequence[Decimal]) -> tuple:
        sa, sb, sy, saa, sab, sbb, say, sby, syy = map(Fraction, sums)
        aa = saa - sa * sa / n
        ab = sab - sa * sb / n
        bb = sbb - sb * sb / n
        ay = say - sa * sy / n
        by = sby - sb * sy / n
        yy = syy - sy * sy / n
        determinant = aa * bb - ab * ab
        if not determinant:
            return None, None, None, None
        slope_1 = (ay * bb - by * ab) / determinant
        slope_2 = (by * aa - ay * ab) / determinant
        intercept = (sy - slope_1 * sa - slope_2 * sb) / n
        r_squared = float((slope_1 * ay + slope_2 * by) / yy) if yy else None
        return float(intercept), float(slope_1), float(slope_2), r_squared

    moments = df.groupBy(*group_cols).agg(
        count("*").alias("count"), array(*map(F.sum, terms)).alias("sums")
    )
    return moments.withColumn("fit", solve("count", "sums")).select(
        *group_cols, "count", "fit.*"
    )
