"""Bucket values into inclusive intervals with a CASE expression, avoiding a range join."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from starmart.frames import collect_bounded

MAX_BANDS = 1_000


class Band(NamedTuple):
    """A named interval from ``low`` to ``high``, inclusive."""

    id: int
    name: str
    low: int
    high: int

    def holds(self, column: str) -> Column:
        """Return a predicate that is true when ``column`` falls within the band."""
        return col(column).between(self.low, self.high)


class OverlappingBandsError(ValueError):
    """Raised when two bands overlap."""


class Bands:
    """A small set of bands. If several match a value, the lowest id takes precedence."""

    def __init__(self, bands: Iterable[Band]):
        self.bands = sorted(bands)

    @classmethod
    def read(cls, df: DataFrame) -> Bands:
        """Load bands from a DataFrame with four columns: id, name, lower bound and upper bound."""
        return cls(Band(*row) for row in collect_bounded(df, MAX_BANDS, "bands"))

    def refuse_overlap(self) -> None:
        """Raise :class:`OverlappingBandsError` if any two bands overlap."""
        valid_bands = sorted(
            (b for b in self.bands if b.low <= b.high), key=lambda band: band.low
        )
        for lower, upper in pairwise(valid_bands):
            if upper.low <= lower.high:
                raise OverlappingBandsError(
                    f"{lower.name!r} and {upper.name!r} both hold {upper.low}"
                )

    def id_of(self, column: str) -> Column:
        """Return the id of the band matching ``column``, or null if none matches."""
        cases = (when(band.holds(column), band.id) for band in self.bands)
        return coalesce(*cases, lit(None)).cast("long")

    def name_of(self, column: str) -> Column:
        """Return the name of the band matching ``column``, or null if none matches."""
        cases = (when(band.holds(column), band.name) for band in self.bands)
        return coalesce(*cases, lit(None)).cast("string")

    def count_holding(self, column: str) -> Column:
        """Return the number of bands matching ``column``."""
        return sum(
            (when(band.holds(column), 1).otherwise(0) for band in self.bands), lit(0)
        )
