"""Helpers for combining predicates and building literals."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine ``predicates`` with OR, returning false if there are none."""
    return reduce(operator.or_, predicates, lit(False))


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine ``predicates`` with AND, returning true if there are none."""
    return reduce(operator.and_, predicates, lit(True))


def holds(predicate: Column) -> Column:
    """Treat a null predicate as false, so every row matches either the result or its negation."""
    return predicate.eqNullSafe(True)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return coalesce(
        *(when(cond, label) for label, cond in conditions.items()), lit(otherwise)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a TIMESTAMP_NTZ literal, unaffected by time zone settings."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
