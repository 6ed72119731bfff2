"""Helpers for trimming, validating, normalising and splitting staged string columns.

Only spaces (U+0020) are trimmed. Tabs and non-breaking spaces are part of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    split,
    trim,
)

LIST_SEPARATOR = ";"


def trim_to_null(name: str) -> Column:
    """Trim the string, returning null if the result is empty."""
    return expr(f"nullif(trim({name}), '')")


def is_blank(name: str) -> Column:
    """Check whether the string is null, empty or only spaces. The result is never null."""
    return expr(f"({name} IS NULL OR trim({name}) = '')")


def is_digits(name: str) -> Column:
    """Check whether the untrimmed string is one or more ASCII digits. Null input returns null."""
    # A $ anchor would also match digits followed by a trailing newline.
    return col(name).rlike(r"\A[0-9]+\z")


def normalise_text(name: str) -> Column:
    """Trim and lowercase the string (Unicode-aware) for name comparisons."""
    return lower(trim(name))


def split_list(name: str) -> Column:
    """Split a delimited string into trimmed, non-empty items, in order. Null returns ``[]``."""
    items = split(trim(coalesce(name, lit(""))), f" *{LIST_SEPARATOR} *")
    return array_remove(items, "")


def has_item_longer_than(name: str, max_length: int) -> Column:
    """Check whether any trimmed item in a delimited string exceeds ``max_length`` code points."""
    boundary_char = f"[^{LIST_SEPARATOR} ]"
    inner_char = f"[^{LIST_SEPARATOR}]"
    return (length(name) > max_length) & col(name).rlike(
        f"{boundary_char}{inner_char}{{{max_length - 1},}}{boundary_char}"
    )
