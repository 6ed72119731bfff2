"""Column expressions that several operators share. All are built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    substring,
    transform,
    when,
)

_UTF32_BOM = b"\x00\x00\xfe\xff"


def sanitise_text(column: Column | str) -> Column:
    """A text as the operators read it: null is empty, and bytes that aren't UTF-8 are U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash with a working one."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitise_text(text_column).alias("text"),
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often and wherever it is used."""
    return transform(array(value), lambda bound: use(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, and then the result of the associative ``combine`` after each integer of an array.

    Each pass doubles how far back the results reach. Appending to an array would copy it each time.
    """

    def extend(done: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            done,
            lambda own, i: when(i >= reach, combine(done[i - reach], own)).otherwise(
                own
            ),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, extend
        )

    return let(concat(array(lit(0)), numbers).cast("array<int>"), scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """The parts of ``text`` from each span's ``start`` up to its ``end``, in code points from 0.

    They are cut from UTF-32, where a cut doesn't have to walk through all the text before it.
    """

    def cut(wide: Column, span: Column) -> Column:
        part = substring(wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"]))
        return decode(concat(lit(_UTF32_BOM), part), "UTF-32")

    return let(
        encode(text, "UTF-32"), lambda wide: transform(spans, lambda s: cut(wide, s))
    )
