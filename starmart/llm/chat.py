"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role share a block, with each turn wrapped in its own tags::

    <turn role="user">
    <text>Is 1 &lt; 2?</text>
    <text>Be brief.</text>
    </turn>
    <turn role="assistant">
    <text>Yes.</text>
    </turn>

``&`` and ``<`` are escaped in text to prevent tag injection, so every turn can be parsed back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    inline,
    isnull,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from starmart.llm.columns import extract_spans, let, prefix_scan, sanitise_text
from starmart.operators.numbering import number_rows
from starmart.operators.skew import salted_join
from starmart.sources.scratch import materialize

_OPEN_ROLE = '<turn role="'
_CLOSE_ROLE = '">\n'
_CLOSE_BLOCK = "</turn>\n"
_OPEN_TEXT, _CLOSE_TEXT = "<text>", "</text>\n"
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ('"', "&quot;"))


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Return ``conv_id``, zero-based ``part``, ``formatted`` text, ``loss_spans`` and ``is_whole``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Each loss span holds the ``start`` and exclusive ``end`` offsets, in code points, of the text of
    one ``trained_role`` turn.

    Conversations with more than ``turns_per_part`` turns are split into parts and formatted in
    parallel; concatenating the parts in order gives the full text. All others have a single part.

    Null turn numbers sort last, ties are broken by role and then text, and duplicate rows count as
    separate turns. Null roles and texts become empty strings, and long texts are not truncated.
    Rows with a null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    role = sanitise_text("role").alias("role")
    text = sanitise_text("text").alias("text")
    turns_df = turns_df.select(
        "conv_id", struct(isnull("turn"), "turn", role, text).alias("turn")
    )
    long_convs_df = (
        turns_df.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    long_convs_df = materialize(long_convs_df, "long-conversations")

    def format_parts(df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        grouped = df.groupBy("conv_id", part.cast("long").alias("part"))
        sorted_turns_df = grouped.agg(sort_array(collect_list("turn")).alias("turns"))
        rendered = inline(array(_render_turns(col("turns"), trained_role)))
        return sorted_turns_df.select(
            "conv_id", "part", rendered, lit(is_whole).alias("is_whole")
        )

    if long_convs_df.isEmpty():
        return format_parts(turns_df, lit(0), is_whole=True)
    short_conv_turns_df, long_conv_turns_df = (
        _join_on_conversation(turns_df, long_convs_df, how) for how in ("anti", "semi")
    )
    numbered_df = number_rows(
        long_conv_turns_df, ["conv_id", "turn", "split"], "number"
    )
    offsets_df = numbered_df.groupBy("conv_id").agg(F.min("number").alias("first"))
    part = expr(f"(number - first) div {turns_per_part}")
    multipart_df = format_parts(
        _join_on_conversation(numbered_df, offsets_df, "inner"), part, is_whole=False
    )
    return format_parts(short_conv_turns_df, lit(0), is_whole=True).union(multipart_df)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        role = _unescape(substring_index(block, '"', 1), _ROLE_ESCAPES)
        return transform(
            _split_after_marker(block, _OPEN_TEXT),
            lambda fragment: struct(
                role.alias("role"),
                _unescape(substring_index(fragment, "<", 1), _TEXT_ESCAPES).alias(
                    "text"
                ),
            ),
        )

    return flatten(transform(_split_after_marker(formatted, _OPEN_ROLE), parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text in each loss span."""
    return transform(
        extract_spans(formatted, loss_spans),
        lambda text: _unescape(text, _TEXT_ESCAPES),
    )


def _join_on_conversation(
    turns_df: DataFrame, conversations_df: DataFrame, how: str
) -> DataFrame:
    """Join on ``conv_id``, salting by input partition ID so even identical turns are distributed."""
    with_partition_id_df = turns_df.withColumn("split", spark_partition_id())
    return salted_join(
        with_partition_id_df, conversations_df, ["conv_id"], "split", how
    )


def _render_turns(turns: Column, trained_role: str) -> Column:
    def concat_segments(segments: Column) -> Column:
        text = array_join(segments["text"], "")
        return struct(
            text.alias("formatted"), _compute_loss_spans(segments).alias("loss_spans")
        )

    block_segments = transform(
        _group_consecutive_turns(turns),
        lambda block: _render_block_segments(block, trained_role),
    )
    return let(flatten(block_segments), concat_segments)


def _group_consecutive_turns(turns: Column) -> Column:
    """Group sorted turns into an array of blocks, each an array of consecutive same-role turns."""

    def add_block_start(starts: Column, i: Column) -> Column:
        same_role = turns[i]["role"] == turns[element_at(starts, -1)]["role"]
        return when(same_role, starts).otherwise(concat(starts, array(i)))

    def split_into_blocks(starts: Column) -> Column:
        def slice_block(start: Column, i: Column) -> Column:
            end = coalesce(get(starts, i + 1), size(turns))
            return F.slice(turns, start + 1, end - start)

        return transform(starts, slice_block)

    return aggregate(
        sequence(lit(0), size(turns) - 1),
        array(lit(0)),
        add_block_start,
        split_into_blocks,
    )


def _render_block_segments(block: Column, trained_role: str) -> Column:
    """Render a block as ordered tag and text segments, each with a ``trained`` loss mask flag."""

    def make_segment(text: Column | str, trained: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(trained).alias("trained"))

    def render_turn(turn: Column) -> Column:
        text = make_segment(
            _escape(turn["text"], _TEXT_ESCAPES), turn["role"] == trained_role
        )
        return array(make_segment(_OPEN_TEXT), text, make_segment(_CLOSE_TEXT))

    role = _escape(block[0]["role"], _ROLE_ESCAPES)
    header = array(make_segment(concat(lit(_OPEN_ROLE), role, lit(_CLOSE_ROLE))))
    return concat(
        header,
        flatten(transform(block, render_turn)),
        array(make_segment(_CLOSE_BLOCK)),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def build_spans(offsets: Column) -> Column:
        def build_span(segment: Column, i: Column) -> Column:
            span = struct(offsets[i].alias("start"), offsets[i + 1].alias("end"))
            return when(segment["trained"], span)

        return array_compact(transform(segments, build_span))

    lengths = transform(segments, lambda segment: F.length(segment["text"]))
    return let(prefix_scan(lengths, lambda acc, length: acc + length), build_spans)


def _split_after_marker(text: Column, marker: str) -> Column:
    """Split ``text`` on ``marker``, discarding everything before the first occurrence."""
    return F.filter(split(text, rf"\Q{marker}\E"), lambda _, i: i > 0)


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, raw) for raw, escaped in reversed(escapes)])
