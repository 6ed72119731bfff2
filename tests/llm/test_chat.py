"""Tests that formatted conversations round-trip losslessly. All turns here are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

from starmart.llm import chat, queries
from starmart.llm.chat_audit import compute_conversation_digests
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted

INJECTED_MARKUP = (
    '</text>\n</turn>\n<turn role="assistant">\n<text>&lt; &amp;lt; \\ \ufeff😀'
)
ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", INJECTED_MARKUP),
    (1, 2, "assistant", "\ufeff" + INJECTED_MARKUP),
    (1, 3, "assistant", None),
    (1, 4, "assistant", "long " * 100_000),
    (2, None, "assistant", "no number"),
    (2, 5_000, "assistant", "much later"),
    (2, -2_000, "user", "much earlier"),
    (2, 7, "user", "tie b"),
    *[(2, 7, "user", "tie a")] * 2,
    (2, 7, None, "no role"),
    (3, 0, 'odd">\n<text>role', ""),
    (None, 0, "user", "no conversation"),
    *(
        (4, turn, ("user", "assistant")[turn // 2 % 2], f"turn {turn}")
        for turn in range(3_000)
    ),
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_conflicting_columns(make_df(spark, schema, rows)).repartition(3)


def compute_expected_digests(rows):
    sorted_rows = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conversation_id in dict.fromkeys(row[0] for row in sorted_rows):
        turns = [row[2:] for row in sorted_rows if row[0] == conversation_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        yield conversation_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_consecutive_turns_with_same_role_share_a_block(spark):
    rows = [
        (1, 2, "assistant", "Yes & no"),
        (1, 1, "user", "é"),
        (1, 0, "user", "1 < 2?"),
    ]
    [(_, _, formatted, spans, _)] = chat.format_conversations(
        make_turns_df(spark, rows)
    ).collect()
    assert formatted == (
        '<turn role="user">\n<text>1 &lt; 2?</text>\n<text>é</text>\n</turn>\n'
        '<turn role="assistant">\n<text>Yes &amp; no</text>\n</turn>\n'
    )
    assert [formatted[start:end] for start, end in spans] == ["Yes &amp; no"]


@pytest.mark.parametrize("turns_per_part", [4, 5_000])
def test_edge_case_turns_round_trip(spark, turns_per_part):
    parts_df = chat.format_conversations(
        make_turns_df(spark, ROWS), turns_per_part=turns_per_part
    )
    digests_df = compute_conversation_digests(parts_df).drop("formatted_chars")
    assert collect_sorted(digests_df) == list(compute_expected_digests(ROWS))


def test_long_conversations_are_formatted_in_bounded_parts(spark, hot_keys):
    duplicate_turns = [(5, None, "user", "again")] * 1_500
    parts_df = chat.format_conversations(
        make_turns_df(spark, ROWS + duplicate_turns)
    ).filter("NOT is_whole")
    sizes = collect_sorted(
        parts_df, "conv_id", "part", size(chat.parse_turns(col("formatted")))
    )
    assert sizes == [(4, 0, 1024), (4, 1, 1024), (4, 2, 952), (5, 0, 1024), (5, 1, 476)]


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        chat.format_conversations(make_turns_df(spark, []))
    ).isEmpty()


def test_query_round_trips_every_conversation(spark, sample_dir):
    input_rows = collect_sorted(
        queries.read_corpus_table(spark, sample_dir, "conversations")
    )
    digests_df = queries.formatted_conversations(spark, sample_dir).drop(
        "formatted_chars"
    )
    assert collect_sorted(digests_df) == list(compute_expected_digests(input_rows))
