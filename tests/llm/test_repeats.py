"""Tests for suffix array construction and duplicate span removal against brute-force references."""

import re
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import collection_bwt, queries, repeats
from starmart.llm.ragged import RaggedArray
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted

PASSAGE = generate_text("passage", 80)
FIFTY_CHAR_TEXT = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"


def compute_expected_repeats(texts, window_size=50):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start in (start for start, window in enumerate(windows) if window in seen):
            removal_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
            deduplicated,
        )
    return results


@settings(deadline=None, max_examples=150)
@given(
    strings=st.lists(st.text("ab\0é", max_size=9), max_size=12),
    min_length=st.integers(0, 3),
    block=st.sampled_from([1, 5, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, strings, min_length, block
):
    scratch_dir = tmp_path_factory.mktemp("suffixes")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(collection_bwt, "BLOCK_ENTRIES", block)
        data = RaggedArray.of_bytes(pa.array(strings, pa.string()))
        suffix_array = collection_bwt.build_suffix_array(
            data, min_length, scratch_dir.as_uri()
        )
    suffixes = sorted(
        (text.encode()[start:], row, start)
        for row, text in enumerate(strings)
        for start in range(len(text.encode()) + 1)
    )
    assert list(
        zip(suffix_array.strings, suffix_array.starts, suffix_array.common)
    ) == [
        (row, start, len(commonprefix([previous[0], suffix])))
        for previous, (suffix, row, start) in zip([(b"",), *suffixes], suffixes)
        if len(suffix) >= min_length
    ]
    assert not any(scratch_dir.iterdir())


def test_span_removal_handles_window_boundary_cases(spark):
    texts = {
        -3: f"<{FIFTY_CHAR_TEXT}>",
        1: FIFTY_CHAR_TEXT,
        2: f"({FIFTY_CHAR_TEXT[:49]})",
        3: f"{FIFTY_CHAR_TEXT}{FIFTY_CHAR_TEXT}-{FIFTY_CHAR_TEXT}",
        # Repeats within a single document are kept, and windows never cross document boundaries.
        4: f"{PASSAGE}|{PASSAGE}",
        5: FIFTY_CHAR_TEXT[::-1][:30],
        6: FIFTY_CHAR_TEXT[::-1][30:],
        7: FIFTY_CHAR_TEXT[::-1],
        # The duplicate span ends in the middle of a multi-byte UTF-8 character.
        8: "ü" * 30 + "é",
        9: "ü" * 30 + "è",
        **dict.fromkeys((10, 11), "short copy"),
        **dict.fromkeys((12, 13), None),
        14: "",
        15: "a" * 3_000,
        16: "b" + "a" * 70_000,
        17: generate_text("long", 40_000),
        18: replace_random_words(generate_text("long", 40_000), 0, 2_000),
    }
    assert collect_by_id(
        repeats.remove_duplicate_spans(make_docs_df(spark, texts.items()))
    ) == compute_expected_repeats(texts)


def test_handles_hot_keys_exact_duplicates_and_chained_overlaps(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(repeats, "HOT_ANCHOR_PIECES", 5)
    monkeypatch.setattr(repeats, "ANCHORS_PER_BUCKET", 500)
    texts = [
        f"{generate_text(n, 9)} {PASSAGE} {generate_text(-n - 1, 9)}" for n in range(40)
    ]
    texts += [replace_random_words(PASSAGE, n, n % 9) for n in range(30)] + [
        generate_text("copied", 40)
    ] * 30
    texts += [generate_text(n, 400, ("a", "b")) for n in range(10)]
    texts = {n * 7919 % 1009: text for n, text in enumerate(texts)}
    result_df = repeats.remove_duplicate_spans(
        make_docs_df(spark, texts.items()), min_bytes=17
    )
    assert collect_by_id(result_df) == compute_expected_repeats(texts, 17)


def test_handles_duplicate_and_null_doc_ids(spark):
    rows = [
        (1, FIFTY_CHAR_TEXT),
        (1, FIFTY_CHAR_TEXT),
        (2, FIFTY_CHAR_TEXT),
        (2, f"z{FIFTY_CHAR_TEXT}"),
        (None, FIFTY_CHAR_TEXT),
    ]
    result_df = repeats.remove_duplicate_spans(make_docs_df(spark, rows))
    original_bytes = FIFTY_CHAR_TEXT.encode()
    assert collect_sorted(result_df, "doc_id", "kept") == [
        (1, original_bytes),
        (2, b"z"),
        (None, original_bytes),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_duplicate_spans(make_docs_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in compute_expected_repeats(
            sample_texts
        ).values()
    ]
