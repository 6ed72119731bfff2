"""Tests for quality metrics against a pure-Python reference, and the line CRF against brute force."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from starmart.llm import quality, queries
from starmart.llm.crf import Crf
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import make_df, sort_rows, collect_sorted

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
ZERO_WEIGHT_CRF = Crf(np.zeros(len(quality.FEATURES)), np.zeros((2, 2)))


def sentences(seed, lines):
    return [
        generate_text(f"{seed} {i}", 8 + 5 * i).capitalize() + "." for i in range(lines)
    ]


def menus(seed, lines):
    return [line.replace(" ", " | ") for line in sentences(seed, lines)]


def make_ratings_df(spark, rows):
    return add_conflicting_columns(make_df(spark, "doc_id bigint, quality int", rows))


def compute_expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 3, 7] * 5:
        crf = Crf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        paths, offsets = list(product((0, 1), repeat=length)), np.array([0, 0, length])
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        potentials = np.exp(paths @ (features @ crf.weights) + transition_scores)
        log_partition, gradient = crf.expectations(features, offsets)
        assert tuple(crf.decode(features, offsets)) == paths[potentials.argmax()]
        assert log_partition == pytest.approx(np.log(potentials.sum()))
        assert gradient[:3] == pytest.approx(
            potentials / potentials.sum() @ paths @ features
        )


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        *(None, "", " \n\n\t", "a", "a a a a", "a b", "c a b c"),
        "x\nx\n x\nx\r\n \n \n\nx",
        "é😀\u00a0<b>#1</b> & 5% | $*\x0bend\n",
        *(" ".join(map(str, range(count))) for count in (49, 50)),
        *(" ".join(map(str, [*range(15), *range(count)])) for count in (44, 45)),
        "\n".join(generate_text(i % 9_000, 12) for i in range(10_000)),
    ]
    rows = [*enumerate(texts), (4, "a a a a"), (None, "no id")]
    result_df = quality.assess_quality(make_docs_df(spark, rows), ZERO_WEIGHT_CRF)
    expected = sort_rows(compute_expected_counts(*row) for row in rows)
    assert collect_sorted(result_df, *BASE_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_content_line_ratio_determines_whether_document_is_kept(spark):
    training_rows = [(n, "\n".join((menus, sentences)[n % 2](n, 6))) for n in range(60)]
    ratings = [*((n, n % 2) for n in range(60)), (0, 1), (1, None), (None, 1), (999, 0)]
    model = quality.fit_line_model(
        make_docs_df(spark, [*training_rows, (3, None)]),
        make_ratings_df(spark, ratings),
    )
    mostly_prose = [*menus("a", 2), "", *sentences("b", 6), *menus("c", 1)]
    mostly_boilerplate = [*sentences("d", 1), *menus("e", 6)]
    docs_df = make_docs_df(
        spark, enumerate(map("\n".join, (mostly_prose, mostly_boilerplate)))
    )
    result_df = quality.assess_quality(docs_df, model)
    assert collect_sorted(
        result_df, "doc_id", "base_failed", "kept", "boilerplate_lines"
    ) == [
        (0, False, True, [0, 1, 9]),
        (1, False, False, [1, 2, 3, 4, 5, 6]),
    ]


def test_labels_all_lines_as_content_without_ratings(spark):
    model = quality.fit_line_model(make_docs_df(spark, []), make_ratings_df(spark, []))
    result_df = quality.assess_quality(
        make_docs_df(spark, [(1, "\n".join(menus(0, 6)))]), model
    )
    assert collect_sorted(result_df, "kept", "content_share") == [(True, 1.0)]
    assert quality.assess_quality(make_docs_df(spark, []), model).isEmpty()


def test_predictions_match_held_out_ratings(spark, larger_sample_dir):
    docs_df = queries.read_corpus_table(spark, larger_sample_dir, "documents")
    ratings_df = queries.read_corpus_table(spark, larger_sample_dir, "labels")
    model = quality.fit_line_model(docs_df, ratings_df.filter("doc_id % 2 = 0"))
    predictions = collect_by_id(
        quality.assess_quality(docs_df, model).filter("NOT base_failed")
    )
    held_out = [
        row
        for row in ratings_df.filter("doc_id % 2 = 1").collect()
        if row.doc_id in predictions
    ]
    assert (
        np.mean([predictions[row.doc_id].kept == row.quality for row in held_out])
        > 0.97
    )


def test_document_quality_query_matches_reference(spark, sample_dir, sample_texts):
    expected = sort_rows(compute_expected_counts(*row) for row in sample_texts.items())
    assert (
        collect_sorted(queries.document_quality(spark, sample_dir), *BASE_COLUMNS)
        == expected
    )
