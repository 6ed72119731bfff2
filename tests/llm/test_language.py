"""Tests for language identification, evaluated by accuracy on held-out texts."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import language, queries
from starmart.llm.ftrl import Ftrl, fit_temperature, softmax
from starmart.llm.ragged import RaggedArray
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted

# Three synthetic languages; the last is a rare class.
SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ché", "lo", "eux"),
    "cc": ("да", "ко", "ми"),
}
ROWS = [
    (n, generate_text(n, 5 + n % 40, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa"] * 400 + ["bb"] * 100 + ["cc"] * 12)
]
EDGE_CASE_ROWS = [
    (None, None, "aa"),
    (900, "", "bb"),
    (901, "12 !", "zz"),
    (902, "ka lo", None),
    ROWS[0],
]


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        make_labelled_df(spark, ROWS + EDGE_CASE_ROWS), max_examples=120
    )


def test_predicts_language_of_unseen_texts(spark, model):
    labels = list(SYLLABLES) * 20
    docs_df = make_docs_df(
        spark,
        [
            (n, generate_text(-n - 1, 20, SYLLABLES[lang]))
            for n, lang in enumerate(labels)
        ],
    )
    predictions = collect_sorted(language.identify_languages(docs_df, model))
    assert [lang for _, lang, _ in predictions] == labels
    assert all(0.5 < score < 1 for *_, score in predictions)


def test_handles_edge_case_texts(spark, model):
    long_text = f"{generate_text(0, 3_000, SYLLABLES['aa'])} {generate_text(0, 90_000, SYLLABLES['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € !"),
        (4, long_text),
        (None, "коми"),
        (None, "коми"),
    ]
    predictions = collect_sorted(
        language.identify_languages(make_docs_df(spark, rows), model)
    )
    assert predictions[:3] == [(n, "und", 0.0) for n in (1, 2, 3)]
    assert [row[:2] for row in predictions[3:]] == [
        (4, "bb"),
        (None, "cc"),
        (None, "cc"),
    ]


def test_batch_predictions_match_individual_predictions(model):
    texts = ["ka", "", "cheux lo", "д"]
    individual_predictions = [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.predict(pa.array(texts)).to_pylist() == individual_predictions


def test_filter_drops_low_scoring_rows_and_sets_language(spark, model):
    docs_df = make_labelled_df(
        spark, [(1, "kalo mika lomi", None), (2, "42", "aa"), (3, "q", "aa")]
    )
    filtered_df = language.filter_by_language_score(docs_df, model, min_score=0.6)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "lang", "score") == [
        (1, "aa", "extra")
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = language.fit_language_model(make_labelled_df(spark, []))
    predictions_df = language.identify_languages(
        make_docs_df(spark, [(1, "word")]), empty_model
    )
    assert collect_sorted(predictions_df) == [(1, "und", 0.0)]
    assert language.identify_languages(make_docs_df(spark, []), empty_model).isEmpty()


def test_l1_penalty_keeps_weak_features_at_zero():
    labels = np.arange(40) % 2
    offsets = np.arange(41) * 2
    features = RaggedArray(np.column_stack([labels, np.full(40, 2)]).ravel(), offsets)
    optimizer = Ftrl(l1=0.05)
    state = np.zeros((2, 3, 2))
    optimizer.learn(
        state, features, RaggedArray(np.tile([1, 0.01], 40), offsets), labels
    )
    assert np.sign(optimizer.weights(state)).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_query_is_accurate_on_held_out_split(spark, larger_sample_dir):
    docs = collect_by_id(
        queries.read_corpus_table(spark, larger_sample_dir, "documents")
    )
    predictions = collect_by_id(queries.document_languages(spark, larger_sample_dir))
    held_out_ids = {doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 3 == 1}
    assert predictions.keys() == docs.keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == docs[doc_id].lang
                for doc_id in held_out_ids
            ]
        )
        > 0.97
    )
