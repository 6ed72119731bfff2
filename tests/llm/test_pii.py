"""Tests for PII detection and masking against reference regexes. All names, numbers and keys are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from starmart.llm import pii, queries
from starmart.llm.label_model import estimate_reliabilities
from starmart.llm.pii_rules import WEAKLY_SUPERVISED_KINDS
from tests.llm.support import collect_by_id, make_docs_df, generate_text
from tests.support import collect_sorted

MASKING_CASES = {
    "Write to a.b@example.org, or 10.0.0.255.": "Write to [EMAIL], or [IP].",
    "😀 é 4111-1111-1111-1111 \ufeff+1 (555) 555-0100": "😀 é [CARD] \ufeff[PHONE]",
    "x@example.org\ufeff stays": "[EMAIL]\ufeff stays",
    "An overlap: 1.2.3.4@example.org and a@1.2.3.4!": "An overlap: [EMAIL] and [EMAIL]!",
    "Dear Maria Schmidt, meet Dr. Quill Farrow.": "Dear [NAME], meet Dr. [NAME].",
    "call me at 0151 2345678": "call me at [PERSONAL_NUMBER]",
    "filed under 123-45-6789 today": "filed under [PERSONAL_NUMBER] today",
    f'token = "{"0f" * 20}"': 'token = "[SECRET]"',
    "it is quill [at] example [dot] org": "it is [SPELLED_EMAIL]",
}
PII_FREE_TEXTS = [
    "Licensed under the GNU General Public License, version 3.",
    "Released on 2024-03-01 at Saint John University, ISBN 0-306-40615-2.",
    f"See commit {'0f' * 20} for 3.14159265 and 256.1.1.1",
    generate_text("clean", 200, ("ku", "lo", "mi", "vé")).title(),
    "",
    None,
]
# Synthetic cue pattern counts for each PII kind, as (PII candidates, non-PII candidates).
PATTERN_COUNTS = {
    "name": (
        {
            "given_name surname": 9,
            "given_name": 6,
            "after_title": 4,
            "after_introduction": 3,
        },
        {
            "": 200,
            "starts_sentence": 40,
            "place_or_body": 20,
            "given_name place_or_body": 2,
        },
    ),
    "personal_number": (
        {
            "national_phone": 12,
            "national_phone after_phone_word": 6,
            "after_phone_word leading_zero": 2,
            "social_security": 4,
            "social_security after_identity_word": 2,
        },
        {
            "": 20,
            "only_digits": 30,
            "date_or_years": 15,
            "after_product_word only_digits": 5,
        },
    ),
    "secret": (
        {
            "key_prefix": 5,
            "bank_account": 3,
            "after_secret_word hexadecimal quoted assigned": 16,
        },
        {"in_path": 30, "uuid": 8, "after_digest_word hexadecimal": 6},
    ),
    "spelled_email": (
        {"common_domain": 8, "common_domain mail_provider": 3, "after_mail_word": 2},
        {"": 10},
    ),
}


def find_rule_based_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(candidate)[::-1])
        )
        return 13 <= len(extract_digits(candidate)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifiers(spark):
    return pii.fit_span_classifiers(
        make_docs_df(spark, enumerate([*MASKING_CASES, *PII_FREE_TEXTS]))
    )


def test_rule_based_spans_match_reference_regexes(spark, classifiers):
    fragments = [
        *"@@..  -+_(a😀\n",
        "1",
        "0",
        "25",
        "256",
        "007",
        "b.c",
        "1.2.",
        "+49 30",
        "4111 1111 ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(800)]
    texts += [
        *MASKING_CASES,
        *PII_FREE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
    ]
    texts += [generate_text("long", 30_000) + " é x@y.z" * 50_000]
    rows_by_id = collect_by_id(
        pii.find_personal_data(make_docs_df(spark, enumerate(texts)), classifiers)
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows_by_id[doc_id].spans if span.certain
        ] == find_rule_based_spans(text)


def test_masks_pii_and_leaves_clean_text_unchanged(spark, classifiers):
    expected = {**MASKING_CASES, **{text: text for text in PII_FREE_TEXTS}}
    docs_df = make_docs_df(spark, [(None, text) for text in expected] * 2)
    masked_df = pii.mask_personal_data(docs_df, classifiers)
    assert masked_df.columns == docs_df.columns
    assert Counter(row.text for row in masked_df.collect()) == Counter(
        [*expected.values()] * 2
    )
    assert not re.search(
        "Python|InArrow|Pandas", masked_df._jdf.queryExecution().simpleString()
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    vote_prob_if_true = np.array([0.9, 0.8, 0.7, 0.02])
    vote_prob_if_false = np.array([0.02, 0.3, 0.05, 0.5])
    labels = rng.random(50_000) < 0.3
    votes = rng.random((50_000, 4)) < np.where(
        labels[:, None], vote_prob_if_true, vote_prob_if_false
    )
    patterns, counts = np.unique(votes.astype(float), axis=0, return_counts=True)
    estimates, _ = estimate_reliabilities(
        patterns, counts, np.array([True, True, True, False])
    )
    assert estimates.share == pytest.approx(0.3, abs=0.02)
    assert estimates.on_true == pytest.approx(vote_prob_if_true, abs=0.02)
    assert estimates.on_false == pytest.approx(vote_prob_if_false, abs=0.02)


def test_classifier_learns_feature_correlated_with_votes():
    [kind] = [kind for kind in WEAKLY_SUPERVISED_KINDS if kind.name == "secret"]
    vote_bit, quoted_bit, in_path_bit = map(
        list(kind.cues).index, ("after_secret_word", "quoted", "in_path")
    )
    classifier = pii.SpanClassifier.fit(
        kind, {1 << vote_bit | 1 << quoted_bit: 500, 1 << in_path_bit: 5_000}
    )
    assert classifier.weights[quoted_bit] > 0 > classifier.weights[in_path_bit]


def get_accepted_patterns(kind_name, counts):
    """Fit a classifier on ``counts`` and return the patterns (space-separated cue names) it labels as PII."""
    [kind] = [kind for kind in WEAKLY_SUPERVISED_KINDS if kind.name == kind_name]
    cue_bits = {
        cues: [list(kind.cues).index(cue) for cue in cues.split()] for cues in counts
    }
    counts_by_bitmask = {
        sum(1 << bit for bit in cue_bits[cues]): count for cues, count in counts.items()
    }
    weights = pii.SpanClassifier.fit(kind, counts_by_bitmask).weights
    return {cues for cues in counts if weights[cue_bits[cues]].sum() + weights[-1] > 0}


@pytest.mark.parametrize("factor", [1, 10, 100, 10_000])
@pytest.mark.parametrize("name", PATTERN_COUNTS)
def test_accepted_patterns_are_independent_of_corpus_size(name, factor):
    pii_counts, non_pii_counts = PATTERN_COUNTS[name]
    counts = {
        cues: count * factor for cues, count in (pii_counts | non_pii_counts).items()
    }
    assert get_accepted_patterns(name, counts) == set(pii_counts)


@pytest.mark.parametrize("name", PATTERN_COUNTS)
@pytest.mark.parametrize("few", [1, 500])
def test_accepts_rare_pattern_alongside_frequent_patterns(name, few):
    pii_counts, non_pii_counts = PATTERN_COUNTS[name]
    counts = {
        cues: count * 10_000 for cues, count in (pii_counts | non_pii_counts).items()
    }
    for rare_pattern in pii_counts:
        assert get_accepted_patterns(name, counts | {rare_pattern: few}) == set(
            pii_counts
        )


def test_masking_is_independent_of_corpus_size(spark):
    expected = {**MASKING_CASES, **{text: text for text in PII_FREE_TEXTS}}
    masked_df = pii.mask_personal_data(
        make_docs_df(spark, enumerate([*expected] * 300))
    )
    assert Counter(row.text for row in masked_df.collect()) == Counter(
        [*expected.values()] * 300
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(make_docs_df(spark, [])).isEmpty()


def test_personal_data_query_matches_reference_regexes(spark, sample_dir, sample_texts):
    rows = collect_sorted(queries.personal_data(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, digest, all_spans in rows:
        spans = find_rule_based_spans(sample_texts[doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(span_strings).encode()).hexdigest()
        assert all_spans.startswith(",".join(span_strings))
