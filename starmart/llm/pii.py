"""Detect and mask personal data (PII) using only Spark's built-in functions.

Email and IP addresses, card numbers and phone numbers that pass validation are always reported.
Ambiguous kinds use weak supervision: pattern, gazetteer and context labelers vote on every
candidate in the corpus (:mod:`starmart.llm.pii_rules`). The vote counts are used to estimate
labeler reliabilities and train a classifier (:mod:`starmart.llm.label_model`), whose weights are
inlined as literals in the query plan. Only those counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from starmart.functions.logic import any_of
from starmart.llm.columns import (
    extract_spans,
    select_id_and_text,
    let,
    prefix_scan,
    sanitise_text,
)
from starmart.llm.label_model import (
    LabelerReliabilities,
    estimate_reliabilities,
    fit_classifier,
)
from starmart.llm.pii_rules import (
    DETERMINISTIC_KINDS,
    CONTEXT_CHARS,
    WEAKLY_SUPERVISED_KINDS,
    Cue,
    PiiKind,
)

_SPAN_FIELDS = ("kind", "start", "end", "certain")


@dataclass(frozen=True)
class SpanClassifier:
    """A linear classifier for one PII kind, with one weight per cue followed by the intercept."""

    kind: PiiKind
    reliabilities: LabelerReliabilities
    weights: np.ndarray

    @classmethod
    def fit(cls, kind: PiiKind, bitmask_counts: Mapping[int, int]) -> SpanClassifier:
        """Fit a classifier from candidate counts per bitmask, where bit ``i`` is cue ``i``.

        Each labeler covers candidates that the others don't, such as phone numbers versus social
        security numbers, so each is treated as its own family.
        """
        bitmasks, counts = (
            np.array(sorted(bitmask_counts.items()), np.int64).reshape(-1, 2).T
        )
        features = (bitmasks[:, None] >> np.arange(len(kind.cues)) & 1).astype(float)
        n_labelers = len(kind.votes_for) + len(kind.votes_against)
        is_positive = np.arange(n_labelers) < len(kind.votes_for)
        votes = features[:, :n_labelers]
        families = range(n_labelers)
        reliabilities, probs = estimate_reliabilities(
            votes, counts, is_positive, families
        )
        initial_weights = np.insert(
            reliabilities.weights(), -1, np.zeros(len(kind.traits))
        )
        no_conflict = ~(
            votes[:, is_positive].any(axis=1) & votes[:, ~is_positive].any(axis=1)
        )
        return cls(
            kind,
            reliabilities,
            fit_classifier(features, counts, probs, initial_weights, no_conflict),
        )

    def accepts(self, candidate: Column) -> Column:
        *weights, intercept = self.weights.tolist()
        cues = (cue(candidate).cast("int") for cue in self.kind.cues.values())
        return sum(weight * cue for weight, cue in zip(weights, cues)) + intercept > 0


def fit_span_classifiers(
    docs: DataFrame, text_column: str = "text"
) -> list[SpanClassifier]:
    """Fit a classifier per weakly supervised kind from the votes on all candidates in ``docs``.

    A kind with no candidates falls back to the labelers' prior reliabilities.
    """

    def encode_candidates(kind: PiiKind) -> Column:
        def encode_cues(candidate: Column) -> Column:
            cues = (cue(candidate).cast("int") for cue in kind.cues.values())
            bitmask = sum(cue * (1 << bit) for bit, cue in enumerate(cues))
            return struct(lit(kind.name).alias("kind"), bitmask.alias("code"))

        return transform(_find_candidates(col("text"), kind), encode_cues)

    texts = docs.select(sanitise_text(text_column).alias("text"))
    bitmasks = texts.select(
        inline(concat(*map(encode_candidates, WEAKLY_SUPERVISED_KINDS)))
    )
    counts = bitmasks.groupBy("kind", "code").count().collect()
    return [
        SpanClassifier.fit(
            kind, {bitmask: n for name, bitmask, n in counts if name == kind.name}
        )
        for kind in WEAKLY_SUPERVISED_KINDS
    ]


def find_personal_data(
    docs: DataFrame,
    classifiers: list[SpanClassifier] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind and then by start offset.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``certain``
    flag for deterministic kinds. Spans of one kind don't overlap, and a weakly supervised span
    contained in another span is dropped. By default, the classifiers are fitted on ``docs``.

    Null or empty texts have no spans, and long texts are searched in full. Null and duplicate ids
    get no special handling, other columns are ignored, and empty input returns no rows.
    """
    classifiers = (
        fit_span_classifiers(docs, text_column) if classifiers is None else classifiers
    )
    ranked_spans = transform(
        _detect_spans(col("text"), classifiers),
        lambda span: struct(
            *(span[name].alias(name) for name in ("rank", *_SPAN_FIELDS))
        ),
    )
    spans = transform(sort_array(ranked_spans), lambda span: span.dropFields("rank"))
    return select_id_and_text(docs, id_column, text_column).select(
        "doc_id", spans.alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    classifiers: list[SpanClassifier] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null, and all other
    columns are unchanged.
    """
    classifiers = (
        fit_span_classifiers(docs, text_column) if classifiers is None else classifiers
    )

    def mask_text(text: Column) -> Column:
        return let(
            _detect_spans(text, classifiers),
            lambda spans: when(size(spans) > 0, _replace(text, spans)).otherwise(text),
        )

    return docs.withColumn(text_column, let(make_valid_utf8(text_column), mask_text))


def _find_candidates(text: Column, kind: PiiKind) -> Column:
    """Return a kind's matches: ``start``, ``end``, ``value`` and the left context, ``before``."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def make_candidate_builder(ends: Column) -> Callable[[Column, Column], Column]:
            return lambda value, i: struct(
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            )

        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = prefix_scan(segment_lengths, lambda acc, length: acc + length)
        return let(ends, lambda ends: transform(values, make_candidate_builder(ends)))

    def locate_if_matched(values: Column) -> Column:
        gaps = split(text, kind.pattern)
        return when(
            size(values) > 0, let(gaps, lambda gaps: locate_matches(values, gaps))
        )

    matches = let(regexp_extract_all(text, lit(kind.pattern), 0), locate_if_matched)
    return coalesce(when(any_of(map(text.contains, kind.hints)), matches), array())


def _detect_spans(text: Column, classifiers: list[SpanClassifier]) -> Column:
    """Return all PII spans in ``text``, sorted by start offset and then longest first."""
    checks = [(kind, kind.check) for kind in DETERMINISTIC_KINDS]
    checks += [(classifier.kind, classifier.accepts) for classifier in classifiers]

    def find_accepted_spans(rank: int, kind: PiiKind, predicate: Cue) -> Column:
        return transform(
            F.filter(
                _find_candidates(text, kind), lambda candidate: predicate(candidate)
            ),
            lambda candidate: struct(
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("shortness"),
                lit(rank).alias("rank"),
                candidate["end"].alias("end"),
                lit(kind.name).alias("kind"),
                lit(kind.check is not None).alias("certain"),
            ),
        )

    def drop_contained_spans(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
            ),
        )

    all_spans = concat(
        *(find_accepted_spans(rank, *check) for rank, check in enumerate(checks))
    )
    return let(sort_array(all_spans), drop_contained_spans)


def _replace(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders. The spans must be sorted by start offset."""

    def build_masked_text(max_ends: Column) -> Column:
        gaps = zip_with(
            max_ends,
            concat(spans["start"], array(F.length(text))),
            lambda prev_end, start: struct(
                prev_end.alias("start"), greatest(prev_end, start).alias("end")
            ),
        )
        tags = transform(
            spans,
            lambda span, i: when(
                span["start"] >= max_ends[i],
                concat(lit("["), upper(span["kind"]), lit("]")),
            ),
        )
        pairs = zip_with(
            extract_spans(text, gaps), tags, lambda gap, tag: array(gap, tag)
        )
        return array_join(flatten(pairs), "")

    return let(prefix_scan(spans["end"], greatest), build_masked_text)
