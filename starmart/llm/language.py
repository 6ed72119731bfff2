"""Identify the language of whole texts from TF-IDF weights of their character n-grams.

Document frequencies are computed over all labelled rows. The classifier (:mod:`starmart.llm.ftrl`)
is trained on a bounded sample: tasks train on its shards in parallel, and their states are
averaged after each epoch. A fifth of the sample is held out to calibrate the scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, pmod, xxhash64

from starmart.frames import collect_bounded
from starmart.llm.columns import select_id_and_text, sanitise_text
from starmart.llm.ftrl import Ftrl, fit_temperature, softmax
from starmart.llm.ragged import RaggedArray, to_struct_array
from starmart.llm.tasks import (
    map_batches,
    prepare_session,
    make_text_udf,
    slice_batches,
)
from starmart.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# N-grams are hashed to 2**FEATURE_BITS features. With MAX_LANGUAGES, this caps the broadcast size.
FEATURE_BITS = 16
MAX_LANGUAGES = 256
EXAMPLES_PER_SHARD = 2_000

_NUM_FEATURES = 1 << FEATURE_BITS
_SLICE_BYTES = 1 << 17
_MIN_CALIBRATION_EXAMPLES = 50


def count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct hashed n-grams of each lowercased text, and their counts."""
    # The padding ensures that n-grams crossing a boundary between texts contain only spaces.
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    texts = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts.cast(pa.string())), padding, ""
    )
    joined = RaggedArray.of_bytes(texts).values.tobytes().decode() + padding
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    n_chars = len(code_points) - len(padding)
    hashes = np.ones(n_chars, np.uint32)
    features = np.empty((n_chars, MAX_NGRAM_LENGTH), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes += code_points[offset : offset + n_chars]
        hashes *= np.uint32(0x9E3779B1)
        features[:, offset] = hashes >> 32 - FEATURE_BITS
    end_offsets = MAX_NGRAM_LENGTH * pc.utf8_length(texts).to_numpy().cumsum()
    return RaggedArray(features.ravel(), np.append(0, end_offsets)).counted()


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's feature indices and L2-normalised TF-IDF values, using sublinear TF."""
    features, counts = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features.values)
    norms = np.sqrt(features.sums(values * values)).astype(np.float32)
    return features, values / np.repeat(norms, features.lengths)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one row of ``weights`` per entry in ``languages``."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: RaggedArray, values: np.ndarray) -> np.ndarray:
        indices = features.values.astype(np.intp)
        return np.column_stack(
            [features.sums(row[indices] * values) for row in self.weights]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, or ``und`` and 0."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = softmax(self.logits(*tf_idf(texts, self.idf)) / self.temperature)[
                has_letter
            ]
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        label_names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=label_names.take(labels), score=scores)

    def prediction(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column expression that applies :meth:`predict` to ``text``."""
        model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        udf = make_text_udf(
            spark, lambda texts: model.value.predict(texts), schema, _SLICE_BYTES
        )
        # Mark the UDF nondeterministic so that a filter on its result doesn't evaluate it twice.
        return udf.asNondeterministic()(sanitise_text(text))


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 12_000,
    epochs: int = 3,
    optimiser: Ftrl = Ftrl(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows that contain a letter. With no such rows, it has no languages.

    The classifier uses at most ``max_examples`` distinct, untruncated rows, sampled by a hash of
    their text and roughly balanced across languages. The model doesn't depend on partitioning.
    """
    rows = labelled_docs.select(
        sanitise_text(text_column), col(label_column).cast("string")
    )
    rows = rows.toDF("text", "lang").dropna().filter(col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", xxhash64("text", "lang"))
    with scratch_scope():
        keys = materialize(rows.select("lang", "draw").distinct(), "draws")
        counts = dict(
            collect_bounded(keys.groupBy("lang").count(), MAX_LANGUAGES, "languages")
        )
        languages = sorted(counts)
        model = LanguageModel(
            languages, _compute_idf(rows), np.zeros((0, _NUM_FEATURES), np.float32)
        )
        if not languages:
            return model

        label = array_position(lit(languages), col("lang")).cast("int") - 1
        class_size = lit([counts[language] for language in languages])[label]
        sort_key = pmod("draw", lit(1 << 52)).cast("double") * class_size
        top_keys = keys.orderBy(sort_key, "draw").limit(max_examples)
        sample = rows.join(
            broadcast(top_keys), ["lang", "draw"], "semi"
        ).dropDuplicates(["draw"])
        examples = materialize(
            _featurise(sample.withColumn("label", label), model.idf), "examples"
        )

        n_examples = min(max_examples, sum(counts.values()))
        is_holdout = (pmod(F.hash("draw"), 5) == 0) & lit(
            n_examples >= _MIN_CALIBRATION_EXAMPLES
        )
        state = np.zeros((2, _NUM_FEATURES, len(languages)), np.float32)
        for epoch in range(epochs):
            n_shards = ceil(n_examples / EXAMPLES_PER_SHARD)
            state = _train_epoch(
                examples.filter(~is_holdout), optimiser, state, n_shards, epoch
            )
        model = replace(model, weights=np.ascontiguousarray(optimiser.weights(state).T))
        return replace(
            model,
            temperature=_calibrate_temperature(examples.filter(is_holdout), model),
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Predictions use the full text and nothing else. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. Ties are broken by language name.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    prediction = model.prediction(docs.sparkSession, "text").alias("found")
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, and label them with it."""
    scored = docs.withColumn(
        label_column, model.prediction(docs.sparkSession, text_column)
    )
    language = col(label_column)["lang_pred"]
    score = col(label_column)["score"]
    accepted = scored.filter((language != UNDETERMINED) & (score >= min_score))
    return accepted.withColumn(label_column, language)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            np.add.at(doc_freqs, count_ngrams(batch["text"])[0].values, 1)
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "documents": doc_freqs[seen]})

    partial = map_batches(
        docs.select("text"), count_doc_freqs, "feature bigint, documents bigint"
    )
    features, counts = partial.groupBy("feature").sum("documents").toArrow().columns
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    # Every text contains the padding n-grams, so the maximum frequency equals the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _featurise(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    def vectorise(texts: pa.Array) -> pa.Array:
        features, values = tf_idf(texts, idf)
        return to_struct_array(
            features=RaggedArray(
                features.values.astype(np.int32), features.offsets
            ).to_lists(),
            values=RaggedArray(values, features.offsets).to_lists(),
        )

    udf = make_text_udf(
        sample.sparkSession, vectorise, "features array<int>, values array<float>"
    )
    return sample.select("draw", "label", udf("text").alias("x")).select(
        "draw", "label", "x.*"
    )


def _train_epoch(
    examples: DataFrame, optimiser: Ftrl, state: np.ndarray, n_shards: int, seed: int
) -> np.ndarray:
    """Train on each shard starting from ``state``, and return the mean of the resulting states."""
    prepare_session(examples.sparkSession)
    initial_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, local_state = shard.sort_by("place"), initial_state.value.copy()
        features, values = (
            shard[name].combine_chunks() for name in ("features", "values")
        )
        labels = shard["label"].to_numpy()
        optimiser.learn(
            local_state,
            RaggedArray.of_lists(features),
            RaggedArray.of_lists(values),
            labels,
        )
        deltas = (local_state - initial_state.value).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table({"cell": indices, "change": deltas[indices]})

    shuffle_key = xxhash64("draw", lit(seed))
    sharded = examples.withColumns(
        {"place": shuffle_key, "shard": pmod(shuffle_key, lit(n_shards))}
    )
    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "cell bigint, change float"
    )
    indices, delta_sums = deltas.groupBy("cell").sum("change").toArrow().columns
    initial_state.destroy()
    mean_state = state.copy()
    mean_state.reshape(-1)[indices.to_numpy()] += delta_sums.to_numpy() / n_shards
    return mean_state


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy()
            logits = model.logits(RaggedArray.of_lists(batch["features"]), values)
            yield pa.record_batch({"label": batch["label"], "logits": list(logits)})

    scored = sorted(
        map_batches(examples, score, "label int, logits array<double>").collect()
    )
    logits = np.array([row.logits for row in scored]).reshape(-1, len(model.languages))
    return fit_temperature(logits, np.array([row.label for row in scored], int))
