"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Each distinct shingle set is sketched as in Dahlgaard, Knudsen and Thorup, "Fast Similarity
Sketching" (2017). Sets form candidate clusters if they share an LSH band and their sketches agree
as closely as the concentration bound requires. Links in a cluster are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import log, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starmart.frames import union_all
from starmart.llm.columns import select_id_and_text
from starmart.llm.linking import link_within_groups, compute_group_sizes
from starmart.llm.ragged import RaggedArray, to_struct_array
from starmart.llm.shingles import mix64, build_shingle_sets
from starmart.llm.tasks import make_text_udf
from starmart.operators.components import connected_components
from starmart.operators.skew import salted_join
from starmart.sources.scratch import materialize

BLOCK_SHINGLES = 1 << 17
# A band or shingle shared by more sets than this is a hot key. Affects performance, never results.
CROWD = 2_048

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Similarity:
    """Link two texts if the Jaccard similarity of their shingle sets is at least ``percent``.

    The sketch is sized so that a pair exactly at the threshold is missed by LSH banding with
    probability at most ``miss``. The same bound applies to the sketch agreement test.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")

    @cached_property
    def bands(self) -> int:
        def miss_probability(n_bands: int) -> float:
            # A band's coordinates come from different shingles, as if drawn without replacement.
            size = n_bands * self.band_rows
            matches = size * self.percent / 100
            hit_prob = prod(
                max(matches - row, 0) / (size - row) for row in range(self.band_rows)
            )
            return (1 - hit_prob) ** n_bands

        return next(
            n_bands for n_bands in count(1) if miss_probability(n_bands) <= self.miss
        )

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch coordinates for linked sets, by the Chernoff bound."""
        size = self.coordinates
        threshold = min(self.percent / 100, 1 - 1e-12)

        def kl_divergence(rate: float) -> float:
            return rate * log(rate / threshold) + (1 - rate) * log(
                (1 - rate) / (1 - threshold)
            )

        cutoffs = range(1, int(size * threshold))
        return max(
            (n for n in cutoffs if size * kl_divergence(n / size) >= -log(self.miss)),
            default=0,
        )

    def may_link(self, sketches: RaggedArray) -> Callable[[int], np.ndarray]:
        """Return a function that flags the ``sketches`` close enough to a given row to verify."""
        matrix = sketches.values.reshape(-1, self.coordinates)
        return lambda row: (matrix == matrix[row]).sum(axis=1) >= self.least_agreement

    def links(self, texts: RaggedArray) -> Callable[[int], np.ndarray]:
        """Return a function that flags the ``texts`` meeting the Jaccard threshold with a row."""
        sets = build_shingle_sets(texts, self.shingle_words)
        shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        sets, sizes = RaggedArray(shingle_ids, sets.offsets), sets.lengths

        def get_link_mask(row: int) -> np.ndarray:
            in_row = np.zeros(len(shingles), bool)
            in_row[sets[row]] = True
            overlap = sets.sums(in_row[shingle_ids])
            return 100 * overlap >= self.percent * (sizes + sizes[row] - overlap)

        return get_link_mask


def sketch(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a similarity sketch of ``size`` one-byte coordinates for each set.

    Each round hashes every element to a bin, which keeps the minimum value from the earliest round
    that hits it. After ``size`` rounds, round ``size + i`` assigns all elements to bin ``i``, so
    every coordinate of a non-empty set is filled. Completed sketches skip the remaining rounds.
    """
    bins = np.full((len(sets), size), _EMPTY, np.uint64)
    unfilled, start = np.flatnonzero(sets.lengths), 0
    while len(unfilled):
        rounds = np.arange(start, min(2 * start + 1, 2 * size), dtype=np.uint64)[
            :, None
        ]
        elements = sets.take(unfilled)
        hashes = mix64(elements.values ^ mix64(rounds + 1))
        bin_indices = np.where(
            rounds < size, (hashes >> 32) * size >> 32, rounds - size
        )
        flat_indices = unfilled[elements.owners] * size + bin_indices.view(np.int64)
        values = rounds << 32 | hashes & 0xFFFFFFFF
        np.minimum.at(bins.reshape(-1), flat_indices.ravel(), values.ravel())
        unfilled = unfilled[bins[unfilled].max(axis=1) == _EMPTY]
        start = start + len(rounds)
    return bins.astype(np.uint8)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are tokenised on ASCII whitespace, with A to Z lowercased; a text shorter than a shingle
    is one shingle. ``component_id`` is the minimum id in the component, and that document is kept.

    Rows with a null id, a null text or no words are never linked and always kept. Rows that share
    an id are one document, which has the links of all their texts. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "version", xxhash64("text")
    )
    sketched = materialize(_sketch_texts(texts, similarity), "sketches")

    # Deduplicate equal sets into one node, keyed by the minimum id, so that copies add no work.
    first_doc = F.min(struct("doc_id", "version", "n_shingles", "sketch")).alias(
        "first"
    )
    nodes = sketched.dropna(subset="fingerprint").groupBy("fingerprint").agg(first_doc)
    nodes = nodes.select("fingerprint", "first.*").withColumnRenamed("doc_id", "node")
    nodes = materialize(nodes, "sets")

    clusters = _find_candidate_clusters(nodes, texts, similarity)
    links = _verify_candidate_links(clusters, nodes, texts, similarity)
    rows = sketched.select("doc_id", "n_shingles", "fingerprint")
    rows = salted_join(
        rows, nodes.select("fingerprint", "node"), ["fingerprint"], "doc_id"
    )
    components = connected_components(links.union(rows.select("doc_id", "node")))

    component_id = coalesce("root", "doc_id")
    return sketched.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns.

    Rows that share an id are deduplicated to a single row.
    """
    groups = find_near_duplicate_groups(docs, similarity, id_column, text_column)
    id_counts = groups.dropna(subset="doc_id").groupBy("doc_id", "kept").count()
    id_counts = materialize(id_counts.filter("NOT kept OR count > 1"), "duplicates")
    excluded_ids = id_counts.select(col("doc_id").alias(id_column))
    repeated_ids = id_counts.filter("kept").select(col("doc_id").alias(id_column))
    unique_docs = docs.join(
        excluded_ids, docs[id_column] == excluded_ids[id_column], "anti"
    )
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids, docs[id_column] == repeated_ids[id_column], "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_column]))


def _sketch_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(RaggedArray.of_bytes(batch), similarity.shingle_words)
        size = similarity.coordinates
        sketches = RaggedArray(
            sketch(sets, size).ravel(), np.arange(len(sets) + 1) * size
        )
        return to_struct_array(
            n_shingles=sets.lengths,
            fingerprint=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            sketch=sketches.to_binary(),
        )

    schema = "n_shingles bigint, fingerprint binary, sketch binary"
    summary = make_text_udf(texts.sparkSession, sketch_batch, schema)(
        col("text")
    ).alias("set")
    rows = texts.select("doc_id", "version", summary).select(
        "doc_id", "version", "set.*"
    )
    is_linkable = isnotnull("doc_id") & (col("n_shingles") > 0)
    return rows.withColumn("fingerprint", when(is_linkable, col("fingerprint")))


def _join_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``node`` with the source text of its shingle set as ``payload``."""
    node_texts = texts.toDF("node", "payload", "version").join(
        nodes, ["node", "version"], "semi"
    )
    return node_texts.dropDuplicates(["node", "version"])


def _find_candidate_clusters(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate cluster (``group``) of each ``node`` that may have a near-duplicate."""
    band_rows = similarity.band_rows
    band_hashes = [
        xxhash64(lit(band), substring("sketch", band * band_rows + 1, band_rows))
        for band in range(similarity.bands)
    ]
    buckets = nodes.select(explode(array(*band_hashes)), "node", "version", lit(0.0))
    buckets = buckets.toDF("group", "node", "version", "weight")
    sizes = compute_group_sizes(buckets)
    oversized = sizes.filter(col("size") > CROWD)
    if not oversized.isEmpty():
        buckets = _split_oversized_buckets(buckets, oversized, texts, similarity)
        sizes = compute_group_sizes(buckets)

    sketches = nodes.select("node", col("sketch").alias("payload"))
    edges = link_within_groups(buckets, sizes, sketches, similarity.may_link)
    components = connected_components(edges)
    return (
        components.select("root", explode(array("node", "root")))
        .distinct()
        .toDF("group", "node")
    )


def _split_oversized_buckets(
    buckets: DataFrame, oversized: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Rebucket by rare shingle the sets that are in oversized buckets only due to boilerplate.

    Uses prefix filtering: with shingles sorted rarest first, two linked sets must share a shingle
    in their prefixes. If it is rare, both go to its bucket. If it is a hot key, both stay in their
    original buckets.
    """

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(RaggedArray.of_bytes(batch), similarity.shingle_words)
        return RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()

    node_key = ["node", "version"]
    buckets = materialize(
        salted_join(buckets, oversized, ["group"], "node", "left"), "buckets"
    )
    oversized_rows = buckets.dropna(subset="size")
    shingles = make_text_udf(texts.sparkSession, shingle_batch, "array<bigint>")(
        "payload"
    )
    postings = _join_node_texts(oversized_rows, texts).select(
        *node_key, F.size(shingles), explode(shingles)
    )
    postings = materialize(postings.toDF(*node_key, "n_shingles", "group"), "shingles")

    with_counts = salted_join(
        postings, postings.groupBy("group").count(), ["group"], "node"
    )
    rank = row_number().over(Window.partitionBy(*node_key).orderBy("count", "group"))
    max_missing = floor(
        col("n_shingles").cast("long") * (100 - similarity.percent) / 100
    )
    prefixes = with_counts.withColumn("place", rank).filter(
        col("place") <= max_missing + 1
    )
    prefixes = materialize(prefixes.filter("count > 1"), "rare-shingles")

    is_rare = col("count") <= CROWD
    parts = (
        buckets.filter(isnull("size")),
        oversized_rows.join(prefixes.filter(~is_rare), node_key, "semi"),
        prefixes.filter(is_rare).withColumn("weight", lit(0.0)),
    )
    return materialize(union_all(parts).select("group", "node", "weight"), "buckets")


def _verify_candidate_links(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    weight = (col("n_shingles") / BLOCK_SHINGLES).alias("weight")
    members = clusters.join(nodes.select("node", "version", weight), "node")
    members = materialize(members, "candidates")
    payloads = materialize(
        _join_node_texts(members, texts).drop("version"), "candidate-texts"
    )
    return link_within_groups(
        members, compute_group_sizes(members), payloads, similarity.links
    )
