"""Exact substring deduplication: remove byte spans that also occur in an earlier document.

A window is ``min_bytes`` consecutive bytes of a text. It is removed if it also occurs in a document
with a smaller ID. Identical windows are adjacent in a suffix array. This module partitions the
corpus so that many small suffix arrays find exactly the same matches as a single global one:

1. A window's anchor (minimizer) is its half-length substring with the smallest hash, so identical
   windows have the same anchor. Consecutive windows that share an anchor form a chunk.
2. Anchors are counted across the corpus. A chunk whose anchor occurs in no other document cannot
   contain a duplicate window.
3. The remaining chunks are bucketed by anchor, and identical chunks are deduplicated. The suffixes
   of chunks that share an anchor are sorted column by column
   (:mod:`starmart.llm.collection_bwt`), and common prefix lengths identify the identical windows.

Hashes are only used to route chunks, so a collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    when,
)

from starmart.frames import get_shuffle_partitions
from starmart.llm.collection_bwt import MAX_STRING_BYTES, build_suffix_array
from starmart.llm.columns import select_id_and_text
from starmart.llm.ragged import (
    RaggedArray,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from starmart.llm.shingles import sliding_uint64, hash_spans, mix64
from starmart.llm.tasks import (
    map_batches,
    coalesce_batches,
    slice_batches,
    rebatch_by_key,
    without_lingering_shuffles,
)
from starmart.operators.skew import salted_join
from starmart.sources import files
from starmart.sources.scratch import materialize, temporary_folder

Batches = Iterator[pa.RecordBatch]

ANCHORS_PER_BUCKET = 100_000
# Approximate chunk count at which an anchor is hot. To limit skew, each window of a hot anchor is
# bucketed by its own hash.
HOT_ANCHOR_PIECES = 20_000
MAX_HOT_ANCHORS = 100_000

_SIGHTINGS_OF_A_HOT_ANCHOR = 20
_ANCHOR_SLICE_BYTES = 1 << 16
_ANCHOR_BATCH_BYTES = 24 << 20
_PIECE_BATCH_BYTES = 8 << 20
_PIECES_AT_ONCE = 1 << 16


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    Spans are maximal removed ranges, given as ``start`` and exclusive ``end`` UTF-8 byte offsets,
    and may split a multi-byte character. Windows are matched against the original input, overlap
    each other, and never cross document boundaries.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same ID are
    deduplicated to the lexicographically greatest text. Rows with a null ID are excluded from
    matching and keep their full text. Other columns are ignored, and empty input produces empty
    output.
    """
    if not 16 <= min_bytes <= 2 * MAX_STRING_BYTES // 3:
        raise ValueError(f"A window has 16 to {2 * MAX_STRING_BYTES // 3} bytes")
    spark = docs.sparkSession
    all_docs = select_id_and_text(docs, id_column, text_column)
    docs_with_id = all_docs.filter(isnotnull("doc_id"))
    digests = docs_with_id.select("doc_id", sha2("text", 256), octet_length("text"))
    digests = materialize(digests.toDF("doc_id", "digest", "size"), "digests")

    # Estimate the chunk count from the corpus size to choose the number of buckets.
    chunks = (digests.agg(F.sum("size")).first()[0] or 0) * 4 / min_bytes
    n_buckets = max(ceil(chunks / ANCHORS_PER_BUCKET), 2 * get_shuffle_partitions(docs))
    work_dir = files.qualify_path(spark, temporary_folder(spark, "suffixes"))
    search = _DuplicateSpanSearch(
        min_bytes, n_buckets, _find_hot_anchors(docs_with_id, min_bytes), work_dir
    )

    location_schema = (
        "bucket bigint, doc_id array<bigint>, start array<int>, anchor array<int>"
    )
    anchors = map_batches(docs_with_id, search.deal_anchors, location_schema)
    candidate_starts = map_batches(
        _repartition_by_bucket(anchors),
        search.shared_anchors,
        "doc_id bigint, start int",
    )
    candidate_starts = candidate_starts.groupBy("doc_id").agg(
        collect_list("start").alias("marks")
    )
    with without_lingering_shuffles(spark):
        candidate_starts = materialize(candidate_starts, "marks")

    # Shuffle the texts once and reuse the result for both chunk extraction and span removal.
    texts = docs_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))
    texts = texts.join(_find_exact_duplicates(digests, min_bytes), "doc_id", "left")
    candidate_docs = (
        texts.filter(isnull("is_copy")).drop("is_copy").join(candidate_starts, "doc_id")
    )
    content_schema = "size array<int>, text array<binary>"
    chunks = map_batches(
        candidate_docs, search.deal_pieces, f"{location_schema}, {content_schema}"
    )
    spans = map_batches(
        _repartition_by_bucket(chunks), search.repeats, "doc_id bigint, span bigint"
    )
    spans = spans.groupBy("doc_id").agg(collect_list("span").alias("spans"))

    full_span = when(col("is_copy"), array(octet_length("text").cast("long")))
    removed_spans = coalesce(full_span, "spans", array()).alias("spans")
    span_type = "array<struct<start int, end int>>"
    result = map_batches(
        texts.join(spans, "doc_id", "left").select("doc_id", "text", removed_spans),
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {span_type}, kept binary",
    )
    passthrough_columns = (
        octet_length("text"),
        array().cast(span_type),
        col("text").cast("binary"),
    )
    return result.union(
        all_docs.filter(isnull("doc_id")).select("doc_id", *passthrough_columns)
    )


def _find_exact_duplicates(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Find exact copies of earlier documents, which are removed in full and add no new windows."""
    eligible = digests.groupBy("doc_id").agg(
        F.min("digest"), F.max("digest"), F.max("size")
    )
    eligible = eligible.toDF("doc_id", "digest", "other", "size")
    eligible = eligible.filter(f"digest = other AND size >= {min_bytes}").select(
        "doc_id", "digest"
    )
    originals = eligible.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates = salted_join(eligible, originals, ["digest"], "doc_id").filter(
        "doc_id > first"
    )
    return materialize(
        duplicates.select("doc_id", lit(True).alias("is_copy")), "copies"
    )


def _find_hot_anchors(texts: DataFrame, window_size: int) -> np.ndarray:
    """Find the most frequent anchors in a sample. These affect only partitioning, not results."""

    def extract_distinct_anchors(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _ANCHOR_SLICE_BYTES):
            chunks = AnchoredChunks.of(RaggedArray.of_bytes(batch["text"]), window_size)
            anchors_by_text = RaggedArray(
                chunks.anchors, chunks.rows.searchsorted(np.arange(len(batch) + 1))
            )
            yield pa.record_batch({"anchor": anchors_by_text.counted()[0].values})

    sample = texts.sample(
        min(1.0, _SIGHTINGS_OF_A_HOT_ANCHOR / HOT_ANCHOR_PIECES), seed=0
    )
    counts = (
        map_batches(sample, extract_distinct_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = counts.filter(
        col("count") >= min(_SIGHTINGS_OF_A_HOT_ANCHOR, HOT_ANCHOR_PIECES)
    )
    top_anchors = hot_anchors.orderBy(desc("count")).take(MAX_HOT_ANCHORS)
    return np.sort(np.array([row.anchor for row in top_anchors], np.int64))


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    return df.repartition("bucket").sortWithinPartitions("bucket")


@dataclass(frozen=True)
class AnchoredChunks:
    """The row index, batch-wide byte offset, size and anchor of each chunk in a batch of texts."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, window_size: int) -> AnchoredChunks:
        n_bytes = len(texts.values)
        anchor_size = window_size // 2
        blocks = sliding_uint64(
            np.append(texts.values, np.zeros(2 * window_size, np.uint8))
        ).copy()
        hashes = np.zeros(n_bytes + window_size, np.uint64)
        for offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
            hashes += blocks[offset : offset + len(hashes)]
            hashes ^= hashes >> 29
            hashes *= np.uint64(0x9E3779B97F4A7C15)

        # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
        minima = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        n_candidates = window_size - anchor_size + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchor_positions = minima[:n_bytes].astype(np.int32)
        tail_lengths = np.minimum(texts.lengths, window_size - 1)
        anchor_positions[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = -1

        run_bounds = run_offsets(anchor_positions)
        is_valid = anchor_positions[run_bounds[:-1]] >= 0
        starts = run_bounds[:-1][is_valid]
        sizes = np.diff(run_bounds)[is_valid] + window_size - 1
        anchors = mix64(hashes[anchor_positions[starts]]).view(np.int64)
        return cls(
            texts.offsets.searchsorted(starts, "right") - 1, starts, sizes, anchors
        )

    def __getitem__(self, index: np.ndarray | slice) -> AnchoredChunks:
        return AnchoredChunks(*(column[index] for column in vars(self).values()))


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Executor-side steps. Each shuffled row packs a batch's entries for one bucket into lists.

    Both shuffles use map-side pre-aggregation. An entry that matches an earlier document in the
    same batch is resolved locally and bucketed by document ID. Only the earliest document's entry
    is bucketed by anchor.
    """

    window: int
    buckets: int
    hot_anchors: np.ndarray
    work_folder: str

    def deal_anchors(self, batches: Batches) -> Batches:
        """Bucket each chunk's document ID, start and 31-bit anchor plus a low "shared" bit."""
        for batch in coalesce_batches(self._anchors(batches), _ANCHOR_BATCH_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            anchors = batch["anchor"].to_numpy()
            keys = pc.dictionary_encode(anchors)
            is_resolved = _seen_in_earlier_doc(keys, doc_ids)
            packed_anchors = np.where(is_resolved, 0, anchors >> 32).astype(
                np.int32
            ) << 1 | _any_by_key(keys, is_resolved)
            entries = batch.set_column(2, "anchor", pa.array(packed_anchors))
            yield self._in_buckets(
                entries, np.where(is_resolved, _hash_doc_ids(doc_ids), anchors)
            )

    def shared_anchors(self, batches: Batches) -> Batches:
        """Yield the document ID and start of each chunk whose anchor is in multiple documents."""
        for batch in coalesce_batches(
            rebatch_by_key(batches, "bucket"), _ANCHOR_BATCH_BYTES // 16
        ):
            doc_ids, anchors = (
                batch[name].flatten().to_numpy() for name in ("doc_id", "anchor")
            )
            buckets = (
                batch["bucket"].take(pc.list_parent_indices(batch["anchor"])).to_numpy()
            )
            keys = pc.dictionary_encode((buckets << 32) + (anchors >> 1))
            locations = pa.record_batch(
                {"doc_id": doc_ids, "start": batch["start"].flatten()}
            )
            yield locations.filter(
                _any_by_key(keys, _seen_in_earlier_doc(keys, doc_ids))
                | (anchors & 1 == 1)
            )

    def deal_pieces(self, batches: Batches) -> Batches:
        """Bucket candidate chunks with their text, which is empty for locally resolved chunks."""
        for batch in coalesce_batches(self._marked_pieces(batches), _PIECE_BATCH_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            anchors = batch["anchor"].to_numpy()
            is_resolved = _seen_in_earlier_doc(
                pc.dictionary_encode(batch["text"]), doc_ids
            )
            truncated_anchors = np.where(is_resolved, 0, anchors >> 32).astype(np.int32)
            entries = batch.set_column(2, "anchor", pa.array(truncated_anchors))
            entries = entries.set_column(
                4, "text", pc.if_else(is_resolved, b"", batch["text"])
            )
            yield self._in_buckets(
                entries, np.where(is_resolved, _hash_doc_ids(doc_ids), anchors)
            )

    def repeats(self, batches: Batches) -> Batches:
        """Yield a ``span``, packed as ``start << 32 | end``, per chunk with duplicate windows."""
        for batch in coalesce_batches(
            rebatch_by_key(batches, "bucket"), _PIECE_BATCH_BYTES
        ):
            doc_ids, starts, sizes, anchors = (
                batch[name].flatten().to_numpy().astype(np.int64)
                for name in ("doc_id", "start", "size", "anchor")
            )
            texts = pc.dictionary_encode(batch["text"].flatten())
            min_doc_ids = self._earliest_documents(texts, doc_ids, anchors)

            # All windows in a chunk overlap, so a single span covers exactly the duplicate ones.
            duplicate_windows = np.flatnonzero(
                min_doc_ids.values < np.repeat(doc_ids, min_doc_ids.lengths)
            )
            bounds = duplicate_windows.searchsorted(min_doc_ids.offsets)
            has_duplicates = np.diff(bounds) > 0
            is_resolved = min_doc_ids.lengths == 0
            ends = starts + sizes
            shifts = (starts - min_doc_ids.starts)[has_duplicates]
            starts[has_duplicates] = (
                duplicate_windows[bounds[:-1][has_duplicates]] + shifts
            )
            ends[has_duplicates] = (
                duplicate_windows[bounds[1:][has_duplicates] - 1] + shifts + self.window
            )
            spans = pa.record_batch({"doc_id": doc_ids, "span": starts << 32 | ends})
            yield spans.filter(has_duplicates | is_resolved)

    def _earliest_documents(
        self, texts: pa.DictionaryArray, doc_ids: np.ndarray, anchors: np.ndarray
    ) -> RaggedArray:
        """For each window of each entry, return the smallest document ID with it in any chunk."""
        chunks = RaggedArray.of_bytes(texts.dictionary)
        chunk_ids = texts.indices.to_numpy()
        chunk_min_ids = _min_doc_per_key(texts, doc_ids)
        window_counts = np.maximum(chunks.lengths - self.window + 1, 0)
        window_min_ids = RaggedArray(
            np.repeat(chunk_min_ids, window_counts), lengths_to_offsets(window_counts)
        )

        # Only chunks with the same anchor can share windows, so skip those with a unique anchor.
        anchor_ids = np.empty(len(chunks), np.int64)
        anchor_ids[chunk_ids] = pc.dictionary_encode(anchors).indices.to_numpy()
        candidates = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
        suffixes = build_suffix_array(
            chunks.take(candidates), self.window, self.work_folder
        )

        source_chunks = candidates[suffixes.strings]
        is_group_start = suffixes.common < self.window
        group_min_ids = np.minimum.reduceat(
            chunk_min_ids[source_chunks], np.flatnonzero(is_group_start)
        )
        window_min_ids.values[
            window_min_ids.offsets[source_chunks] + suffixes.starts
        ] = group_min_ids[is_group_start.cumsum() - 1]
        return window_min_ids.take(chunk_ids)

    def _anchors(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, _ANCHOR_SLICE_BYTES):
            texts = RaggedArray.of_bytes(batch["text"])
            yield pa.record_batch(
                _chunk_location_columns(
                    AnchoredChunks.of(texts, self.window), texts, batch
                )
            )

    def _marked_pieces(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, _ANCHOR_SLICE_BYTES):
            texts = RaggedArray.of_bytes(batch["text"])
            candidate_starts = RaggedArray.of_lists(batch["marks"])
            is_candidate = np.zeros(len(texts.values) + 1, bool)
            # Offsets from a different text with the same ID only add unnecessary chunks.
            is_candidate.put(
                texts.offsets[candidate_starts.owners] + candidate_starts.values,
                True,
                mode="clip",
            )
            chunks = AnchoredChunks.of(texts, self.window)
            chunks = self._with_hot_ones_split(
                chunks[is_candidate[chunks.starts]], texts
            )
            for offset in range(0, len(chunks.rows), _PIECES_AT_ONCE):
                chunk_slice = chunks[offset : offset + _PIECES_AT_ONCE]
                data = RaggedArray(
                    texts.values[concat_ranges(chunk_slice.starts, chunk_slice.sizes)],
                    lengths_to_offsets(chunk_slice.sizes),
                )
                content_columns = {
                    "size": chunk_slice.sizes.astype(np.int32),
                    "text": data.to_binary(),
                }
                yield pa.record_batch(
                    _chunk_location_columns(chunk_slice, texts, batch) | content_columns
                )

    def _with_hot_ones_split(
        self, chunks: AnchoredChunks, texts: RaggedArray
    ) -> AnchoredChunks:
        """Split chunks with hot anchors into single windows, each anchored by its own hash."""
        upper_bounds = self.hot_anchors.searchsorted(chunks.anchors, "right")
        is_hot = upper_bounds > self.hot_anchors.searchsorted(chunks.anchors)
        counts = np.where(is_hot, chunks.sizes - self.window + 1, 1)
        starts = concat_ranges(chunks.starts, counts)
        parent_indices = np.repeat(np.arange(len(is_hot)), counts)
        split_chunks = chunks[parent_indices]
        is_hot = is_hot[parent_indices]
        split_chunks.sizes[is_hot] = self.window
        window_hashes = hash_spans(
            texts.values, starts[is_hot], starts[is_hot] + self.window
        )
        split_chunks.anchors[is_hot] = window_hashes.view(np.int64)
        return AnchoredChunks(
            split_chunks.rows, starts, split_chunks.sizes, split_chunks.anchors
        )

    def _in_buckets(self, entries: pa.RecordBatch, keys: np.ndarray) -> pa.RecordBatch:
        buckets = keys % self.buckets
        order = buckets.astype(np.min_scalar_type(self.buckets)).argsort(kind="stable")
        bucket_offsets, entries = run_offsets(buckets[order]), entries.take(order)
        list_columns = {
            name: to_list_array(entries[name], bucket_offsets)
            for name in entries.column_names
        }
        return pa.record_batch(
            {"bucket": buckets[order[bucket_offsets[:-1]]], **list_columns}
        )


def _chunk_location_columns(
    chunks: AnchoredChunks, texts: RaggedArray, batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    return {
        "doc_id": batch["doc_id"].to_numpy()[chunks.rows],
        "start": (chunks.starts - texts.offsets[chunks.rows]).astype(np.int32),
        "anchor": chunks.anchors,
    }


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64)).view(np.int64)


def _min_doc_per_key(keys: pa.DictionaryArray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the smallest document ID for each distinct key."""
    min_doc_ids = np.full(len(keys.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, keys.indices.to_numpy(), doc_ids)
    return min_doc_ids


def _seen_in_earlier_doc(keys: pa.DictionaryArray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key also occurs in a document with a smaller ID."""
    return doc_ids > _min_doc_per_key(keys, doc_ids)[keys.indices.to_numpy()]


def _any_by_key(keys: pa.DictionaryArray, flags: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key has at least one flagged entry."""
    key_flags = np.zeros(len(keys.dictionary), bool)
    indices = keys.indices.to_numpy()
    key_flags[indices[flags]] = True
    return key_flags[indices]


def _remove_spans(batches: Batches) -> Batches:
    """Merge each text's adjacent or overlapping spans and remove the bytes they cover."""
    for batch in slice_batches(batches):
        texts = RaggedArray.of_bytes(batch["text"])
        spans = RaggedArray.of_lists(batch["spans"]).counted()[0]
        row_indices = spans.owners
        starts = row_indices << 32 | spans.values >> 32
        ends = np.maximum.accumulate(row_indices << 32 | spans.values & 0xFFFFFFFF)
        is_boundary = np.ones(len(row_indices) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        row_indices = row_indices[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]].astype(np.int32)
        ends = ends[is_boundary[1:]].astype(np.int32)
        span_lengths = RaggedArray(
            ends - starts, row_indices.searchsorted(np.arange(len(texts) + 1))
        )

        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[
            concat_ranges(texts.offsets[row_indices] + starts, span_lengths.values)
        ] = False
        kept_bytes = RaggedArray(
            texts.values[keep_mask],
            lengths_to_offsets(texts.lengths - span_lengths.sums(span_lengths.values)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "spans": to_list_array(
                    to_struct_array(start=starts, end=ends), span_lengths.offsets
                ),
                "kept": kept_bytes.to_binary(),
            }
        )
