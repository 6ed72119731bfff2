"""Detect short benchmark items inside long documents by shingle containment.

For a fixed containment, Jaccard similarity falls as the document grows. Following Zhu et al.,
"LSH Ensemble" (2016), sets are therefore partitioned by size, and each pair of partitions uses a
MinHash signature long enough for its lowest similarity. Signatures use one-permutation hashing:
the leading bits of a shingle's hash select its bin, and each bin keeps its minimum hash. An item
that matches a document in any bin is a candidate, and is verified against the full sets.

Tasks index the items in blocks of bounded size and write them to the shared folder. Each search
task reads a single block, so no process loads them all. A phrase shared by many items, such as a
question template, would make all of them candidates for any document containing it. Such phrases
are pruned from the index, and the affected signatures are lengthened to compensate.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, starmap
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from starmart.frames import union_all
from starmart.llm.columns import select_id_and_text, sanitise_text
from starmart.llm.ragged import (
    RaggedArray,
    to_list_array,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from starmart.llm.shingles import PUNCTUATION, WHITE_SPACE, shingles, hash_words
from starmart.llm.tasks import resolve_filesystem, prepare_session, make_text_udf
from starmart.sources import files
from starmart.sources.scratch import materialize, temporary_folder

# Maximum total size of the items in a block, excluding its largest item.
BLOCK_BYTES = 8 << 20
# Shingles shared by more than this many items in a block can be pruned from the index. This only
# affects performance, never results.
CROWD = 32

_MATCHES = "array<struct<item_id bigint, item_shingles bigint, shared_shingles bigint>>"
_FILTER_BITS = 22
# Enough for any text, as a Spark string has fewer than 2 ** 31 bytes.
_PARTITIONS = 32


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``percent`` percent of the item's shingles.

    Words are split on ASCII whitespace and punctuation, with A to Z lowercased. ``miss`` is an
    approximate upper bound on the false negative probability for an item right at the threshold.
    """

    percent: int = 50
    shingle_words: int = 5
    miss: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The containment must be above 0 and at most 100 percent")

    def words(self, texts: pa.Array) -> RaggedArray:
        return hash_words(RaggedArray.of_bytes(texts), WHITE_SPACE + PUNCTUATION)

    def sets(self, texts: pa.Array) -> RaggedArray:
        return self.sets_of_words(self.words(texts))

    def sets_of_words(self, words: RaggedArray) -> RaggedArray:
        return shingles(words, self.shingle_words).counted()[0]

    def needed(self, item_sizes: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles required to match items of the given sizes."""
        return (item_sizes * self.percent + 99) // 100

    def bin_width(
        self,
        doc_sizes: np.ndarray,
        item_sizes: np.ndarray,
        num_pruned: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return the number of hash values per bin for comparing sets of the given sizes.

        With ``load`` shingles per bin, a shared shingle is displaced as its bin's minimum with
        probability below ``load / 2``. An item is missed only if this happens to every shared
        shingle that was not pruned from the index.
        """
        doc_exponent = _assign_size_partitions(doc_sizes)
        item_exponent = _assign_size_partitions(item_sizes)
        min_shared = np.maximum(self.needed(2.0 ** (item_exponent - 1)) - num_pruned, 1)
        load = 2 * self.miss ** (1 / min_shared)
        bits = np.ceil(
            np.log2((2.0**doc_exponent + 2.0**item_exponent) / load)
        ).clip(1, 64)
        return np.uint64(1) << (64 - bits).astype(np.uint64)


def _assign_size_partitions(sizes: np.ndarray) -> np.ndarray:
    """Assign sizes in ``[2 ** (n - 1), 2 ** n)`` to partition ``n``."""
    return np.frexp(sizes)[1]


def _min_hash_bin_bounds(sets: RaggedArray) -> np.ndarray:
    """For each hash in sorted sets, bound the bin widths at which it is its bin's minimum."""
    bounds = sets.values ^ np.roll(sets.values, 1)
    bounds[sets.starts[sets.lengths > 0]] = np.iinfo(np.uint64).max
    return bounds


def _find_prunable_shingles(sets: RaggedArray, min_shared: np.ndarray) -> np.ndarray:
    """Flag each set's most frequent shingles for pruning, if more than ``CROWD`` sets share them.

    Fewer than ``min_shared`` are pruned per set, so a matching document still has an indexed one.
    """
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    frequencies = counts[inverse]
    most_frequent_first = np.lexsort((-frequencies, sets.owners))
    is_eligible = np.zeros(len(frequencies), bool)
    is_eligible[
        most_frequent_first[concat_ranges(sets.starts, np.maximum(min_shared - 1, 0))]
    ] = True
    return is_eligible & (frequencies > CROWD)


class ItemIndex:
    """MinHash index for one shingle width. Bins nest, so one list serves all signature lengths."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        self._sets = rule.sets(items["text"].combine_chunks())
        self._sizes = self._sets.lengths
        is_pruned = _find_prunable_shingles(self._sets, rule.needed(self._sizes))
        self._left_out = self._sets.sums(is_pruned)

        order = self._sets.values.argsort()
        order = order[~is_pruned[order]]
        self._hashes, self._leads = (
            self._sets.values[order],
            _min_hash_bin_bounds(self._sets)[order],
        )
        self._items = self._sets.owners[order]
        self._occupied = np.zeros(1 << _FILTER_BITS, bool)
        self._occupied[self._hashes >> 64 - _FILTER_BITS] = True

        # For each document size partition, find the narrowest bin width that any item requires.
        size_pruned_pairs = np.unique(
            np.stack([self._sizes, self._left_out])[:, self._sizes > 0], axis=1
        )
        min_doc_sizes = 1 << np.arange(_PARTITIONS)[:, None] >> 1
        self._narrowest = rule.bin_width(min_doc_sizes, *size_pruned_pairs).min(
            axis=1, initial=1 << 63
        )

    def candidates(self, docs: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, items)`` for each document whose signature matches some items in any bin.

        Documents are yielded one at a time in row order, so memory is bounded by the block size.
        """
        sizes = docs.lengths
        bounds = _min_hash_bin_bounds(docs)
        in_signature = bounds >= np.repeat(
            self._narrowest[_assign_size_partitions(sizes)], sizes
        )
        occupied = self._occupied[(docs.values >> 64 - _FILTER_BITS).view(np.int64)]
        probes = np.flatnonzero(in_signature & occupied)
        starts = self._hashes.searchsorted(docs.values[probes])
        hits = self._hashes.searchsorted(docs.values[probes], "right") - starts
        probes = probes[hits > 0]
        starts = starts[hits > 0]
        hits = hits[hits > 0]
        rows = docs.offsets.searchsorted(probes, "right") - 1
        for doc_slice in starmap(slice, pairwise(run_offsets(rows).tolist())):
            row = rows[doc_slice.start]
            entries = concat_ranges(starts[doc_slice], hits[doc_slice])
            items = self._items[entries]
            width = self._rule.bin_width(
                sizes[row], self._sizes[items], self._left_out[items]
            )
            max_width = np.minimum(
                np.repeat(bounds[probes[doc_slice]], hits[doc_slice]),
                self._leads[entries],
            )
            if len(candidate_items := np.unique(items[max_width >= width])):
                yield row, candidate_items

    def matches(self, words: RaggedArray) -> tuple[np.ndarray, pa.StructArray]:
        """Return the document row and match details for each item found in tokenised documents."""
        docs = self._rule.sets_of_words(words)
        verified = [np.zeros((3, 0), np.int64)]
        for row, items in self.candidates(docs):
            doc, item_sets = docs[row], self._sets.take(items)
            shared = item_sets.sums(
                doc[doc[:-1].searchsorted(item_sets.values)] == item_sets.values
            )
            overlaps = np.stack([np.full(len(items), row), items, shared])
            verified.append(overlaps[:, shared >= self._rule.needed(item_sets.lengths)])
        rows, items, shared = np.hstack(verified)
        return rows, to_struct_array(
            item_id=self._ids.take(items),
            item_shingles=self._sizes[items],
            shared_shingles=shared,
        )


class BlockIndex:
    """Index of a block of items. Items shorter than a shingle use their word count as the width."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        lengths = rule.words(items["text"].combine_chunks()).lengths
        widths = np.where(
            lengths > 0, np.minimum(lengths, rule.shingle_words), rule.shingle_words
        )
        self._rule = rule
        self._indexes = [
            ItemIndex(items.filter(widths == width), replace(rule, shingle_words=width))
            for width in np.unique(widths).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items contained in each text."""
        words = self._rule.words(texts)
        rows, matches = zip(*(index.matches(words) for index in self._indexes))
        rows = np.concatenate(rows)
        matches = pa.concat_arrays(matches)
        order = rows.argsort(kind="stable")
        return to_list_array(
            matches.take(order), rows[order].searchsorted(np.arange(len(words) + 1))
        )


class _LazyBlockIndex:
    """A pickled :class:`BlockIndex` that a task loads on its first search."""

    def __init__(self, path: str):
        self._path = path

    @cached_property
    def _index(self) -> BlockIndex:
        filesystem, path = resolve_filesystem(self._path)
        with filesystem.open_input_stream(path) as stream:
            return pickle.loads(stream.read())

    def search(self, texts: pa.Array) -> pa.Array:
        return self._index.search(texts)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a row for each document and each of ``items`` (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio,
    ``containment``. Texts are never truncated, and a text that is null or has no words matches
    nothing. An item shorter than a shingle is treated as a single shingle, and matches wherever all
    its words appear consecutively. Null ids are passed through. Items are deduplicated, but
    duplicate documents are each reported. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    match_dfs = (
        texts.select("doc_id", inline(search("text")))
        for search in _build_search_udfs(items, rule)
    )
    containment = col("shared_shingles") / col("item_shingles")
    return union_all(match_dfs).withColumn("containment", containment)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no item, keeping all columns.

    With a single block of items this is a filter. Multiple blocks are searched separately, and the
    rows are anti-joined on the digests of the contaminated texts. The join only shuffles the rows
    if there are too many digests to broadcast.
    """
    search_udfs = _build_search_udfs(items, rule)
    text = sanitise_text(docs[text_column])
    if len(search_udfs) == 1:
        return docs.filter(size(search_udfs[0](text)) == 0)
    digest = unhex(sha2(text, 256))
    digest_dfs = (
        docs.filter(size(search(text)) > 0).select(digest.alias("digest"))
        for search in search_udfs
    )
    contaminated = materialize(union_all(digest_dfs).distinct(), "contaminated")
    return docs.join(contaminated, digest == contaminated["digest"], "left_anti")


def _build_search_udfs(
    items: DataFrame, rule: ContainmentRule
) -> list[Callable[[Column], Column]]:
    """Index the items in blocks and return one UDF per block that searches a text for its items."""
    spark = items.sparkSession
    items = (
        select_id_and_text(items, "item_id", "text").toDF("item_id", "text").distinct()
    )
    num_blocks = 1
    item_bytes = octet_length("text") + 8
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_block_bytes = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_block_bytes <= BLOCK_BYTES:
            break
        num_blocks = ceil(1.1 * num_blocks * max_block_bytes / BLOCK_BYTES)

    prepare_session(spark)
    folder = files.qualify_path(spark, temporary_folder(spark, "item-index"))

    def write_index(block_items: pa.Table) -> pa.Table:
        # Each task attempt writes its own file, and only a successful attempt's path is collected.
        index_path = f"{folder}/{uuid.uuid4().hex}"
        filesystem, path = resolve_filesystem(index_path)
        with filesystem.open_output_stream(path) as stream:
            stream.write(pickle.dumps(BlockIndex(block_items, rule)))
        return pa.table({"path": [index_path]})

    by_block = items.withColumn("block", block_id).groupBy("block")
    index_rows = by_block.applyInArrow(write_index, "path string").collect()
    search_udfs = [
        make_text_udf(spark, _LazyBlockIndex(row.path).search, _MATCHES)
        for row in index_rows
    ]
    return search_udfs or [lambda text: array().cast(_MATCHES)]
