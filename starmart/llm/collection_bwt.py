"""Suffix array construction for a collection of short strings, column by column in external memory.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets" (2012). Pass ``j`` inserts the ``j``-byte suffix of every
string. It reads the partial Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array
from one file and writes the updated versions to another. All I/O is sequential, a block at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.ragged import RaggedArray, lengths_to_offsets
from starmart.llm.tasks import resolve_filesystem

BLOCK_ENTRIES = 1 << 16
MAX_STRING_BYTES = 254

# Each file entry is two bytes: the BWT symbol preceding a suffix, and the suffix's LCP with its
# predecessor in sort order. Symbols are stored as byte + 1, which is safe because UTF-8 never uses
# byte 255. Symbol 0 is the start-of-string sentinel.
_ENTRY = np.dtype("<u2")
_UNLIMITED = 255


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, each described by its string index, start offset and LCP length."""

    strings: np.ndarray
    starts: np.ndarray
    common: np.ndarray


@dataclass(frozen=True)
class _PassUpdates:
    """The updates for one pass: suffixes of ``strings`` to insert and LCP values to set."""

    strings: np.ndarray
    places: np.ndarray
    common_places: np.ndarray
    common: np.ndarray


def build_suffix_array(
    strings: RaggedArray, min_length: int, work_folder: str
) -> SuffixArray:
    """Build the suffix and LCP arrays of ``strings`` for suffixes of at least ``min_length`` bytes.

    Common prefixes never extend past the end of a string, and equal suffixes keep the input order.
    Intermediate files go in a temporary subfolder of ``work_folder`` and are deleted afterwards.
    """
    lengths = strings.lengths
    ends = strings.offsets[1:]
    if lengths.max(initial=0) > MAX_STRING_BYTES:
        raise ValueError(f"A string may have at most {MAX_STRING_BYTES} bytes")
    symbols = np.append(strings.values + 1, np.uint8(0))
    all_ids = np.arange(len(strings))
    updates = _PassUpdates(all_ids, all_ids, all_ids, np.zeros(len(strings), np.uint8))
    total = 0
    string_ids = [all_ids[:0]]
    starts = [all_ids[:0]]
    positions = [all_ids[:0]]

    with _alternating_files(work_folder) as open_next_files:
        for length in range(lengths.max(initial=-1) + 1):
            start = lengths[updates.strings] - length
            bwt_symbols = np.where(
                start > 0, symbols[ends[updates.strings] - length - 1], 0
            )
            if length >= min_length:
                insertion_points = updates.places - np.arange(len(start))
                for prev_positions in positions:
                    prev_positions += insertion_points.searchsorted(
                        prev_positions, "right"
                    )
                string_ids.append(updates.strings)
                starts.append(start)
                positions.append(updates.places.copy())
            total += len(start)
            with open_next_files() as (source, sink):
                updates = _run_insertion_pass(source, sink, total, updates, bwt_symbols)
        with open_next_files() as (source, _):
            lcp = np.frombuffer(source.read(2 * total), np.uint8)[1::2]

    positions = np.concatenate(positions)
    order = positions.argsort(kind="stable")
    return SuffixArray(
        np.concatenate(string_ids)[order],
        np.concatenate(starts)[order],
        lcp[positions[order]],
    )


@contextmanager
def _alternating_files(parent: str) -> Iterator[Callable]:
    """Yield a function that opens the last-written file for reading and the other for writing."""
    filesystem, folder = resolve_filesystem(f"{parent}/collection-{uuid.uuid4().hex}")
    paths = [f"{folder}/odd", f"{folder}/even"]

    @contextmanager
    def open_next_files() -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        paths.reverse()
        with filesystem.open_input_stream(paths[0]) as source:
            with filesystem.open_output_stream(paths[1]) as sink:
                yield source, sink
        filesystem.delete_file(paths[0])

    filesystem.create_dir(folder)
    try:
        filesystem.open_output_stream(paths[1]).close()
        yield open_next_files
    finally:
        filesystem.delete_dir(folder)


def _run_insertion_pass(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    total: int,
    updates: _PassUpdates,
    symbols: np.ndarray,
) -> _PassUpdates:
    """Copy the entries to ``sink`` with ``updates`` applied, and return the next pass's updates."""
    extender = _SuffixExtender()
    for block_start in range(0, total, BLOCK_ENTRIES):
        block_size = min(BLOCK_ENTRIES, total - block_start)
        inserted = slice(
            *updates.places.searchsorted([block_start, block_start + block_size])
        )
        positions = updates.places[inserted] - block_start
        is_existing = np.ones(block_size, bool)
        entries = np.empty(block_size, _ENTRY)
        is_existing[positions] = False
        entries[is_existing] = np.frombuffer(
            source.read(2 * (block_size - len(positions))), _ENTRY
        )
        entries[positions] = symbols[inserted]
        bwt_symbols, lcp = entries.view(np.uint8).reshape(-1, 2).T
        updated = slice(
            *updates.common_places.searchsorted([block_start, block_start + block_size])
        )
        lcp[updates.common_places[updated] - block_start] = updates.common[updated]
        sink.write(entries)
        extender.scan(bwt_symbols.copy(), lcp, positions, updates.strings[inserted])
    return extender.changes()


class _SuffixExtender:
    """Scans blocks in order to find where the latest suffixes sort once extended by one symbol.

    Suffixes that start with a symbol sort in the order of that symbol's BWT entries (LF mapping).
    The LCP of two adjacent ones is one more than the minimum LCP between their entries.
    """

    def __init__(self):
        self._seen = np.zeros(256, np.int64)
        self._least_since_last = np.full(256, _UNLIMITED, np.uint8)
        self._found: list[tuple[np.ndarray, ...]] = []

    def scan(
        self, symbols: np.ndarray, lcp: np.ndarray, new: np.ndarray, strings: np.ndarray
    ):
        """Process a block in which the latest suffixes of ``strings`` are at positions ``new``."""
        lcp = np.append(lcp, np.uint8(_UNLIMITED))
        by_symbol = symbols.argsort(kind="stable")
        bucket_starts = symbols.searchsorted(
            np.arange(256, dtype=np.uint8), sorter=by_symbol
        )
        counts = np.diff(bucket_starts, append=len(symbols))
        present = np.flatnonzero(counts)
        string_ids = np.full(len(symbols), -1, np.int32)
        string_ids[new] = strings

        # Inserting a suffix also changes its successor's LCP. A successor in a later block is the
        # first entry for its symbol there, so first entries are always recomputed.
        is_new = (string_ids >= 0).take(by_symbol)
        affected = is_new.copy()
        affected[1:] |= is_new[:-1]
        affected[bucket_starts[present]] = True
        affected[: counts[0]] = False
        ranks = np.flatnonzero(affected)
        positions = by_symbol[ranks]
        symbol = symbols[positions]
        is_first = ranks == bucket_starts[symbol]
        range_starts = np.where(is_first, 0, by_symbol[ranks - 1] + 1)
        min_lcp = _range_minima(lcp, range_starts, positions + 1)
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._least_since_last[symbol[is_first]]
        )
        ranks += (self._seen - bucket_starts)[symbol]
        self._found.append(
            (symbol, ranks, np.where(ranks > 0, min_lcp + 1, 0), string_ids[positions])
        )

        last_positions = np.sort(
            by_symbol[bucket_starts[present] + counts[present] - 1]
        )
        gap_minima = np.minimum.reduceat(lcp, last_positions + 1)
        self._least_since_last = np.minimum(self._least_since_last, lcp.min())
        self._least_since_last[symbols[last_positions]] = np.minimum.accumulate(
            gap_minima[::-1]
        )[::-1]
        self._seen += counts

    def changes(self) -> _PassUpdates:
        """Return the updates for the next pass. Call after all blocks have been scanned."""
        symbols, ranks, lcp, string_ids = map(np.concatenate, zip(*self._found))
        order = symbols.argsort(kind="stable")
        # Empty suffixes sort first: one per string, whether finished or still being extended.
        positions = (lengths_to_offsets(self._seen)[symbols] + ranks)[
            order
        ] + np.count_nonzero(string_ids >= 0)
        string_ids = string_ids[order]
        return _PassUpdates(
            string_ids[string_ids >= 0],
            positions[string_ids >= 0],
            positions,
            lcp[order],
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each ``min(values[start:end])``. No range may be empty or include the last value."""
    # With descending starts, the extra ranges reduceat forms between ours are single elements.
    bounds = np.column_stack([starts, ends])[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[-2::-2].copy()
