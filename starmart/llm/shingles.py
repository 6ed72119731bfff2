"""Compute 64-bit hashes of the words and word shingles in a batch of UTF-8 texts."""

from __future__ import annotations

import string

import numpy as np
from xxhash import xxh3_64_intdigest

from starmart.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Above this length, hashing spans individually is faster than vectorised 8-byte block hashing.
_SHORT_SPAN = 32
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that belong to ``byte_set``."""
    lookup_table = bytearray(256)
    for byte in byte_set:
        lookup_table[byte] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``."""
    lengths = ends - starts
    blocks = sliding_uint64(data)
    hashes = mix64(
        blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN))
    for offset in range(8, _SHORT_SPAN, 8):
        pending = pending[lengths[pending] > offset]
        block = (
            blocks[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending]) ^ block
    long_indices = np.flatnonzero(lengths > _SHORT_SPAN)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    view = memoryview(data)
    hashes[long_indices] = np.fromiter(
        (xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return mix64(hashes)


def find_word_boundaries(
    texts: RaggedArray, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words: maximal runs of non-separator bytes in a text."""
    in_word = np.zeros(len(texts.values) + 2, bool)
    in_word[1:-1] = ~is_in_byte_set(texts.values, separators)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash every ``width`` consecutive word hashes. A shorter, non-empty row yields one shingle."""
    counts = word_hashes.lengths
    starts = word_hashes.starts + (width - 1) * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + (width - 1) * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(starts, counts)] = word_hashes.values
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(counts - width + 1, counts > 0)
    return RaggedArray(
        mix64(window_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def hash_words(texts: RaggedArray, separators: bytes = WHITE_SPACE) -> RaggedArray:
    """Hash the words of each text, ignoring ASCII case."""
    starts, ends = find_word_boundaries(texts, separators)
    lowercased = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    return RaggedArray(
        hash_spans(lowercased, starts, ends), starts.searchsorted(texts.offsets)
    )


def build_shingle_sets(
    texts: RaggedArray, width: int, separators: bytes = WHITE_SPACE
) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order, ignoring ASCII case."""
    return shingles(hash_words(texts, separators), width).counted()[0]
