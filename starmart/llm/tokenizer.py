"""A byte-level BPE tokenizer file, applied to a batch of texts at a time.

The ids are those of the ``tokenizers`` library, at some tens of times its speed. Texts are cut into
segments at places that no token can span; each distinct segment is encoded once and remembered.
Segments that are plain words are merged in NumPy, and all others by the library itself.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.ragged import (
    RaggedArray,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from starmart.llm.shingles import PUNCTUATION, WHITE_SPACE, hash_spans, is_in_byte_set

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The two pre-tokenization configs for which the segment boundaries below are known to be safe.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_LOWER_CASE_WORD_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)

# Latin and Cyrillic letters that are precomposed and have a single-character lowercase form.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įА-я]{1,40}$"
# Control bytes, the space, and the UTF-8 lead bytes of all other Unicode whitespace.
_WHITE_SPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
_NO_MERGE = np.iinfo(np.int32).max


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class BpeTokenizer:
    """Encodes and decodes Arrow arrays. Broadcast it so that each worker reuses its cache.

    With ``special_as_text``, special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._definition = definition
        self._special_as_text = special_as_text
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = special_as_text
        self.size = self._library.get_vocab_size()

        config = json.loads(definition)
        model = config["model"]
        split_config = (config["normalizer"], config["pre_tokenizer"])
        if (
            split_config not in (_BYTE_LEVEL_CONFIG, _LOWER_CASE_WORD_CONFIG)
            or model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or not all(map(_is_simple_added_token, config["added_tokens"]))
        ):
            raise ValueError(
                "This is not a byte-level BPE tokenizer with a known way of splitting"
            )
        self._lower_case_words = split_config == _LOWER_CASE_WORD_CONFIG
        added_token_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self._punctuation = PUNCTUATION.translate(None, added_token_bytes)
        self._merges = _MergeRules(model)
        self._memory = _SegmentCache(np.min_scalar_type(self.size))

    @classmethod
    def from_file(cls, path: str, special_as_text: bool = False) -> BpeTokenizer:
        """Load a tokenizer from a JSON file. Executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), special_as_text)

    def __reduce__(self):
        return BpeTokenizer, (self._definition, self._special_as_text)

    def id_of(self, token: str) -> int:
        """Return the id of ``token``, or raise ``KeyError`` if it is not in the vocabulary."""
        token_id = self._library.token_to_id(token)
        if token_id is None:
            raise KeyError(token)
        return token_id

    def borders(self, texts: RaggedArray) -> np.ndarray:
        """Return the offsets that split ``texts`` into independently encodable segments."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_last_space = is_in_byte_set(data[:-1], WHITE_SPACE) & ~is_in_byte_set(
            data[1:], _WHITE_SPACE_LEAD_BYTES
        )
        is_boundary[texts.offsets] = True
        is_last_space &= ~is_boundary[1:-1]
        # A space attaches to the following word; other whitespace there forms its own segment.
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] |= is_last_space & (data[:-1] != ord(" "))
        is_letter = is_in_byte_set(data[:-1], string.ascii_letters.encode())
        is_boundary[1:-1] |= is_letter & is_in_byte_set(data[1:], self._punctuation)
        # All characters with this lead byte are letters, except × and ÷.
        accented = np.flatnonzero(data[:-2] == 0xC3)
        accented = accented[~is_in_byte_set(data[accented + 1], b"\x97\xb7")]
        is_boundary[accented + 2] |= is_in_byte_set(
            data[accented + 2], self._punctuation
        )
        return np.flatnonzero(is_boundary)

    def encode_segments(self, texts: RaggedArray) -> pa.ListArray:
        """Return the token ids of each text, grouped by segment."""
        boundaries = self.borders(texts)
        segments = pc.dictionary_encode(
            RaggedArray(texts.values, boundaries).to_binary()
        )
        ids = self._memory.recall(segments.dictionary, self._encode_new).take(
            segments.indices
        )
        return to_list_array(ids, boundaries.searchsorted(texts.offsets))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        ids_by_text = self.encode_segments(texts)
        ids = RaggedArray.of_lists(ids_by_text.flatten())
        return RaggedArray(ids.values, ids.offsets[ids_by_text.offsets.to_numpy()])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        ragged = RaggedArray.of_lists(ids)
        in_vocab = (ragged.values >= 0) & (ragged.values < self.size)
        if not in_vocab.all():
            ragged = RaggedArray(
                ragged.values[in_vocab], lengths_to_offsets(ragged.sums(in_vocab))
            )
        if self._library.decoder is None:
            return pc.binary_join(
                to_list_array(self._tokens.take(ragged.values), ragged.offsets), " "
            )
        rows = [row.tolist() for row in ragged]
        return pa.array(
            self._library.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(map(self._library.id_to_token, range(self.size)), pa.string())

    def _encode_new(self, segments: pa.Array) -> pa.ListArray:
        segments = segments.cast(pa.string())
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = segments.filter(is_plain)
        if self._lower_case_words:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        fallback_ids = [
            self._library.encode(segment, add_special_tokens=False).ids
            for segment in segments.filter(~is_plain).to_pylist()
        ]
        return interleave(
            is_plain,
            self._merges.apply(RaggedArray.of_bytes(words)),
            pa.array(fallback_ids, TOKEN_IDS_TYPE),
        )


def interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Take successive rows from ``first`` where ``mask`` is true, and from ``second`` elsewhere."""
    indices = np.where(mask, mask.cumsum(), len(first) + (~mask).cumsum()) - 1
    return pa.concat_arrays([first, second]).take(indices)


def _is_simple_added_token(token: dict) -> bool:
    """Check that an added token is matched verbatim, has no whitespace and is not all letters."""
    content = token["content"]
    has_match_options = any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return (
        not has_match_options and not content.isalpha() and content.split() == [content]
    )


class _MergeRules:
    """A vocabulary's BPE merge rules, vectorised over a batch of words."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        # Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
        extra_codes = iter(range(256, 512))
        symbols = [
            chr(b if chr(b).isprintable() and b != 32 else next(extra_codes))
            for b in range(256)
        ]
        self._inner = np.array([vocabulary[symbol] for symbol in symbols], np.int32)
        self._last = np.array(
            [vocabulary[symbol + suffix] for symbol in symbols], np.int32
        )
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._results = np.array(
            [vocabulary[left + right] for left, right in rules], np.int32
        )
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in rules]
        )
        self._ranks = pairs.argsort().astype(np.int32)
        self._pairs = pairs[self._ranks]
        self._byte_ranks = self._rank(self._inner[:, None], self._inner)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs[:-1].searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def apply(self, words: RaggedArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty.

        Each iteration processes a matrix of the words with ``width`` symbols. Every word merges
        its lowest-ranked pair (the leftmost on ties), then joins the words that were originally
        one byte shorter for the next iteration.
        """
        lengths = words.lengths
        max_width = lengths.max(initial=1)
        ids = np.zeros(len(words.values), np.int32)
        counts = np.zeros(len(words), np.int64)
        rows = np.zeros(0, np.int64)
        symbols, ranks = np.zeros((2, 0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols, new_ranks = self._start(
                words.values[words.offsets[new_rows, None] + np.arange(width)]
            )
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), positions]
            is_done = min_ranks == _NO_MERGE
            ids[words.offsets[rows[is_done], None] + np.arange(width)] = symbols[
                is_done
            ]
            counts[rows[is_done]] = width
            active = np.flatnonzero(~is_done)
            rows = rows[active]
            symbols, ranks = self._merge(
                symbols[active], ranks[active], positions[active], min_ranks[active]
            )
        return RaggedArray(
            ids[concat_ranges(words.starts, counts)], lengths_to_offsets(counts)
        ).to_lists()

    def _start(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols for a byte matrix and the merge rank of each adjacent pair."""
        symbols = self._inner[data]
        symbols[:, -1] = self._last[data[:, -1]]
        ranks = np.full(data.shape, _NO_MERGE, np.int32)
        ranks[:, :-1] = self._byte_ranks[data[:, :-1], data[:, 1:]]
        ranks[:, -2:-1] = self._rank(symbols[:, -2:-1], symbols[:, -1:])
        return symbols, ranks

    def _merge(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        rule_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's pair at ``positions`` and return the updated symbols and ranks."""
        width = symbols.shape[1] - 1
        rows = np.arange(len(symbols))
        is_before_pair = np.arange(width) < positions[:, None]
        symbols = np.where(is_before_pair, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(is_before_pair, ranks[:, :-1], ranks[:, 1:])
        symbols[rows, positions] = self._results[rule_ids]
        for left in (positions - 1, positions):
            row = np.flatnonzero((left >= 0) & (left < width - 1))
            col = left[row]
            ranks[row, col] = self._rank(symbols[row, col], symbols[row, col + 1])
        return symbols, ranks


class _SegmentCache:
    """A fixed-size cache of token ids for short segments. A collision evicts the older entry."""

    SLOTS, MAX_BYTES, MAX_IDS = 1 << 20, 23, 11

    def __init__(self, id_dtype: np.dtype):
        # The last column of each table holds the length.
        self._segments = np.zeros((self.SLOTS, self.MAX_BYTES + 1), np.uint8)
        self._ids = np.zeros((self.SLOTS, self.MAX_IDS + 1), id_dtype)

    def recall(self, segments: pa.Array, encode) -> pa.ListArray:
        """Look up token ids, calling ``encode`` on cache misses. Segments must be non-empty."""
        data = RaggedArray.of_bytes(segments)
        slots = (
            hash_spans(data.values, data.starts, data.offsets[1:]) % self.SLOTS
        ).astype(int)
        keys = _pad_rows(data, self.MAX_BYTES)
        differences = self._segments.take(slots, axis=0).view(np.uint64) ^ keys.view(
            np.uint64
        )
        is_hit = np.bitwise_or.reduce(list(differences.T)) == 0
        entries = self._ids.take(slots[is_hit], axis=0)
        is_token = np.arange(self.MAX_IDS + 1, dtype=entries.dtype) < entries[:, -1:]
        cached_ids = RaggedArray(
            entries[is_token].astype(np.int32),
            lengths_to_offsets(entries[:, -1].astype(int)),
        )

        misses = np.flatnonzero(~is_hit)
        encoded = encode(segments.take(misses))
        new_ids = RaggedArray.of_lists(encoded)
        is_cacheable = (data.lengths[misses] <= self.MAX_BYTES) & (
            new_ids.lengths <= self.MAX_IDS
        )
        target_slots, insert_indices = np.unique(
            slots[misses[is_cacheable]], return_index=True
        )
        insert_indices = np.flatnonzero(is_cacheable)[insert_indices]
        self._segments[target_slots] = keys[misses[insert_indices]]
        self._ids[target_slots] = _pad_rows(new_ids, self.MAX_IDS)[insert_indices]
        return interleave(is_hit, cached_ids.to_lists(), encoded)


def _pad_rows(rows: RaggedArray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width`` and append its length, capped at ``width + 1``."""
    values = np.concatenate([rows.values, np.zeros(width + 1, rows.values.dtype)])
    lengths = np.minimum(rows.lengths, width + 1).astype(np.uint8)
    matrix = np.lib.stride_tricks.sliding_window_view(values, width + 1)[rows.starts]
    matrix *= np.arange(width + 1, dtype=np.uint8) < lengths[:, None]
    matrix[:, -1] = lengths
    return matrix
