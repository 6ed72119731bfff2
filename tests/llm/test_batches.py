"""Tests for the helpers that convert batches of texts to arrays."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.ragged import RaggedArray
from starmart.llm.shingles import build_shingle_sets
from starmart.llm.tasks import coalesce_batches, iter_slices, rebatch_by_key
from tests.llm.support import get_shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    " ",
    " ",
    "\n",
    "\u00a0",
    "abcdefgh",
    "z" * 40,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_hashing_preserves_shingle_overlap(texts):
    hashed = [
        set(row)
        for row in build_shingle_sets(
            RaggedArray.of_bytes(pa.array(texts, pa.string())), 2
        )
    ]
    unhashed = [get_shingles(text, 2) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 0, 300, 700, 700, 700)])
    parts = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 1000)]
    assert sum(parts, []) == texts.to_pylist()
    assert all(sum(map(len, part[:-1])) <= 1000 for part in parts)


def test_rebatching_merges_groups_that_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    groups = list(rebatch_by_key(batches, "key"))
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2, 2, 2], [3]]
    assert [len(batch) for batch in coalesce_batches(groups, 32)] == [5, 1]
