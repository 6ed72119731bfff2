"""Tests that shards contain every token exactly once, in an order determined only by the shuffle key."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.tokenizer import BpeTokenizer, get_tokenizer_path
from starmart.llm.training_order import Shards, permute, read_shards, write_shards
from tests.llm.support import make_docs_df, generate_text
from tests.support import collect_sorted

ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    *[(3, "twice, with <|endoftext|> as plain text")] * 2,
    (4, generate_text("long", 9_000)),
    *((n, generate_text(n, n)) for n in range(5, 60)),
]
SHARD_LAYOUT = {"sequence_length": 48, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer.from_file(
        get_tokenizer_path(queries.BYTE_TOKENIZER), special_as_text=True
    )


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("written") / "token shards"
    write_shards(make_docs_df(spark, ROWS), tokenizer, str(path), "key", **SHARD_LAYOUT)
    return path


def build_token_stream(texts):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    reference_tokenizer.encode_special_tokens = True
    eos_id = reference_tokenizer.token_to_id("<|endoftext|>")
    return [
        token
        for text in texts
        for token in [*reference_tokenizer.encode(text or "").ids, eos_id]
    ]


def contents(shard_dir):
    return {path.name: path.read_bytes() for path in Path(shard_dir).glob("*.bin")}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 65_537])
def test_permute_is_bijective(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (permute(indices, len(indices), key) for key in ("one", "other"))
    correlations = np.corrcoef(
        [indices, slots_a, np.roll(slots_a, 1), slots_b]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_inverting_permutation_restores_document_order(folder):
    shards = Shards.open(f"file://{folder}")
    expected = build_token_stream(text for _, text in ROWS)
    slots = permute(np.arange(shards.sequences), shards.sequences, "key")
    tokens = np.concatenate(list(shards.read()))[slots].ravel().tolist()
    assert shards.tokens == len(expected) and shards.count > 3
    assert tokens == expected + expected[-1:] * (-len(expected) % 48)


def test_reading_resumes_at_any_slot(spark, folder):
    shards = Shards.open(f"file://{folder}")
    all_sequences = np.concatenate(list(shards.read()))
    assert np.array_equal(
        np.concatenate(list(shards.read(137, 301))), all_sequences[137:301]
    )
    resumed_rows = collect_sorted(read_shards(spark, shards, 137), "slot", "tokens")
    assert resumed_rows == [
        (slot, all_sequences[slot].tobytes()) for slot in range(137, len(all_sequences))
    ]


def test_shard_bytes_are_independent_of_partitioning_and_wave_count(
    spark, tokenizer, folder, tmp_path
):
    docs_df = make_docs_df(spark, reversed(ROWS), partitions=7)
    write_shards(docs_df, tokenizer, str(tmp_path), "key", waves=1, **SHARD_LAYOUT)
    assert contents(tmp_path) == contents(folder)


def test_write_raises_if_directory_already_has_shards(spark, tokenizer, folder):
    with pytest.raises(FileExistsError):
        write_shards(make_docs_df(spark, ROWS), tokenizer, str(folder), "key")


def test_empty_input_writes_no_shards(spark, tokenizer, tmp_path):
    shards = write_shards(make_docs_df(spark, []), tokenizer, str(tmp_path), "key")
    assert shards.count == 0 and read_shards(spark, shards).isEmpty()


def test_training_shards_query_preserves_token_count(spark, sample_dir, sample_texts):
    rows = collect_sorted(
        queries.training_shards(spark, sample_dir), "slot", "sequence", "n_tokens"
    )
    slots, sequence_ids, token_counts = zip(*rows)
    assert list(slots) == sorted(sequence_ids) == list(range(len(rows)))
    assert sum(token_counts) == len(build_token_stream(sample_texts.values()))
