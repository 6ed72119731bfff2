"""Tests that BPE encoding with a chunk cache matches the ``tokenizers`` library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starmart.llm import bpe, queries
from starmart.llm.ragged import RaggedArray
from starmart.llm.tokenizer import TOKEN_IDS_TYPE, BpeTokenizer, get_tokenizer_path
from tests.llm.support import make_docs_df, generate_text
from tests.support import make_df, collect_sorted

TEXT_FRAGMENTS = [
    *"aAeéÉßİΣςя×7.,!'<|>\0\x1c\u0301\u0338漢😀",
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u0085", "\u2003", "\u3000"),
    *(
        "the",
        "ing",
        "'s",
        "'ll",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "unterhalt" * 6,
    ),
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=40).map(
    "".join
)
EMPTY_SHARED_CHUNKS = bpe.ChunkCache(
    np.zeros(0, np.int64),
    pa.array([], pa.binary()),
    pa.array([], pa.list_(TOKEN_IDS_TYPE)),
)
PASSAGE = generate_text("shared", 600)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return BpeTokenizer.from_file(path), Tokenizer.from_file(path)


def get_token_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT, max_size=5), chunk_bytes=st.sampled_from([2, 9, 256]))
def test_encoding_matches_reference_across_chunk_boundaries(
    tokenizers, texts, chunk_bytes
):
    tokenizer, reference = tokenizers
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "MEAN_CHUNK_BYTES", chunk_bytes)
        text_bytes = RaggedArray.of_bytes(pa.array(texts, pa.string()))
        ids = bpe.encode_by_chunks(text_bytes, tokenizer, EMPTY_SHARED_CHUNKS)
    expected = [get_token_ids(reference, text) for text in texts]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_plain_word_encoding_matches_reference_for_each_character(tokenizers):
    tokenizer, reference = tokenizers
    texts = [f"{char} a{char}{char}. {char}b" for char in map(chr, range(0x500))]
    ids = tokenizer.encode(RaggedArray.of_bytes(pa.array(texts)))
    assert [row.tolist() for row in ids] == [
        get_token_ids(reference, text) for text in texts
    ]


def test_passage_chunking_is_independent_of_offset(spark, tokenizers):
    texts = [
        f"{generate_text(n, 5 + n)} {PASSAGE} {generate_text(10 + n, 99)}"
        for n in (1, 2, 3)
    ]
    docs_df = make_docs_df(spark, enumerate(texts))
    cache = bpe.build_chunk_cache(
        docs_df, spark.sparkContext.broadcast(tokenizers[0]), 100
    )
    chunks = cache.texts.to_pylist()
    assert len(set(chunks)) == len(chunks)
    assert all("".join(texts).encode().count(chunk) > 1 for chunk in chunks)
    assert sum(map(len, chunks)) > len(PASSAGE) / 2


def test_encodes_and_decodes_edge_case_rows(spark, tokenizers):
    tokenizer, reference = tokenizers
    texts = [
        None,
        "",
        " \n ",
        PASSAGE,
        f"Cut{PASSAGE}",
        "x" * 5_000,
        generate_text("long", 40_000),
    ]
    rows = [*enumerate(texts), (3, PASSAGE), (None, "no id")]
    encoded_df = bpe.encode_documents(
        make_docs_df(spark, rows), tokenizer, True, max_shared_chunks=8
    )
    expected_ids = [(doc_id, get_token_ids(reference, text)) for doc_id, text in rows]
    assert collect_sorted(encoded_df, "doc_id", "ids", "decoded") == sorted(
        (
            (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected_ids
        ),
        key=lambda row: (row[0] is None, row[0]),
    )


def test_decoding_skips_null_and_unknown_ids(spark, tokenizers):
    tokenizer, reference = tokenizers
    rows = [(1, None), (2, []), (3, [None, 500, -1, 10**6, 600])]
    decoded_df = bpe.decode_documents(
        make_df(spark, "doc_id bigint, ids array<int>", rows), tokenizer
    )
    assert collect_sorted(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, reference.decode([500, 600])),
    ]


def test_empty_input_returns_no_rows(spark, tokenizers):
    assert bpe.encode_documents(make_docs_df(spark, []), tokenizers[0]).isEmpty()


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        BpeTokenizer(Tokenizer(models.WordLevel({"a": 0}, unk_token="a")).to_str())


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = get_token_ids(reference, text)
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(out.encode()).hexdigest() for out in outputs))
        )
    assert collect_sorted(queries.encoded_documents(spark, sample_dir)) == expected
