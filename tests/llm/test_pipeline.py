"""End-to-end tests that every pipeline stage is reflected in the output. All documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.queries import WORD_TOKENIZER
from starmart.llm.tokenizer import get_tokenizer_path
from tests.llm.support import (
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text("item", 30)
EDGE_CASE_ROWS = [
    (1, None, "aa"),
    (2, "", None),
    *[(3, generate_text("twice", 60), "aa")] * 2,
    (4, generate_text("long", 20_000), None),
    (None, generate_text("no id", 60), "aa"),
]
EXPECTED_EDGE_CASE_IDS = {
    "language_id": [3, 3, 4, None],
    "near_duplicates": [1, 2, 3, 4, None],
    "decontamination": [1, 2, 3, 3, 4, None],
    "personal_data": [1, 2, 3, 3, 4, None],
    "bpe_encoding": [1, 2, 3, 3, 4, None],
}


def write_inputs(spark, data_dir, rows):
    add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )


def run_pipeline(spark, data_dir, rows):
    write_inputs(spark, data_dir, rows)
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_filters_masks_and_encodes_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 120), "aa") for n in range(10)]
    clean_rows += [
        (n, generate_text(n, 120, ("да", "ко", "ми", "ну")), "bb")
        for n in range(10, 20)
    ]
    clean_rows += [
        (20, generate_text("long", 40_000), None),
        (None, generate_text("no id", 80), "aa"),
    ]
    pii_row = (30, f"{generate_text(30, 60)} someone@example.org", "aa")
    dropped_rows = [
        *((40 + n, text, "aa") for n, text in enumerate([None, "", "12345 !!"])),
        clean_rows[0],
        (50, clean_rows[1][1], "aa"),
        (51, replace_random_words(clean_rows[2][1], 0, 1), "aa"),
        (
            52,
            f"{generate_text(52, 300)} {BENCHMARK_ITEM} {generate_text(53, 300)}",
            "aa",
        ),
    ]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = [
        *(row[:2] for row in clean_rows),
        (30, f"{generate_text(30, 60)} [EMAIL]"),
    ]
    encoded_df = run_pipeline(spark, tmp_path, [*clean_rows, pii_row, *dropped_rows])
    assert collect_sorted(encoded_df, "doc_id", "ids") == sort_rows(
        (doc_id, reference_tokenizer.encode(text).ids) for doc_id, text in expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, stage):
    write_inputs(spark, tmp_path, EDGE_CASE_ROWS)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_df = stage(spark, docs_df, str(tmp_path))
    assert collect_sorted(result_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in EXPECTED_EDGE_CASE_IDS[name]
    )
    if stage is corpus_pipeline.encode:
        assert collect_sorted(result_df.filter("n_tokens = 0"), "doc_id") == [
            (1,),
            (2,),
        ]
    else:
        assert result_df.dtypes == docs_df.dtypes


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()
