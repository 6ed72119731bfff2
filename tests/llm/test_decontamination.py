"""Tests for benchmark contamination detection against a brute-force all-pairs reference."""

import string

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import decontamination, queries
from starmart.llm.decontamination import (
    ContainmentRule,
    ItemIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    make_docs_df,
    replace_random_words,
    generate_text,
    get_shingles,
    add_conflicting_columns,
    split_words,
)
from tests.support import make_df, sort_rows, collect_sorted

COUNT_COLUMNS = ("doc_id", "item_id", "item_shingles", "shared_shingles")
ITEMS = [
    (item_id, generate_text(f"item {item_id}", 6 + 9 * item_id))
    for item_id in range(12)
]
EDGE_CASE_ITEMS = [
    ITEMS[3],
    (None, generate_text("no id", 20)),
    (20, None),
    (21, " "),
    (22, "too short"),
]
DOCS = [
    *(
        (n, f"{generate_text(n, 40 * n)}\n{text} {generate_text(-n, 30)}")
        for n, text in ITEMS
    ),
    *(
        (
            30 + n,
            f"{generate_text(n, 99)} {replace_random_words(ITEMS[8][1], n, 2 * n)}",
        )
        for n in range(10)
    ),
    (
        50,
        f"{generate_text(50, 60_000)} {ITEMS[0][1]} {generate_text(51, 60_000)} {ITEMS[5][1]}",
    ),
    (51, ITEMS[2][1].title().replace(" ", ", ")),
    (None, generate_text("no id", 20)),
    *[(52, ITEMS[3][1])] * 2,
    (53, None),
    (54, ""),
    (55, "Too short!"),
    (56, "this is too short to count as found"),
    (57, generate_text("clean", 500)),
]


def make_items_df(spark, rows):
    return add_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def compute_expected_overlaps(docs, items, percent=50):
    punctuation_map = str.maketrans(dict.fromkeys(string.punctuation, " "))
    item_shingles = [
        (item_id, get_shingles((text or "").translate(punctuation_map)))
        for item_id, text in set(items)
    ]
    widths = {
        min(len(split_words((text or "").translate(punctuation_map))), 5)
        for _, text in items
    } - {0}
    doc_shingles = [
        (
            doc_id,
            set().union(
                *(
                    get_shingles((text or "").translate(punctuation_map), n)
                    for n in widths
                )
            ),
        )
        for doc_id, text in docs
    ]
    return sort_rows(
        (doc_id, item_id, len(item_set), len(item_set & doc_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
        if item_set and 100 * len(item_set & doc_set) >= percent * len(item_set)
    )


@pytest.mark.parametrize(("percent", "block_bytes"), [(50, 1 << 20), (80, 2_000)])
def test_contamination_matches_brute_force(spark, monkeypatch, percent, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = ITEMS + EDGE_CASE_ITEMS
    matches_df = find_contamination(
        make_docs_df(spark, DOCS), make_items_df(spark, items), ContainmentRule(percent)
    )
    assert collect_sorted(matches_df, *COUNT_COLUMNS) == compute_expected_overlaps(
        DOCS, items, percent
    )


def test_keeps_clean_documents_with_all_columns(spark):
    docs_df = make_docs_df(spark, DOCS)
    contaminated_ids = {doc_id for doc_id, *_ in compute_expected_overlaps(DOCS, ITEMS)}
    clean_df = drop_contaminated(docs_df, make_items_df(spark, ITEMS))
    assert collect_sorted(clean_df) == [
        row for row in collect_sorted(docs_df) if row[0] not in contaminated_ids
    ]


def test_short_items_are_found_inside_longer_documents(spark):
    items_df = make_items_df(
        spark, [(1, "oak"), (2, "red fox"), (3, "a b c"), (4, "w x y z"), ITEMS[5]]
    )
    texts = [
        f"W x, y z {generate_text(0, 5_000)} Oak!",
        f"{ITEMS[5][1]} red fox a b c {generate_text(1, 50)}",
        "oaks fox red a b d c w x y",
        "z red",
        "fox",
    ]
    docs_df = make_docs_df(spark, enumerate(texts), partitions=1)
    matches = collect_sorted(
        find_contamination(docs_df, items_df), "doc_id", "item_id", "containment"
    )
    assert matches == sort_rows(
        [(0, 1, 1.0), (0, 4, 1.0), (1, 2, 1.0), (1, 3, 1.0), (1, 5, 1.0)]
    )
    assert collect_sorted(drop_contaminated(docs_df, items_df), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_indexes_many_blocks_on_executors_without_collect_or_broadcast(
    spark, monkeypatch
):
    def fail_if_called(*args):
        pytest.fail("The items were gathered in one process")

    docs_df = make_docs_df(spark, [*DOCS, (52, "clean"), (None, "clean")])
    items = ITEMS + EDGE_CASE_ITEMS
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(type(docs_df), "toArrow", fail_if_called)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
    clean_df = drop_contaminated(docs_df, make_items_df(spark, items))
    assert "EvalPython" not in clean_df._jdf.queryExecution().simpleString()
    assert collect_sorted(clean_df) == [
        row
        for row in collect_sorted(docs_df)
        if not compute_expected_overlaps([row[:2]], items)
    ]


def test_longer_documents_and_shorter_items_get_longer_signatures():
    widths = ContainmentRule().bin_width(
        np.array([100, 100, 10_000]), np.array([64, 8, 8])
    )
    assert widths[0] > widths[1] > widths[2]


def test_common_prefix_alone_produces_no_candidates():
    prefix = generate_text("opening", 9)
    rule = ContainmentRule()
    texts = [f"{prefix} {generate_text(item_id, 20)}" for item_id in range(300)]
    index = ItemIndex(pa.table({"item_id": range(300), "text": texts}), rule)
    docs = pa.array(
        [
            f"{generate_text('before', 50)} {prefix}",
            f"{generate_text('before', 50)} {texts[7]}",
        ]
    )
    assert [
        (row, items.tolist()) for row, items in index.candidates(rule.sets(docs))
    ] == [(1, [7])]


@pytest.mark.parametrize("percent", [1, 50, 100])
def test_items_with_common_prefix_match_at_exact_threshold(spark, percent):
    prefix = generate_text("opening", 24)
    items = [
        (item_id, f"{prefix} {generate_text(item_id, item_id % 50)}")
        for item_id in range(100)
    ]
    # Truncate each item to exactly the required number of shingles, and to one fewer.
    docs = []
    for item_id, text in items:
        min_shingles = ContainmentRule(percent).needed(len(get_shingles(text)))
        for num_missing in (0, 1):
            excerpt = " ".join(text.split()[: min_shingles + 4 - num_missing])
            docs.append(
                (
                    2 * item_id + num_missing,
                    f"{generate_text(f'doc {item_id}', 5 * item_id)} {excerpt}",
                )
            )
    matches_df = find_contamination(
        make_docs_df(spark, docs), make_items_df(spark, items), ContainmentRule(percent)
    )
    assert collect_sorted(matches_df, *COUNT_COLUMNS) == compute_expected_overlaps(
        docs, items, percent
    )


def test_empty_input_returns_no_matches(spark):
    assert find_contamination(
        make_docs_df(spark, []), make_items_df(spark, ITEMS)
    ).isEmpty()
    assert drop_contaminated(
        make_docs_df(spark, DOCS), make_items_df(spark, [])
    ).count() == len(DOCS)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    items = collect_sorted(queries.read_corpus_table(spark, sample_dir, "benchmark"))
    matches = collect_sorted(
        queries.benchmark_contamination(spark, sample_dir), *COUNT_COLUMNS
    )
    assert matches and matches == compute_expected_overlaps(sample_texts.items(), items)
