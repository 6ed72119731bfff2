"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

from itertools import combinations

import numpy as np

from starmart.llm import linking, near_duplicates, queries
from starmart.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
    sketch,
)
from starmart.llm.ragged import RaggedArray, lengths_to_offsets
from tests.llm.support import (
    make_docs_df,
    replace_random_words,
    generate_text,
    get_shingles,
)
from tests.support import sort_rows, collect_sorted

BASE_TEXT = generate_text("base", 200)


def compute_expected_clusters(docs, percent):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    roots = {doc_id: doc_id for doc_id, _ in docs}
    for (a, left), (b, right) in combinations(
        [s for s in doc_shingles if s[0] is not None and s[1]], 2
    ):
        if roots[a] != roots[b] and 100 * len(left & right) >= percent * len(
            left | right
        ):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    )


def test_sketch_agreement_estimates_jaccard_similarity():
    rng = np.random.default_rng(0)
    for num_shared, num_unique in ((2, 1), (16, 2), (800, 100)):
        elements = rng.integers(
            1 << 63, size=(300, num_shared + 2 * num_unique), dtype=np.uint64
        )
        offsets = lengths_to_offsets([num_shared + num_unique] * 300)
        left = sketch(RaggedArray(elements[:, num_unique:].ravel(), offsets), 180)
        right = sketch(RaggedArray(elements[:, :-num_unique].ravel(), offsets), 180)
        agreement = (left == right).mean(axis=1)
        similarity = num_shared / (num_shared + 2 * num_unique)
        assert abs(agreement.mean() - similarity) < 0.01
        assert agreement.std() < 1.15 * (similarity * (1 - similarity) / 180) ** 0.5


def test_singleton_set_fills_every_sketch_coordinate():
    sketches = sketch(RaggedArray(np.arange(50, dtype=np.uint64), np.arange(51)), 180)
    # An unfilled coordinate is always 255, while a filled one is 255 with probability 1/256.
    assert (sketches == 255).mean() < 0.01


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(104)]
    docs = [
        (1, BASE_TEXT),
        (-5, BASE_TEXT.replace("ka", "KA").replace(" ", "\t \n")),
        (2, BASE_TEXT.replace("é", "É")),
        # Documents 11 and 12 share 85 and 84 of document 10's 100 shingles, respectively.
        (10, " ".join(words)),
        (11, " ".join(words[:89])),
        (12, " ".join(words[16:])),
        (20, "two words"),
        (21, "Two  words"),
        (22, "two words more"),
        *((30 + n, text) for n, text in enumerate([None, None, "", "", " \n"])),
        *[(None, BASE_TEXT)] * 2,
        *[(40, generate_text("twice", 50))] * 2,
        # A duplicate id with two different texts merges the clusters of both.
        (50, generate_text("one", 90)),
        (50, generate_text("other", 90)),
        (51, generate_text("one", 90) + " more"),
        (49, generate_text("other", 90) + " more"),
        (60, generate_text("long", 100_000)),
        (61, replace_random_words(generate_text("long", 100_000), 0, 500)),
        (
            62,
            generate_text("long", 50_000) + " " + generate_text("another end", 50_000),
        ),
    ]
    clusters_df = find_near_duplicate_groups(make_docs_df(spark, docs), Similarity(85))
    assert collect_sorted(clusters_df) == compute_expected_clusters(docs, 85)


def test_groups_spanning_many_blocks_match_brute_force(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 4)
    monkeypatch.setattr(linking, "LEADERS", 2)
    chain = [generate_text("chain", 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    # All pairs of these texts are candidates, but only some meet the similarity threshold.
    borderline = [
        replace_random_words(generate_text("borderline", 150), n, 1 + n % 3)
        for n in range(40)
    ]
    texts = [
        *chain,
        *borderline,
        *(replace_random_words(BASE_TEXT, n, 1) for n in range(40)),
        *[BASE_TEXT] * 40,
    ]
    docs = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    clusters_df = find_near_duplicate_groups(make_docs_df(spark, docs), Similarity(85))
    assert collect_sorted(clusters_df) == compute_expected_clusters(docs, 85)


def test_boilerplate_causes_no_oversized_buckets_or_missed_matches(spark, monkeypatch):
    def link_within_groups_spy(members_df, sizes_df, *args):
        oversized_df = members_df.join(sizes_df.filter("size > 8"), "group")
        oversized_bucket_nodes.append({row.node for row in oversized_df.collect()})
        return linking.link_within_groups(members_df, sizes_df, *args)

    oversized_bucket_nodes = []
    monkeypatch.setattr(near_duplicates, "CROWD", 8)
    monkeypatch.setattr(near_duplicates, "link_within_groups", link_within_groups_spy)
    unrelated = [
        f"{generate_text('boilerplate', 100)} {generate_text(n, 25)}" for n in range(60)
    ]
    variants = [f"{text} and more" for text in unrelated[:10]]
    docs = list(
        enumerate(
            [
                *unrelated,
                *variants,
                *(replace_random_words(BASE_TEXT, n, 1) for n in range(30)),
            ]
        )
    )
    clusters_df = find_near_duplicate_groups(make_docs_df(spark, docs), Similarity(85))
    assert collect_sorted(clusters_df) == compute_expected_clusters(docs, 85)
    assert oversized_bucket_nodes[0] == set(range(70, 100))


def test_deduplication_keeps_one_row_per_cluster(spark):
    other_text = generate_text("other", 30)
    rows = [
        (3, BASE_TEXT),
        (2, replace_random_words(BASE_TEXT, 0, 2)),
        (5, other_text),
        (5, other_text),
        (6, None),
        (None, BASE_TEXT),
    ]
    docs_df = make_docs_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [(2,), (5,), (6,), (None,)]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    clusters_df = queries.near_duplicate_documents(spark, sample_dir)
    assert collect_sorted(clusters_df) == compute_expected_clusters(
        list(sample_texts.items()), 85
    )
