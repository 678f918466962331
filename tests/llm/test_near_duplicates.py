"""Test the similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_nulls_last,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import graphs, jaccard, jobs
from tillbook.llm.lsh_forest import LshForest
from tillbook.llm.near_duplicates import find_near_duplicates


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_similar(a: set, b: set) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 5 * overlap >= 4 * (len(a) + len(b) - overlap)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    neighbours = [
        [j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    root_by_index: dict[int, int] = {}
    for root in sorted(
        range(len(rows)), key=lambda index: (rows[index][0] is None, rows[index][0])
    ):
        stack = [root]
        while stack:
            if (index := stack.pop()) not in root_by_index:
                root_by_index[index] = root
                stack += neighbours[index]
    cluster_sizes = Counter(root_by_index.values())
    return sort_nulls_last(
        (rows[i][0], rows[j][0], len(neighbours[i]), cluster_sizes[j], i == j)
        for i, j in root_by_index.items()
    )


def collect_dedup_results(result_df) -> list[tuple]:
    return sorted_tuples(
        result_df.select("doc_id", "class_id", "n_links", "class_size", "kept")
    )


def make_near_duplicate_clusters() -> list[tuple]:
    """Build copies of varying similarity, a chain of overlapping texts, and texts that only share a passage."""
    rng = random.Random(3)
    base_text = prose(10, 150)
    passage = prose(11, 90)
    edited_copies = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(0, 4)), mark=n)
        for n in range(70)
    ]
    chain = [" ".join(prose(12, 400).split()[8 * n : 8 * n + 100]) for n in range(30)]
    shared_passage_texts = [
        f"{passage} {prose(100 + n // 2, 16)} end{n}" for n in range(60)
    ]
    return list(
        enumerate(
            [
                *edited_copies,
                *chain,
                *shared_passage_texts,
                *(prose(n) for n in range(20, 40)),
            ]
        )
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "block_texts", [1024, 9], ids=["whole groups", "groups in blocks"]
)
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block_texts)
    assert collect_dedup_results(
        find_near_duplicates(documents(spark, make_near_duplicate_clusters()))
    ) == brute_force_dedup(make_near_duplicate_clusters())


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
    ]
    assert collect_dedup_results(find_near_duplicates(documents(spark, rows))) == [
        (1, 1, 1, 2, True),
        (2, 1, 1, 2, False),
        (3, 3, 0, 1, True),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, replace_words(LONG_TEXT, 5, 149_000)),
        (9, replace_words(prose(1), 0)),
        (10, " WORD\n"),
    ]
    assert collect_dedup_results(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(find_near_duplicates(documents(spark, []))) == []


def test_templates_and_common_passages_avoid_pairwise_comparison(spark, monkeypatch):
    original_tiled, row_counts = jaccard._tiled, []
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(
        jaccard,
        "_tiled",
        lambda members: row_counts.append(original_tiled(members).count())
        or original_tiled(members),
    )
    template_rows = [(n, f"{prose(1)} number{n}") for n in range(1000)]
    shared_passage_rows = [
        (n, f"{prose(2, 90)} {prose(n, 40)}") for n in range(1000, 2000)
    ]
    result_df = find_near_duplicates(
        documents(spark, template_rows + shared_passage_rows)
    )
    assert sorted_tuples(result_df.groupBy("n_links").count()) == [
        (0, 1000),
        (999, 1000),
    ]
    assert sum(row_counts) < 50


def test_comparison_work_scales_linearly_with_chain_length(spark, monkeypatch):
    original_tiled, row_counts = jaccard._tiled, []
    monkeypatch.setattr(
        jaccard,
        "_tiled",
        lambda members: row_counts.append(original_tiled(members).count())
        or original_tiled(members),
    )
    for num_docs in (4000, 8000):
        revisions = [
            (n, " ".join(f"w{word}" for word in range(8 * n, 8 * n + 104)))
            for n in range(num_docs)
        ]
        result_df = find_near_duplicates(documents(spark, revisions))
        assert sorted_tuples(result_df.groupBy("class_id", "n_links").count()) == [
            (0, 1, 2),
            (0, 2, num_docs - 2),
        ]
    assert row_counts[1] < 2.4 * row_counts[0] and row_counts[1] < 3 * 8000


def test_report_matches_brute_force_on_sample_corpus(spark, data_dir):
    source = data_dir / "sf0.001"
    rows = as_tuples(
        pq.read_table(source / "documents.parquet", columns=["doc_id", "text"])
    )
    assert collect_dedup_results(
        jobs.near_duplicate_report(spark, str(source))
    ) == brute_force_dedup(rows)


def test_lsh_prefix_collision_rate_at_threshold_matches_theory():
    forest = LshForest()
    texts = [[f"w{pair}x{n}" for n in range(104)] for pair in range(500)]
    a, b = (
        np.array(
            [labels for labels, _ in forest.sign([" ".join(t[:n]) for t in texts])]
        )
        for n in (104, 84)
    )
    for depth in (2, forest.shortest_prefix, 8):
        prefix_matches = (a ^ b).view(np.uint64) >> (64 - 8 * depth) == 0
        assert prefix_matches.mean() == pytest.approx(0.8**depth, abs=0.02)
        assert prefix_matches.any(axis=1).mean() >= forest.recall_at(depth) - 0.01


def test_lsh_prefix_is_shortened_only_as_needed_for_recall():
    forest = LshForest()
    assert forest.sufficient_prefix({8: 1000}) == 8
    assert forest.sufficient_prefix({8: 1000, 7: 1}) == 7
    assert (
        forest.sufficient_prefix({8: 1000, 6: 1})
        == forest.sufficient_prefix({})
        == forest.shortest_prefix
        == 6
    )
    with pytest.raises(ValueError, match="enough for the recall"):
        LshForest(threshold=0.1)


@pytest.mark.parametrize("limit", [0, 1000], ids=["across the cluster", "in one task"])
def test_finds_connected_components(spark, monkeypatch, limit):
    monkeypatch.setattr(graphs, "MAX_LINKS_IN_A_TASK", limit)
    edges_df = documents(
        spark, [(9, 4), (4, 7), (7, -2), (5, 5), (6, 8), (8, 6)], "a BIGINT, b BIGINT"
    )
    assert sorted_tuples(graphs.find_connected_components(edges_df)) == [
        (-2, -2),
        (4, -2),
        (5, 5),
        (6, 6),
        (7, -2),
        (8, 6),
        (9, -2),
    ]
