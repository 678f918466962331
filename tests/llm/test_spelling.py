"""Test spelling groups against a brute-force all-pairs comparison, using deliberately misspelled synthetic words."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tillbook.llm import jobs, pivotal_grams
from tillbook.llm.pivotal_grams import choose_pivots, find_one_edit_pairs
from tillbook.llm.spelling import spelling_variants, word_occurrences


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(map(str.__ne__, a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    first_mismatch = next(
        (index for index in range(len(shorter)) if shorter[index] != longer[index]),
        len(shorter),
    )
    return shorter[first_mismatch:] == longer[first_mismatch + 1 :]


def brute_force_variants(words: list[str], min_length: int = 7) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= 2 and len(word) >= min_length
    }
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    top_neighbours = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def extract_words(texts) -> list[str]:
    words = (word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def collect_variants(spark, counts: dict[str, int], **options) -> list[tuple]:
    counts_df = documents(spark, counts.items(), "word STRING, n INT")
    return sorted_tuples(
        spelling_variants(
            counts_df.selectExpr("word", "explode(sequence(1, n))"), **options
        )
    )


def random_words(alphabet: str, count: int, length_range: tuple[int, int]) -> set[str]:
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, len(alphabet) + 1)]
    return {
        "".join(rng.choices(alphabet, weights, k=rng.randint(*length_range)))
        for _ in range(count)
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "words",
    [
        {
            "".join(letters)
            for length in range(4, 11)
            for letters in product("ab", repeat=length)
        },
        random_words("abc", 2500, (4, 9)),
        random_words("eaßé😀中", 2500, (4, 7)),
    ],
    ids=["every word of two letters", "three letters", "beyond ASCII"],
)
def test_finds_every_one_edit_pair_exactly_once(spark, words):
    pairs_df = find_one_edit_pairs(
        documents(spark, [(word, 1) for word in words], "word STRING, n BIGINT")
    )
    actual = sorted_tuples(
        pairs_df.selectExpr("least(word, other)", "greatest(word, other)")
    )
    assert actual and actual == [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize("count", [2, 3])
def test_chooses_disjoint_pivots_with_minimum_total_weight(count):
    rng = np.random.default_rng(1)
    positions = np.array([rng.permutation(8)[: 2 * count - 1] for _ in range(300)])
    weights = rng.integers(1, 9, positions.shape)
    for row_positions, row_weights, pivots in zip(
        positions, weights, choose_pivots(positions, weights, count)
    ):
        weight_by_position = dict(zip(row_positions, row_weights))
        disjoint_subsets = [
            subset
            for subset in combinations(sorted(weight_by_position), count)
            if all(b - a >= 2 for a, b in pairwise(subset))
        ]
        assert tuple(pivots) in disjoint_subsets
        assert sum(map(weight_by_position.get, pivots)) == min(
            sum(map(weight_by_position.get, subset)) for subset in disjoint_subsets
        )


def test_corrections_require_tenfold_frequency_and_resolve_to_root(spark):
    chain_counts = {
        "lanterns": 20_000,
        "lanterna": 2000,
        "lantera": 200,
        "bantera": 20,
        "banterax": 2,
    }
    other_counts = {
        "harbours": 30,
        "harbourz": 30,
        "harbourq": 3,
        "marbours": 4,
        "harbour": 1,
        "lanter": 900,
    }
    assert collect_variants(spark, chain_counts | other_counts) == [
        ("bantera", "lantera", "lanterns", 20, 2, 200),
        ("banterax", "bantera", "lanterns", 2, 1, 20),
        ("harbourq", "harbours", "harbours", 3, 2, 30),
        ("harbours", None, "harbours", 30, 3, None),
        ("harbourz", None, "harbourz", 30, 2, None),
        ("lantera", "lanterna", "lanterns", 200, 2, 2000),
        ("lanterna", "lanterns", "lanterns", 2000, 2, 20_000),
        ("lanterns", None, "lanterns", 20_000, 1, None),
        ("marbours", None, "marbours", 4, 1, None),
    ]


def test_words_with_common_prefix_avoid_pairwise_comparison(spark, monkeypatch):
    original_listed = pivotal_grams._listed
    join_inputs = []
    monkeypatch.setattr(
        pivotal_grams,
        "_listed",
        lambda grams: join_inputs.append(original_listed(grams).toPandas())
        or original_listed(grams),
    )
    words = {
        f"inter{suffix}"
        for suffix in random_words("abcdefghijklmnopqrstuvwxyz", 5000, (5, 6))
    }
    find_one_edit_pairs(
        documents(spark, [(word, 1) for word in words], "word STRING, n BIGINT")
    )
    assert len(join_inputs[0].merge(join_inputs[1], on="list")) < 20 * len(words)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 150_000
    rows = [
        (
            8,
            f"{long_word}x{long_word} {long_word}y{long_word} {long_word}{long_word} {long_word}xyz{long_word}",
        )
    ] * 2 + [(9, "ÉCOLIERS Écoliers écoliers2écoliers")]
    rows += [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT]
    docs_df = with_conflicting_columns(documents(spark, rows))
    occurrences_df = with_conflicting_columns(word_occurrences(docs_df)).selectExpr(
        "*", "1 AS n", "'extra' AS root"
    )
    occurrences_df = occurrences_df.unionByName(
        documents(spark, [(None,)] * 2, "word STRING"), allowMissingColumns=True
    )
    assert sorted_tuples(spelling_variants(occurrences_df)) == brute_force_variants(
        extract_words(text for _, text in rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, "short words only")]])
def test_input_without_eligible_words_returns_no_rows(spark, rows):
    assert spelling_variants(word_occurrences(documents(spark, rows))).collect() == []


def test_rejects_min_length_too_short_for_two_pivots(spark):
    with pytest.raises(ValueError, match="4 or more"):
        collect_variants(spark, {"abc": 2}, min_length=3)


def test_spelling_groups_match_brute_force_on_sample_corpus(spark, data_dir):
    source = data_dir / "sf0.001"
    expected = brute_force_variants(
        extract_words(pq.read_table(source / "documents.parquet")["text"].to_pylist())
    )
    assert (
        expected and sorted_tuples(jobs.spelling_groups(spark, str(source))) == expected
    )
