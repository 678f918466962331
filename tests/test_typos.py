"""Tests for the edit-distance join against brute-force Levenshtein distance. All email addresses are synthetic."""

import random
import string
from itertools import combinations, product

import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.shops import rows
from tillbook.distributed import edit_join
from tillbook.distributed.edit_join import candidates, find_similar_pairs
from tillbook.distributed.frames import create_small_df
from tillbook.functions import text
from tillbook.plans import customers


def distance(a: str, b: str, max_edits: int) -> int | None:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        if min(row) > max_edits:
            return None
    return row[-1] if row[-1] <= max_edits else None


def add_typos(rng: random.Random, word: str, alphabet: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(word))
        word = (
            word[:position]
            + rng.choice(["", *alphabet])
            + word[position + rng.randint(0, 1) :]
        )
    return word


def make_texts_df(spark, texts: list[str]):
    return create_small_df(
        spark, enumerate(texts), "id BIGINT, text STRING"
    ).repartition(3)


def generate_mistyped_emails() -> set[str]:
    rng = random.Random(1)
    return {
        add_typos(rng, f"info{rng.randrange(999)}@shop.test", "xé😀")
        for _ in range(250)
    }


@pytest.mark.parametrize(
    "short_text", [-1, 200], ids=["as long texts", "as short texts"]
)
def test_edit_distance_counts_code_points(spark, monkeypatch, short_text):
    monkeypatch.setattr(text, "SHORT_TEXT", short_text)
    rng = random.Random(2)
    words = ["".join(rng.choices("abé😀", k=rng.randint(0, 9))) for _ in range(3000)]
    pairs_df = create_small_df(
        spark,
        [(word, add_typos(rng, word, "abé😀")) for word in words],
        "a STRING, b STRING",
    )
    for a, b, *actual in as_tuples(
        pairs_df.selectExpr(
            "*", *(text.edit_distance("a", "b", limit) for limit in (1, 2))
        )
    ):
        assert actual == [distance(a, b, 1), distance(a, b, 2)]


@pytest.mark.parametrize(
    ("texts", "max_edits", "pairs_per_row"),
    [
        (generate_mistyped_emails(), 2, 10**6),
        (generate_mistyped_emails(), 2, 1),
        (generate_mistyped_emails(), 1, 4),
        (
            {
                "".join(letters)
                for length in range(8)
                for letters in product("ab", repeat=length)
            },
            2,
            1,
        ),
    ],
    ids=["no group crowded", "every group crowded", "one edit", "all short texts"],
)
def test_every_similar_pair_is_found_once(
    spark, monkeypatch, texts, max_edits, pairs_per_row
):
    monkeypatch.setattr(edit_join, "PAIRS_PER_ROW", pairs_per_row)
    texts = sorted(texts, key=lambda s: s[::-1])
    all_pairs = (
        (a, b, distance(texts[a], texts[b], max_edits))
        for a, b in combinations(range(len(texts)), 2)
    )
    assert sorted_tuples(
        find_similar_pairs(make_texts_df(spark, texts), max_edits)
    ) == [pair for pair in all_pairs if pair[2]]


def test_candidate_count_is_not_quadratic_with_shared_prefix_and_domain(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(4000)}
    texts = [f"customer.service.{name}@mail.department.shop.test" for name in names]
    assert candidates(make_texts_df(spark, texts), 2).count() < 20 * len(texts)


def test_email_typo_pairs_groups_duplicates_and_handles_long_addresses(
    spark, source_of
):
    long_text = "x" * 100_000
    emails = [
        "ann@a.test",
        "ANN@a.test",
        "nan@a.test",
        "none@b.tes",
        "é",
        "É",
        "",
        None,
        f"a{long_text}b",
        f"{long_text}c",
    ]
    emails += ["none@b.test"] * 3000
    pairs_df = customers.email_typo_pairs(
        spark, source_of(customers=rows("customer_id email", *enumerate(emails)))
    )
    assert sorted_tuples(pairs_df) == [
        (0, 2, 2, 2, 1),
        (3, 10, 1, 1, 3000),
        (4, 5, 1, 1, 1),
        (8, 9, 2, 1, 1),
    ]
