"""Test leak detection on injected synthetic benchmark items, and alignment against a reference implementation."""

import random
import re
import unicodedata

import numpy as np
import pytest

from tests.comparison import as_tuples, sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import decontamination, jobs, seeds
from tillbook.llm.alignment import (
    LeakCriteria,
    QueryTexts,
    find_match,
    iter_local_alignments,
)
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.seeds import extract_item_seeds
from tillbook.llm.words import loose_folding, split_words

ITEM_SCHEMA = "item_id BIGINT, text STRING"
BENCHMARK_ITEMS = [(n, prose(500 + n, 36, "south")) for n in range(6)]


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, 60)} {passage} {prose(seed + 1, 60)}"


def find_leaks_in_text(item: str, text: str) -> list[tuple[float, str]]:
    """Return the similarity and matched passage for any leak of `item` in `text`."""
    queries = QueryTexts.of([item], LeakCriteria())
    words = split_words([text], loose_folding())
    hashes, positions = extract_item_seeds(words, LeakCriteria().seed_words)
    positions = positions[
        np.isin(hashes, extract_item_seeds(queries.words, LeakCriteria().seed_words)[0])
    ]
    matches = queries.copies(words, positions, np.zeros_like(positions))
    return [(similarity, text[start:end]) for *_, similarity, start, end in matches]


def brute_force_alignments(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Align every document-item pair without seeding and return the ids and score of those that meet the threshold."""
    word_hashes = {
        text: split_words([text], loose_folding()).hashes for _, text in rows + items
    }
    thresholds = {
        item: LeakCriteria().scores_needed(len(word_hashes[item]), 0)
        for _, item in items
    }
    pairs = (
        (
            doc_id,
            item_id,
            find_match(word_hashes[item], word_hashes[text], *thresholds[item]),
        )
        for doc_id, text in rows
        for item_id, item in items
    )
    return sorted(
        (doc_id, item_id, match[0]) for doc_id, item_id, match in pairs if match
    )


@pytest.fixture(params=[10**6, 500], ids=["broadcast", "joined"])
def either_way(request, monkeypatch) -> None:
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", request.param)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i][j] + (2 if passage_word == item_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def test_alignment_matches_smith_waterman():
    rng = random.Random(4)
    for _ in range(300):
        item, passage = (
            rng.choices(range(5), k=rng.randint(1, max_length))
            for max_length in (12, 40)
        )
        score, start, end = next(
            iter_local_alignments(np.array(item), np.array(passage), 1), (0, 0, 0)
        )
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.mark.usefixtures("either_way")
def test_detects_edited_copies_and_ignores_clean_texts(spark):
    words = [text.split() for _, text in BENCHMARK_ITEMS]
    passages = [
        BENCHMARK_ITEMS[0][1],
        " -- ".join(words[1]).upper(),
        replace_words(BENCHMARK_ITEMS[2][1], *range(3, 36, 4)),
        " ".join([*words[3][:10], "newly", "added", *words[3][10:20], *words[3][23:]]),
        " ".join(words[4][:13]),
        " ".join(words[5][:12]),
        " ".join(reversed(words[0])),
    ]
    rows = [(n, embed_in_prose(10 * n, passage)) for n, passage in enumerate(passages)]
    leaks_df = find_leaks(
        documents(spark, rows), documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    actual = sorted_tuples(
        leaks_df.select("doc_id", "item_id", "score", "similarity", "start", "end")
    )
    assert [row[:3] for row in actual] == [
        (0, 0, 72),
        (1, 1, 72),
        (2, 2, 46),
        (3, 3, 61),
        (4, 4, 26),
    ]
    *_, similarity, start, end = actual[0]
    assert (similarity, rows[0][1][start:end] + ".") == (1, BENCHMARK_ITEMS[0][1])


@pytest.mark.parametrize(
    "respell",
    [
        lambda text: unicodedata.normalize("NFD", text),
        lambda text: unicodedata.normalize("NFD", text)
        .encode("ascii", "ignore")
        .decode(),
        lambda text: re.sub(r"\B", "\N{SOFT HYPHEN}", text),
        lambda text: re.sub("[a-z]", lambda match: chr(ord(match[0]) + 0xFEE0), text),
    ],
    ids=["decomposed accents", "no accents", "soft hyphens", "full width"],
)
def test_unicode_variants_match_and_preserve_original_offsets(respell):
    item = BENCHMARK_ITEMS[0][1].rstrip(".")
    text = respell(prose(1, 24, "south")) + f" {respell(item)}. {prose(2)}"
    assert find_leaks_in_text(item, text) == [(1, respell(item))]


def test_cjk_text_is_compared_by_character():
    item = "".join(
        chr(0x4E00 + offset) for offset in random.Random(1).choices(range(500), k=60)
    )
    assert find_leaks_in_text(item, f"今天天气很好{item}请认真作答") == [(1, item)]
    assert (
        find_leaks_in_text(item, f"{item[:20]}猫{item[21:40]}，{item[42:]}")[0][0] > 0.9
    )
    assert find_leaks_in_text(item, f"今天天气很好{item[:20]}") == []


def test_detects_copy_with_no_shared_trigram():
    assert [
        similarity
        for similarity, _ in find_leaks_in_text(
            BENCHMARK_ITEMS[0][1],
            replace_words(BENCHMARK_ITEMS[0][1], *range(2, 36, 3)),
        )
    ] == [37 / 72]


def test_detects_reordered_sentences_but_ignores_short_phrases():
    words = BENCHMARK_ITEMS[0][1].rstrip(".").split()
    reordered = " ".join([*words[24:], *words[12:24], *words[:12]]).rstrip(".")
    assert find_leaks_in_text(BENCHMARK_ITEMS[0][1], embed_in_prose(1, reordered)) == [
        (68 / 72, reordered)
    ]
    assert (
        find_leaks_in_text(
            BENCHMARK_ITEMS[0][1],
            embed_in_prose(1, " ".join([*words[20:28], *words[:8]])),
        )
        == []
    )
    assert (
        find_leaks_in_text(
            BENCHMARK_ITEMS[0][1], embed_in_prose(1, " ".join(words[:12] * 3))
        )
        == []
    )


def test_detects_high_frequency_and_templated_items(spark):
    items = [
        BENCHMARK_ITEMS[0],
        *(
            (100 + n, f"which of the following is thing{n} of kind{n}")
            for n in range(80)
        ),
    ]
    rows = [
        (n, embed_in_prose(n, replace_words(BENCHMARK_ITEMS[0][1], 7)))
        for n in range(60)
    ] + [(60, embed_in_prose(1, items[5][1]))]
    leaks_df = find_leaks(documents(spark, rows), documents(spark, items, ITEM_SCHEMA))
    assert sorted_tuples(leaks_df.select("doc_id", "item_id")) == [
        *((n, 0) for n in range(60)),
        (60, 104),
    ]


def test_detects_passage_shared_by_many_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "POSTINGS_AT_A_TIME", 100)
    passage = prose(700, 60, "south")
    items = [(n, f"{passage} {prose(800 + n, 12, 'east')}") for n in range(120)]
    excerpts = [
        passage,
        replace_words(passage, *range(5, 60, 6)),
        *(" ".join(passage.split()[:n_words]) for n_words in (13, 12, 4)),
    ]
    docs = documents(
        spark, [(n, embed_in_prose(n, text)) for n, text in enumerate(excerpts)]
    )
    leaks_df = find_leaks(docs, documents(spark, items, ITEM_SCHEMA)).select(
        "doc_id", "item_id"
    )
    assert sorted_tuples(leaks_df) == [
        (doc_id, item_id) for doc_id in range(3) for item_id in range(120)
    ]


@pytest.mark.usefixtures("either_way")
def test_join_matches_brute_force_for_edited_short_and_templated_items(spark):
    rng = random.Random(5)
    template = prose(700, 14, "south")
    short_items = [
        " ".join(f"term{length}x{position}" for position in range(length))
        for length in (1, 2, 3, 4, 5, 9)
    ]
    items = (
        [text for _, text in BENCHMARK_ITEMS]
        + short_items
        + [f"{template} question{n}" for n in range(51)]
    )
    passages = [
        replace_words(BENCHMARK_ITEMS[n % 4][1], *rng.sample(range(36), n % 15), mark=n)
        for n in range(150)
    ]
    passages += [
        *short_items,
        replace_words(template, 2, 5, 8, 11),
        replace_words(BENCHMARK_ITEMS[4][1], *range(2, 36, 3)),
    ] * 11
    passages += [
        " ".join(text.split()[:3])
        for text in (BENCHMARK_ITEMS[4][1], template, short_items[3])
    ]
    rows = [(n, embed_in_prose(2 * n, passage)) for n, passage in enumerate(passages)]
    items = list(enumerate(items))
    leaks_df = find_leaks(documents(spark, rows), documents(spark, items, ITEM_SCHEMA))
    expected = brute_force_alignments(rows, items)
    assert (
        len(expected) > 750
        and sorted_tuples(leaks_df.select("doc_id", "item_id", "score")) == expected
    )


def test_ten_blocks_with_saturated_filter_give_same_result_in_three_scans(
    spark, monkeypatch
):
    items_df = documents(
        spark, [(n, prose(500 + n, 36, "south")) for n in range(30)], ITEM_SCHEMA
    )
    docs = documents(
        spark,
        [
            (n, embed_in_prose(n, replace_words(prose(500 + n, 36, "south"), 9)))
            for n in range(40)
        ],
    )
    expected = sorted_tuples(find_leaks(docs, items_df))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        decontamination,
        "BLOCK_CHARACTERS",
        items_df.selectExpr("sum(length(text)) div 10").first()[0],
    )
    monkeypatch.setattr(seeds, "MAX_CELL_BITS", 1)
    assert (
        sorted_tuples(find_leaks(docs.mapInArrow(count_rows, docs.schema), items_df))
        == expected
    )
    assert len(expected) == 30 and rows_read.value == 3 * 40


def test_detects_full_and_partial_copies_of_very_long_item(spark):
    item = " ".join(f"term{n}" for n in range(20_000))
    rows = [
        (start, embed_in_prose(1, " ".join(item.split()[start : start + 13])))
        for start in (0, 441, 505, 19_987)
    ]
    items_df = documents(spark, [(1, item), (2, "term1 term2")], ITEM_SCHEMA)
    leaks_df = find_leaks(
        documents(spark, [(-1, f"See {item}."), *rows]),
        items_df,
        LeakCriteria(shortest_item=3),
    )
    assert sorted_tuples(leaks_df.select("doc_id", "score")) == [
        (-1, 1024),
        *((doc_id, 26) for doc_id, _ in rows),
    ]
    assert as_tuples(
        leaks_df.where("doc_id = -1").select("similarity", "start", "end")
    ) == [(1, 4, 4 + len(item))]


@pytest.mark.usefixtures("either_way")
def test_handles_edge_case_rows(spark):
    first_item = BENCHMARK_ITEMS[0][1]
    second_item = BENCHMARK_ITEMS[1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} {first_item} {LONG_TEXT} {first_item}"),
        (None, second_item),
        (None, second_item),
    ]
    items = [
        (0, first_item),
        (0, first_item),
        (None, second_item),
        (2, None),
        (3, ""),
        (4, "word"),
        (5, "?!"),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(documents(spark, items, ITEM_SCHEMA)),
    )
    expected = [
        (-(2**63), 4, 0),
        (8, 0, len(LONG_TEXT) + 1),
        (2**63 - 1, 4, 0),
        (None, None, 0),
        (None, None, 0),
    ]
    assert sorted_tuples(leaks_df.select("doc_id", "item_id", "start")) == expected


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, []), (BENCHMARK_ITEMS, [(1, "short")])],
)
def test_returns_no_rows_without_candidate_pairs(spark, rows, items):
    assert (
        find_leaks(
            documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_reports_all_verbatim_copies_in_sample_corpus(spark, typical):
    def load_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = (
            jobs.read_table(spark, typical, table).select(id_column, "text").collect()
        )
        return {
            row[0]: " ".join(["", *re.findall(r"[^\W_]+", row[1].lower()), ""])
            for row in rows
        }

    texts = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    leaks_df = jobs.benchmark_leaks(spark, typical)
    assert (
        expected
        and set(as_tuples(leaks_df.where("similarity = 1").select("doc_id", "item_id")))
        == expected
    )
    assert leaks_df.count() <= 1.2 * len(expected)
