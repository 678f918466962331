"""Test block-based exact deduplication against grouping by the full text."""

from collections import defaultdict

import duckdb
import pytest

from tests.comparison import assert_same_rows, sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_last,
    with_conflicting_columns,
)
from tillbook.llm import exact_duplicates as naming
from tillbook.llm import jobs
from tillbook.llm.exact_duplicates import find_exact_duplicates

# With four-byte blocks, these texts differ in a single block, in block order, in length, or within a multibyte character.
SIMILAR_TEXTS = [
    "abcd",
    "abcdabcd",
    "abcdabcdabcd",
    "abcdefgh",
    "efghabcd",
    "abcdefgh\0",
    "abcé",
    "abcè",
    "ABCD",
    "abcd ",
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    ranked_groups = (
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for ids in ids_by_text.values()
    )
    return sort_nulls_last(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, doc_id in enumerate(ids)
    )


def collect_dedup_results(result_df) -> list[tuple]:
    return sorted_tuples(result_df.select("doc_id", "keep_id", "group_size", "kept"))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "route", [naming.ROUTE, "0L"], ids=["hashed", "all hashes collide"]
)
def test_identities_match_iff_texts_are_equal(spark, monkeypatch, configure, route):
    monkeypatch.setattr(naming, "ROUTE", route)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = list(enumerate(SIMILAR_TEXTS * 3 + ["a flood of one"] * 200))
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=4)
    assert collect_dedup_results(result_df) == brute_force_dedup(rows)
    assert result_df.select("identity").distinct().count() == len(SIMILAR_TEXTS) + 1


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT),
        (8, LONG_TEXT),
        (9, LONG_TEXT[:-1] + "!"),
        (None, "twice"),
        (None, "twice"),
    ]
    assert collect_dedup_results(
        find_exact_duplicates(
            with_conflicting_columns(documents(spark, rows)), block_bytes=2**17
        )
    ) == brute_force_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(find_exact_duplicates(documents(spark, []))) == []


@pytest.mark.usefixtures("many_partitions")
def test_skewed_block_is_labelled_across_multiple_tasks(spark):
    labelled_df = naming._label_within_slices(
        naming._split_into_blocks(
            documents(spark, [(n, "same") for n in range(800)]), 8
        )
    )
    assert (
        max(count for _, count in labelled_df.groupBy("name").count().collect()) < 200
    )


def test_report_matches_reference_sql(spark, typical):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{typical}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_duplicate_report(spark, typical), expected)
