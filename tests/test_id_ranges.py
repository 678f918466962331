"""Tests that ID ranges cover every ID and let key filters, stream lookups and diffs avoid full table scans."""

import random

import pytest

from tests.comparison import sorted_tuples
from tests.traffic import count_scanned_rows
from tillbook.distributed.differences import diff_row_counts
from tillbook.distributed.frames import create_small_df
from tillbook.distributed.id_ranges import MAX_RANGES, IdRanges
from tillbook.distributed.joins import KeyFilter
from tillbook.sources.workspace import materialize
from tillbook.streaming.runner import join_lookup_table, lookup_table

ROWS = 2_000_000
# The latest IDs, one very late-arriving ID, and one with no matching row.
TARGET_IDS = [*range(ROWS - 500, ROWS), 17, 2**62]


def make_ids_df(spark, ids, data_type: str = "BIGINT"):
    return create_small_df(spark, [(value,) for value in ids], f"id {data_type}")


@pytest.fixture(scope="module")
def history(spark):
    return materialize(spark.range(0, ROWS, 1, 40).selectExpr("id", "id % 7 AS value"))


def test_bounded_number_of_sorted_ranges_covers_ids_of_any_magnitude(spark):
    rng = random.Random(3)
    ids = [
        rng.choice((-1, 1)) * rng.getrandbits(rng.randrange(64)) for _ in range(3000)
    ] + [-(2**63), 2**63 - 1]
    ids_df = make_ids_df(spark, [*ids, None])
    ranges = IdRanges.covering(ids_df, "id")
    endpoints = [endpoint for bounds in ranges.bounds for endpoint in bounds]
    assert len(ranges.bounds) == MAX_RANGES and endpoints == sorted(endpoints)
    assert ranges.count == ids_df.where(ranges.hold("id")).count() == len(ids)


def test_ranges_split_only_at_wide_gaps_and_are_empty_without_ids(spark):
    ranges = IdRanges.covering(
        make_ids_df(spark, [5, -5, 0, 5, 50_000, -50_000], "INT"), "id"
    )
    assert ranges == IdRanges(6, [(-50_000, -50_000), (-5, 5), (50_000, 50_000)])
    empty_ranges = IdRanges.covering(make_ids_df(spark, [None]), "id")
    assert (
        empty_ranges.count == spark.range(3).where(empty_ranges.hold("id")).count() == 0
    )


def test_key_filter_avoids_full_scan_with_outlier_keys(spark, history):
    result_df = KeyFilter(make_ids_df(spark, TARGET_IDS), "id").only(history)
    assert 0 < count_scanned_rows(result_df) <= ROWS / 20
    assert sorted_tuples(result_df) == sorted((key, key % 7) for key in TARGET_IDS[:-1])


def test_lookup_join_prunes_cached_blocks_by_id_range(spark, history):
    with lookup_table(history, "id") as lookup:
        result_df = join_lookup_table(
            make_ids_df(spark, TARGET_IDS), lookup, "id", "left"
        )
        assert 0 < count_scanned_rows(result_df) <= ROWS / 10
        assert sorted_tuples(result_df) == sorted(
            (key, key % 7 if key < ROWS else None) for key in TARGET_IDS
        )
        assert sorted_tuples(
            join_lookup_table(make_ids_df(spark, [None]), lookup, "id", "left")
        ) == [(None, None)]


def test_diff_does_not_rescan_rows_between_distant_changes(history):
    changed_df = history.selectExpr(
        "id", f"if(id IN (7, {ROWS - 2}), -1, value) AS value"
    )
    diff_df = diff_row_counts(history, changed_df, "id").where(
        "new_copies > old_copies"
    )
    assert 0 < count_scanned_rows(diff_df) <= 2 * ROWS / 15
    assert sorted_tuples(diff_df) == [(7, -1, 0, 1), (ROWS - 2, -1, 0, 1)]
