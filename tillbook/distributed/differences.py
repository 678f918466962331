"""Diff two large, mostly identical tables by comparing checksums of progressively smaller ID ranges.

A range's checksum is its row count and the sum of its row hashes. It is independent of row order and file layout, and
is aggregated map-side before the shuffle. Each level of the checksum tree takes one scan and subdivides only the ranges
that differ. Rows in matching ranges are filtered out at the scan and never shuffled. A difference is missed only if
64-bit hashes cancel out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.id_ranges import IdRanges
from tillbook.distributed.joins import build_prefilter
from tillbook.functions import exprs
from tillbook.sources.workspace import materialize

# Stop subdividing once the differing ranges average at most this many rows, counting both tables.
LEAF_ROWS = 32
# Approximate cap on ranges per level. It is exceeded if needed to split each differing range MIN_FAN_OUT ways.
RANGES_PER_LEVEL = 2**18
MIN_FAN_OUT = 16


def diff_row_counts(
    old_df: DataFrame, new_df: DataFrame, key: str, common_df: DataFrame | None = None
) -> DataFrame:
    """Return the distinct rows in differing ranges of the integer `key`, with `old_copies` and `new_copies` counts.

    Where the counts differ, the difference matches what `exceptAll` returns in that direction. If a key appears in the
    result, all of its rows do. Comparison is null-safe.

    `common_df` holds additional rows known to exist in both tables. They would cancel out in every checksum, so they
    are only looked up for keys in the result.
    """
    signed_df = union_by_name(
        [
            old_df.selectExpr("*", "-1 AS _sign"),
            new_df.selectExpr(*old_df.columns, "1 AS _sign"),
        ]
    )
    candidates = _filter_to_differing_ranges(signed_df, old_df.columns, key)
    if common_df is not None:
        candidates = _with_common_rows(
            materialize(candidates),
            common_df.selectExpr(*old_df.columns, "0 AS _sign"),
            key,
        )
    count_exprs = exprs(
        "count_if(_sign <= 0) AS old_copies", "count_if(_sign >= 0) AS new_copies"
    )
    return candidates.groupBy(*old_df.columns).agg(*count_exprs)


def _with_common_rows(
    candidates: DataFrame, common_df: DataFrame, key: str
) -> DataFrame:
    null_key_dfs = (
        []
        if candidates.where(f"{key} IS NULL").isEmpty()
        else [common_df.where(f"{key} IS NULL")]
    )
    return union_by_name(
        [candidates, build_prefilter(candidates, key)(common_df), *null_key_dfs]
    )


def _filter_to_differing_ranges(
    signed_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Keep rows in key ranges whose checksums differ. If one side is empty, as after an append, keep all rows."""
    row_count, count_diff, min_key, max_key = signed_df.selectExpr(
        "count(*)", "abs(sum(_sign))", f"min({key})", f"max({key})"
    ).first()
    if count_diff == row_count:
        return signed_df
    candidates = signed_df
    range_count = 1
    max_width = 0 if min_key is None else max_key - min_key
    while max_width and row_count > LEAF_ROWS * range_count:
        fan_out = max(
            min(row_count // LEAF_ROWS, RANGES_PER_LEVEL) // range_count, MIN_FAN_OUT
        )
        shift = max((int(max_width) // fan_out).bit_length() - 1, 0)
        range_id_expr = f"coalesce(shiftright(bigint({key}), {shift}), 0) AS _range"
        differing_ranges = materialize(
            _find_differing_ranges(
                candidates.selectExpr("*", range_id_expr), columns, key
            )
        )
        stats_df = differing_ranges.selectExpr(
            "count(*)", "sum(rows)", "max(CAST(high AS DECIMAL(20)) - low)"
        )
        range_count, row_count, max_width = stats_df.first()
        if not range_count:
            return signed_df.limit(0)
        # Unlike the derived range IDs, bounds on the key can be pushed down for data skipping.
        pruned_df = signed_df.where(
            f"{IdRanges.covering(differing_ranges, 'low', 'high').hold(key)} OR {key} IS NULL"
        )
        candidates = build_prefilter(differing_ranges, "_range")(
            pruned_df.selectExpr("*", range_id_expr)
        ).drop("_range")
    return candidates


def _find_differing_ranges(
    signed_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return ranges whose old and new checksums differ. Hashes are summed as signed 32-bit halves to avoid overflow."""
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    checksum_exprs = exprs(
        "sum(_sign) AS surplus",
        "sum(_sign * shiftright(_hash, 32)) AS upper",
        "sum(_sign * shiftright(shiftleft(_hash, 32), 32)) AS lower",
    )
    return (
        signed_df.selectExpr(
            "_range", "_sign", key, f"xxhash64({hash_inputs}) AS _hash"
        )
        .groupBy("_range")
        .agg(
            *checksum_exprs,
            *exprs("count(*) AS rows", f"min({key}) AS low", f"max({key}) AS high"),
        )
        .where("surplus <> 0 OR upper <> 0 OR lower <> 0")
    )
