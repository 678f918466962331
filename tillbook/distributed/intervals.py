"""Point-in-interval range join for DataFrames with no shared join key.

By default, Spark would compare every pair. Here values are assigned to bins, which serve as an equi-join key. No single
bin width suits both second-long and month-long intervals, so widths are powers of 16 and each interval uses the largest
that does not exceed its length. It then spans at most 17 bins, which cover at most three times its length. Each point
probes one bin for every width in use.
"""

from pyspark.sql import DataFrame

from tillbook.distributed.joins import build_prefilter
from tillbook.functions import array_of
from tillbook.sources.workspace import materialize

_BIN_EXPR = "xxhash64(_shift, _number) AS _bin"


def interval_join(
    points: DataFrame, position: str, intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Join points to intervals on `start` <= `position` < `end` (integer expressions), keeping all columns of both.

    A null end means the interval is open-ended; a null position or start matches nothing. Points in bins with no
    interval are filtered out before the shuffle, and a skewed bin is split like any other hot key.
    """
    min_point, max_point = points.selectExpr(
        f"coalesce(min({position}), 0)", f"coalesce(max({position}), 0)"
    ).first()
    clipped_intervals = intervals.where(
        f"{start} IS NOT NULL AND ({start} >= {end}) IS NOT TRUE"
    ).selectExpr(
        "*",
        f"greatest({start}, {min_point}L) AS _first",
        f"least(try_subtract({end}, 1), {max_point}L) AS _last",
    )
    hex_digits = "coalesce(length(hex(try_subtract(_last, _first))), 16)"
    binned_intervals = materialize(
        clipped_intervals.where("_first <= _last")
        .selectExpr("*", f"4 * ({hex_digits} - 1) AS _shift")
        .selectExpr(
            "*",
            "explode(sequence(shiftright(_first, _shift), shiftright(_last, _shift))) AS _number",
        )
        .selectExpr("*", _BIN_EXPR)
    )
    shifts = binned_intervals.selectExpr("collect_set(_shift)").first()[0] or [0]
    probe_df = points.selectExpr(
        "*",
        f"bigint({position}) AS _at",
        f"explode({array_of(map(str, shifts))}) AS _shift",
    )
    candidates = build_prefilter(binned_intervals, "_bin")(
        probe_df.selectExpr("*", "shiftright(_at, _shift) AS _number", _BIN_EXPR)
    )
    joined_df = candidates.join(binned_intervals, ["_shift", "_number"]).where(
        "_at >= _first AND _at <= _last"
    )
    return joined_df.selectExpr(*points.columns, *intervals.columns)
