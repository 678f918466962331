"""Gap filling for daily or monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def fill_missing_periods(
    totals_df: DataFrame,
    period_col: str,
    measures: Sequence[str],
    series: Sequence[str] = (),
    until: str | None = None,
) -> DataFrame:
    """Zero-fill the missing integer periods of each series, up to its last row or the column `until`.

    `totals_df` has at most one row per series and period, so window size is bounded by the date range, not data volume.
    """
    partition_by = f"PARTITION BY {', '.join(series)}" if series else ""
    gap_end = f"coalesce(lead({period_col}) OVER ({partition_by} ORDER BY {period_col}) - 1, {until or period_col})"
    return (
        totals_df.selectExpr("*", f"{gap_end} AS _gap_end")
        .selectExpr(
            "*", f"posexplode(sequence({period_col}, _gap_end)) AS (_step, _period)"
        )
        .selectExpr(
            *series,
            f"_period AS {period_col}",
            *(f"if(_step = 0, {name}, 0) AS {name}" for name in measures),
        )
    )
