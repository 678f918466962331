"""Ranking and running aggregates over groups of any size.

A window function sends each window partition to a single task. This module instead range-partitions the rows into
roughly equal partitions, regardless of group boundaries. Each partition is processed independently and needs only a
summary row describing the other partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import array_of, exprs
from tillbook.sources.workspace import discard, materialize, transfer_ownership

SLICE_COLUMN = "_slice"

# SQL templates that merge a partition-local aggregate with the same aggregate over other partitions.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the rows strictly before, or strictly after, each row. An empty sum is 0."""

    function: Literal["sum", "max", "min"]
    value: str
    over: Literal["before", "after"] = "before"

    def window(
        self, value: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> str:
        direction = "ASC" if self.over == "before" else "DESC"
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        order_by = ", ".join(f"{name} {direction}" for name in order)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({value}) OVER ({partition_by} ORDER BY {order_by} {frame})"


def range_partition(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition `df` and add each row's partition id, for use with `with_running_aggregates`.

    The result is materialized because range boundaries are sampled, and every consumer must see the same ones.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order).selectExpr(
            "*", f"spark_partition_id() AS {SLICE_COLUMN}"
        )
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add per-group running aggregates. `df` must come from `range_partition` with the same groups and ascending order."""
    partition_cols = [SLICE_COLUMN, *group_cols]
    # Only groups that span a partition boundary have a carry-over, so this has at most two rows per partition.
    carryover_df = (
        df.groupBy(*partition_cols)
        .agg(
            *exprs(
                *(
                    f"{agg.function}({agg.value}) AS {name}"
                    for name, agg in columns.items()
                )
            )
        )
        .selectExpr(
            *partition_cols,
            *(
                f"{agg.window(name, group_cols, [SLICE_COLUMN])} AS _{name}"
                for name, agg in columns.items()
            ),
        )
        .where(" OR ".join(f"_{name} IS NOT NULL" for name in columns))
    )
    running_exprs = (
        _COMBINE_TEMPLATES[agg.function].format(
            agg.window(agg.value, partition_cols, order), f"_{name}"
        )
        + f" AS {name}"
        for name, agg in columns.items()
    )
    return df.join(F.broadcast(carryover_df), partition_cols, "left").selectExpr(
        *df.columns, *running_exprs
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return `df` with a 1-based `position` column in ascending `order`, along with the row count.

    The result is materialized and can be released with `discard`.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            "monotonically_increasing_id() AS _serial",
        )
    )
    row_counts = dict(sorted_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    # The lower 33 bits of monotonically_increasing_id() are the 0-based row index within the partition.
    position = f"{array_of(map(str, offsets))}[{SLICE_COLUMN}] + _serial % {2**33} + 1"
    return (
        transfer_ownership(
            sorted_df, sorted_df.selectExpr(*df.columns, f"{position} AS position")
        ),
        offsets[-1],
    )


def with_ntiles(
    df: DataFrame, key: str, num_tiles: int, orderings: Mapping[str, str]
) -> DataFrame:
    """Add `ntile(num_tiles) OVER (ORDER BY value, key)` for each named numeric value. `key` must be an integer column.

    A single range sort of only the values and keys finds the tile boundaries. Full rows are just compared against them.
    """
    df = materialize(df)
    values = array_of(orderings.values())
    entries_df = df.selectExpr(
        f"posexplode({values}) AS (ordering, value)", f"{key} AS key"
    )
    ranked_df, entry_count = with_global_row_number(entries_df, entries_df.columns)
    row_count = entry_count // len(orderings)
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_ends = sorted(
        {tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)}
    )
    boundary_rows = ranked_df.where(
        F.expr(f"position - ordering * {row_count}L").isin(tile_ends)
    ).collect()
    discard(ranked_df)

    def build_sort_key(value: object, tie_breaker: object) -> str:
        value_type = dict(entries_df.dtypes)["value"]
        return f"struct(CAST({'NULL' if value is None else value} AS {value_type}) AS value, bigint({tie_breaker}) AS key)"

    def build_ntile_expr(ordering: int, value: str) -> str:
        boundaries = (
            build_sort_key(row.value, row.key)
            for row in boundary_rows
            if row.ordering == ordering
        )
        return " + ".join(
            [
                "1",
                *(
                    f"int({build_sort_key(value, key)} > {boundary})"
                    for boundary in boundaries
                ),
            ]
        )

    return df.withColumns(
        {
            name: F.expr(build_ntile_expr(index, value))
            for index, (name, value) in enumerate(orderings.items())
        }
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: str, limit: int, rank: str
) -> DataFrame:
    """Return the top `limit` rows per group by the SQL ordering `order`, numbered from 1 in the column `rank`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default), Spark also applies the limit
    map-side, so a large group is never shuffled in full to a single task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order})"
    )
    return df.selectExpr("*", f"{row_number} AS {rank}").where(f"{rank} <= {limit:d}")


def select_one_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_func: Literal["min", "max"],
    by: Sequence[str],
) -> DataFrame:
    """Return the row with the lowest or highest `by` in each group, using map-side partial aggregation."""
    value_cols = ", ".join(name for name in df.columns if name not in group_cols)
    selected_row = F.expr(
        f"{agg_func}_by(struct({value_cols}), struct({', '.join(by)})) AS _row"
    )
    return df.groupBy(*group_cols).agg(selected_row).selectExpr(*group_cols, "_row.*")
