"""Cover any number of IDs with a few range predicates that enable data skipping on files and cached batches.

A single min/max range is sensitive to outliers: one late-arriving line item for an old order makes it span the entire
history. IDs are therefore aggregated into buckets first, and the ranges exclude the widest gaps between buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import nlargest

from pyspark.sql import DataFrame

from tillbook.functions import exprs

MAX_RANGES = 16
# A narrower gap would rarely skip a block of rows and would only lengthen the predicate.
MIN_GAP = 10_000
# Buckets are log-scaled, so no extra pass is needed to size them. About 8,000 buckets cover all 64-bit IDs.
CELLS_PER_DOUBLING = 64


@dataclass(frozen=True)
class IdRanges:
    """Inclusive `bounds`, in ascending order, that cover the IDs of `count` rows."""

    count: int
    bounds: list[tuple[int, int]]

    @classmethod
    def covering(
        cls, df: DataFrame, low_col: str, high_col: str | None = None
    ) -> IdRanges:
        """Build ranges covering the integers in `low_col`, or disjoint `low_col`..`high_col` spans. Ignores nulls."""
        bucket_expr = f"signum({low_col}) * floor({CELLS_PER_DOUBLING} * log2(abs(double({low_col})) + 1)) AS cell"
        agg_exprs = exprs(
            "count(*) AS ids",
            f"min({low_col}) AS first",
            f"max({high_col or low_col}) AS last",
        )
        buckets = sorted(
            df.where(f"{low_col} IS NOT NULL")
            .groupBy(*exprs(bucket_expr))
            .agg(*agg_exprs)
            .collect()
        )
        if not buckets:
            return cls(0, [])
        gaps = {
            i: buckets[i].first - buckets[i - 1].last for i in range(1, len(buckets))
        }
        splits = sorted(
            i for i in nlargest(MAX_RANGES - 1, gaps, gaps.get) if gaps[i] >= MIN_GAP
        )
        bounds = [
            (buckets[start].first, buckets[end - 1].last)
            for start, end in zip([0, *splits], [*splits, len(buckets)])
        ]
        return cls(sum(bucket.ids for bucket in buckets), bounds)

    def hold(self, key: str) -> str:
        """Return a SQL predicate that tests whether the `key` column falls within any of the ranges."""
        return f"({' OR '.join(f'{key} BETWEEN {low}L AND {high}L' for low, high in self.bounds) or 'false'})"
