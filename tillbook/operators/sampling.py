"""Deterministic, exact-size sampling. Row selection depends only on the keys and the seed."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ordering import top_n_per_group
from tillbook.functions.text import seeded_hash
from tillbook.sources.workspace import materialize

HASH_DIGITS = 32
DIGITS_PER_PASS = 3
MAX_ROWS_TO_SORT = 10_000


def sample_exact(df: DataFrame, key: str, fraction: Decimal, seed: int) -> DataFrame:
    """Sample exactly floor(n * Fraction(str(fraction))) rows, taking the lowest seeded hashes of the unique `key`.

    A smaller fraction gives a subset of a larger one. To avoid a global sort, rows are counted by hash prefix to find
    the bucket containing the cutoff. That bucket is refined with longer prefixes until it is small enough, and only
    its rows are sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    hashed = materialize(df.selectExpr("*", f"{seeded_hash(key, seed)} AS _ticket"))
    buckets = _count_hash_buckets(hashed, "")
    remaining = int(sum(size for _, size in buckets) * Fraction(str(fraction)))
    if remaining == 0:
        return df.limit(0)

    while True:
        for cutoff_prefix, size in buckets:
            if remaining <= size:
                break
            remaining -= size
        if size <= MAX_ROWS_TO_SORT or len(cutoff_prefix) == HASH_DIGITS:
            break
        buckets = _count_hash_buckets(hashed, cutoff_prefix)
    cutoff_rows = (
        hashed.where(f"startswith(_ticket, '{cutoff_prefix}')")
        .orderBy("_ticket", key)
        .limit(remaining)
    )
    return (
        hashed.where(f"_ticket < '{cutoff_prefix}'")
        .unionByName(cutoff_rows)
        .drop("_ticket")
    )


def _count_hash_buckets(hashed: DataFrame, prefix: str) -> list[tuple[str, int]]:
    """Count hashes starting with `prefix` by their next hex digits. Collects at most 4096 counts to the driver."""
    bucket = F.expr(f"left(_ticket, {len(prefix) + DIGITS_PER_PASS})")
    return sorted(
        map(
            tuple,
            hashed.where(f"startswith(_ticket, '{prefix}')")
            .groupBy(bucket)
            .count()
            .collect(),
        )
    )


def sample_per_group(
    df: DataFrame, group_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per non-null group, with each row's rank within its group in `pick`."""
    return top_n_per_group(
        df.where(f"{group_col} IS NOT NULL"),
        [group_col],
        f"{seeded_hash(key, seed)}, {key}",
        size,
        rank="pick",
    )
