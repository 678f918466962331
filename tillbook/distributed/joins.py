"""Join helpers that let adaptive query execution (AQE) split skewed keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.distributed.bloom import BloomFilter
from tillbook.distributed.id_ranges import IdRanges

# For narrow rows (a few numbers or a path), this is at most a few hundred megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small; otherwise its joins shuffle."""
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST_ROWS else stored


class KeyFilter:
    """Filters large DataFrames to the keys found in one column of a materialized DataFrame.

    Non-matching rows are dropped at the scan regardless of the key count: by a semi join if the keys are few enough to
    broadcast, and otherwise by a Bloom filter. For integer keys, `IdRanges` predicates are also pushed down to skip
    files outside those ranges. Duplicate keys have no effect, and null keys never match.
    """

    def __init__(self, stored: DataFrame, key: str):
        self._key = key
        self._keys = stored.selectExpr(key).distinct()
        if isinstance(stored.schema[key].dataType, IntegralType):
            ranges = IdRanges.covering(stored, key)
            count = ranges.count
            self._in_range = ranges.hold(key)
        else:
            self._in_range = f"{key} IS NOT NULL"
            count = stored.where(self._in_range).count()
        self._filter = (
            BloomFilter.of(stored, key, count) if count > MAX_BROADCAST_ROWS else None
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all matching rows of `df` without a shuffle. The result may include false positives."""
        df = df.where(self._in_range)
        if self._filter:
            return self._filter.passing(df, self._key)
        return df.join(F.broadcast(self._keys), self._key, "left_semi")

    def only(self, df: DataFrame) -> DataFrame:
        """Return exactly the matching rows, preserving column order. Only rows that pass `likely` may be shuffled."""
        matched_df = self.likely(df)
        if self._filter:
            cast_key = (
                f"try_cast({self._key} AS {dict(df.dtypes)[self._key]}) AS {self._key}"
            )
            matched_df = skew_join(
                matched_df, self._keys.selectExpr(cast_key), self._key, "left_semi"
            )
        return matched_df.selectExpr(*df.columns)


def build_prefilter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter to apply before a join with the materialized `keys_df`, when only matching rows are needed.

    It drops all or nearly all other rows at the scan, so joining an incremental feed doesn't shuffle years of history.
    """
    return KeyFilter(keys_df, key).likely


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split skewed partitions even if adjacent operators group or join on the same key.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Joining rows to their own group's aggregates breaks the first condition, and a
    chain of joins on one key breaks both. Adding the key's hash to the join keys matches exactly the same rows, but
    forces dedicated shuffles for the join. A side that turns out to be small is still broadcast. The join keys must
    have the same types on both sides, or their hashes will differ.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"xxhash64({', '.join(keys)}) AS _route"
    return (
        left.selectExpr("*", key_hash)
        .join(right.selectExpr("*", key_hash), ["_route", *keys], how)
        .drop("_route")
    )
