"""Merge-on-read upserts into plain Parquet directories."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import select_one_per_group
from tillbook.functions import exprs
from tillbook.sources import files
from tillbook.sources.releases import Release, Target

ROWS = "rows"

# Upper bound on partitions per table, regardless of key distribution.
MAX_PARTITIONS = 256
IDS_PER_PARTITION = 2**24


def id_partition_expr(column: str) -> str:
    """Return the partition expression (`KeyedTable.part`) for an id that increases over time."""
    return f"{column} div {IDS_PER_PARTITION}"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`, partitioned by `part`, an integer SQL expression over the key.

    Rows are deduplicated by key, keeping the highest by the `rank` columns, with ties going to the latest upsert. In a
    counter table, where all non-key columns are in `summed`, rows with the same key are summed instead.

    Each batch writes only its own rows, which are merged on read. A partition is compacted after more than `fold_after`
    writes. A batch never reads or rewrites a partition that contains none of its keys.
    """

    target: Target
    key: Sequence[str]
    part: str
    rank: Sequence[str] = ()
    summed: Sequence[str] = ()
    fold_after: int = 24

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its rows as written. Idempotent when replayed with the same `batch_id`."""
        prev_release = self.target.latest(before=batch_id)
        df = df.selectExpr("*", f"{batch_id:d}L AS _batch")
        with self.target.new_release(batch_id) as release:
            delta_folders = self._write(release, "changed", df)
            release.take_over(
                ROWS,
                df.schema,
                delta_folders + (prev_release.folders[ROWS] if prev_release else []),
            )
            write_counts = Counter(map(_parse_partition_id, release.folders[ROWS]))
            if to_compact := {
                folder
                for folder in release.folders[ROWS]
                if write_counts[_parse_partition_id(folder)] > self.fold_after
            }:
                compacted = self._write(
                    release,
                    "folded",
                    self._combined(release.read(ROWS, sorted(to_compact))),
                )
                release.folders[ROWS] = [
                    folder
                    for folder in release.folders[ROWS]
                    if folder not in to_compact
                ] + compacted
        return release.read(ROWS, delta_folders).drop("_batch")

    def insert_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert only the rows whose key was not written by an earlier batch."""
        if prev_release := self.target.latest(before=batch_id):
            df = skew_join(
                df,
                self._near(prev_release, df).selectExpr(*self.key),
                self.key,
                "left_anti",
            )
        return self.upsert(df, batch_id)

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching`, which must include the first key column.

        If `before` is set, read the table as of the start of that batch, so a replayed batch sees the same state.
        """
        release = (
            self.target.current() if before is None else self.target.latest(before)
        )
        if matching is None:
            df = release.read(ROWS)
        else:
            df = skew_join(
                self._near(release, matching),
                matching.distinct(),
                matching.columns,
                "left_semi",
            )
        return self._combined(df).drop("_batch")

    @property
    def _part_number(self) -> str:
        return f"coalesce(pmod({self.part}, {MAX_PARTITIONS}), 0)"

    def _near(self, release: Release, keys: DataFrame) -> DataFrame:
        """Read stored rows, pruned to the partitions of `keys` and their min/max range on the first key column."""
        leading_key = self.key[0]
        partition_ids, *bounds = keys.selectExpr(
            f"collect_set({self._part_number})",
            f"min({leading_key})",
            f"max({leading_key})",
        ).first()
        folders = [
            folder
            for folder in release.folders[ROWS]
            if _parse_partition_id(folder) in partition_ids
        ]
        return release.read(ROWS, folders).where(F.col(leading_key).between(*bounds))

    def _write(self, release: Release, name: str, df: DataFrame) -> list[str]:
        """Write `df` sorted by key within each partition, and return the partition directories."""
        partitioned = df.selectExpr("*", f"{self._part_number} AS _part").hint(
            "rebalance", "_part"
        )
        partitioned.sortWithinPartitions("_part", *self.key).write.parquet(
            release.path_of(name), partitionBy="_part"
        )
        entries = files.list_names(release.spark, release.path_of(name))
        return [
            f"{release.name}/{name}/{folder}"
            for folder in entries
            if folder.startswith("_part=")
        ]

    def _combined(self, df: DataFrame) -> DataFrame:
        non_additive_columns = set(df.columns) - {*self.key, *self.summed, "_batch"}
        if non_additive_columns:
            return select_one_per_group(df, self.key, "max", by=[*self.rank, "_batch"])
        sum_exprs = (f"sum({name}) AS {name}" for name in self.summed)
        return df.groupBy(*self.key).agg(*exprs(*sum_exprs, "max(_batch) AS _batch"))


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
