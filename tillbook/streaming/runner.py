"""Helpers for running streaming queries and caching their static inputs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.frames import create_small_df
from tillbook.distributed.joins import build_prefilter, skew_join
from tillbook.session import set_if_unset
from tillbook.sources import files
from tillbook.sources.releases import Target
from tillbook.sources.workspace import runs_in_one_process

# On a cluster, per-key state is stored in RocksDB on the executors' disks, with changelog checkpointing.
# Local sessions must opt in, because RocksDB's maintenance thread can crash a JVM that exits right after a stream.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run(
    stream: DataFrame,
    target: Target,
    process_batch: Callable[[DataFrame, int], object],
    mode: Literal["append", "update", "complete"],
    every: str | None = None,
    state_per_key: bool = False,
) -> None:
    """Call `process_batch` with each micro-batch of `stream` and its id, resuming from the checkpoint under `target`.

    If `every` is a trigger interval such as "1 minute", block until the query is stopped. Otherwise, process all
    available data and return. If no data has ever arrived, write an empty batch 0 so that the target's tables exist.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    checkpoint = f"{target.path}/_checkpoint"
    applied_settings = set_if_unset(
        spark, _get_state_store_settings(spark, state_per_key)
    )
    try:
        query = writer.start(checkpointLocation=checkpoint)
    finally:
        # A query copies the session config when it starts, so the settings can be restored immediately.
        for name in applied_settings:
            spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(spark, f"{checkpoint}/offsets"):
        process_batch(create_small_df(spark, [], stream.schema.toNullable().toDDL()), 0)


def null_if_future_expr(column: str) -> str:
    """Return a SQL expression that nulls out future timestamps in `column` so they cannot advance a watermark.

    Watermarks are monotonic, so a single row with clock skew would otherwise expire all state permanently. Each batch's
    timestamp is stored in the checkpoint, so the result is deterministic on replay.
    """
    return f"if({column} <= current_timestamp(), {column}, NULL)"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, for example when a batch is written to two tables."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def lookup_table(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache the static side of a join, partitioned and sorted by the join key, so only the batch side is shuffled."""
    with cached(rows.repartition(key).sortWithinPartitions(key)) as table:
        # Materialize the cache so Spark has accurate size statistics when deciding whether to broadcast it.
        table.count()
        yield table


def join_lookup_table(
    batch_df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a batch to a `lookup_table`, looking up each distinct join key once.

    The cache is sorted, so only the blocks near the batch's ids are scanned, regardless of how much history it holds.
    """
    return skew_join(batch_df, build_prefilter(batch_df, key)(table), key, how)


def _get_state_store_settings(
    spark: SparkSession, state_per_key: bool
) -> Mapping[str, str]:
    if runs_in_one_process(spark):
        # State partitions are never coalesced, and each writes files in every batch.
        return {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return ROCKSDB_STATE_SETTINGS if state_per_key else {}
