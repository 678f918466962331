"""Streaming readers for a shop's extracts."""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillbook.distributed.frames import compute_fingerprint
from tillbook.schema import Table
from tillbook.shop import DECLARED_TABLES, Shop, get_extract_path
from tillbook.sources import files
from tillbook.sources.csv_files import read_archive, unpack
from tillbook.sources.releases import Target
from tillbook.sources.workspace import FAST_PARQUET_OPTIONS

FILES_PER_BATCH = 1000

# Approximate minimum number of micro-batches used to replay a snapshot.
REPLAY_BATCHES = 3
MAX_ROWS_PER_PIECE = 500_000
# Spark part file names contain the partition index and the file's sequence number within that partition.
PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.(?:\w+\.)?parquet")

# By default Spark ignores files more than a week older than the newest one, which could drop late-arriving files.
MAX_FILE_AGE = "36500d"


class LandingZone(NamedTuple):
    """An input directory and the maximum number of files to read per micro-batch."""

    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=MAX_FILE_AGE
        )


def can_grow(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the extract of a table or feed is a directory, and can therefore receive new rows."""
    return files.is_folder(spark, get_extract_path(source, name))


def read_source_stream(
    source: str,
    name: str,
    target: Target,
    files_per_batch: int = FILES_PER_BATCH,
    replay_order: str | None = None,
) -> DataFrame:
    """Read a table or feed from the `source` directory as a stream with its declared schema.

    A directory extract is monitored in place for new files. Any other extract is a static snapshot that Spark cannot
    monitor, so it is split once into chunks under `target` and replayed from there. If `replay_order` is set, the
    snapshot is replayed in ascending order of that column, nulls last.
    """
    spark = target.spark
    landing_zone = LandingZone(get_extract_path(source, name), files_per_batch)
    if not can_grow(spark, source, name):
        write_fn = (
            partial(_write_ordered_chunks, replay_order)
            if replay_order
            else _write_chunks
        )
        landing_zone = _prepare_replay(
            Shop.read(spark, source)[name],
            target / f"replay-{name}",
            write_fn,
            files_per_batch,
        )
    return (
        landing_zone.reader(spark)
        .schema(DECLARED_TABLES[name].schema)
        .parquet(landing_zone.folder)
    )


def prepare_csv_landing_zone(
    source: str, table: Table, target: Target, files_per_batch: int = FILES_PER_BATCH
) -> LandingZone:
    """Return a table's CSV landing zone: `source`, or a directory under `target` if an archive must be unpacked."""
    archive = read_archive(target.spark, source, table)
    if archive is None:
        return LandingZone(source, files_per_batch)
    return _prepare_replay(
        archive, target / f"replay-{table.name}", unpack, files_per_batch
    )


def _write_chunks(snapshot: DataFrame, folder: str, piece_rows: int) -> None:
    snapshot.write.options(
        **FAST_PARQUET_OPTIONS, maxRecordsPerFile=piece_rows
    ).parquet(folder)


def _write_ordered_chunks(
    column: str, snapshot: DataFrame, folder: str, piece_rows: int
) -> None:
    _write_chunks(snapshot.orderBy(F.asc_nulls_last(column)), folder, piece_rows)
    matches = filter(
        None,
        map(
            PART_FILE_PATTERN.fullmatch, files.list_names(snapshot.sparkSession, folder)
        ),
    )
    sorted_matches = sorted(matches, key=lambda match: (int(match[1]), int(match[2])))
    files.set_ascending_mtimes(
        snapshot.sparkSession, [f"{folder}/{match[0]}" for match in sorted_matches]
    )


def _prepare_replay(
    snapshot: DataFrame,
    replay_target: Target,
    write_fn: Callable[[DataFrame, str, int], None],
    files_per_batch: int,
) -> LandingZone:
    """Stage the snapshot as files on the first run. Later runs reuse those files, since the checkpoint tracks them."""
    row_count, digest = compute_fingerprint(snapshot)
    name = f"{row_count}-rows-{digest}"
    release = replay_target.latest()
    if release is None:
        with replay_target.new_release() as release:
            write_fn(
                snapshot,
                release.path_of(name),
                min(row_count // REPLAY_BATCHES + 1, MAX_ROWS_PER_PIECE),
            )
    elif not files.exists(replay_target.spark, release.path_of(name)):
        raise ValueError(
            f"{replay_target.path} replays a different snapshot; use a new target, or deliver files to a folder"
        )
    # The set of files is fixed, so a rate limit based on the file count cannot cause a growing backlog.
    file_count = files.count_files(replay_target.spark, release.path_of(name))
    return LandingZone(
        release.path_of(name),
        min(max(file_count // REPLAY_BATCHES, 1), files_per_batch),
    )
