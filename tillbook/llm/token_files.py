"""Write a corpus as files of token ids, and read back all or selected documents.

A corpus directory holds token files in the `seekable` format and a Parquet table, `manifest`, that lists them in order.
Each task attempt writes to unique file names, and only files from successful attempts enter the manifest. A lost
executor can therefore leave an orphaned file but cannot corrupt the corpus. Executors access files via `pyarrow.fs`.
"""

import io
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.intervals import interval_join
from tillbook.distributed.ordering import (
    SLICE_COLUMN,
    RunningAggregate,
    range_partition,
    with_running_aggregates,
)
from tillbook.llm import seekable
from tillbook.llm.documents import DOC_KEY_COLUMNS, select_key_and_text
from tillbook.llm.encoder import Encoder
from tillbook.llm.tasks import Columns, map_batches, stored
from tillbook.llm.token_ids import as_lists, to_id_arrays
from tillbook.sources import files
from tillbook.sources.workspace import discard

FILE_COLUMNS = "file string, n_documents long, n_tokens long, min_id long, max_id long"
TOKENS_PER_BATCH = 2**18
READ_AHEAD_BYTES = 2**16


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 2**26,
) -> DataFrame:
    """Write the token ids of each full text, followed by `end_id`, in ascending `doc_id` order. Return the manifest.

    All rows are written, including duplicates. Null ids sort first, and ties are broken by a hash of the text. A null
    or empty text is written as just `end_id`. A file is closed after the document that brings it to `tokens_per_file`,
    so documents never span files. Empty input produces an empty manifest. Other columns are ignored. An existing
    corpus is never overwritten.
    """
    spark = docs.sparkSession
    corpus_dir = files.qualify_path(spark, corpus_dir)
    if files.exists(spark, f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = spark.sparkContext.broadcast(Encoder(file.read()))
    id_bytes = 2 if max(end_id, encoder.value.highest_id) < 2**16 else 4

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        documents = (
            (doc_id, np.append(ids, end_id))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                to_id_arrays(encoder.value.encode(batch["text"])),
            )
        )
        for file_index, first_doc in enumerate(documents):
            file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:08}-{uuid.uuid4().hex[:12]}.zst"
            yield _write_file(
                corpus_dir,
                file_name,
                chain([first_doc], documents),
                id_bytes,
                tokens_per_file,
            )

    # Add the source partition id to the range key to spread heavily duplicated rows over several tasks.
    sorted_docs = (
        select_key_and_text(docs)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*DOC_KEY_COLUMNS, "origin")
    )
    sorted_docs = sorted_docs.sortWithinPartitions(*DOC_KEY_COLUMNS).select(
        "doc_id", "text"
    )
    file_stats = stored(map_batches(sorted_docs, write_files, FILE_COLUMNS))
    partitioned = range_partition(file_stats, [], ["file"])
    manifest = with_running_aggregates(
        partitioned, [], ["file"], start=RunningAggregate("sum", "n_tokens")
    ).drop(SLICE_COLUMN)
    manifest.write.parquet(f"{corpus_dir}/manifest")
    discard(file_stats, partitioned)
    return read_manifest(spark, corpus_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the manifest: one row per `file`, with its counts, document id range and starting token offset."""
    return spark.read.parquet(f"{corpus_dir}/manifest")


def read_token_files(
    spark: SparkSession, corpus_dir: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `ids` and `start` (token offset in the corpus), verifying checksums.

    If `wanted`, a table of `doc_id`, is given, files are pruned by id range and only the frames of the requested
    documents are decompressed. Null, unknown and duplicate requests are ignored.
    """
    corpus_dir = files.qualify_path(spark, corpus_dir)
    manifest = read_manifest(spark, corpus_dir)
    n_partitions = min(
        manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    requests = (
        manifest.select("file", "start")
        if wanted is None
        else _requests_by_file(manifest, wanted)
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for request in batch.to_pylist():
                yield from _read_file(corpus_dir, **request)

    return map_batches(
        requests.repartition(max(n_partitions, 1)),
        read_files,
        "doc_id long, start long, ids array<int>",
    )


def _requests_by_file(manifest: DataFrame, wanted: DataFrame) -> DataFrame:
    """Collect the `wanted` ids within each file's id range into lists of at most 2**20 ids."""
    requested_ids = stored(wanted.selectExpr("bigint(doc_id) AS doc_id").distinct())
    matched = interval_join(
        requested_ids, "doc_id", manifest, "min_id", "try_add(max_id, 1)"
    )
    grouped = matched.groupBy(
        "file", "start", F.expr("shiftright(doc_id, 20) AS block")
    )
    return grouped.agg(F.expr("collect_list(doc_id) AS wanted")).drop("block")


def _write_file(
    corpus_dir: str,
    file_name: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    id_bytes: int,
    max_tokens: int,
) -> Columns:
    """Write documents until the file reaches `max_tokens`, and return its manifest row."""
    filesystem, path = _resolve_filesystem(corpus_dir)
    filesystem.create_dir(path)
    min_id = None
    with filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=2**20
    ) as stream:
        writer = seekable.Writer(stream, id_bytes)
        for doc_id, ids in documents:
            writer.add(doc_id, ids)
            min_id = doc_id if min_id is None else min_id
            if writer.n_tokens >= max_tokens:
                break
        writer.finish()
    counts = {"n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]}
    return {"file": [file_name], **counts, "min_id": [min_id], "max_id": [doc_id]}


def _read_file(
    corpus_dir: str, file: str, start: int, wanted: list[int] | None = None
) -> Iterator[Columns]:
    filesystem, path = _resolve_filesystem(corpus_dir)
    with filesystem.open_input_file(f"{path}/{file}") as stream:
        reader = seekable.Reader(io.BufferedReader(stream, READ_AHEAD_BYTES))
        selected_ids = set(reader.doc_ids if wanted is None else wanted)
        indices = np.flatnonzero([doc_id in selected_ids for doc_id in reader.doc_ids])
        for batch in np.split(
            indices,
            np.flatnonzero(np.diff(reader.starts[indices] // TOKENS_PER_BATCH)) + 1,
        ):
            yield {
                "doc_id": [reader.doc_ids[index] for index in batch],
                "start": start + reader.starts[batch],
                "ids": as_lists([reader.read(index) for index in batch], reader.width),
            }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop URI to an Arrow filesystem and path. The two use different formats for local and S3 paths."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))
