"""Find long runs of words and tags shared by several pages of a host, using a sparse suffix array sorted by Spark.

The symbol streams of a host's pages are concatenated, and their suffixes are sorted on the first `depth` symbols, the
minimum run length. Suffixes with the same prefix are then adjacent, so comparing a suffix with its two neighbours shows
whether it starts a repeat. Longer repeats are covered by overlapping runs. The array is range-partitioned evenly,
regardless of host boundaries, so even a skewed host with a third of all pages is fully searched, across many tasks.

About one suffix in four is indexed: those whose run has its minimum symbol at either end (closed syncmers; Edgar,
2021). Selection depends only on the run, so it is consistent across pages, and the selected runs always overlap.
The block boundary is the smallest symbol, so repeats of whole blocks are covered exactly. Other repeats may miss up to
`depth - 2` symbols at each end that falls inside a block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.llm.tasks import Columns, map_batches, stored
from tillbook.llm.words import mix64
from tillbook.sources.workspace import discard

# A word's symbol is a 16-bit hash. Runs that differ in a single word collide with probability 1 in 65,535.
SYMBOL_DTYPE = np.dtype(">u2")
BOUNDARY = 0

# The suffix array is larger than the input pages, so it is sorted in sequential parts to limit peak disk usage.
NUM_PARTS = 3


def word_symbols(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.iinfo(SYMBOL_DTYPE).max + 1).astype(SYMBOL_DTYPE)


def find_shared_runs(streams: DataFrame, depth: int) -> DataFrame:
    """Return the shared runs of each `page` that has any.

    `streams` must be materialized, with one (`host`, `page`, `symbols`) row per page, where `symbols` holds the bytes
    of a `SYMBOL_DTYPE` array. In the result, `runs` lists each repeat's `position`, its length in `tokens` and the
    number of `pages` that contain it. `host_pages` is the host's total page count.
    """
    if depth < 2:
        raise ValueError("a run must have at least two symbols")
    parts = [_find_repeats_in_part(streams, depth, part) for part in range(NUM_PARTS)]
    repeats = union_by_name(parts)
    pages_per_run = (
        repeats.groupBy("run")
        .agg(F.expr("count(DISTINCT page) AS pages"))
        .where("pages > 1")
    )
    runs = F.expr(f"collect_list(struct(position, {depth:d} AS tokens, pages)) AS runs")
    runs_by_page = (
        skew_join(repeats, pages_per_run, "run").groupBy("host", "page").agg(runs)
    )
    pages_per_host = streams.groupBy("host").agg(F.expr("count(*) AS host_pages"))
    result = stored(skew_join(runs_by_page, pages_per_host, "host").drop("host"))
    discard(*parts)
    return result


def _find_repeats_in_part(streams: DataFrame, depth: int, part: int) -> DataFrame:
    def list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_extract_suffixes(batch, depth, part) for batch in batches)

    def scan_common_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_filter_repeated_suffixes(batch, depth) for batch in batches)

    suffixes = map_batches(
        streams, list_suffixes, "host long, page long, position int, suffix binary"
    )
    sorted_suffixes = suffixes.repartitionByRange(
        "suffix", "host", "page"
    ).sortWithinPartitions("suffix", "host")
    return stored(
        map_batches(
            sorted_suffixes,
            scan_common_prefixes,
            "host long, page long, position int, run long",
        )
    )


def _extract_suffixes(batch: pa.RecordBatch, depth: int, part: int) -> Columns:
    """Return the selected suffixes whose first symbol is in `part`, truncated to `depth`. Shorter ones cannot match.

    Each is prefixed with a host symbol. Spark sorts fastest on the first eight bytes, which a full host id would fill.
    """
    streams = batch["symbols"].to_pylist()
    bounds = np.cumsum([0, *map(len, streams)]) // SYMBOL_DTYPE.itemsize
    symbols = np.frombuffer(b"".join(streams), SYMBOL_DTYPE).astype(np.uint16)
    shifted = [
        symbols[offset : offset + max(len(symbols) - depth + 1, 0)]
        for offset in range(depth)
    ]
    starts = np.flatnonzero(
        (np.minimum(shifted[0], shifted[-1]) == np.minimum.reduce(shifted))
        & (shifted[0] % NUM_PARTS == part)
    )
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    starts, row_indices = (
        values[starts + depth <= bounds[row_indices + 1]]
        for values in (starts, row_indices)
    )

    host_symbols = word_symbols(batch["host"].to_numpy())[row_indices]
    buffer = pa.py_buffer(
        np.column_stack([host_symbols, *(column[starts] for column in shifted)])
        .astype(SYMBOL_DTYPE)
        .tobytes()
    )
    suffixes = pa.Array.from_buffers(
        pa.binary((1 + depth) * SYMBOL_DTYPE.itemsize), len(starts), [None, buffer]
    )
    key_columns = {name: batch[name].take(row_indices) for name in ("host", "page")}
    return key_columns | {
        "position": starts - bounds[row_indices],
        "suffix": suffixes.cast(pa.binary()),
    }


def _filter_repeated_suffixes(batch: pa.RecordBatch, depth: int) -> Columns:
    """Keep suffixes that match a sorted neighbour to full `depth`, plus the first and last, which may match across batches."""
    hosts = batch["host"].to_numpy()
    buffer = (
        batch["suffix"]
        .cast(pa.binary((1 + depth) * SYMBOL_DTYPE.itemsize))
        .buffers()[1]
    )
    symbols = np.frombuffer(buffer, SYMBOL_DTYPE, len(batch) * (1 + depth)).reshape(
        len(batch), -1
    )
    matches_next = np.pad(
        (symbols[:-1] == symbols[1:]).all(axis=1) & (hosts[:-1] == hosts[1:]),
        1,
        constant_values=True,
    )
    row_indices = np.flatnonzero(matches_next[:-1] | matches_next[1:])
    run_hashes = hosts[row_indices].view(np.uint64)
    for column in symbols[row_indices].T:
        run_hashes = mix64(mix64(run_hashes) + column)
    return {
        name: batch[name].take(row_indices) for name in ("host", "page", "position")
    } | {"run": run_hashes.view(np.int64)}
