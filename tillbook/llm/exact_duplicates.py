"""Exact deduplication by deterministic block labeling, following Karp, Miller and Rosenberg (1972).

Each text is split into fixed-size blocks. The blocks are sorted, and each run of equal blocks gets an integer label
(the `name` column). Adjacent labels are then paired and the pairs labeled in the same way, until every text is reduced
to a single label. Labels come from byte comparisons, so two texts get the same identity if and only if they are equal.
Collisions are impossible, and no shuffled row holds more than one block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.llm.documents import (
    DIGEST_EXPR,
    DOC_KEY_COLUMNS,
    select_key_and_text,
    explode_occurrences,
)
from tillbook.llm.tasks import Columns, map_batches, stored
from tillbook.sources.workspace import discard

# Leading sort key, which keeps the range partitioner's sample small. It is never used to decide equality.
ROUTE = "xxhash64(value)"

# An identity packs its level, the id of the partition that labeled it, and its rank within that partition.
LEVEL_SHIFT, SLICE_SHIFT = 57, 33

DOCUMENT_FIELD = "document struct<doc_id: long, text_hash: long, digest: binary>"
LABELLED_BLOCK_SCHEMA = (
    f"{DOCUMENT_FIELD}, repeats long, length int, position int, name long, value binary"
)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group rows with identical text and mark the one to keep, returning one row per row of `docs`.

    The columns are `doc_id` and `text_hash`, the text's SHA-256 `digest` and `identity`, the `group_size`, `keep_id`
    (the group's largest id) and whether this row is `kept`. Identities are only comparable within one result.

    Null text is treated as empty, and null ids sort lowest. Duplicate rows are all counted, and exactly one row per
    group is kept even if several share its largest id. Other columns are ignored. Empty input gives an empty result.
    """
    labeled_tables, identities_by_level = [], []
    values = _split_into_blocks(docs, block_bytes)
    while True:
        labeled_tables.append(_label_within_slices(values))
        labels = _reconcile_labels(labeled_tables[-1])
        identity_expr = f"name + {len(identities_by_level) << LEVEL_SHIFT}L AS identity"
        identities_by_level.append(
            labels.where("length = 1").selectExpr(
                "document.*", "repeats", identity_expr
            )
        )
        if labeled_tables[-1].where("length > 1").isEmpty():
            break
        values = _pair_adjacent_labels(labels.where("length > 1"))

    documents = stored(
        union_by_name(identities_by_level)
        .groupBy("identity", *DOC_KEY_COLUMNS, "digest")
        .agg(F.expr("sum(repeats) AS repeats"))
    )
    groups = documents.groupBy("identity").agg(
        *exprs("max(doc_id) AS keep_id", "sum(repeats) AS group_size")
    )
    occurrences = explode_occurrences(skew_join(documents, groups, "identity"))
    kept_expr = "doc_id <=> keep_id AND occurrence = 1 AS kept"
    result = stored(
        occurrences.selectExpr(
            *DOC_KEY_COLUMNS, "digest", "identity", "group_size", "keep_id", kept_expr
        )
    )
    discard(documents, *labeled_tables)
    return result


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into fixed-size blocks. An empty text gives one empty block.

    The hashes are only used to distinguish the blocks of different rows that share an id.
    """
    texts = select_key_and_text(docs).selectExpr(
        f"struct(doc_id, text_hash, {DIGEST_EXPR} AS digest) AS document",
        f"int(greatest(1, ceil(octet_length(text) / {block_bytes:d}))) AS length",
        "binary(text) AS content",
    )
    blocks_expr = f"transform(sequence(0, length - 1), index -> substring(content, index * {block_bytes} + 1, {block_bytes}))"
    return texts.selectExpr(
        "document",
        "1L AS repeats",
        "length",
        f"posexplode({blocks_expr}) AS (position, value)",
    )


def _pair_adjacent_labels(labels: DataFrame) -> DataFrame:
    """Pair adjacent labels, leaving an odd trailing label unpaired. Duplicate documents are merged and counted."""
    left, right = (f"max(if(position % 2 = {parity}, name, NULL))" for parity in (0, 1))
    return (
        labels.groupBy("document", "length", F.expr("int(position div 2) AS pair"))
        .agg(
            *exprs(
                "sum(if(position % 2 = 0, repeats, 0)) AS repeats",
                f"concat_ws(' ', {left}, {right}) AS value",
            )
        )
        .selectExpr(
            "document",
            "repeats",
            "int((length + 1) div 2) AS length",
            "pair AS position",
            "binary(value)",
        )
    )


def _label_within_slices(values: DataFrame) -> DataFrame:
    """Sort and label values within evenly sized range partitions. Salting spreads a hot value over many tasks."""
    salted = values.selectExpr(
        "*",
        f"{ROUTE} AS route",
        "xxhash64(document, position, spark_partition_id()) AS spread",
    )
    ordered = salted.repartitionByRange("route", "spread").sortWithinPartitions(
        "route", "value"
    )
    return stored(
        map_batches(ordered.drop("spread"), _name_runs, LABELLED_BLOCK_SCHEMA)
    )


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace each value with its run's label. Emit extra rows for boundary values adjacent partitions may share."""
    passthrough_columns = ("document", "repeats", "length", "position")
    last_label, last_value, first_hash, boundary_runs = (
        TaskContext.get().partitionId() << SLICE_SHIFT,
        None,
        None,
        [],
    )
    for batch in batches:
        values, hashes = batch["value"], batch["route"].to_numpy()
        is_run_start = np.append(
            values[0].as_py() != last_value, pc.not_equal(values[1:], values[:-1])
        )
        labels = last_label + np.cumsum(is_run_start)
        last_label = labels[-1]
        last_value = values[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_runs = [run for run in boundary_runs if run[0] in boundary_hashes] + [
            (hashes[index], labels[index], values[index].as_py())
            for index in np.flatnonzero(is_run_start & np.isin(hashes, boundary_hashes))
        ]
        yield {column: batch[column] for column in passthrough_columns} | {
            "name": labels,
            "value": [None] * len(batch),
        }
    if boundary_runs:
        _, labels, values = zip(*boundary_runs)
        yield dict.fromkeys(passthrough_columns, [None] * len(boundary_runs)) | {
            "name": labels,
            "value": values,
        }


def _reconcile_labels(labeled: DataFrame) -> DataFrame:
    """Give each value that spans several partitions its lowest label. This takes about one correction per partition."""
    boundary_labels = labeled.where("length IS NULL").selectExpr(
        "name", "min(name) OVER (PARTITION BY value) AS agreed"
    )
    corrections = labeled.sparkSession.createDataFrame(
        boundary_labels.where("name <> agreed").toArrow()
    )
    joined = labeled.where("length IS NOT NULL").join(
        F.broadcast(corrections), "name", "left"
    )
    return joined.withColumn("name", F.expr("coalesce(agreed, name)"))
