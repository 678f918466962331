"""Convert token ids between packed bytes and Arrow lists."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillbook.llm.tasks import make_batch_udf

# Packed ids are contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def as_lists(packed_rows: Sequence[bytes], dtype: np.dtype) -> pa.ListArray:
    """Build an `array<int>` column from each row's packed ids."""
    offsets = (
        np.cumulative_sum(
            np.fromiter(map(len, packed_rows), np.int64), include_initial=True
        )
        // dtype.itemsize
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        np.frombuffer(b"".join(packed_rows), dtype).astype(np.int32),
    )


def to_id_arrays(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert an `array<int>` column to one NumPy array per row. Null lists become empty, and null ids become -1."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
    return [ids[start:end] for start, end in pairwise(offsets)]


def packed(spark: SparkSession, ids_column: str) -> Column:
    """Pack an `array<int>` column into bytes for checksumming."""

    def pack_ids(id_lists: pa.ListArray) -> list[bytes]:
        return [row.astype(TOKEN_ID_DTYPE).tobytes() for row in to_id_arrays(id_lists)]

    return make_batch_udf(spark, pack_ids, "binary")(ids_column)
