"""Helpers for running Python in Spark tasks, on Arrow batches small enough to keep worker memory bounded."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType
from pyspark.sql.udf import UserDefinedFunction

import tillbook
from tillbook.session import set_if_unset
from tillbook.sources import files
from tillbook.sources.workspace import materialize, new_scratch_path

# Vectorized code uses tens of bytes of memory per character in a batch. Spark never splits a row across batches.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Columns = dict[str, Iterable]

_prepared_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size, and ship Tillbook to the executors so it does not need to be installed there."""
    set_if_unset(spark, SMALL_BATCH_CONF)
    app_id = spark.sparkContext.applicationId
    if app_id in _prepared_app_ids:
        return
    package_dir = Path(tillbook.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, "code") + ".zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_app_ids.add(app_id)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], Iterable], return_type: str
) -> UserDefinedFunction:
    """Wrap `func` in a vectorized Arrow UDF. `return_type` is a DDL type string."""
    prepare_session(spark)
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(func(values), arrow_type)

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, sql_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches. It must yield column dicts matching the DDL `schema`."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    apply.__name__ = func.__name__
    return df.groupBy(*keys).applyInArrow(apply, schema)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its shuffle files immediately, since recovery reads from the materialized table."""
    spark = df.sparkSession
    applied_keys = set_if_unset(spark, SHUFFLE_CLEANUP_CONF)
    try:
        return materialize(df)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def arrow_to_strings(values: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert an Arrow column to a list of strings, replacing nulls with empty strings."""
    return [text or "" for text in values.to_pylist()]
