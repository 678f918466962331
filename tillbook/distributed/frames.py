"""Helpers for creating, combining and fingerprinting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into one row. Inputs are computed in parallel."""
    union_df = union_by_name(dfs)
    return union_df.selectExpr(
        *(f"max({column}) AS {column}" for column in union_df.columns)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report, without requiring a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def compute_fingerprint(*dfs: DataFrame) -> tuple[int, str]:
    """Return the total row count of the DataFrames and a content checksum that is independent of row order."""

    def hash_rows(index: int, df: DataFrame) -> DataFrame:
        hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in df.columns)
        return df.selectExpr(
            f"CAST(xxhash64({index}, {hash_inputs}) AS DECIMAL(38, 0)) AS hash"
        )

    hashes_df = union_by_name(hash_rows(index, df) for index, df in enumerate(dfs))
    row_count, hash_sum = hashes_df.selectExpr(
        "count(*)", "coalesce(sum(hash), 0)"
    ).first()
    return row_count, f"{int(hash_sum) % 2**64:016x}"
