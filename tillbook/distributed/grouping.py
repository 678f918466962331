"""Partitioning for high-cardinality aggregations, so that per-task memory does not grow with the input.

Spark sizes partitions by compressed bytes. Narrow rows take ten times as much space in a hash table, and more if the
task also multiplies them, as in a cube or self-join. These helpers derive the partition count from a row count instead.
Input that fits in a single task is returned unchanged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions import exprs

ROWS_PER_TASK = 1_000_000

# Shuffle block count is quadratic in task count, so only exceed this if `spark.sql.shuffle.partitions` is higher.
MAX_TASKS = 2000

_PARTITION_ID_EXPR = "spark_partition_id()"


def spread(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` into enough partitions for `row_count`, the estimated current or downstream row count.

    A subsequent join on the keys, or grouping by any superset of them, needs no further shuffle.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    spark = df.sparkSession
    max_partitions = max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return df.repartition(min(num_partitions, max_partitions), *exprs(*keys))


def scattered(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Like `spread`, but salt the keys with the source partition ID so that a hot key spans many partitions."""
    return spread(df, row_count, *keys, _PARTITION_ID_EXPR)


def pre_aggregate(
    df: DataFrame, row_count: int, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Partially aggregate by `keys` and source partition, so that hot keys are safe to repartition with `spread`.

    The caller must still run the final aggregation, so `agg_exprs` must be re-aggregatable, like `sum(n) AS n`.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    salted_df = spread(
        df.selectExpr("*", f"{_PARTITION_ID_EXPR} AS _origin"),
        row_count,
        *keys,
        "_origin",
    )
    return salted_df.groupBy(*keys, "_origin").agg(*exprs(*agg_exprs)).drop("_origin")
