"""Scalar expression builders. Each takes and returns Spark SQL strings, so execution stays in generated JVM code."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, so `groupBy` and `agg` can be used like `selectExpr`."""
    return [F.expr(expression) for expression in expressions]


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"
