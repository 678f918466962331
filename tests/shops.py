"""Helpers for writing small test datasets. All names, addresses and amounts are synthetic."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType

from tillbook.schema import TIME
from tillbook.shop import DECLARED_TABLES, get_extract_path


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_shop(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a source directory of Parquet extracts. Omitted tables are empty and omitted columns are null."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in DECLARED_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, ())),
            get_extract_path(str(source_dir), name),
        )
    return str(source_dir)


def append_extract_files(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each given table's extract. The extracts must be directories."""
    for name, records in tables.items():
        extract_dir = Path(get_extract_path(str(source_dir), name))
        extract_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, records), extract_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(source_dir)


def _to_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    table = DECLARED_TABLES[name]
    typed_rows = [
        {col: _coerce_value(value, table.columns[col]) for col, value in row.items()}
        for row in records
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))


def _coerce_value(value, data_type: DataType):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return at(value) if data_type == TIME and isinstance(value, str) else value
