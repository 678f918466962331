"""Parse storefront CSV exports into typed records, each with its raw text, line number and any parse error.

Every line after the header is one record, and its fields map to the table's columns by position. In files read as
`multiline`, a quoted field may contain line breaks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import broadcast_if_small
from tillbook.functions import exprs
from tillbook.functions.csv_fields import split_fields, cast_field, unquote_field
from tillbook.schema import TABLES, TIME, Table
from tillbook.session import run_concurrently
from tillbook.sources import csv_files, files
from tillbook.sources.csv_files import FILE_NAMES, DEFAULT_EXPORT_ID
from tillbook.sources.csv_multiline import assemble_multiline_records
from tillbook.sources.releases import Target
from tillbook.sources.workspace import discard, materialize, new_scratch_path

EXPORT_KEY = ("export_id",)

# Set this to true for files with nanosecond timestamps, such as those written by pandas.
ROUND_TIMES_SETTING = "spark.tillbook.csv.roundTimes"

# Tables are read concurrently, so a small table gains nothing from one task per file.
MIN_BYTES_PER_TASK = 2**19
# For up to this many files, headers are dropped with a NOT IN filter, which avoids a join on every pass.
MAX_LISTED_HEADERS = 10_000
# The JVM won't JIT-compile methods over 8000 bytes, and the generated code to cast a whole record would exceed that.
COLUMNS_PER_STEP = 4

# A failing `try_cast` throws and catches an exception, which takes about as long as parsing the whole record.
_EXPORT_ID_EXPR = """if(contains(path, '/export_id='),
    try_cast(substring_index(substring_index(path, '/export_id=', -1), '/', 1) AS BIGINT), NULL)"""


class MalformedCsvError(ValueError):
    """Raised when a strict read finds a record that doesn't match its table's schema."""


class StagedRecords(dict[str, DataFrame]):
    """Parsed records by table name, materialized once for reuse. Exiting a `with` block frees their storage."""

    def __init__(self, records: Mapping[str, DataFrame], stored: Collection[DataFrame]):
        super().__init__(records)
        self._stored = stored

    def __enter__(self) -> StagedRecords:
        return self

    def __exit__(self, *_: object) -> None:
        discard(*self._stored)


@dataclass(frozen=True)
class Exports:
    """A set of exports and the `tables` in each, backed by either file paths or the lines of an `archive`."""

    spark: SparkSession
    tables: Mapping[int, Mapping[str, str] | Collection[str]]
    archive: DataFrame | None = None
    multiline: bool = False
    round_times: bool = False

    @classmethod
    def read(cls, spark: SparkSession, source: str, multiline: bool = False) -> Exports:
        """Load the exports in `source` directly from its line archive if it has one, and otherwise from its files."""
        archive = csv_files.read_archive(spark, source)
        if archive is None:
            return cls.from_files(spark, source, multiline=multiline)
        return cls(spark, _list_archived_tables(archive), archive)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        source: str,
        only: Table | None = None,
        multiline: bool = False,
    ) -> Exports:
        """Load the exports in `source` from files. An archive is unpacked first, in full or for `only` one table.

        Files that Tillbook itself published to `source` are always read as `multiline`; an archive never is.
        """
        archive = csv_files.read_archive(spark, source, only)
        if archive is not None:
            folder = new_scratch_path(spark, "exports")
            csv_files.unpack(archive, folder)
            return cls(spark, csv_files.find_exports(spark, folder))
        if not (exports := csv_files.find_exports(spark, source)):
            raise FileNotFoundError(f"{source} has no CSV files of the shop's tables")
        return cls(
            spark,
            exports,
            multiline=multiline or Target(spark, source).latest() is not None,
        )

    def staged(
        self,
        table_names: Collection[str] = TABLES,
        keep_text: bool = False,
        numbered: bool = True,
    ) -> StagedRecords:
        """Parse and materialize the given tables across all exports. See `parse` and `stage_text`."""
        if self.archive is None:
            text_dfs = run_concurrently(self.spark, self._text, table_names)
            return stage_text(
                text_dfs,
                keep_text,
                numbered,
                multiline=self.multiline,
                round_times=self.round_times,
            )
        staged_dfs = run_concurrently(
            self.spark,
            lambda name: _materialize_records(self._archived(name), keep_text),
            table_names,
        )
        return StagedRecords(staged_dfs, staged_dfs.values())

    def malformed(self) -> DataFrame:
        """Return the `malformed` records of all eight tables."""
        records = (
            self.staged()
            if self.archive is None
            else run_concurrently(self.spark, self._archived, TABLES)
        )
        return union_by_name(map(malformed, records.values()))

    def _text(self, name: str) -> DataFrame:
        paths = [
            table_paths[name]
            for table_paths in self.tables.values()
            if name in table_paths
        ]
        max_partitions = (
            sum(files.size(self.spark, path) for path in paths) // MIN_BYTES_PER_TASK
            + 1
        )
        return csv_files.read_text_lines(self.spark.read, paths).coalesce(
            max_partitions
        )

    def _archived(self, name: str) -> DataFrame:
        lines = self.archive.where(f"file_name = '{FILE_NAMES[name]}' AND line_no <> 1")
        return parse(lines, TABLES[name], self.round_times)


def stage_text(
    text_dfs: Mapping[str, DataFrame],
    keep_text: bool = False,
    numbered: bool = True,
    by_path: bool = False,
    multiline: bool = False,
    round_times: bool = False,
) -> StagedRecords:
    """Parse each table's `read_text_lines` output during the scan and materialize it once.

    Only malformed records retain their raw text, unless `keep_text` is set.

    A line number is the line's position in its input split plus the line counts of earlier splits, which are known only
    after the scan. `numbered` records therefore get their `file_name` and `line_no` when they are read back. Numbering
    continues across a file's parts in path order, unless `by_path` is set, which numbers each part separately.
    """
    spark = next(iter(text_dfs.values())).sparkSession
    scratch_dfs = []

    def stage_table(name: str) -> DataFrame:
        lines = text_dfs[name].selectExpr(
            "*", "monotonically_increasing_id() AS serial"
        )
        lines = (assemble_multiline_records(lines) if multiline else lines).selectExpr(
            "* EXCEPT (value)",
            f"coalesce({_EXPORT_ID_EXPR}, {DEFAULT_EXPORT_ID}) AS export_id",
            f"{csv_files.record_text_expr()} AS line_text",
        )
        staged_df = _materialize_records(
            parse(
                lines,
                TABLES[name],
                round_times,
                broken="cut_off" if multiline else "false",
            ),
            keep_text,
        )
        scratch_dfs.append(staged_df)
        if numbered:
            scratch_dfs.append(
                offsets := materialize(
                    _compute_split_offsets(
                        staged_df, "path" if by_path else repr(FILE_NAMES[name])
                    )
                )
            )
            records = staged_df.join(
                broadcast_if_small(offsets), ["path", "start"]
            ).where("serial >= first_record")
            return records.selectExpr("*", "serial + shift AS line_no")
        if (
            len(
                header_rows := _find_header_serials(staged_df).take(
                    MAX_LISTED_HEADERS + 1
                )
            )
            <= MAX_LISTED_HEADERS
        ):
            return staged_df.where(
                f"serial NOT IN ({', '.join(str(row.serial) for row in header_rows) or -1})"
            )
        scratch_dfs.append(headers := materialize(_find_header_serials(staged_df)))
        return staged_df.join(broadcast_if_small(headers), "serial", "left_anti")

    return StagedRecords(run_concurrently(spark, stage_table, text_dfs), scratch_dfs)


def _materialize_records(records: DataFrame, keep_text: bool) -> DataFrame:
    text_expr = "line_text" if keep_text else "if(problem IS NULL, NULL, line_text)"
    return materialize(records.withColumn("line_text", F.expr(text_expr)))


def _find_header_serials(lines: DataFrame) -> DataFrame:
    """Return the `serial` of each file's first line."""
    return (
        lines.where("start = 0")
        .groupBy("path")
        .agg(F.expr("min(serial) AS serial"))
        .drop("path")
    )


def _compute_split_offsets(lines: DataFrame, file_name: str) -> DataFrame:
    """Compute each input split's `first_record` serial and the `shift` that converts its serials to line numbers."""
    group_cols = exprs("export_id", "path", "start", f"{file_name} AS file_name")
    serial_bounds = exprs(
        "min(serial) + int(start = 0) AS first_record", "max(serial) AS last"
    )
    running_count_expr = "sum(last + 1 - first_record) OVER (PARTITION BY export_id, file_name ORDER BY path, start)"
    shift_expr = f"{running_count_expr} + 1 - last AS shift"
    return (
        lines.groupBy(*group_cols)
        .agg(*serial_bounds)
        .selectExpr("path", "start", "file_name", "first_record", shift_expr)
    )


def _list_archived_tables(archive: DataFrame) -> dict[int, list[str]]:
    """Return the table names in each archived export. Collects one row of at most eight names per export."""
    table_file = F.when(
        F.col("file_name").isin(*FILE_NAMES.values()), F.col("file_name")
    )
    exports = archive.groupBy("export_id").agg(F.collect_set(table_file)).collect()
    return {
        export_id: [name for name in TABLES if FILE_NAMES[name] in file_names]
        for export_id, file_names in exports
    }


def parse(
    lines: DataFrame, table: Table, round_times: bool = False, broken: str = "false"
) -> DataFrame:
    """Add the table's typed columns, parsed from `line_text`, and flag malformed records.

    `problem` is "shape" for invalid quoting, a wrong field count or a row matching the `broken` predicate; "type" if a
    field can't be cast to its column's type; and null for a well-formed record. `column_name` is the leftmost column
    that failed to cast.
    """
    round_times |= (
        lines.sparkSession.conf.get(ROUND_TIMES_SETTING, "false").lower() == "true"
    )
    fields_expr = f"if({broken}, NULL, {split_fields('line_text')}) AS fields"
    records = lines.selectExpr("*", fields_expr, "string(NULL) AS column_name")
    for batch in _batch_columns(table, round_times):
        records = _parse_columns(
            _add_codegen_barrier(records), table, batch, round_times
        )
    problem_expr = f"""CASE WHEN NOT size(fields) <=> {len(table.columns)} THEN 'shape'
                       WHEN column_name IS NOT NULL THEN 'type' END"""
    return _add_codegen_barrier(
        records.selectExpr(
            *lines.columns, *table.columns, f"{problem_expr} AS problem", "column_name"
        )
    )


def _batch_columns(table: Table, round_times: bool) -> Iterator[list[str]]:
    """Yield column names in small batches. A rounded timestamp generates so much code that it ends its batch."""
    batch = []
    for name, data_type in table.columns.items():
        batch.append(name)
        if len(batch) == COLUMNS_PER_STEP or (round_times and data_type == TIME):
            yield batch
            batch = []
    if batch:
        yield batch


def _parse_columns(
    records: DataFrame, table: Table, columns: Sequence[str], round_times: bool
) -> DataFrame:
    """Parse `columns` from `fields`, recording the first cast failure in `column_name` unless it is already set."""
    data_types = table.columns
    positions = {name: position for position, name in enumerate(table.columns)}
    text_exprs = (
        f"if(size(fields) = {len(data_types)}, {unquote_field(f'fields[{positions[name]}]')}, NULL) AS text_{name}"
        for name in columns
    )
    cast_exprs = (
        f"{cast_field(f'text_{name}', data_types[name], round_times)} AS {name}"
        for name in columns
    )
    failure_cases = " ".join(
        f"WHEN text_{name} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name in columns
    )
    passthrough_cols = (name for name in records.columns if name != "column_name")
    return (
        records.selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *passthrough_cols,
            *columns,
            f"coalesce(column_name, CASE {failure_cases} END) AS column_name",
        )
    )


def _add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression.

    This makes Spark start a new method in the generated code. It also stops later filters from being pushed down into
    the parsing, which they would repeat for every column.
    """
    return df.selectExpr("inline(array(struct(*)))")


def malformed(records: DataFrame) -> DataFrame:
    """Return the location, error details and raw text of each malformed record."""
    columns = (
        "export_id",
        "file_name",
        "line_no",
        "problem",
        "column_name",
        "line_text",
    )
    return records.where("problem IS NOT NULL").selectExpr(*columns)


def require_well_formed(records: DataFrame) -> None:
    """Raise `MalformedCsvError` for the first malformed record, if there is one."""
    if first := malformed(records).orderBy("export_id", "line_no").first():
        reason = (
            f"{first.column_name} doesn't fit its type"
            if first.column_name
            else "broken quoting or field count"
        )
        raise MalformedCsvError(
            f"export {first.export_id}, {first.file_name}, line {first.line_no}: {reason}"
        )
