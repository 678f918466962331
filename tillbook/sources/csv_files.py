"""Discover storefront CSV exports and read their LF- or CRLF-terminated lines in parallel.

An export is a folder with the files `customers.csv` to `return_items.csv`, each starting with a header. A large file
may instead be a folder of the same name whose part files each start with the header. Multiple exports can be stored in
sibling folders named `export_id=<number>`.
"""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.schema import CSV_LINES, TABLES, Table
from tillbook.shop import EXPORT_FOLDER_PATTERN, Shop, get_extract_path
from tillbook.sources import files
from tillbook.sources.releases import Target

DEFAULT_EXPORT_ID = 1
MIN_LINES_PER_PART = 5_000
MAX_LINES_PER_PART = 1_000_000
FILE_NAMES = {name: f"{name}.csv" for name in TABLES}

_TABLE_FILE_PATTERN = rf"(?:file_name=)?({'|'.join(TABLES)})\.csv"

# An archived line is always a single record, so embedded line breaks are escaped in unpacked files. The escape
# character is a code point that Unicode reserves for internal use.
_ESCAPE = r"\uFFFF"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", r"\n": f"{_ESCAPE}n", r"\r": f"{_ESCAPE}r"}


def read_archive(
    spark: SparkSession, source: str, table: Table | None = None
) -> DataFrame | None:
    """Read the archived CSV lines in an extract folder, optionally for one `table`. Return None without an archive."""
    if not files.exists(spark, get_extract_path(source, CSV_LINES.name)):
        return None
    archive = Shop.read(spark, source).csv_lines
    return (
        archive.where(f"file_name = '{FILE_NAMES[table.name]}'") if table else archive
    )


def unpack(archive: DataFrame, folder: str, lines_per_part: int | None = None) -> None:
    """Write archived CSV lines out as export folders.

    Files are split into parts so that large ones can be processed in parallel. Each part starts with a header of its
    table's column names.
    """
    if lines_per_part is None:
        target_lines = archive.count() // (
            2 * archive.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(max(target_lines, MIN_LINES_PER_PART), MAX_LINES_PER_PART)
    header_entries = ", ".join(
        f"'{FILE_NAMES[name]}', '{','.join(table.columns)}'"
        for name, table in TABLES.items()
    )
    header_expr = f"coalesce(map({header_entries})[file_name], '')"
    partition_cols = ["export_id", "file_name", "part"]
    lines = archive.selectExpr(
        "*", f"lpad(greatest(line_no - 1, 0) div {lines_per_part:d}, 10, '0') AS part"
    )
    headers = (
        lines.selectExpr(*partition_cols)
        .distinct()
        .selectExpr("*", "NULL AS line_no", f"{header_expr} AS line_text")
    )
    escaped_expr = "line_text"
    for character, escape_sequence in _ESCAPE_SEQUENCES.items():
        escaped_expr = f"replace({escaped_expr}, '{character}', '{escape_sequence}')"
    (
        lines.where("line_no <> 1")
        .selectExpr(*partition_cols, "line_no", f"{escaped_expr} AS line_text")
        .unionByName(headers)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(folder, lineSep="\n")
    )


def find_exports(spark: SparkSession, folder: str) -> dict[int, dict[str, str]]:
    """Return the paths of the non-empty table files in a folder, keyed by export id and table name.

    If CSV files have been published to the folder, its current release is searched.
    """
    if release := Target(spark, folder).latest():
        folder = release.path

    def find_table_files(export_path: str) -> dict[str, str]:
        matches = (
            re.fullmatch(_TABLE_FILE_PATTERN, name)
            for name in files.list_names(spark, export_path)
        )
        paths = {match[1]: f"{export_path}/{match[0]}" for match in matches if match}
        return {name: path for name, path in paths.items() if files.size(spark, path)}

    if single_export := find_table_files(folder):
        return {DEFAULT_EXPORT_ID: single_export}
    matches = (
        re.fullmatch(EXPORT_FOLDER_PATTERN, name)
        for name in files.list_names(spark, folder)
    )
    return {
        int(match[1]): find_table_files(f"{folder}/{match[0]}")
        for match in matches
        if match
    }


def other_table_condition(table: Table) -> str:
    """Build a SQL predicate on `path` that matches files, or folders of part files, named after a different table."""
    return rf"(regexp_extract(path, r'.*/{_TABLE_FILE_PATTERN}(?:/|$)') NOT IN ('', '{table.name}'))"


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read each line as `value`, with its file's `path` and the `start` offset of its input split."""
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path", "_metadata.file_block_start AS start", "value"
    )


def record_text_expr() -> str:
    """Build a SQL expression that strips the trailing CR from `value` and reverses the escaping done by `unpack`."""
    stripped_expr = unescaped_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        unescaped_expr = (
            f"replace({unescaped_expr}, '{escape_sequence}', '{character}')"
        )
    return f"if(contains(value, '{_ESCAPE}') AND contains(path, '/file_name='), {unescaped_expr}, {stripped_expr})"
