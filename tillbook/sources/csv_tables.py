"""Write tables to CSV and read them back losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import Table

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, table: Table, folder: str) -> None:
    """Write the table's columns to a new folder of CSV part files. Null is an empty field; an empty string is `""`."""
    df.selectExpr(*table.columns).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read files written by `write_csv`, failing on any malformed record."""
    options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        # Unquoted empty fields are always null. A sentinel that matches no real value stops `""` being read as null.
        "nullValue": uuid.uuid4().hex,
        # This defaults to the NUL character, which the reader would then drop wherever it is adjacent to a quote.
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(table.schema).options(**CSV_OPTIONS, **options).csv(folder)
