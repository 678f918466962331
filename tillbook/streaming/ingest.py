"""Streaming ingestion of CSV files into a typed table."""

from pyspark.sql import DataFrame

from tillbook.operators.loading import own_fault
from tillbook.schema import Table
from tillbook.sources.csv_files import other_table_condition, read_text_lines
from tillbook.sources.csv_records import stage_text
from tillbook.sources.releases import Target
from tillbook.streaming.arrivals import LandingZone
from tillbook.streaming.runner import run


def ingest_csv(
    landing_zone: LandingZone, table: Table, target: Target, every: str | None = None
) -> DataFrame:
    """Append the records of every file under `landing_zone` to `table` or `quarantine`, and return the table.

    Files named after another of the shop's tables are skipped. Records that are malformed or fail row-level validation
    are quarantined with their file name, line number and raw text. Uniqueness and foreign keys are not checked, since
    a parent row may not have arrived yet.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stage_text({table.name: batch_df}, keep_text=True, by_path=True) as staged:
            records = staged[table.name].selectExpr("*", f"{own_fault(table)} AS rule")
            valid = records.where("rule IS NULL").selectExpr(
                "export_id", *table.columns
            )
            invalid = records.where("rule IS NOT NULL").selectExpr(
                "export_id", "file_name", "line_no", "line_text", "rule"
            )
            target.publish({table.name: valid, "quarantine": invalid}, batch_id)

    lines = read_text_lines(landing_zone.reader(target.spark), landing_zone.folder)
    run(
        lines.where(f"NOT {other_table_condition(table)}"),
        target,
        process_batch,
        "append",
        every,
    )
    return target.read_appended(table.name)
