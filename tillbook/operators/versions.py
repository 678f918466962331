"""Snapshot diffs between two versions of a shop, computed without a change log."""

from pyspark.sql import DataFrame

from tillbook.distributed.differences import diff_row_counts
from tillbook.distributed.frames import union_by_name
from tillbook.functions import exprs
from tillbook.schema import TABLES, Table
from tillbook.session import run_concurrently
from tillbook.shop import Shop


def diff_shops(old: Shop, new: Shop) -> DataFrame:
    """Run `diff_tables` on all eight tables concurrently and union the results.

    Folders shared by both versions are not compared, so auditing an append or a partial refresh costs about as much as
    the write itself, regardless of warehouse size.
    """
    spark = old.orders.sparkSession

    def compare_table(name: str) -> DataFrame:
        old_paths = set(old.folders_of(name))
        new_paths = set(new.folders_of(name))
        if old_paths.isdisjoint(new_paths):
            return diff_tables(old[name], new[name], TABLES[name])
        removed, added, common = (
            spark.read.schema(new[name].schema).parquet(*sorted(paths))
            for paths in (
                old_paths - new_paths,
                new_paths - old_paths,
                old_paths & new_paths,
            )
        )
        return diff_tables(
            removed, added, TABLES[name], None if old_paths == new_paths else common
        )

    return union_by_name(run_concurrently(spark, compare_table, TABLES).values())


def diff_tables(
    old: DataFrame, new: DataFrame, table: Table, common: DataFrame | None = None
) -> DataFrame:
    """Return each key whose rows differ, marked "added", "removed" or "changed", with its old and new row counts.

    For a changed key, `changed_columns` is in schema order, and is empty if only the duplicate count changed. If a key
    has several distinct rows, the row that lost the most copies is compared with the row that gained the most. Any
    `common` rows count as part of both versions.
    """
    row_struct = f"struct({', '.join(table.columns)})"
    grouped_by_key = diff_row_counts(old, new, table.key, common).groupBy(table.key)
    agg_exprs = exprs(
        "sum(old_copies) AS old_rows",
        "sum(new_copies) AS new_rows",
        "any(old_copies <> new_copies) AS differs",
        f"max(struct(old_copies - new_copies, {row_struct} AS row)) FILTER (WHERE old_copies > 0) AS before",
        f"max(struct(new_copies - old_copies, {row_struct} AS row)) FILTER (WHERE new_copies > 0) AS after",
    )
    changed_columns = ", ".join(
        f"if(before.row.{name} <=> after.row.{name}, NULL, '{name}')"
        for name in table.columns
    )
    return (
        grouped_by_key.agg(*agg_exprs)
        .where("differs")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
            "old_rows",
            "new_rows",
            f"if(change = 'changed', concat_ws(',', {changed_columns}), NULL) AS changed_columns",
        )
    )
