"""Append deliveries to a stored warehouse, writing only the new rows and carrying existing data forward by reference."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.distributed.frames import (
    compute_fingerprint,
    create_small_df,
    union_by_name,
)
from tillbook.operators.bookings import HEADER_TABLES
from tillbook.operators.inserts import EMPTY_TABLE_LAST_ID
from tillbook.schema import TABLES
from tillbook.shop import Shop, read_load_report
from tillbook.sources.catalog import VIEW_DEFINITIONS
from tillbook.sources.releases import Release, Target

APPEND_REPORT = "append_report"
# Log table holding the digest of every ingested delivery and the number of the release that added it.
DELIVERIES = "deliveries"


class TableStats(NamedTuple):
    """A table's row count and maximum id (None if the table is empty)."""

    rows: int = 0
    highest: int | None = None

    @property
    def last_id(self) -> int:
        return self.highest if self.rows else EMPTY_TABLE_LAST_ID


def has_deliveries(target: Target) -> bool:
    release = target.latest()
    return release is not None and DELIVERIES in release.schemas


def append_delivery(
    feeds: Shop,
    target: Target,
    build_tables: Callable[[Shop, Mapping[str, int]], Mapping[str, DataFrame]],
) -> Release:
    """Append a delivery's checkouts and return requests to a warehouse in a single release, and return that release.

    `build_tables` receives the stored shop and each table's last id. It returns the new rows for each table,
    `refused_<table>`, and any other side outputs. The append is idempotent: if identical feeds were ingested at any
    earlier point, nothing is written and the release that added them is returned.
    """
    previous, (_, digest) = target.current(), compute_fingerprint(
        feeds.checkout_lines, feeds.return_requests
    )
    delivery_log = [previous.read(DELIVERIES)] if DELIVERIES in previous.schemas else []
    if delivery_log and (
        existing_entry := delivery_log[0].where(f"digest = '{digest}'").first()
    ):
        return target.latest(before=existing_entry.release + 1)

    shop = Shop.read(target.spark, target.path)
    table_stats = _get_previous_table_stats(previous) or _compute_table_stats(
        {name: shop[name] for name in HEADER_TABLES}
    )
    with target.new_release() as release:
        entry_df = create_small_df(
            target.spark, [(digest, release.number)], "digest STRING, release BIGINT"
        )
        tables = build_tables(
            shop, {name: stats.last_id for name, stats in table_stats.items()}
        )
        release.write_all(
            {**tables, DELIVERIES: union_by_name([*delivery_log, entry_df]).coalesce(1)}
        )
        release.write(APPEND_REPORT, _build_append_report(table_stats, release))
        _carry_forward_tables(previous, release)
    return release


def get_appended_bookings(release: Release) -> DataFrame:
    """Return the "order" and "return" bookings added by a release, each with its amount and payment or return id."""
    orders, payments, returns = (
        release.read(name, [f"{release.name}/{name}"])
        for name in ("orders", "payments", "returns")
    )
    order_payments = orders.join(
        payments.selectExpr("order_id", "payment_id"), "order_id", "left"
    )
    return union_by_name(
        [
            order_payments.selectExpr(
                "'order' AS kind",
                "order_id",
                "order_total AS amount",
                "payment_id AS new_id",
            ),
            returns.selectExpr(
                "'return' AS kind",
                "order_id",
                "refund_amount AS amount",
                "return_id AS new_id",
            ),
        ]
    )


def _carry_forward_tables(previous: Release, release: Release) -> None:
    """Reference the previous release's tables and view definitions from the new release.

    A loaded warehouse stores its single export in a partition, which is treated as a plain folder from here on.
    """
    export_ids = [row["export_id"] for row in read_load_report(previous)]
    for name, table in TABLES.items():
        folders = (
            previous.partitions(name, f"export_id={export_ids[0]}")
            if export_ids
            else previous.folders[name]
        )
        release.take_over(name, table.schema, folders)
    if VIEW_DEFINITIONS in previous.schemas:
        release.take_over(
            VIEW_DEFINITIONS,
            previous.schemas[VIEW_DEFINITIONS],
            previous.folders[VIEW_DEFINITIONS],
        )


def _get_previous_table_stats(previous: Release) -> dict[str, TableStats]:
    """Return the stats from the append report that `previous` wrote, or an empty dict if it wrote none.

    A report that was only carried forward is stale, because another job has changed the tables since.
    """
    if previous.folders.get(APPEND_REPORT) != [f"{previous.name}/{APPEND_REPORT}"]:
        return {}
    return {
        row.table_name: TableStats(row.stored_rows, row.last_id)
        for row in previous.read(APPEND_REPORT).collect()
    }


def _compute_table_stats(tables: Mapping[str, DataFrame]) -> dict[str, TableStats]:
    def aggregate_stats(name: str, df: DataFrame) -> DataFrame:
        key = TABLES[name.removeprefix("refused_")].key
        return df.selectExpr(
            f"'{name}' AS name", "count(*) AS rows", f"max({key}) AS highest"
        )

    return {
        name: TableStats(*stats)
        for name, *stats in union_by_name(
            aggregate_stats(*item) for item in tables.items()
        ).collect()
    }


def _build_append_report(
    starting_stats: Mapping[str, TableStats], release: Release
) -> DataFrame:
    written_stats = _compute_table_stats(
        {
            name: release.read(name)
            for table in HEADER_TABLES
            for name in (table, f"refused_{table}")
        }
    )

    def build_row(name: str) -> tuple:
        non_empty = [
            stats for stats in (starting_stats[name], written_stats[name]) if stats.rows
        ]
        total = TableStats(
            sum(stats.rows for stats in non_empty),
            max((stats.highest for stats in non_empty), default=None),
        )
        refused = written_stats[f"refused_{name}"]
        return (
            name,
            starting_stats[name].rows,
            written_stats[name].rows,
            refused.rows,
            total.rows,
            total.last_id,
        )

    counts_ddl = ", ".join(
        f"{metric}_rows BIGINT"
        for metric in ("starting", "appended", "refused", "stored")
    )
    return create_small_df(
        release.spark,
        map(build_row, HEADER_TABLES),
        f"table_name STRING, {counts_ddl}, last_id BIGINT",
    )
