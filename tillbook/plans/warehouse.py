"""Jobs that move the shop's tables between CSV files, the Parquet warehouse and a relational database.

The `source` of a CSV job is a directory of export files (see `sources.csv_files`), or a directory of extracts whose
`csv_lines` table holds the raw lines of such files. Each line is one record by default. With `multiline`, and in
Tillbook's own exports, a quoted field in a file may span multiple lines.
"""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.frames import create_small_df, union_by_name
from tillbook.functions.money import amount, total
from tillbook.operators import (
    changes,
    extracts,
    inserts,
    loading,
    quality,
    revenue,
    versions,
)
from tillbook.operators.facts import COMPLETED, order_balances
from tillbook.schema import ORDERS, TABLES, get_table
from tillbook.session import run_concurrently
from tillbook.shop import LOAD_REPORT, Shop
from tillbook.sources import catalog, csv_records, csv_tables, files, warehouse
from tillbook.sources.csv_files import FILE_NAMES
from tillbook.sources.csv_records import EXPORT_KEY, Exports
from tillbook.sources.database import Database, rehearsal_database
from tillbook.sources.releases import Target
from tillbook.sources.workspace import frees_scratch
from tillbook.views import NET_REVENUE_VIEW

DATABASE_SETTINGS = "spark.tillbook.database"

log = logging.getLogger(__name__)


def load_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    all_or_nothing: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite each CSV export's warehouse data, stopping that export at the first table that violates the schema.

    An export missing any of the eight files is skipped and retains its existing data. With `all_or_nothing`, any error
    raises `IncompleteLoadError` and leaves the target unchanged. Nanosecond timestamps are rounded to microseconds.
    Returns the outcome per export and table, and registers the SQL view `v_order_net_revenue` over the fully loaded
    exports. The target can be used as the source of any report.
    """
    exports = replace(
        Exports.from_files(spark, source, multiline=multiline), round_times=True
    )
    release = warehouse.load_strictly(exports, Target(spark, target), all_or_nothing)
    revenue.define_net_revenue_view(warehouse.complete_exports(release), EXPORT_KEY)
    return release.read(LOAD_REPORT)


def load_warehouse_with_quarantine(
    spark: SparkSession, source: str, target: str | None = None, multiline: bool = False
) -> DataFrame:
    """Overwrite the warehouse with the valid CSV records, and quarantine the rest with a rejection reason.

    Rejections cascade to dependent records. Returns record counts by outcome for each export and table.
    """
    exports = Exports.read(spark, source, multiline)
    return warehouse.load_with_quarantine(exports, Target(spark, target)).read(
        LOAD_REPORT
    )


@frees_scratch
def warehouse_restore(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restore a warehouse, row for row, from a CSV export of all eight tables, such as one from `export_warehouse`.

    Constraints are not validated. Records that don't match their table's schema are stored in `malformed`. Returns
    each restored table's row count, line break count and maximum id.
    """
    exports = Exports.from_files(spark, source, multiline=True)
    return warehouse.restore(exports, Target(spark, target)).read("restore_report")


def build_warehouse_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Persist the eight tables and the net revenue view for later SQL sessions, and merge the change log into orders.

    Queries the catalog from a new session and returns each object's row count, plus the view's net revenue for
    completed orders. The `sql` command opens the target the same way, and any report can use it as a source.
    """
    shop = Shop.read(spark, source)
    store = Target(spark, target)
    catalog.publish_shop(shop, store)
    merged_df = changes.merge_orders(store.read("orders"), shop.order_changes)
    catalog.replace_tables(store, orders=merged_df.selectExpr(*ORDERS.columns))

    session = spark.newSession()
    revenue_exprs = {NET_REVENUE_VIEW: total(f"if({COMPLETED}, net_revenue, NULL)")}
    summary_df = session.sql(
        " UNION ALL ".join(
            f"SELECT '{name}', '{kind}', count(*), {revenue_exprs.get(name, amount('NULL'))} FROM {name}"
            for name, kind in catalog.open_catalog(Target(session, store.path)).items()
        )
    )
    schema = (
        "object_name STRING, kind STRING, row_count BIGINT, net_revenue DECIMAL(38, 2)"
    )
    return create_small_df(spark, summary_df.collect(), schema)


@frees_scratch
def warehouse_diff(
    spark: SparkSession, source: str, old: str | None = None, target: str | None = None
) -> DataFrame:
    """Publish `differences`: the ids whose rows were added, removed or changed from the `old` warehouse to `source`.

    Without `old`, the source's current release is compared with the previous one to audit the last refresh. Any two
    report sources can be compared, and neither is modified. Shared directories are skipped, and matching id ranges
    are not shuffled.
    """
    store = Target(spark, target)
    if files.qualify_path(spark, store.path) in {
        files.qualify_path(spark, path) for path in (source, old or source)
    }:
        raise ValueError(
            "the differences need a target of their own, as they would replace the warehouse"
        )
    old_shop = (
        Shop.read(spark, old)
        if old
        else Shop.read(spark, source, Target(spark, source).current().number)
    )
    diff_df = versions.diff_shops(old_shop, Shop.read(spark, source))
    return store.publish({"differences": diff_df}).read("differences")


@frees_scratch
def warehouse_order_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    order_list: str | None = None,
) -> DataFrame:
    """Publish a subset of orders, with all their parent and child rows, as a warehouse that any report can read.

    `order_list` is a Parquet table of any size with an `order_id` column; it defaults to the source's return requests.
    Returns the `contents` manifest: each copied id with its role and row count. A rerun overwrites the extract.
    """
    shop = Shop.read(spark, source)
    extract = extracts.build_order_extract(
        shop, spark.read.parquet(order_list) if order_list else shop.return_requests
    )
    tables = extracts.union_extract_tables(extract) | {
        "contents": extracts.build_extract_manifest(extract)
    }
    return Target(spark, target).publish(tables).read("contents")


def csv_to_kpi_monthly(
    spark: SparkSession, source: str, target: str | None = None, multiline: bool = False
) -> DataFrame:
    """Load the CSV exports into `<target>/warehouse` in strict mode, and publish monthly KPIs to `<target>/report`.

    Only fully loaded exports are reported. The others are logged and listed in the `left_out` table.
    """
    store = Target(spark, target)
    release = warehouse.load_strictly(
        Exports.read(spark, source, multiline), store / "warehouse"
    )
    excluded_df = release.read(LOAD_REPORT).where("outcome IN ('missing', 'failed')")
    for row in excluded_df.collect():
        log.warning(
            "export %d is left out: %s %s", row.export_id, row.table_name, row.outcome
        )
    kpis_df = revenue.monthly_totals(
        order_balances(warehouse.complete_exports(release), EXPORT_KEY), EXPORT_KEY
    )
    kpis_df = kpis_df.join(excluded_df, "export_id", "left_anti")
    return (
        (store / "report")
        .publish({"kpi_monthly": kpis_df, "left_out": excluded_df})
        .read("kpi_monthly")
    )


def load_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "products",
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Publish one table's CSV records as typed rows, and unparseable ones as `malformed`, without constraint checks.

    In strict mode a malformed record raises `MalformedCsvError` instead, and nothing is published.
    """
    table_def = get_table(table)
    with Exports.from_files(spark, source, table_def, multiline).staged(
        [table]
    ) as records:
        if strict:
            csv_records.require_well_formed(records[table])
        parsed_df = (
            records[table]
            .where("problem IS NULL")
            .selectExpr(*EXPORT_KEY, *table_def.columns)
        )
        release = Target(spark, target).publish(
            {table: parsed_df, "malformed": csv_records.malformed(records[table])}
        )
    return release.read(table)


def csv_reject_report(
    spark: SparkSession, source: str, multiline: bool = False
) -> DataFrame:
    """List every malformed CSV record with its file, line and error, for reporting back to the data producer."""
    return Exports.read(spark, source, multiline).malformed()


def export_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the eight tables losslessly as CSV directories, then read them back and return their control totals."""
    exported_dfs = _export_tables(spark, source, target, TABLES)
    return union_by_name(
        quality.control_totals(exported_dfs[name], table)
        for name, table in TABLES.items()
    )


def export_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "customers",
) -> DataFrame:
    """Export one table as a CSV directory, and return the rows read back from the files."""
    return _export_tables(spark, source, target, [get_table(table).name])[table]


def rejected_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed extract rows that a database enforcing the schema's constraints would reject, with reasons."""
    return loading.screen_shop(Shop.read(spark, source))[1]


@frees_scratch
def database_publish(
    spark: SparkSession,
    source: str,
    url: str | None = None,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the eight tables in a PostgreSQL or Derby database, and advance its id sequences past all used ids.

    The JDBC `url` defaults to the `spark.tillbook.database.url` setting; credentials come from `.user` and `.password`.
    Without a URL, the job does a dry run on a temporary embedded database. The database enforces the schema's
    constraints, so `rejected_rows` are excluded and published in full to `target` as `rejected_<table>`, with reasons.
    In strict mode any rejected row raises `IncompleteLoadError` instead, and the database is left unchanged. Returns
    each table's published and rejected row counts and its next id.
    """
    shop = Shop.read(spark, source)
    valid_tables, rejected_df = loading.screen_shop(shop)
    Target(spark, target).publish(
        {
            f"rejected_{name}": loading.with_contents(rejected_df, shop, name)
            for name in TABLES
        }
    )
    rejected_counts = dict(rejected_df.groupBy("table_name").count().collect())
    if strict and rejected_counts:
        raise warehouse.IncompleteLoadError(
            f"rows break the schema's rules: {dict(sorted(rejected_counts.items()))}"
        )
    # Keep the ids of rejected rows reserved, so the rows can be inserted once they are fixed.
    next_ids = {
        row.table_name: row.next_id for row in inserts.key_high_water(shop).collect()
    }
    with _connect_database(spark, url) as database:
        database.replace_shop(valid_tables, next_ids)
        report = [
            (
                name,
                database.row_count(name),
                rejected_counts.get(name, 0),
                next_ids[name],
            )
            for name in TABLES
        ]
    return create_small_df(
        spark,
        report,
        "table_name STRING, published_rows BIGINT, rejected_rows BIGINT, next_id BIGINT",
    )


def extract_database(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the eight tables from the database at JDBC URL `source` into a warehouse that the reports can read.

    Uses the same credentials as `database_publish` and never writes to the database. Returns the copy's control totals.
    """
    database = Database(spark, source, _get_credentials(spark))
    release = Target(spark, target).publish(
        run_concurrently(spark, lambda name: database.read(TABLES[name]), TABLES)
    )
    return union_by_name(
        quality.extent_totals(release.read(name), table)
        for name, table in TABLES.items()
    )


def _export_tables(
    spark: SparkSession, source: str, target: str | None, names: Collection[str]
) -> Mapping[str, DataFrame]:
    shop = Shop.read(spark, source)
    with Target(spark, target).new_release() as release:

        def export_table(name: str) -> DataFrame:
            path = release.path_of(FILE_NAMES[name])
            csv_tables.write_csv(shop[name], TABLES[name], path)
            return csv_tables.read_csv(spark, TABLES[name], path)

        return run_concurrently(spark, export_table, names)


def _get_credentials(spark: SparkSession) -> dict[str, str]:
    settings = {
        name: spark.conf.get(f"{DATABASE_SETTINGS}.{name}", None)
        for name in ("user", "password")
    }
    return {name: value for name, value in settings.items() if value}


@contextmanager
def _connect_database(spark: SparkSession, url: str | None) -> Iterator[Database]:
    if url := url or spark.conf.get(f"{DATABASE_SETTINGS}.url", None):
        yield Database(spark, url, _get_credentials(spark))
    else:
        log.warning(
            "%s.url is not set; rehearsing on an embedded database", DATABASE_SETTINGS
        )
        with rehearsal_database(spark) as database:
            yield database
