"""Extract a subset of orders and their related rows as a standalone shop, preserving referential integrity."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import KeyFilter
from tillbook.functions import exprs
from tillbook.schema import TABLES
from tillbook.shop import Shop
from tillbook.sources.workspace import materialize, materialize_all

# Child tables whose rows are extracted with their owning parent, mapped to the foreign key to that parent.
PARENT_KEY_COLUMNS = {
    "order_items": "order_id",
    "payments": "order_id",
    "returns": "order_id",
    "return_items": "return_id",
}

# Selected rows, keyed by table name and then by role.
Extract = Mapping[str, Mapping[str, DataFrame]]


def build_order_extract(shop: Shop, order_ids: DataFrame) -> Extract:
    """Select the requested orders ("listed"), their child rows ("owned") and other rows they reference ("parent").

    `order_ids` should be a stored table. Foreign keys are followed transitively, without including a parent's other
    children. Rows are unchanged and duplicates are preserved. Unknown and null ids select nothing. Regardless of the
    number of ids, all or nearly all unrelated rows are filtered out at each table's scan; see `KeyFilter`.
    """
    extract: dict[str, dict[str, DataFrame]] = {name: {} for name in TABLES}
    extract["orders"]["listed"] = materialize(
        KeyFilter(order_ids, "order_id").only(shop.orders)
    )

    order_filter = KeyFilter(extract["orders"]["listed"], "order_id")
    child_tables = [
        name for name, column in PARENT_KEY_COLUMNS.items() if column == "order_id"
    ]
    for name, df in zip(
        child_tables,
        materialize_all(*(order_filter.only(shop[name]) for name in child_tables)),
        strict=True,
    ):
        extract[name]["owned"] = df
    return_filter = KeyFilter(extract["returns"]["owned"], "return_id")
    extract["return_items"]["owned"] = materialize(
        return_filter.only(shop.return_items)
    )

    # Visit children first, so that all rows referencing a table are selected before that table is processed.
    for name, table in reversed(TABLES.items()):
        if references := list(_referenced_ids(name, extract)):
            missing_ids = union_by_name(references).distinct()
            for df in extract[name].values():
                missing_ids = missing_ids.join(df, table.key, "left_anti")
            extract[name]["parent"] = materialize(
                KeyFilter(materialize(missing_ids), table.key).only(shop[name])
            )
    return extract


def union_extract_tables(extract: Extract) -> dict[str, DataFrame]:
    return {
        name: union_by_name(dfs_by_role.values())
        for name, dfs_by_role in extract.items()
    }


def build_extract_manifest(extract: Extract) -> DataFrame:
    """List each extracted `row_id` by table, with its `role` and `row_count`."""
    ids = union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{TABLES[name].key} AS row_id",
            f"'{role}' AS role",
        )
        for name, dfs_by_role in extract.items()
        for role, df in dfs_by_role.items()
    )
    return ids.groupBy(*ids.columns).agg(*exprs("count(*) AS row_count"))


def _referenced_ids(parent_table: str, extract: Extract) -> Iterator[DataFrame]:
    """Yield the extract's foreign keys to `parent_table`, skipping the owners of "owned" rows, which are already selected."""
    for name, dfs_by_role in extract.items():
        for column in (
            column
            for column, referenced_table in TABLES[name].parents.items()
            if referenced_table == parent_table
        ):
            is_owner_key = PARENT_KEY_COLUMNS.get(name) == column
            yield from (
                df.selectExpr(column)
                for role, df in dfs_by_role.items()
                if not (is_owner_key and role == "owned")
            )
