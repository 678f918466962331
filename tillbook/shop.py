"""The collection of input DataFrames used by the operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import FEEDS, TABLES
from tillbook.session import warn_if_skew_undetectable
from tillbook.sources import files
from tillbook.sources.releases import Release, Target
from tillbook.views import VIEWS

DECLARED_TABLES = TABLES | FEEDS

# A warehouse is partitioned by export. These metadata tables record what was loaded and what was retained.
LOAD_REPORT = "load_report"
RETAINED_TABLES = "kept_tables"
EXPORT_FOLDER_PATTERN = r"export_id=(-?\d+)"


def get_extract_path(source: str, name: str) -> str:
    """Return the path of a table or feed under `source`, which may be a Parquet file or directory."""
    return f"{source}/shop_{name}.parquet"


class Shop:
    """A shop's tables and feeds, accessible as `shop.orders` or `shop["orders"]`.

    Tables are loaded lazily, so a job needs only the ones it reads. Primary keys are assumed non-null and unique,
    except that payments and feeds may contain duplicates. Other columns may be null, and foreign keys may be orphaned.

    For a table read from a release, `folders_of(name)` returns the Parquet directories that hold exactly its rows.
    They are immutable, so two shops that reference the same directory share its rows. For other tables it is empty.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        folders_of: Callable[[str], Sequence[str]] = lambda name: (),
    ):
        self._open_table = cache(open_table)
        self.folders_of = folders_of

    @classmethod
    def read(cls, spark: SparkSession, source: str, before: int | None = None) -> Shop:
        """Read a shop from `source`: a directory of Parquet extracts, or a target that a job published its tables to.

        Ids collide across exports, so in a multi-export warehouse select one with `<target>/export_id=<number>`. With
        `before`, a target is read from the latest release preceding that release number.
        """

        def open_table(name: str) -> DataFrame:
            if files.exists(spark, get_extract_path(source, name)):
                return spark.read.schema(DECLARED_TABLES[name].schema).parquet(
                    get_extract_path(source, name)
                )
            if name not in get_published():
                raise FileNotFoundError(
                    f"{source} has neither an extract nor a published table for {name}"
                )
            return get_published()[name].read()

        def get_table_paths(name: str) -> list[str]:
            is_published = (
                not files.exists(spark, get_extract_path(source, name))
                and name in get_published()
            )
            return get_published()[name].folders() if is_published else []

        warn_if_skew_undetectable(spark)
        get_published = cache(lambda: _get_published_tables(spark, source, before))
        return cls(open_table, get_table_paths)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Shop:
        """Create a shop from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    def replace(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables replaced, for example by streaming DataFrames."""
        return Shop(lambda name: tables[name] if name in tables else self[name])

    def has(self, name: str) -> bool:
        try:
            self[name]
        except (FileNotFoundError, KeyError):
            return False
        return True

    def create_views(self, views: Mapping[str, str] = VIEWS) -> None:
        """Register the eight tables, and the `views` defined over them, as temporary SQL views."""
        for name in TABLES:
            self[name].createOrReplaceTempView(name)
        for name, definition in views.items():
            self.orders.sparkSession.sql(definition).createOrReplaceTempView(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DECLARED_TABLES:
            raise AttributeError(f"a shop has no table or feed named {name!r}")
        return self[name]


def read_load_report(release: Release) -> list[dict]:
    """Return the load status of each export and table in a warehouse release, including retained tables."""
    report_dfs = (
        release.read(name)
        for name in (LOAD_REPORT, RETAINED_TABLES)
        if name in release.schemas
    )
    return [row.asDict() for report_df in report_dfs for row in report_df.collect()]


def is_loaded(report_row: Mapping) -> bool:
    return report_row.get("outcome", "loaded") == "loaded"


class _PublishedTable(NamedTuple):
    """A shop table in a release, restricted to one warehouse partition if `export` is set."""

    release: Release
    name: str
    export: int | None = None

    def read(self) -> DataFrame:
        df = self.release.read(self.name)
        filtered_df = (
            df if self.export is None else df.where(f"export_id = {self.export}")
        )
        return filtered_df.selectExpr(*TABLES[self.name].columns)

    def folders(self) -> list[str]:
        release, name, export_id = self
        root = files.qualify_path(release.spark, release.root)
        paths = (
            release.folders[name]
            if export_id is None
            else release.partitions(name, f"export_id={export_id}")
        )
        return [f"{root}/{path}" for path in paths]


def _get_published_tables(
    spark: SparkSession, source: str, before: int | None
) -> dict[str, _PublishedTable]:
    """Return the shop tables in a target's release. For a warehouse, return those loaded for a single export."""
    parent_dir, _, basename = source.rstrip("/").rpartition("/")
    export_match = re.fullmatch(EXPORT_FOLDER_PATTERN, basename)
    release = Target(spark, parent_dir if export_match else source).latest(before)
    if release is None:
        return {}
    if LOAD_REPORT not in release.schemas:
        return {
            name: _PublishedTable(release, name)
            for name in TABLES
            if name in release.schemas
        }
    report = read_load_report(release)
    export_ids = (
        [int(export_match[1])]
        if export_match
        else sorted({row["export_id"] for row in report})
    )
    if len(export_ids) > 1:
        choices = ", ".join(f"export_id={export_id}" for export_id in export_ids)
        raise ValueError(
            f"{source} holds several exports; add one of these to the path: {choices}"
        )
    return {
        row["table_name"]: _PublishedTable(release, row["table_name"], row["export_id"])
        for row in report
        if row["export_id"] in export_ids and is_loaded(row)
    }
