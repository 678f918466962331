"""Persist a warehouse's eight tables and its view definitions so that later sessions can query them by name in SQL."""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import create_small_df
from tillbook.schema import TABLES
from tillbook.shop import Shop
from tillbook.sources.releases import Target
from tillbook.views import VIEWS

VIEW_DEFINITIONS = "view_definitions"


def publish_shop(shop: Shop, target: Target) -> None:
    """Publish the eight tables unchanged, along with the SQL definitions of their views."""
    definitions_df = create_small_df(
        target.spark, VIEWS.items(), "name STRING, definition STRING"
    )
    target.publish(
        {name: shop[name] for name in TABLES} | {VIEW_DEFINITIONS: definitions_df}
    )


def replace_tables(target: Target, **tables: DataFrame) -> None:
    """Publish a release that replaces the given tables and carries forward the other tables and the views."""
    previous = target.current()
    with target.new_release() as release:
        release.write_all(tables)
        for name in previous.schemas.keys() - tables.keys():
            release.take_over(name, previous.schemas[name], previous.folders[name])


def open_catalog(target: Target) -> dict[str, str]:
    """Register the current tables and views in the target's session, and map each name to "table" or "view".

    Works with any report source. Falls back to the standard views if the source stores no view definitions.
    """
    release = target.latest()
    has_stored_views = release is not None and VIEW_DEFINITIONS in release.schemas
    views = (
        dict(release.read(VIEW_DEFINITIONS).collect()) if has_stored_views else VIEWS
    )
    Shop.read(target.spark, target.path).create_views(views)
    return dict.fromkeys(TABLES, "table") | dict.fromkeys(views, "view")
