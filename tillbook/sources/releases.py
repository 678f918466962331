"""Publish a job's tables atomically, so that readers see either all of a run's output or none of it.

Every run writes to a new folder, `<target>/release-<number>-<token>/<table>`, and commits by adding a manifest. The
current tables are those in the highest-numbered folder with a manifest. An interrupted run therefore changes nothing,
a rerun replaces the last result, and a job can safely read the target it is replacing.

A release's manifest may reference folders of earlier releases instead of copying them. From number 1000 on, releases
are grouped into buckets ("shelves") of a thousand, in folders named `from-<number>`, so finding the latest stays cheap.

Nothing is overwritten or deleted. Expiring data that no current manifest references is left to storage retention.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.distributed.frames import union_by_name
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.workspace import new_scratch_path

MANIFEST = "_MANIFEST.json"
ENTRY_NAME_PATTERN = re.compile(r"release-(\d{10})-[0-9a-f]+|from-(\d{10})")
SHELF_SIZE = 1000


@dataclass(frozen=True)
class Release:
    """The tables of one run or micro-batch. `folders` maps each table to its data folders, relative to the target."""

    spark: SparkSession
    root: str
    name: str
    number: int
    schemas: dict[str, StructType] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally from only the given `folders`."""
        schema = self.schemas[name]
        paths_by_base = defaultdict(list)
        for folder in self.folders[name] if folders is None else folders:
            parent, _, basename = f"{self.root}/{folder}".rpartition("/")
            is_partition = (
                "=" in basename and basename.partition("=")[0] in schema.names
            )
            paths_by_base[parent if is_partition else None].append(
                f"{parent}/{basename}"
            )
        df = union_by_name(
            self.spark.read.schema(schema)
            .options(**{"basePath": base_path} if base_path else {})
            .parquet(*paths)
            for base_path, paths in (paths_by_base or {None: []}).items()
        )
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        df.write.parquet(self.path_of(name), partitionBy=list(partition_by) or None)
        self.take_over(name, df.schema, [f"{self.name}/{name}"])

    def take_over(self, name: str, schema: StructType, folders: Sequence[str]) -> None:
        """Register existing folders under the target as part of a table, without copying their data."""
        self.schemas[name] = schema
        self.folders.setdefault(name, []).extend(folders)

    def partitions(self, name: str, partition: str) -> list[str]:
        """Return the folders that hold one partition of a table, such as `export_id=2`."""
        candidates = (
            folder if folder.endswith(f"/{partition}") else f"{folder}/{partition}"
            for folder in self.folders[name]
        )
        return [
            folder
            for folder in candidates
            if files.exists(self.spark, f"{self.root}/{folder}")
        ]

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        run_concurrently(
            self.spark,
            lambda name: self.write(name, tables[name], partition_by),
            tables,
        )


class Target:
    """The folder that a job publishes to. Defaults to a scratch folder that lasts until the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "target")

    def __truediv__(self, name: str) -> Target:
        return Target(self.spark, f"{self.path}/{name}")

    def history(self, before: int | None = None) -> Iterator[Release]:
        """Yield the committed releases numbered below `before`, newest first, one per release number."""
        for number, attempts in self._attempts(before):
            if name := self._complete(attempts):
                release = Release(self.spark, self.path, name, number)
                for table, entry in json.loads(
                    files.read_text(self.spark, release.path_of(MANIFEST))
                ).items():
                    release.take_over(
                        table,
                        StructType.fromJson(entry),
                        entry.get("folders", [f"{name}/{table}"]),
                    )
                yield release

    def latest(self, before: int | None = None) -> Release | None:
        return next(self.history(before), None)

    def current(self) -> Release:
        release = self.latest()
        if release is None:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return release

    def read(self, name: str) -> DataFrame:
        """Read a table from the current release."""
        return self.current().read(name)

    def read_appended(self, name: str) -> DataFrame:
        """Read an append-only table to which every release has added rows.

        The release number only advances after a commit, so manifests are checked only for numbers with several attempts.
        """
        current = self.current()
        release_names = (
            attempts[0] if len(attempts) == 1 else self._complete(attempts)
            for _, attempts in self._attempts(current.number + 1)
        )
        return current.read(
            name, [f"{release_name}/{name}" for release_name in release_names]
        )

    @contextmanager
    def new_release(self, number: int | None = None) -> Iterator[Release]:
        """Yield a new release to write to, and commit it only if the block exits without an error.

        It supersedes any earlier release with the same `number`.
        """
        if number is None:
            previous = self.latest()
            number = previous.number + 1 if previous else 0
        latest_number, attempts = next(self._attempts(before=number + 1), (None, []))
        token = f"{len(attempts) if latest_number == number else 0:04x}{uuid.uuid4().hex[:8]}"
        bucket_prefix = (
            f"from-{number - number % SHELF_SIZE:010d}/" if number >= SHELF_SIZE else ""
        )
        release = Release(
            self.spark,
            self.path,
            f"{bucket_prefix}release-{number:010d}-{token}",
            number,
        )
        yield release
        manifest = {
            name: release.schemas[name].jsonValue() | {"folders": folders}
            for name, folders in release.folders.items()
        }
        files.create_text(
            self.spark, release.path_of(MANIFEST), json.dumps(manifest, sort_keys=True)
        )

    def publish(
        self, tables: Mapping[str, DataFrame], number: int | None = None
    ) -> Release:
        """Write `tables` concurrently and commit them as one release."""
        with self.new_release(number) as release:
            release.write_all(tables)
        return release

    def _attempts(
        self, before: int | None, bucket_prefix: str = ""
    ) -> Iterator[tuple[int, list[str]]]:
        """Yield each release number below `before` with its attempt folders, newest first. Lists buckets lazily."""
        matches = map(
            ENTRY_NAME_PATTERN.fullmatch,
            files.list_names(self.spark, f"{self.path}/{bucket_prefix}"),
        )
        entries = sorted(
            (
                (int(match[1] or match[2]), bucket_prefix + match[0])
                for match in matches
                if match
            ),
            reverse=True,
        )
        for number, group in groupby(entries, itemgetter(0)):
            names = [name for _, name in group]
            if before is not None and number >= before:
                continue
            if names[0].startswith(f"{bucket_prefix}from-"):
                yield from self._attempts(before, f"{names[0]}/")
            else:
                yield number, names

    def _complete(self, attempts: Sequence[str]) -> str | None:
        return next(
            (
                name
                for name in attempts
                if files.exists(self.spark, f"{self.path}/{name}/{MANIFEST}")
            ),
            None,
        )
