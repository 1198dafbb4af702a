"""Versioned table directories and the commit markers that publish them.

Spark's built-in overwrite deletes the old files first and cannot read from the table it is writing. Instead, each write
goes to a new directory and is published on completion by an empty marker file::

    <root>/<table>/<version>/part-*.parquet
    <root>/<table>/_published/<version>

A failed run leaves the previous version in place. The markers are the source of truth, so a new session can discover
its tables without a metastore. A table must have only one writer at a time.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starlathe import folders


@dataclass(frozen=True)
class Version:
    """A table version: a full snapshot with its bucket count or, if ``buckets`` is 0, changes to the prior version."""

    number: int
    buckets: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "Version":
        number, buckets, attempt = name.split("-")
        return cls(
            int(number.removeprefix("v")), int(buckets.removeprefix("b")), attempt
        )

    def __str__(self) -> str:
        return f"v{self.number:09d}-b{self.buckets}-{self.attempt}"


class VersionStore:
    """Manages the versions of the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._own = folders.PathTracker(spark)

    def folder(self, table_name: str, version: Version) -> str:
        return f"{self._root}/{table_name}/{version}"

    def current(self, table_name: str) -> list[Version]:
        """Return the latest snapshot and subsequent change sets in order, or ``[]`` if the table doesn't exist."""
        versions = []
        for name in reversed(
            folders.list_names(self._spark, f"{self._root}/{table_name}/_published")
        ):
            versions.insert(0, Version.parse(name))
            if versions[0].buckets:
                break
        return versions

    def begin(self, table_name: str, buckets: int) -> Version:
        """Allocate the next version and create its empty directory."""
        current = self.current(table_name)
        version = Version(
            current[-1].number + 1 if current else 1, buckets, uuid.uuid4().hex[:8]
        )
        self._own.make_folder(self.folder(table_name, version))
        return version

    def publish(self, table_name: str, version: Version) -> None:
        self._own.make_marker(self._marker(table_name, version))

    def superseded(self, table_name: str) -> list[Version]:
        """List obsolete versions and earlier failed attempts, which no new reader will open."""
        current = self.current(table_name)
        names = folders.list_names(self._spark, f"{self._root}/{table_name}")
        versions = [Version.parse(name) for name in names if name.startswith("v")]
        return [
            version
            for version in versions
            if current
            and version.number <= current[-1].number
            and version not in current
        ]

    def expire(self, table_name: str) -> None:
        """Delete the superseded versions created by this instance, along with their markers."""
        for version in self.superseded(table_name):
            self._own.remove(self._marker(table_name, version))
            self._own.remove(self.folder(table_name, version))

    def _marker(self, table_name: str, version: Version) -> str:
        return f"{self._root}/{table_name}/_published/{version}"
