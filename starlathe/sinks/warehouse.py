"""A database of Parquet tables that supports overwrites and upserts without transactions.

Each write creates a new table version; see :mod:`starlathe.sinks.versions`. Catalog entries are external tables that
point to the current version, or merge-on-read views while upserted changes are awaiting compaction.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe import folders
from starlathe.operators.merge import upsert_rows
from starlathe.operators.quality import require_rows
from starlathe.operators.rejects import REJECT_COLUMNS
from starlathe.operators.rows import union_by_name
from starlathe.schemas import conform_to_schema, to_ddl, create_empty_df, quoted
from starlathe.session import run_concurrently, get_storage_partitions
from starlathe.sinks.namespace import Namespace, PartitionSpec
from starlathe.sinks.table import (
    ACCEPTED,
    DELETED_COLUMN,
    LOCATED,
    REJECTED,
    Table,
    compute_bucket_id,
)
from starlathe.sinks.versions import Version, VersionStore
from starlathe.sources.lines import LINEAGE_COLUMNS, Files, locate_rejects

# Maximum number of change sets that are merged on read before the table is compacted.
MAX_PENDING_CHANGES = 32

_DEFINITION_FILE = "_table.json"


@dataclass(frozen=True)
class StagedVersion:
    """A table version that has been written but is not yet visible to readers."""

    table: Table
    version: Version


class Warehouse:
    """The tables stored under ``root``, registered in the SQL database ``name``, which is created if it doesn't exist.

    New bucketed tables get ``buckets`` buckets; on a cluster, the default is one per shuffle partition. Old versions
    stay on disk. With ``expire``, a long-running writer deletes its own versions one write after they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        buckets: int | None = None,
        expire: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.root = folders.qualify_path(spark, root)
        self.buckets = buckets or get_storage_partitions(spark)
        self._expire = expire
        self._versions = VersionStore(spark, self.root)
        self._namespace = Namespace(spark, name, self.root)
        self._namespace.create()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        return cls(
            spark,
            f"{label}_{uuid.uuid4().hex[:12]}",
            folders.create_scratch_dir(spark, label),
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the existing warehouse at ``root`` without modifying any files."""
        if not folders.exists(spark, root):
            raise FileNotFoundError(f"There is no warehouse at {root}.")
        return cls(
            spark,
            f"stored_{hashlib.sha256(folders.qualify_path(spark, root).encode()).hexdigest()[:12]}",
            root,
        )

    def tables(self) -> dict[str, Table]:
        """Return the definition of each stored table as of its last write, keyed by name."""
        versions_by_table = {
            name: self._versions.current(name)
            for name in folders.list_names(self.spark, self.root)
        }
        return {
            name: Table.from_json(
                folders.read_text(
                    self.spark,
                    f"{self._versions.folder(name, versions[0])}/{_DEFINITION_FILE}",
                )
            )
            for name, versions in versions_by_table.items()
            if versions
        }

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables, and register all the given tables in the catalog."""
        for table in tables:
            if self._versions.current(table.name):
                self._register(table)
            else:
                self.truncate(table)

    def truncate(self, table: Table) -> None:
        """Publish an empty version of the table, creating the table if needed."""
        self.publish(
            self._complete(table, self._versions.begin(table.name, self.buckets))
        )

    def drop(self) -> None:
        """Drop the database and its tables from the catalog without deleting their files."""
        self._namespace.drop()

    def reset(self, tables: Iterable[Table] = ()) -> None:
        """Drop and recreate the database, then create the given tables with no rows."""
        self._namespace.drop()
        self._namespace.create()
        for table in tables:
            self.truncate(table)

    def draft(
        self, table: Table, rows: DataFrame, source: Files | None = None
    ) -> StagedVersion:
        """Stage a new version of a table without publishing it. ``rows`` may read from the same table.

        A table loaded ``from_lines`` requires ``source`` to resolve the source file of each rejected line.
        """
        version = self._versions.begin(table.name, self.buckets)
        folder = self._versions.folder(table.name, version)
        writer = table.writer(rows, version.buckets)
        if table.bucket_by:
            self._namespace.save_bucketed(writer, table, folder)
        else:
            writer.mode("append").save(folder)
        if table.from_lines and folders.exists(self.spark, f"{folder}/{REJECTED}"):
            written_df = self.spark.read.schema(
                to_ddl(LINEAGE_COLUMNS | REJECT_COLUMNS)
            ).parquet(folder)
            locate_rejects(written_df, source).write.parquet(f"{folder}/{LOCATED}")
        return self._complete(table, version)

    def preview(self, staged: StagedVersion) -> DataFrame:
        """Read the rows of a staged version."""
        return self._read_files(
            staged.table, self._rows_folder(staged.table, staged.version)
        )

    def publish(self, *staged_versions: StagedVersion, checked: bool = False) -> None:
        """Make staged versions visible to readers. With ``checked``, raise and publish nothing if any is empty."""
        if checked:
            require_rows(
                {staged.table.name: self.preview(staged) for staged in staged_versions}
            )
        for staged in staged_versions:
            if self._expire:
                self._versions.expire(staged.table.name)
            self._versions.publish(staged.table.name, staged.version)
        run_concurrently(
            self.spark,
            *(partial(self._register, staged.table) for staged in staged_versions),
        )

    def replace(
        self, table: Table, rows: DataFrame, source: Files | None = None
    ) -> DataFrame:
        """Stage a new version with :meth:`draft`, publish it, and return the stored table."""
        self.publish(self.draft(table, rows, source))
        return self._read(table)

    def replace_checked(self, table: Table, rows: DataFrame) -> DataFrame:
        """Create, load and validate a table atomically. An empty load fails and leaves the table unchanged."""
        self.publish(self.draft(table, rows), checked=True)
        return self._read(table)

    def draft_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> list[StagedVersion]:
        """Stage several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.draft, table, df) for table, df in dfs_by_table.items()),
        )

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several independent tables. If any write fails, none is published."""
        self.publish(*self.draft_all(dfs_by_table))

    def upsert(
        self, table: Table, changes_df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``changes_df`` by key and delete the keys in ``deleted``.

        Keys must be unique and non-null. Only the changes are written, and they are merged on read until
        :meth:`compact` runs, so a failed upsert leaves the previous table readable. A table that is missing, is empty
        or keeps rejected rows is overwritten in full instead.
        """
        versions = self._versions.current(table.name)
        if (
            not versions
            or not self._read_files(
                table, self._rows_folder(table, versions[0])
            ).inputFiles()
        ):
            self.replace(table, changes_df)
        elif table.keeps_rejects:
            merged_df = upsert_rows(self.read(table), changes_df, table.key)
            self.replace(
                table,
                (
                    merged_df
                    if deleted is None
                    else merged_df.join(deleted, list(table.key), "left_anti")
                ),
            )
        else:
            change_dfs = [changes_df.withColumn(DELETED_COLUMN, F.lit(False))]
            change_dfs += (
                []
                if deleted is None
                else [deleted.select(*table.key, F.lit(True).alias(DELETED_COLUMN))]
            )
            version = self._versions.begin(table.name, buckets=0)
            sorted_df = conform_to_schema(
                union_by_name(change_dfs), {**table.columns, DELETED_COLUMN: "boolean"}
            ).sortWithinPartitions(*table.key)
            sorted_df.write.mode("append").parquet(
                self._versions.folder(table.name, version)
            )
            self.publish(StagedVersion(table, version))
            if len(versions) >= MAX_PENDING_CHANGES:
                self.compact(table)

    def compact(self, table: Table) -> None:
        """Merge any pending changes into a new base version, restoring the table's declared layout."""
        if len(self._existing(table)) > 1:
            self.replace(table, self.read(table))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table without modifying its existing files."""
        self._change_in_place(table, rows, "append")
        self._register(table)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[PartitionSpec] | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite). This is idempotent.

        Pass the ``partitions`` that may be affected to avoid listing the whole table when updating the catalog.
        """
        if not table.partition_by:
            raise ValueError(f"Table {table.name} has no partitions.")
        version = self._change_in_place(table, rows, "overwrite")
        if partitions is None:
            self._register(table)
            return
        for output_table, folder in self._parts(table, version).items():
            existing_partitions = [
                spec
                for spec in partitions
                if folders.exists(self.spark, _build_partition_path(folder, spec))
            ]
            self._namespace.add_partitions(output_table, existing_partitions)

    def truncate_partition(self, table: Table, **partition: int) -> None:
        """Remove all rows from one partition."""
        folder = self._rows_folder(table, self._existing(table)[0])
        empty_df = create_empty_df(self.spark, table.columns).drop(*table.partition_by)
        ordered_spec = {name: partition[name] for name in table.partition_by}
        empty_df.write.mode("overwrite").parquet(
            _build_partition_path(folder, ordered_spec)
        )
        self._register(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version. The result stays pinned to that version if the table is replaced."""
        if table.bucket_by or len(self._existing(table)) > 1:
            self._register(table)
        return self._read(table)

    def read_with_files(self, table: Table) -> DataFrame:
        """Read a table loaded ``from_lines``, including each row's source ``file_path``."""
        folder = self._rows_folder(table, self._existing(table)[0])
        return self.spark.read.schema(
            to_ddl({**table.columns, "file_path": "string"})
        ).parquet(folder)

    def read_partitions(
        self, table: Table, partitions: Iterable[PartitionSpec]
    ) -> DataFrame:
        """Read the partitions with the given values for the leading partition columns, without listing any others."""
        folder = self._rows_folder(table, self._existing(table)[0])
        existing_paths = [
            path
            for spec in partitions
            if folders.exists(self.spark, path := _build_partition_path(folder, spec))
        ]
        if not existing_paths:
            return create_empty_df(self.spark, table.columns)
        return (
            self.spark.read.schema(to_ddl(table.columns))
            .option("basePath", folder)
            .parquet(*existing_paths)
        )

    def rejects(self, table: Table) -> DataFrame:
        """Read the rows that were rejected when the table was loaded."""
        _, (rejects_table, folder) = self._parts(
            table, self._existing(table)[0]
        ).items()
        return self._read_files(rejects_table, folder)

    def lookup(self, table: Table, **key: object) -> DataFrame:
        """Return the rows matching the given values, sorted by key. Every ``bucket_by`` column requires a value.

        Only one bucket's files are read, unless changes are pending. They are selected by file name, because Spark's
        built-in bucket pruning would assign the whole bucket to a single task.
        """
        if missing_columns := [name for name in table.bucket_by if name not in key]:
            raise ValueError(
                f"A lookup in {table.name} needs a value for {', '.join(missing_columns)}."
            )
        version, *pending = self._existing(table)
        if pending or not table.bucket_by:
            return table.with_values(self.read(table), key)
        bucket_values = [
            F.lit(key[name]).cast(table.columns[name]) for name in table.bucket_by
        ]
        bucket_id = compute_bucket_id(bucket_values, version.buckets)
        in_bucket = F.col("_metadata.file_name").contains(
            F.format_string("_%05d.", bucket_id)
        )
        return table.with_values(
            self._read_files(table, self._rows_folder(table, version)).where(in_bucket),
            key,
        )

    def sql(self, query: str) -> DataFrame:
        """Run a query that references the stored tables, or their rejects tables, by unqualified name.

        The query is wrapped in a subquery, which makes it read-only.
        """
        tokens = set(re.findall(r"\w+", query.lower()))
        dfs_by_name = {}
        for table in self.tables().values():
            if table.name.lower() in tokens:
                dfs_by_name[table.name] = self.read(table)
            if table.keeps_rejects and table.rejects.name.lower() in tokens:
                dfs_by_name[table.rejects.name] = self.rejects(table)
        dfs_by_placeholder = {
            f"table_{index}": df for index, df in enumerate(dfs_by_name.values())
        }
        ctes = [
            f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(dfs_by_name, dfs_by_placeholder)
        ]
        body = query.strip().removesuffix(";")
        if not dfs_by_placeholder:
            return self.spark.sql(f"({body}\n)")
        return self.spark.sql(
            f"WITH {', '.join(ctes)} ({body.replace('{', '{{').replace('}', '}}')}\n)",
            **dfs_by_placeholder,
        )

    def checkpoint_folder(self, table: Table) -> str:
        """Return the streaming checkpoint location, kept in the table's folder so both are moved or reset together."""
        return f"{self.root}/{table.name}/_checkpoint"

    def superseded_folders(self, table: Table) -> list[str]:
        """List the folders of superseded versions and earlier failed writes, for cleanup by a retention policy."""
        return [
            self._versions.folder(table.name, version)
            for version in self._versions.superseded(table.name)
        ]

    def _change_in_place(self, table: Table, rows: DataFrame, mode: str) -> Version:
        if table.bucket_by:
            raise ValueError(
                f"Table {table.name} is bucketed and can only be replaced whole."
            )
        self.compact(table)
        (version,) = self._existing(table)
        writer = (
            table.writer(rows, version.buckets)
            .mode(mode)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.save(self._versions.folder(table.name, version))
        return version

    def _complete(self, table: Table, version: Version) -> StagedVersion:
        for folder in self._parts(table, version).values():
            folders.make_folder(self.spark, folder)
        folders.write_text(
            self.spark,
            f"{self._versions.folder(table.name, version)}/{_DEFINITION_FILE}",
            table.to_json(),
        )
        return StagedVersion(table, version)

    def _register(self, table: Table) -> None:
        version, *pending = self._existing(table)
        if pending:
            changes_glob = f"{self.root}/{table.name}/{{{','.join(map(str, pending))}}}"
            self._namespace.define_view(
                table,
                table.merge_query(self._rows_folder(table, version), changes_glob),
            )
            return
        for output_table, folder in self._parts(table, version).items():
            self._namespace.point(output_table, folder, version.buckets)

    def _read(self, table: Table) -> DataFrame:
        """Read the table, using the catalog for bucketing or pending changes, which Spark cannot see otherwise."""
        version, *pending = self._existing(table)
        if table.bucket_by or pending:
            return self._namespace.read(table)
        return self._read_files(table, self._rows_folder(table, version))

    def _read_files(self, table: Table, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(table.columns))
            .parquet(folder)
            .select(*table.columns)
        )

    def _existing(self, table: Table) -> list[Version]:
        if versions := self._versions.current(table.name):
            return versions
        raise LookupError(f"Table {table.name} has not been created under {self.root}.")

    def _rows_folder(self, table: Table, version: Version) -> str:
        return self._parts(table, version)[table]

    def _parts(self, table: Table, version: Version) -> dict[Table, str]:
        """Map the table and its rejects table, if any, to their folders."""
        folder = self._versions.folder(table.name, version)
        if not table.keeps_rejects:
            return {table: folder}
        return {
            table: f"{folder}/{ACCEPTED}",
            table.rejects: f"{folder}/{LOCATED if table.from_lines else REJECTED}",
        }


def _build_partition_path(folder: str, partition: PartitionSpec) -> str:
    return "/".join(
        [folder, *(f"{name}={value:d}" for name, value in partition.items())]
    )
