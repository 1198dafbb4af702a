"""A warehouse's database in the Spark catalog. All its tables are external, so dropping one deletes no data."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starlathe.schemas import quoted
from starlathe.sinks.table import Table

# Comment prefix that marks the catalog entries created by this module. Other entries are never dropped.
_OWNER = "starlathe"
_STAGING_PREFIX = f"{_OWNER}_draft_of_"

# Maps leading partition columns to their values.
PartitionSpec = Mapping[str, int]


@dataclass(frozen=True)
class Namespace:
    """The catalog database ``name`` for the tables stored under ``root``."""

    spark: SparkSession
    name: str
    root: str

    def create(self) -> None:
        """Create the database if it doesn't exist. Its location is a dedicated directory that holds no data."""
        comment = f"{_OWNER} warehouse at {self.root}"
        if not self.spark.catalog.databaseExists(self.name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} "
                f"COMMENT {_to_sql_literal(comment)} LOCATION {_to_sql_literal(self.root + '/_catalog')}"
            )
        elif self.spark.catalog.getDatabase(self.name).description != comment:
            raise ValueError(
                f"Database {self.name} exists and is not the warehouse at {self.root}."
            )

    def drop(self) -> None:
        """Drop the database. Raises if it contains a table that the warehouse doesn't own."""
        for entry in self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect():
            if not entry.isTemporary and not entry.tableName.startswith(
                _STAGING_PREFIX
            ):
                self._own_entry(entry.tableName)
        self.spark.sql(f"DROP DATABASE {quoted(self.name)} CASCADE")

    def point(self, table: Table, path: str, num_buckets: int) -> None:
        """Create or update a table's catalog entry to read the files currently at ``path``.

        An unpartitioned table with an unchanged definition is relocated atomically, so it stays visible to SQL readers.
        """
        name = self._qualified(table.name)
        definition = table.definition(num_buckets)
        # Partitions have their own locations, so a partitioned table must be recreated when its path changes.
        signature = definition + (path if table.partition_by else "")
        comment = _build_table_comment(signature)
        entry = self._own_entry(table.name)

        if entry.get("comment") != comment:
            if entry:
                self.spark.sql(
                    f"DROP {'VIEW' if entry['type'] == 'VIEW' else 'TABLE'} {name}"
                )
            self.spark.sql(
                f"CREATE TABLE {name} {definition} COMMENT {_to_sql_literal(comment)} LOCATION {_to_sql_literal(path)}"
            )
        elif path not in (entry["location"], unquote(entry["location"])):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(path)}")
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)
        elif entry:
            self.spark.catalog.refreshTable(name)

    def define_view(self, table: Table, query: str) -> None:
        """Create or replace a table's catalog entry as a view over ``query``."""
        name = self._qualified(table.name)
        comment = _build_table_comment(query)
        entry = self._own_entry(table.name)
        if entry and entry["type"] != "VIEW":
            self.spark.sql(f"DROP TABLE {name}")
        if entry.get("comment") != comment:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} COMMENT {_to_sql_literal(comment)} AS {query}"
            )

    def add_partitions(self, table: Table, partitions: Sequence[PartitionSpec]) -> None:
        """Register newly written partitions in the catalog."""
        specs = (
            ", ".join(
                f"{quoted(name)} = {value:d}" for name, value in partition.items()
            )
            for partition in partitions
        )
        if clauses := " ".join(f"PARTITION ({spec})" for spec in specs):
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table.name)} ADD IF NOT EXISTS {clauses}"
            )

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self._qualified(table.name)).select(*table.columns)

    def save_bucketed(self, writer: DataFrameWriter, table: Table, path: str) -> None:
        """Write bucketed files to ``path`` through a staging table, since Spark only supports bucketing for tables."""
        staging_table = self._qualified(_STAGING_PREFIX + table.name)
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        writer.mode("append").saveAsTable(staging_table, path=path)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _own_entry(self, table_name: str) -> dict:
        """Return a table's catalog metadata, or ``{}`` if it is missing. Raises if the warehouse doesn't own it."""
        name = self._qualified(table_name)
        if not self.spark.catalog.tableExists(name):
            return {}
        entry = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        if not entry.get("comment", "").startswith(_OWNER):
            raise ValueError(
                f"Table {self.name}.{table_name} was not created by this warehouse and is left alone."
            )
        return entry

    def _qualified(self, table_name: str) -> str:
        return f"{quoted(self.name)}.{quoted(table_name)}"


def _build_table_comment(signature: str) -> str:
    return f"{_OWNER} table {hashlib.sha256(signature.encode()).hexdigest()[:16]}"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
