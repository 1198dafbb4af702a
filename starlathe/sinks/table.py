"""Table definitions and their physical file layout."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from starlathe.operators.rejects import (
    REJECT_COLUMNS,
    is_rejected,
    is_reportable_reject,
    flag_missing_required,
)
from starlathe.operators.rows import repartition_for_write
from starlathe.schemas import Columns, conform_to_schema, to_ddl, select_columns, quoted
from starlathe.sources.lines import LOCATED_REJECT_COLUMNS, LINEAGE_COLUMNS

# Partitions of a table that keeps rejects. One write produces the first two; the third holds rejects with line numbers.
ACCEPTED = "verdict=accepted"
REJECTED = "verdict=rejected"
LOCATED = "verdict=located"

# Tombstone column that marks a key as deleted in a change set.
DELETED_COLUMN = "_deleted"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and layout.

    ``partition_by`` creates partition directories. ``bucket_by`` hashes rows into buckets, so that identically bucketed
    tables join without a shuffle and a lookup reads one bucket. ``sort_by`` sorts each file. A ``screened`` table
    expects pre-validated rows with reject columns; one with ``required`` columns runs its own null checks. Both store
    rejected rows in ``<name>_rejects``. With ``from_lines``, rows carry their source position and rejects get a line
    number.
    """

    name: str
    columns: Columns
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    required: Sequence[str] = ()
    screened: bool = False
    from_lines: bool = False
    compression: str = "snappy"

    @classmethod
    def from_json(cls, text: str) -> "Table":
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def keeps_rejects(self) -> bool:
        return self.screened or self.from_lines or bool(self.required)

    @property
    def rejects(self) -> "Table":
        columns = (
            LOCATED_REJECT_COLUMNS if self.from_lines else REJECT_COLUMNS
        ) | select_columns(self.columns, *self.partition_by)
        return Table(f"{self.name}_rejects", columns, partition_by=self.partition_by)

    def definition(self, num_buckets: int) -> str:
        """Build the DDL that follows the table name in ``CREATE TABLE``."""
        clauses = [f"({to_ddl(self.columns)}) USING parquet"]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({_format_column_list(self.partition_by)})")
        if self.bucket_by:
            sort_cols = _format_column_list(self.sort_by or self.bucket_by)
            clauses.append(
                f"CLUSTERED BY ({_format_column_list(self.bucket_by)}) SORTED BY ({sort_cols}) INTO {num_buckets} BUCKETS"
            )
        return " ".join(clauses)

    def merge_query(self, snapshot_path: str, changes_glob: str) -> str:
        """Build SQL that applies change sets to a snapshot. For each key, the change whose path sorts last is used."""
        key_cols = _format_column_list(self.key)
        all_cols = _format_column_list(list(self.columns))
        value_cols = _format_column_list(
            [DELETED_COLUMN, *(name for name in self.columns if name not in self.key)]
        )
        latest_changes_sql = f"SELECT {key_cols}, max_by(struct({value_cols}), _file) AS _row FROM changes GROUP BY {key_cols}"
        return (
            f"WITH changes AS (SELECT *, _metadata.file_path AS _file FROM parquet.{quoted(changes_glob)}) "
            f"SELECT {all_cols} FROM parquet.{quoted(snapshot_path)} ANTI JOIN changes USING ({key_cols}) UNION ALL "
            f"SELECT {all_cols} FROM (SELECT {key_cols}, _row.* FROM ({latest_changes_sql})) WHERE NOT {DELETED_COLUMN}"
        )

    def with_values(self, df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
        """Filter to rows that match the given column values, sorted by the table's key if it has one."""
        for name, value in filters.items():
            df = df.where(F.col(name) == F.lit(value).cast(self.columns[name]))
        return df.orderBy(*self.key) if self.key else df

    def writer(self, df: DataFrame, num_buckets: int) -> DataFrameWriter:
        """Build a writer that applies the table's schema, validation and file layout."""
        if self.from_lines:
            df = conform_to_schema(
                df, {**LINEAGE_COLUMNS, **self.columns, **REJECT_COLUMNS}
            )
        elif self.screened:
            df = conform_to_schema(
                df.where(~is_rejected() | is_reportable_reject()),
                {**self.columns, **REJECT_COLUMNS},
            )
        elif self.required:
            lineage_schema = (
                {"file_path": "string"} if "file_path" in df.columns else {}
            )
            df = flag_missing_required(
                conform_to_schema(df, {**self.columns, **lineage_schema}), self.required
            )
        else:
            df = conform_to_schema(df, self.columns)
        partition_cols = list(self.partition_by)
        if self.keeps_rejects:
            df = df.withColumn(
                "verdict", F.when(is_rejected(), "rejected").otherwise("accepted")
            )
            partition_cols.insert(0, "verdict")

        if self.bucket_by:
            repartitioned_df = repartition_for_write(
                df, compute_bucket_id(self.bucket_by, num_buckets)
            )
            writer = repartitioned_df.write.bucketBy(
                num_buckets, *self.bucket_by
            ).sortBy(*(self.sort_by or self.bucket_by))
        else:
            writer = (
                df.sortWithinPartitions(*partition_cols, *self.sort_by)
                if self.sort_by
                else df
            ).write
        return (
            writer.format("parquet")
            .option("compression", self.compression)
            .partitionBy(*partition_cols)
        )


def compute_bucket_id(bucket_cols: Sequence[Column | str], num_buckets: int) -> Column:
    """Compute the bucket ID that Spark assigns to a row from its bucketing columns."""
    return F.pmod(F.hash(*bucket_cols), F.lit(num_buckets))


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))
