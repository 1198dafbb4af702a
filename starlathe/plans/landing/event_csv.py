"""Consolidate the daily event CSV files into one dataset, and load one keyed table per query pattern."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.folders import materialize, temporary_folder
from starlathe.functions.text import full_name, parse_value
from starlathe.operators.merge import last_per_key
from starlathe.operators.rejects import accepted
from starlathe.schemas import select_columns
from starlathe.session import run_concurrently
from starlathe.sinks.lake import write_csv, write_parquet
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import EVENT_COLUMNS
from starlathe.sources.delimited import (
    Field,
    RecordLayout,
    parse_records,
    read_csv_as_text,
)
from starlathe.sources.lines import (
    LOCATED_REJECT_COLUMNS,
    Files,
    Source,
    locate_rejects,
    uri_to_path,
    read_lines,
    drop_headers,
)

# Each file has a header row and contains every event field except the user agent, in alphabetical order.
EVENT_LAYOUT = RecordLayout(
    [Field(name) for name in sorted(EVENT_COLUMNS) if name != "user_agent"]
)

_REQUEST_FIELDS = ("auth", "method", "page", "registration", "status", "ts")
LISTEN_FIELDS = [name for name in EVENT_LAYOUT.columns if name not in _REQUEST_FIELDS]

_COLUMN_TYPES = {**EVENT_COLUMNS, "user_id": "bigint", "user_name": "string"}
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _define_query_table(name: str, key: list[str], value_columns: list[str]) -> Table:
    """Define a table for one query pattern, bucketed by the first key column and sorted by the full key."""
    return Table(
        name,
        select_columns(_COLUMN_TYPES, *key, *value_columns),
        key=key,
        bucket_by=key[:1],
        sort_by=key,
    )


BY_SESSION = _define_query_table(
    "listens_by_session",
    ["session_id", "item_in_session"],
    ["artist", "song", "length"],
)
BY_USER = _define_query_table(
    "listens_by_user",
    ["user_id", "session_id", "item_in_session"],
    ["artist", "song", "user_name"],
)
BY_SONG = _define_query_table(
    "listens_by_song", ["song", "session_id", "item_in_session"], ["user_name"]
)
# Lines rejected by the latest load of the three tables above.
LISTEN_REJECTS = Table("listens_rejects", LOCATED_REJECT_COLUMNS)


def consolidate_daily_files(
    spark: SparkSession, source: Source, output_folder: str
) -> DataFrame:
    """Merge the daily files into one CSV dataset of events with a non-null artist, and read it back.

    The dataset is written to ``listens`` under the output folder, with every field quoted. Malformed lines are
    written to ``rejects`` as Parquet.
    """
    listens_folder = f"{output_folder}/listens"
    with _parsed(spark, source) as (records, rejects):
        listens = records.select(*LISTEN_FIELDS).dropna(subset="artist")
        run_concurrently(
            spark,
            lambda: write_csv(listens, listens_folder, quote_all=True),
            lambda: write_parquet(rejects, f"{output_folder}/rejects"),
        )
    return read_csv_as_text(spark, listens_folder, LISTEN_FIELDS)


def load_query_tables(source: Source, warehouse: Warehouse) -> None:
    """Upsert listens from the daily files into the three query tables, creating the tables if needed.

    The last record per key, ordered by file and line, replaces the stored row; the timestamps are too coarse to
    order by. Subsequent loads write only their own rows. Malformed lines are written to ``listens_rejects``.
    """

    def upsert_listens(listens: DataFrame, table: Table) -> None:
        updates = listens.select(*table.columns, "arrival").dropna(subset=table.key)
        warehouse.upsert(table, last_per_key(updates, table.key, ["arrival"]))

    with _parsed(warehouse.spark, source) as (records, rejects):
        upserts = (
            partial(upsert_listens, _parse_listens(records), table)
            for table in (BY_SESSION, BY_USER, BY_SONG)
        )
        run_concurrently(
            warehouse.spark,
            *upserts,
            lambda: warehouse.replace(LISTEN_REJECTS, rejects),
        )


def get_song_in_session(
    warehouse: Warehouse, session_id: int, item_in_session: int
) -> DataFrame:
    """Look up the song played at a given position in a session."""
    return warehouse.lookup(
        BY_SESSION, session_id=session_id, item_in_session=item_in_session
    )


def get_session_playlist(
    warehouse: Warehouse, user_id: int, session_id: int
) -> DataFrame:
    """Look up the songs a user played in one session. Sort by ``item_in_session`` for the play order."""
    return warehouse.lookup(BY_USER, user_id=user_id, session_id=session_id)


def get_song_listeners(warehouse: Warehouse, song: str) -> DataFrame:
    """Look up the users who played a song, with one row per listen."""
    return warehouse.lookup(BY_SONG, song=song)


@contextmanager
def _parsed(
    spark: SparkSession, source: Source
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the daily files' valid records and rejects, materialized so that multiple outputs share one parse."""
    with temporary_folder(spark, "load") as temp_folder:
        parsed_records = materialize(
            parse_records(read_lines(spark, source), EVENT_LAYOUT).drop(
                *_REQUEST_FIELDS
            ),
            temp_folder,
        )
        non_header_rejects = locate_rejects(parsed_records, Files.of(source)).where(
            F.col("reject_line") > 1
        )
        yield accepted(drop_headers(parsed_records, temp_folder)), non_header_rejects


def _parse_listens(records: DataFrame) -> DataFrame:
    """Parse records into listens with an ``arrival`` sort key, keeping those with an artist and valid integer ids."""
    id_columns = {
        name: parse_value(F.col(name), _COLUMN_TYPES[name]) for name in BY_USER.key
    }
    derived_columns = {
        "length": parse_value(F.col("length"), "double", _NUMBER_PATTERN),
        "user_name": full_name("first_name", "last_name"),
        "arrival": F.struct(uri_to_path(F.col("file_path")).alias("file"), "position"),
    }
    return records.withColumns(id_columns | derived_columns).dropna(
        subset=["artist", *id_columns]
    )
