"""Read and stage the event log and song catalog from JSON files in nested folders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.times import from_epoch_millis
from starlathe.operators.rejects import REJECT_COLUMNS, accepted
from starlathe.plans.plays.model import with_numeric_user_id
from starlathe.schemas import select_columns
from starlathe.session import run_concurrently
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.archives import read_zipped_lines, whole_object_or_lines
from starlathe.sources.datasets import EVENT_COLUMNS, SONG_RECORD_COLUMNS
from starlathe.sources.json_lines import (
    JSON_FILE_GLOBS,
    TextCleaningOptions,
    parse_json_lines,
)
from starlathe.sources.lines import (
    Files,
    Source,
    uri_to_path,
    read_lines,
    read_small_files,
)


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


# The event log uses camelCase field names, such as itemInSession.
EVENT_KEYS = {name: _to_camel_case(name) for name in EVENT_COLUMNS}
EVENT_PATHS = {name: f"$.{key}" for name, key in EVENT_KEYS.items()}
EVENT_CLEANING = TextCleaningOptions(blanks_as_null=True, width=256)

_STAGED_TYPES = {
    **EVENT_COLUMNS,
    "registration": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
}
STAGING_EVENTS = Table(
    "staging_events", dict(sorted(_STAGED_TYPES.items())), from_lines=True
)
STAGING_SONGS = Table(
    "staging_songs", {"file_path": "string", **SONG_RECORD_COLUMNS}, from_lines=True
)


def read_event_lines(spark: SparkSession, source: Source) -> DataFrame:
    return read_lines(spark, Files.of(source, JSON_FILE_GLOBS))


def read_song_lines(spark: SparkSession, source: Source) -> DataFrame:
    return read_small_files(spark, Files.of(source, JSON_FILE_GLOBS))


def validate_event_lines(
    lines: DataFrame,
    cleaning: TextCleaningOptions = TextCleaningOptions(),
    names: Sequence[str] = tuple(EVENT_COLUMNS),
) -> DataFrame:
    """Parse raw log lines into events and flag rejects. All batch and streaming loads apply the same parsing rules."""
    return parse_json_lines(
        lines, select_columns(EVENT_COLUMNS, *names), EVENT_PATHS, cleaning
    )


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse raw catalog lines into records and flag rejects. The ``file_path`` column determines load order.

    It defaults to the source file's path. If small files have been compacted into larger ones, each record can supply
    its original path in the JSON field ``file_path`` instead.
    """
    records = parse_json_lines(
        lines, {"origin": "string", **SONG_RECORD_COLUMNS}, {"origin": "$.file_path"}
    )
    file_path = F.coalesce("origin", uri_to_path(F.col("file_path"))).alias("file_path")
    return records.select(file_path, *SONG_RECORD_COLUMNS, *REJECT_COLUMNS)


def read_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid catalog records from all JSON files under a folder."""
    return accepted(validate_catalog_lines(read_song_lines(spark, source)))


def read_zipped_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Read catalog records from the zip archives under a folder, including each member's ``file_name``.

    Each member's format is detected from its content, not its name: a single, possibly multiline, object or JSON Lines.
    """
    lines = read_zipped_lines(spark, source, split=whole_object_or_lines)
    records = accepted(parse_json_lines(lines, SONG_RECORD_COLUMNS))
    return records.select(
        F.substring_index("file_path", "/", -1).alias("file_name"), *SONG_RECORD_COLUMNS
    )


def cast_to_staging_types(events: DataFrame) -> DataFrame:
    """Cast ``ts`` to a timestamp, and ``user_id`` and ``registration`` to integers. Invalid values become null."""
    registration = F.col("registration")
    return with_numeric_user_id(events).withColumns(
        {
            "ts": from_epoch_millis(F.col("ts")),
            "registration": F.when(
                registration == F.rint(registration), registration.try_cast("bigint")
            ),
        }
    )


def parse_events(
    lines: DataFrame,
    json_paths: Mapping[str, str] = EVENT_PATHS,
    cleaning: TextCleaningOptions = EVENT_CLEANING,
) -> DataFrame:
    """Parse raw log lines into staging rows and flag rejects. ``json_paths`` overrides the default path per column."""
    return cast_to_staging_types(
        parse_json_lines(lines, EVENT_COLUMNS, {**EVENT_PATHS, **json_paths}, cleaning)
    )


def stage_events(
    source: Source,
    warehouse: Warehouse,
    json_paths: Mapping[str, str] = EVENT_PATHS,
    cleaning: TextCleaningOptions = EVENT_CLEANING,
) -> DataFrame:
    """Overwrite ``staging_events`` from the JSON files under a folder, storing malformed lines as rejects."""
    events = parse_events(
        read_event_lines(warehouse.spark, source), json_paths, cleaning
    )
    return warehouse.replace(STAGING_EVENTS, events, Files.of(source))


def stage_songs(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``staging_songs`` from the JSON files under a folder, storing malformed lines as rejects."""
    records = parse_json_lines(
        read_song_lines(warehouse.spark, source), SONG_RECORD_COLUMNS
    )
    file_path = Files.of(source).relative(warehouse.spark, F.col("file_path"))
    return warehouse.replace(
        STAGING_SONGS, records.withColumn("file_path", file_path), Files.of(source)
    )


def stage_inputs(
    events_folder: Source,
    songs_folder: Source,
    warehouse: Warehouse,
    cleaning: TextCleaningOptions,
) -> tuple[DataFrame, DataFrame]:
    """Stage events and songs concurrently and return both tables. The events include their source ``file_path``."""
    _, songs = run_concurrently(
        warehouse.spark,
        lambda: stage_events(events_folder, warehouse, cleaning=cleaning),
        lambda: stage_songs(songs_folder, warehouse),
    )
    return warehouse.read_with_files(STAGING_EVENTS), songs
