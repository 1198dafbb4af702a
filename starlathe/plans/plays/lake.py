"""Data lake load: drop exact duplicates from the raw records and write a star schema as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.folders import materialize, temporary_folder
from starlathe.functions.times import (
    MILLIS_PER_SECOND,
    WeekdayNumbering,
    calendar_fields,
    from_epoch_millis,
)
from starlathe.operators.copies import deduplicate_rows
from starlathe.operators.joins import join_skewed
from starlathe.operators.rejects import REJECT_COLUMNS, accepted, is_rejected, rejected
from starlathe.operators.rows import union_by_name
from starlathe.plans.plays import model
from starlathe.plans.plays.inputs import (
    read_event_lines,
    validate_event_lines,
    read_song_lines,
)
from starlathe.session import run_concurrently
from starlathe.sinks.lake import write_parquet
from starlathe.sources.archives import read_zipped_lines
from starlathe.sources.datasets import EVENT_COLUMNS, SONG_RECORD_COLUMNS
from starlathe.sources.json_lines import TextCleaningOptions, parse_json_lines
from starlathe.sources.lines import Source

_MATCH = ["song", "artist"]
_BY_MONTH = ["year", "month"]
_AS_TYPED = TextCleaningOptions(only_strings=True)


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SONG_RECORD_COLUMNS).distinct()


def get_distinct_plays(events: DataFrame) -> DataFrame:
    """Deduplicate plays and select the star schema columns, with string user IDs and times truncated to seconds."""
    return _select_star_columns(
        deduplicate_rows(
            model.filter_plays(events).select(*EVENT_COLUMNS), near=["user_id"]
        )
    )


def songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table, with one row per play and catalog record matched on title and artist."""
    play_details = plays.select("start_time", *model.PLAY_DETAILS, *_MATCH)
    song_lookup = model.rename_catalog_join_keys(catalog).select(
        *_MATCH, "song_id", "artist_id"
    )
    joined = join_skewed(play_details, song_lookup, _MATCH, many_to_many=True)
    return joined.select(
        *model.SONGPLAY_COLUMNS, *calendar_fields(F.col("start_time"), *_BY_MONTH)
    )


def time(plays: DataFrame) -> DataFrame:
    return model.build_time_dimension(plays, WeekdayNumbering.SUNDAY_1)


def write_songs(
    catalog: DataFrame, folder: str, *, folder_per_artist: bool = False
) -> DataFrame:
    """Overwrite the songs dataset, partitioned by year and clustered by artist, and read it back.

    Clustering within each year partition lets readers skip other artists using file statistics.
    ``folder_per_artist`` partitions by artist as well, which produces nearly one small file per song.
    """
    layout_columns = ["year", "artist_id", "song_id", "title"]
    depth = 2 if folder_per_artist else 1
    return write_parquet(
        model.select_song_columns(catalog),
        folder,
        partition_by=layout_columns[:depth],
        cluster_by=layout_columns[depth:],
    )


def load(
    spark: SparkSession, events_folder: Source, songs_folder: Source, output_folder: str
) -> DataFrame:
    """Overwrite the five star schema tables under ``output_folder`` from JSON files and return the written fact table.

    Values of the wrong JSON type become null. Lines that are not a single JSON object go to the ``rejects`` folder.
    """
    return _load_star_from_lines(
        read_event_lines(spark, events_folder),
        read_song_lines(spark, songs_folder),
        output_folder,
    )


def load_archives(
    spark: SparkSession,
    event_archives: Source,
    song_archives: Source,
    output_folder: str,
) -> DataFrame:
    """Run the same load as :func:`load`, reading the JSON files directly from zip archives."""
    return _load_star_from_lines(
        read_zipped_lines(spark, event_archives),
        read_zipped_lines(spark, song_archives),
        output_folder,
    )


def _load_star_from_lines(
    events: DataFrame, songs: DataFrame, output_folder: str
) -> DataFrame:
    spark = events.sparkSession
    plays_and_rejects = validate_event_lines(events, _AS_TYPED).where(
        (F.col("page") == model.PLAY_PAGE) | is_rejected()
    )
    catalog = parse_json_lines(songs, SONG_RECORD_COLUMNS, cleaning=_AS_TYPED)
    with temporary_folder(spark, "load") as scratch:
        # Each input feeds four outputs, so materialize it to parse and deduplicate only once.
        parsed_inputs = run_concurrently(
            spark,
            lambda: materialize(
                plays_and_rejects.select(*EVENT_COLUMNS, *REJECT_COLUMNS), scratch
            ),
            lambda: materialize(
                catalog.select(*SONG_RECORD_COLUMNS, *REJECT_COLUMNS), scratch
            ),
        )
        plays, song_records = run_concurrently(
            spark,
            lambda: materialize(
                get_distinct_plays(accepted(parsed_inputs[0])), scratch
            ),
            lambda: materialize(
                deduplicate_catalog(accepted(parsed_inputs[1])), scratch
            ),
        )
        fact, *_ = run_concurrently(
            spark,
            lambda: write_parquet(
                songplays(plays, song_records), f"{output_folder}/songplays", _BY_MONTH
            ),
            lambda: write_songs(song_records, f"{output_folder}/songs"),
            lambda: write_parquet(
                model.select_artist_columns(song_records), f"{output_folder}/artists"
            ),
            lambda: write_parquet(
                model.select_user_columns(plays), f"{output_folder}/users"
            ),
            lambda: write_parquet(time(plays), f"{output_folder}/time", _BY_MONTH),
            lambda: write_parquet(
                union_by_name(map(rejected, parsed_inputs)), f"{output_folder}/rejects"
            ),
        )
    return fact


def _select_star_columns(plays: DataFrame) -> DataFrame:
    start_time = from_epoch_millis(F.col("ts"), floor_to=MILLIS_PER_SECOND).alias(
        "start_time"
    )
    return plays.select(
        start_time, *model.PLAY_DETAILS, "first_name", "last_name", "gender", *_MATCH
    )
