"""Entry points for the song-play reports, merges and dimensions, reading from a folder of source tables.

If no ``warehouse`` or output folder is given, results are written to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.folders import create_scratch_dir
from starlathe.operators.batches import split_by_month, split_by_range
from starlathe.plans.plays import history, lake, merges, model, refresh, reports, staged
from starlathe.plans.plays.inputs import EVENT_CLEANING, cast_to_staging_types
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import read_table

# Analytical query on the upsert load's star schema: matched plays joined to all four dimensions.
LABELLED_PLAYS = """
SELECT plays.start_time, time.weekday, plays.user_id, plays.level, users.level AS current_level,
       plays.song_id, songs.title, artists.name AS artist_name
FROM songplays AS plays
JOIN songs ON songs.song_id = plays.song_id
JOIN artists ON artists.artist_id = plays.artist_id
LEFT JOIN users ON users.user_id = plays.user_id
LEFT JOIN time ON time.start_time = plays.start_time
"""


def top_songs_by_month(
    spark: SparkSession, data_dir: str, k: int = 10, view: str = "matched_plays"
) -> DataFrame:
    """Return the top ``k`` songs per month and subscription level, and register matched plays as temp view ``view``."""
    matched = reports.matched_plays(
        _read_events(spark, data_dir), _read_catalog(spark, data_dir)
    )
    matched.createOrReplaceTempView(view)
    return reports.top_songs_by_month(matched, k)


def play_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each catalog match rule drops or duplicates plays, which is why the loads' fact tables differ."""
    return reports.match_coverage(
        _read_events(spark, data_dir), _read_catalog(spark, data_dir)
    )


def songs_missing_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs that are missing from the catalog, with play and listener counts."""
    return reports.missing_songs(
        _read_events(spark, data_dir), _read_catalog(spark, data_dir)
    )


def users_upsert_level(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge plays into the user dimension in monthly batches by ``file_date``."""
    warehouse = warehouse or Warehouse.scratch(spark, "plays")
    warehouse.create(merges.CURRENT_USERS)
    for batch in split_by_month(_read_events(spark, data_dir), "file_date"):
        merges.merge_users(batch, warehouse)
    return model.select_user_columns(warehouse.read(merges.CURRENT_USERS))


def user_level_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each user's subscription level in monthly batches by ``file_date``."""
    warehouse = warehouse or Warehouse.scratch(spark, "plays")
    warehouse.create(history.LEVEL_HISTORY)
    for batch in split_by_month(_read_events(spark, data_dir), "file_date"):
        history.merge_level_history(batch, warehouse)
    return warehouse.read(history.LEVEL_HISTORY)


def session_playlists_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge plays into the session playlists table in monthly batches by ``file_date``."""
    warehouse = warehouse or Warehouse.scratch(spark, "plays")
    warehouse.create(merges.SESSION_PLAYLISTS)
    for batch in split_by_month(_read_events(spark, data_dir), "file_date"):
        merges.merge_playlists(batch, warehouse)
    warehouse.compact(merges.SESSION_PLAYLISTS)
    return warehouse.read(merges.SESSION_PLAYLISTS)


def lake_songs_partitioned(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    folder_per_artist: bool = False,
) -> DataFrame:
    """Write songs to the lake by year and artist, enabling partition pruning and data skipping."""
    folder = output_folder or f"{create_scratch_dir(spark, 'lake')}/songs"
    catalog = lake.deduplicate_catalog(_read_catalog(spark, data_dir))
    return lake.write_songs(catalog, folder, folder_per_artist=folder_per_artist)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for all events, with the four weekday numberings used across the loads."""
    return reports.event_times(_read_events(spark, data_dir))


def dim_users_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bulk load's user dimension: distinct rows from all events, so one per user and level."""
    return staged.users(cast_to_staging_types(_read_events(spark, data_dir)))


def dim_songs_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension for the bulk load and full refresh: distinct rows with durations rounded to seconds."""
    return staged.songs(_read_catalog(spark, data_dir))


def dim_artists_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bulk load's artist dimension, with exact duplicates removed."""
    return staged.artists(_read_catalog(spark, data_dir))


def dim_time_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bulk load's time dimension: one row per distinct event timestamp, with Sunday as weekday 0."""
    return staged.time(cast_to_staging_types(_read_events(spark, data_dir)))


def dim_users_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's user dimension: one row per distinct play."""
    return model.select_user_columns(
        lake.get_distinct_plays(_read_events(spark, data_dir))
    )


def dim_artists_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's artist dimension: one row per distinct catalog record."""
    return model.select_artist_columns(
        lake.deduplicate_catalog(_read_catalog(spark, data_dir))
    )


def dim_time_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's time dimension: one row per distinct play, truncated to seconds, with Sunday as weekday 1."""
    return lake.time(lake.get_distinct_plays(_read_events(spark, data_dir)))


def dim_users_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full refresh's user dimension: distinct rows from the cleaned plays."""
    return refresh.users(_read_cleaned_plays(spark, data_dir))


def dim_artists_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full refresh's artist dimension: distinct rows with coordinates rounded to whole degrees."""
    return refresh.artists(_read_catalog(spark, data_dir))


def dim_time_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full refresh's time dimension: one row per second in the fact table, with Sunday as weekday 0."""
    return refresh.time(_read_cleaned_plays(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def _read_cleaned_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean play events, filtering before cleaning to allow predicate pushdown."""
    plays = model.filter_plays(_read_events(spark, data_dir))
    cleaned_columns = {
        name: EVENT_CLEANING.apply(F.col(name))
        for name, dtype in plays.dtypes
        if dtype == "string"
    }
    return cast_to_staging_types(plays.withColumns(cleaned_columns))
