"""Column definitions and projections shared by all loads of the song-play star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.functions.numbers import round_half_up
from starlathe.functions.text import parse_digits
from starlathe.functions.times import WeekdayNumbering, calendar_fields, weekday_number

PLAY_PAGE = "NextSong"
INTEGER_DECIMAL_TYPE = "decimal(18,0)"

# Star schema columns. Each load adds its own key to the fact table.
SONGPLAY_COLUMNS = {
    "start_time": "timestamp_ntz",
    "user_id": "bigint",
    "level": "string",
    "song_id": "string",
    "artist_id": "string",
    "session_id": "bigint",
    "location": "string",
    "user_agent": "string",
}
USER_COLUMNS = {
    "user_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "level": "string",
}
SONG_COLUMNS = {
    "song_id": "string",
    "title": "string",
    "artist_id": "string",
    "year": "int",
    "duration": "double",
}
ARTIST_COLUMNS = {
    "artist_id": "string",
    "name": "string",
    "location": "string",
    "latitude": "double",
    "longitude": "double",
}
TIME_FIELDS = ("hour", "day", "week", "month", "year")
TIME_COLUMNS = {
    "start_time": "timestamp_ntz",
    **dict.fromkeys(TIME_FIELDS, "int"),
    "weekday": "int",
}

# Fact table columns passed through unchanged from the event.
PLAY_DETAILS = ("user_id", "level", "session_id", "location", "user_agent")


def filter_plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == PLAY_PAGE)


def with_numeric_user_id(events: DataFrame) -> DataFrame:
    """Cast ``user_id`` to an integer, or null for anonymous visitors and non-numeric IDs."""
    return events.withColumn("user_id", parse_digits(F.col("user_id")))


def rename_catalog_join_keys(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's title, artist and duration columns to match the join keys in play events."""
    return catalog.withColumnsRenamed(
        {"title": "song", "artist_name": "artist", "duration": "length"}
    )


def select_user_columns(events: DataFrame) -> DataFrame:
    return events.select(*USER_COLUMNS)


def select_song_columns(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SONG_COLUMNS)


def select_artist_columns(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    attributes = (
        F.col(f"artist_{name}").alias(name) for name in list(ARTIST_COLUMNS)[1:]
    )
    return catalog.select("artist_id", *attributes, *extra_columns)


def build_time_dimension(df: DataFrame, numbering: WeekdayNumbering) -> DataFrame:
    """Return each ``start_time`` with its derived calendar fields."""
    time = F.col("start_time")
    return df.select(
        time,
        *calendar_fields(time, *TIME_FIELDS),
        weekday_number(time, numbering).alias("weekday"),
    )


def round_to_integers(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: round_half_up(F.col(name)).try_cast(INTEGER_DECIMAL_TYPE)
            for name in columns
        }
    )
