"""Reports on song plays and catalog coverage. Joins use exact string equality, and null keys never match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.functions.numbers import round_half_up
from starlathe.functions.text import empty_to_null
from starlathe.functions.times import (
    WeekdayNumbering,
    calendar_fields,
    from_epoch_millis,
    is_epoch_millis,
    weekday_number,
)
from starlathe.operators.joins import join_skewed
from starlathe.operators.ranking import top_k_per_group
from starlathe.plans.plays.model import (
    TIME_FIELDS,
    rename_catalog_join_keys,
    filter_plays,
)

_JOIN_KEYS = ["song", "artist"]


def event_times(events: DataFrame) -> DataFrame:
    """Return each distinct event timestamp with its calendar fields and all four weekday numberings."""
    start_time = F.col("start_time")
    epoch_millis = events.select("ts").where(is_epoch_millis(F.col("ts"))).distinct()
    timestamps = epoch_millis.select(from_epoch_millis(F.col("ts")).alias("start_time"))
    weekdays = (
        weekday_number(start_time, numbering).alias(f"weekday_{numbering.value}")
        for numbering in WeekdayNumbering
    )
    return timestamps.select(
        start_time, *calendar_fields(start_time, *TIME_FIELDS), *weekdays
    )


def match_coverage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count matched plays, plays with multiple matches, and join output rows for each catalog match rule.

    The join is never run. Plays and records are counted per join key in one aggregation, and the counts are multiplied.
    """
    length = F.col("length")
    play_count = F.col("plays")
    record_count = F.col("records")
    length_by_rule = {
        "title_artist": F.lit(0.0),
        "rounded_duration": round_half_up(length),
        "exact_duration": length,
    }
    aggregations = F.sum(play_count).alias("plays"), F.sum(record_count).alias(
        "records"
    )

    play_rows = filter_plays(events).select(
        *_JOIN_KEYS, length, F.lit(1).alias("plays"), F.lit(0).alias("records")
    )
    catalog_rows = rename_catalog_join_keys(catalog).select(
        *_JOIN_KEYS, length, F.lit(0).alias("plays"), F.lit(1).alias("records")
    )
    counts = (
        play_rows.unionByName(catalog_rows)
        .groupBy(*_JOIN_KEYS, length)
        .agg(*aggregations)
    )
    exploded = counts.select(
        "*", F.posexplode(F.array(*length_by_rule.values())).alias("rule", "compared")
    )
    counts_by_key = exploded.groupBy("rule", *_JOIN_KEYS, "compared").agg(*aggregations)
    keys_not_null = (
        F.col("song").isNotNull()
        & F.col("artist").isNotNull()
        & F.col("compared").isNotNull()
    )

    def summarize_rule(rule_index: int, name: str) -> Column:
        def sum_if(value: Column, condition: Column) -> Column:
            return F.coalesce(
                F.sum(F.when((F.col("rule") == rule_index) & condition, value)),
                F.lit(0),
            )

        return F.struct(
            F.lit(name).alias("match_rule"),
            sum_if(play_count, F.lit(True)).alias("plays"),
            sum_if(play_count, keys_not_null & (record_count > 0)).alias(
                "matched_plays"
            ),
            sum_if(play_count, keys_not_null & (record_count > 1)).alias(
                "ambiguous_plays"
            ),
            sum_if(play_count * record_count, keys_not_null).alias("matched_pairs"),
        )

    summaries = F.array(
        *(
            summarize_rule(rule_index, name)
            for rule_index, name in enumerate(length_by_rule)
        )
    )
    return counts_by_key.agg(summaries.alias("rules")).select(F.inline("rules"))


def missing_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays and listeners for songs with no catalog match on title and artist, which an inner join would drop."""
    plays = (
        filter_plays(events).select(*_JOIN_KEYS, "user_id").dropna(subset=_JOIN_KEYS)
    )
    unmatched = join_skewed(
        plays,
        rename_catalog_join_keys(catalog),
        _JOIN_KEYS,
        "left_anti",
        many_to_many=True,
    )
    return unmatched.groupBy(*_JOIN_KEYS).agg(*_play_and_listener_counts())


def matched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join each play with a valid timestamp and level to the minimum ``song_id`` for its title and artist."""
    song_lookup = (
        rename_catalog_join_keys(catalog)
        .groupBy(*_JOIN_KEYS)
        .agg(F.min("song_id").alias("song_id"))
    )
    timestamped_plays = filter_plays(events).where(is_epoch_millis(F.col("ts")))
    plays = timestamped_plays.select(*_JOIN_KEYS, "ts", "user_id", "level").dropna(
        subset=[*_JOIN_KEYS, "level"]
    )
    start_time = from_epoch_millis(F.col("ts"))
    return join_skewed(plays, song_lookup, _JOIN_KEYS).select(
        start_time.alias("start_time"),
        *calendar_fields(start_time, "year", "month"),
        "user_id",
        "level",
        "song_id",
        *_JOIN_KEYS,
    )


def top_songs_by_month(plays: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most played songs per month and level from the output of :func:`matched_plays`."""
    group_keys = ["year", "month", "level"]
    song_counts = plays.groupBy(*group_keys, "song_id").agg(
        *_play_and_listener_counts()
    )
    top_songs = top_k_per_group(
        song_counts, group_keys, [F.desc("plays"), "song_id"], k
    )
    return top_songs.select(*group_keys, "place", "song_id", "plays", "listeners")


def _play_and_listener_counts() -> list[Column]:
    return [
        F.count("*").alias("plays"),
        F.count_distinct(empty_to_null(F.col("user_id"))).alias("listeners"),
    ]
