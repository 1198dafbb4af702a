"""Reports on the event log. Ids and pages are compared as exact strings, and events are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize
from starlathe.functions.text import lower_case
from starlathe.functions.times import from_epoch_millis, is_epoch_millis
from starlathe.operators.ordering import descending
from starlathe.operators.ranking import rows_at_maximum
from starlathe.operators.running import running_sum_range, running_sum_rows, with_rank
from starlathe.operators.sketches import estimate_rolling_distinct
from starlathe.plans.plays.model import PLAY_PAGE, filter_plays

HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"
ANONYMOUS_USER_ID = ""


def list_distinct_values(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List the distinct values of the given string columns, including null, numbered in sort order per column."""
    distinct_values = materialize(
        events.unpivot([], list(columns), "column_name", "value").distinct()
    )
    numbered_values = running_sum_rows(
        distinct_values, "sort_position", F.lit(1), ["value"], ["column_name"]
    )
    return numbered_values.select("column_name", "sort_position", "value")


def user_activity(events: DataFrame, user_id: str) -> DataFrame:
    """Return all events for one user, ranked by timestamp. Tied events share a ``time_rank``."""
    user_events = events.where(F.col("user_id") == user_id).select(
        "user_id", "first_name", "ts", "page", "level", "song"
    )
    return with_rank(user_events, "time_rank", ["ts"])


def plays_by_hour(events: DataFrame) -> DataFrame:
    hour = F.hour(from_epoch_millis(F.col("ts"))).alias("hour")
    return (
        filter_plays(events)
        .where(is_epoch_millis(F.col("ts")))
        .groupBy(hour)
        .agg(_play_count())
    )


def count_plays_by_title(events: DataFrame) -> DataFrame:
    """Count plays by full title. Titles are lower-cased after aggregation, so case variants are counted separately."""
    title_counts = (
        filter_plays(events)
        .dropna(subset="song")
        .groupBy(F.col("song").alias("title"))
        .agg(_play_count())
    )
    return title_counts.select(
        "title", lower_case(F.col("title")).alias("title_lower"), "plays"
    )


def top_artists(events: DataFrame, with_ties: bool = True) -> DataFrame:
    """Return all artists tied for the most plays, or only the first by name if ``with_ties`` is false."""
    most_played = rows_at_maximum(
        filter_plays(events)
        .dropna(subset="artist")
        .groupBy("artist")
        .agg(_play_count()),
        "plays",
    )
    return most_played if with_ties else most_played.orderBy("artist").limit(1)


def pages_not_visited(events: DataFrame, user_id: str) -> DataFrame:
    """List the pages that a user never visited, computing the set difference in one scan without a join."""
    visited = F.bool_or(F.col("user_id").eqNullSafe(user_id)).alias("visited")
    return (
        events.dropna(subset="page")
        .groupBy("page")
        .agg(visited)
        .where(~F.col("visited"))
        .select("page")
    )


def users_by_gender(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset="gender")
        .groupBy("gender")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def assign_downgrade_phases(events: DataFrame) -> DataFrame:
    """Return events that have a user and session, with ``phase``: the user's downgrade count at or after the event."""
    user_events = events.where(
        (F.col("user_id") != ANONYMOUS_USER_ID) & F.col("session_id").isNotNull()
    )
    downgraded = (
        F.col("page").eqNullSafe(DOWNGRADE_PAGE).cast("int").alias("downgraded")
    )
    flagged_events = user_events.select(
        "user_id", "session_id", "item_in_session", "ts", "page", "level", downgraded
    )
    return running_sum_range(
        flagged_events, "phase", F.col("downgraded"), [descending("ts")], ["user_id"]
    )


def listening_stretches(events: DataFrame) -> DataFrame:
    """Count plays per user and stretch between home page visits, breaking timestamp ties by session and item."""
    return _count_plays_by_stretch(
        events, ["ts", "session_id", "item_in_session"], tied_visit_is_later=False
    )


def plays_between_home_visits(events: DataFrame) -> DataFrame:
    """Compute the average plays per stretch between home page visits, ordering by timestamp only."""
    stretches = _count_plays_by_stretch(events, ["ts"], tied_visit_is_later=True)
    return stretches.agg(
        F.count("*").alias("stretches"),
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        F.avg("plays").alias("average_plays"),
    )


def estimate_active_users(events: DataFrame, days: int) -> DataFrame:
    """Count known users' events per day, and estimate distinct users daily and over a rolling ``days`` window."""
    user_events = events.where(
        (F.col("user_id") != ANONYMOUS_USER_ID) & is_epoch_millis(F.col("ts"))
    )
    dated_events = user_events.select(
        from_epoch_millis(F.col("ts")).cast("date").alias("event_date"), "user_id"
    )
    estimates = estimate_rolling_distinct(dated_events, "event_date", "user_id", days)
    return estimates.toDF("event_date", "events", "daily_users", f"users_{days}_days")


def _count_plays_by_stretch(
    events: DataFrame, order_by: Sequence[str], *, tied_visit_is_later: bool
) -> DataFrame:
    """Count plays by user and ``stretch``, the number of later home page visits by that user.

    All null ids are grouped as one user, and all empty ids as another.
    """
    play_and_home_events = events.where(F.col("page").isin(PLAY_PAGE, HOME_PAGE))
    flagged_events = play_and_home_events.select(
        "user_id", *order_by, (F.col("page") == HOME_PAGE).cast("int").alias("visits")
    )
    newest_first = [descending(name) for name in order_by]
    segmented_events = running_sum_range(
        flagged_events,
        "stretch",
        F.col("visits"),
        newest_first,
        ["user_id"],
        include_ties=tied_visit_is_later,
    )
    return (
        segmented_events.where(F.col("visits") == 0)
        .groupBy("user_id", "stretch")
        .agg(_play_count())
    )


def _play_count() -> Column:
    return F.count("*").alias("plays")
