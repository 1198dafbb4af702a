"""Entry points that run the clickstream reports against a directory of source tables."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starlathe.operators.rules import RowRule, apply_rules, register_rules
from starlathe.operators.summaries import profile_columns
from starlathe.plans.clickstream import downgrade_risk, reports
from starlathe.plans.clickstream.example_rules import EXAMPLE_RULES
from starlathe.sources.datasets import EVENT_COLUMNS, read_table

log = logging.getLogger(__name__)

CUTOFF = datetime(2019, 1, 1)


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of every event log column."""
    return profile_columns(_read_events(spark, data_dir).select(*EVENT_COLUMNS))


def distinct_pages_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pages and user ids with their sort positions."""
    return reports.list_distinct_values(
        _read_events(spark, data_dir), ["page", "user_id"]
    )


def user_activity(
    spark: SparkSession, data_dir: str, user_id: str = "1046"
) -> DataFrame:
    """Return all events for one user, ranked by timestamp."""
    return reports.user_activity(_read_events(spark, data_dir), user_id)


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by UTC hour of day."""
    return reports.plays_by_hour(_read_events(spark, data_dir))


def song_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by song title and add the lower-cased title."""
    return reports.count_plays_by_title(_read_events(spark, data_dir))


def top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played artist, including ties."""
    return reports.top_artists(_read_events(spark, data_dir))


def pages_not_visited(
    spark: SparkSession, data_dir: str, user_id: str = reports.ANONYMOUS_USER_ID
) -> DataFrame:
    """List the pages that a user never visited. Defaults to anonymous visitors."""
    return reports.pages_not_visited(_read_events(spark, data_dir), user_id)


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct user count by gender."""
    return reports.users_by_gender(_read_events(spark, data_dir))


def user_downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each known user's events with a phase: the number of the user's downgrades at or after the event."""
    return reports.assign_downgrade_phases(_read_events(spark, data_dir))


def listening_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's plays per stretch (the interval between home page visits)."""
    return reports.listening_stretches(_read_events(spark, data_dir))


def plays_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of plays between home page visits."""
    return reports.plays_between_home_visits(_read_events(spark, data_dir))


def active_users_approx(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct active users per day and over a rolling window of ``days`` days."""
    return reports.estimate_active_users(_read_events(spark, data_dir), days)


def custom_event_columns(
    spark: SparkSession, data_dir: str, rules: Sequence[RowRule] = EXAMPLE_RULES
) -> DataFrame:
    """Return each event's timestamp, page and song plus one column per rule. Also register rules as SQL functions."""
    register_rules(spark, rules)
    return apply_rules(_read_events(spark, data_dir), rules).select(
        "ts", "page", "song", *(rule.name for rule in rules)
    )


def downgrade_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each user's risk of downgrading after the cutoff, and log the test-set metrics."""
    scored_users = downgrade_risk.score_users(_read_events(spark, data_dir), cutoff)
    for metrics in downgrade_risk.evaluate_on_test_set(scored_users).collect():
        log.info(
            "Ranked by %s: %d held-out users, %d of whom downgrade; area under the ROC curve %s.",
            *metrics
        )
    return scored_users.select("user_id", "label", "is_test", "risk")


def downgrade_risk_quality(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compare the model's test-set AUC with a baseline that counts friction page visits."""
    return downgrade_risk.evaluate_on_test_set(
        downgrade_risk.score_users(_read_events(spark, data_dir), cutoff)
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")
