"""Tests for sketch accuracy against exact results and downgrade model quality on held-out users."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starlathe.operators.sketches import find_frequent_values, estimate_rolling_distinct
from starlathe.plans.clickstream.downgrade_risk import evaluate_on_test_set, score_users
from starlathe.plans.clickstream.queries import (
    active_users_approx,
    downgrade_risk_model,
    downgrade_risk_quality,
)
from starlathe.plans.clickstream.sql import EXACT_ACTIVE_USERS
from starlathe.plans.trips.queries import trip_duration_quantiles_approx
from starlathe.plans.weblogs.queries import frequent_endpoints_approx
from starlathe.plans.weblogs.sql import EXACT_ENDPOINT_COUNTS
from starlathe.sources.datasets import read_table
from tests.comparison import assert_rows_equal, connect_duckdb

CUTOFF = datetime(2019, 1, 1)
CUTOFF_MILLIS = 1_546_300_800_000
EVENT_SCHEMA = "user_id string, ts bigint, page string, level string"


@pytest.fixture(scope="module")
def larger_data(data_root):
    return str(data_root / "sf0.1")


def test_active_user_estimates_are_within_five_percent(spark, larger_data):
    exact = sorted(connect_duckdb(larger_data).sql(EXACT_ACTIVE_USERS).fetchall())
    estimates = sorted(active_users_approx(spark, larger_data).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_window_counts_calendar_days_not_rows(spark):
    df = spark.createDataFrame(
        [(date(2019, 1, day), f"u{day}") for day in (1, 1, 3, 4)],
        "day date, user string",
    )
    expected = [
        (date(2019, 1, 1), 2, 1, 1),
        (date(2019, 1, 3), 1, 1, 2),
        (date(2019, 1, 4), 1, 1, 2),
    ]
    assert_rows_equal(estimate_rolling_distinct(df, "day", "user", 3), expected)


def test_frequent_endpoints_are_found_within_error_bounds(spark, larger_data):
    exact = dict(connect_duckdb(larger_data).sql(EXACT_ENDPOINT_COUNTS).fetchall())
    estimates = dict(frequent_endpoints_approx(spark, larger_data).collect())
    total = sum(exact.values())
    assert estimates and estimates.keys() >= {
        endpoint for endpoint, count in exact.items() if count >= 0.01 * total
    }
    for endpoint, estimate in estimates.items():
        assert (
            exact[endpoint] >= 0.005 * total
            and abs(estimate - exact[endpoint]) <= 0.001 * total
        )


def test_frequent_value_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, "often")
        .when(row_id % 250 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(400_000).select(value.alias("value"))
    assert dict(find_frequent_values(df, "value", 0.01, "n").collect()) == {
        "often": pytest.approx(4000, abs=400)
    }
    assert find_frequent_values(
        df.where("value = 'never'"), "value", 0.01, "n"
    ).isEmpty()


def test_quantiles_are_observed_durations_within_rank_error(spark, larger_data):
    durations_sql = "SELECT from_station_id, list(tripduration ORDER BY tripduration) FROM bike_trips GROUP BY ALL"
    durations = dict(connect_duckdb(larger_data).sql(durations_sql).fetchall())
    estimates = trip_duration_quantiles_approx(spark, larger_data).collect()
    assert {row.station_id: row.trips for row in estimates} == {
        station: len(values) for station, values in durations.items()
    }
    for station_id, trip_count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(durations[station_id], value)
            upper_rank = bisect_right(durations[station_id], value)
            assert lower_rank < upper_rank
            assert upper_rank >= math.floor(
                (probability - 0.005) * trip_count
            ) and lower_rank <= math.ceil((probability + 0.005) * trip_count)


def test_risk_is_calibrated_and_ranks_held_out_users(spark, larger_data):
    scored = score_users(read_table(spark, larger_data, "listen_events"), CUTOFF)
    mean_risk, mean_label = (
        scored.where("NOT is_test").agg(F.avg("risk"), F.avg("label")).first()
    )
    auc = dict(evaluate_on_test_set(scored).select("ranked_by", "auc").collect())
    assert mean_risk == pytest.approx(mean_label, abs=0.005)
    assert auc["risk"] > max(0.5, auc["friction"] - 0.05)


def test_reported_auc_matches_pairwise_calculation(spark, data_dir):
    users = downgrade_risk_model(spark, data_dir).where("is_test").collect()
    positives, negatives = (
        [user.risk for user in users if user.label == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    expected = [
        (
            "risk",
            len(users),
            len(positives),
            u_statistic / len(positives) / len(negatives),
        )
    ]
    assert_rows_equal(
        downgrade_risk_quality(spark, data_dir).where("ranked_by = 'risk'"), expected
    )


def test_risk_has_no_leakage_from_future_events_or_test_labels(spark):
    rng = random.Random(5)
    history = [
        (str(user), 0, rng.choice(["Help", "Home"]), "paid")
        for user in range(60)
        for _ in range(1 + user % 7)
    ]
    labels = [
        (str(user), CUTOFF_MILLIS, "Submit Downgrade", "paid")
        for user in range(1, 60, 3)
        if user % 5
    ]
    leakage_events = [
        (str(user), CUTOFF_MILLIS, "Help" if user % 5 else "Submit Downgrade", "paid")
        for user in range(0, 60, 2)
    ]
    baseline, actual = (
        dict(
            score_users(spark.createDataFrame(rows, EVENT_SCHEMA), CUTOFF)
            .select("user_id", "risk")
            .collect()
        )
        for rows in (history + labels, history + labels + leakage_events)
    )
    assert actual == pytest.approx(baseline)


def test_risk_is_zero_without_positive_labels(spark):
    rows = [
        ("1", 0, None, None),
        ("10", 0, "Help", "paid"),
        ("x", 0, "Help", "paid"),
        ("2", CUTOFF_MILLIS, "", ""),
    ]
    scored = score_users(spark.createDataFrame(rows, EVENT_SCHEMA), CUTOFF)
    assert_rows_equal(
        scored.select("user_id", "label", "is_test", "risk"),
        [("1", 0, False, 0.0), ("10", 0, True, 0.0)],
    )
    assert_rows_equal(
        evaluate_on_test_set(scored), [("risk", 1, 0, None), ("friction", 1, 0, None)]
    )
