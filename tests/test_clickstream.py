"""Tests for how clickstream reports handle ties, nulls and anonymous users."""

import pytest

from starlathe.plans.clickstream import reports
from starlathe.schemas import to_ddl
from starlathe.sources.datasets import EVENT_COLUMNS
from tests.comparison import assert_rows_equal

PLAY = "NextSong"
HOME = "Home"
DOWNGRADE = "Submit Downgrade"


@pytest.fixture
def log(spark):
    def build(*events):
        rows = [
            {
                "user_id": "7",
                "session_id": 1,
                "page": page,
                "ts": ts,
                **dict(*overrides),
            }
            for page, ts, *overrides in events
        ]
        return spark.createDataFrame(rows, to_ddl(EVENT_COLUMNS))

    return build


def test_phase_counts_downgrades_at_or_after_event(log):
    ignored = [
        (DOWNGRADE, 9, {"session_id": None}),
        (PLAY, 1, {"user_id": ""}),
        (PLAY, 1, {"user_id": None}),
    ]
    events = log(
        (None, None),
        (PLAY, 1),
        (DOWNGRADE, 2),
        (PLAY, 2),
        (DOWNGRADE, 3),
        (PLAY, 4),
        *ignored
    )
    expected = [(None, 0, 2), (1, 0, 2), (2, 1, 2), (2, 0, 2), (3, 1, 1), (4, 0, 0)]
    assert_rows_equal(
        reports.assign_downgrade_phases(events).select("ts", "downgraded", "phase"),
        expected,
    )


def test_play_tied_with_home_visit_is_grouped_by_timestamp_or_session_order(log):
    tied_events = [
        (page, 2, {"item_in_session": item})
        for page, item in [(PLAY, 0), (HOME, 1), (PLAY, 1), (PLAY, 2)]
    ]
    events = log(
        (PLAY, None),
        (HOME, 1),
        (HOME, 1),
        *tied_events,
        (PLAY, 1, {"user_id": None}),
        (PLAY, 1, {"user_id": ""})
    )
    assert_rows_equal(
        reports.listening_stretches(events),
        [("7", 3, 1), ("7", 1, 1), ("7", 0, 2), (None, 0, 1), ("", 0, 1)],
    )
    assert_rows_equal(reports.plays_between_home_visits(events), [(4, 6, 1.5)])
    assert_rows_equal(reports.plays_between_home_visits(log((HOME, 1))), [(0, 0, None)])


def test_only_empty_user_id_is_anonymous(log):
    events = log(
        (HOME, 1, {"user_id": ""}), (HOME, 1), (PLAY, 1, {"user_id": None}), (None, 1)
    )
    assert_rows_equal(
        reports.pages_not_visited(events, reports.ANONYMOUS_USER_ID), [(PLAY,)]
    )


def test_top_artist_with_and_without_ties(log):
    events = log(
        *((PLAY, 1, {"artist": name}) for name in ["", "B", None, None]),
        (HOME, 1, {"artist": "B"})
    )
    assert_rows_equal(reports.top_artists(events), [("", 1), ("B", 1)])
    assert_rows_equal(reports.top_artists(events, with_ties=False), [("", 1)])


def test_distinct_values_sort_by_code_point_with_nulls_first(log):
    user_ids = [None, "", "10", "9", "Ａ", "🎵"]
    actual = reports.list_distinct_values(
        log(*((PLAY, 1, {"user_id": user_id}) for user_id in user_ids * 2)), ["user_id"]
    )
    assert_rows_equal(actual.drop("column_name"), list(enumerate(user_ids, 1)))
