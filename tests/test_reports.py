"""Test reports against hand-computed results, using synthetic events and songs."""

from datetime import date, datetime

from playmart.analytics import sessions, subscriptions
from playmart.catalog import matching
from playmart.functions.epoch import MINUTE_MS, midnight_ms
from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from tests.support import assert_same_rows, make_table_df

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)


def make_events_df(spark, columns, rows, **common_fields):
    return make_table_df(
        spark,
        STAGING_EVENTS,
        [dict(zip(columns.split(), row, strict=True), **common_fields) for row in rows],
    )


def test_clock_reset_events_do_not_affect_subscription_movements(spark):
    registration_ms = 1.6e12
    november_ms = midnight_ms(NOVEMBER)
    december_ms = midnight_ms(DECEMBER)
    rows = [
        (1, 5, "paid", registration_ms),
        (1, -5, "paid", None),
        (1, november_ms, "free", registration_ms),
        (1, december_ms, "paid", registration_ms),
        (2, november_ms, "paid", registration_ms),
        (2, december_ms + 1, "free", registration_ms),
        (3, december_ms, "paid", None),
    ]
    movements_df = subscriptions.count_monthly_movements(
        make_events_df(spark, "user_id ts level registration", rows)
    )
    assert_same_rows(
        movements_df,
        [(None, 0, 0, 0, 0, 2), (NOVEMBER, 1, 0, 0, 1, 0), (DECEMBER, 1, 1, 1, 2, 0)],
    )


def test_page_transitions_skip_sequence_gaps_and_count_exits(spark):
    rows = [
        (1, 0, "Home"),
        (1, 1, "Help"),
        (1, 1, "Help"),
        (1, 3, "Home"),
        (2, 0, "Home"),
        (2, 1, "Help"),
    ]
    transitions_df = sessions.count_page_transitions(
        make_events_df(spark, "session_id item_in_session page", rows, user_id=1)
    )
    assert_same_rows(
        transitions_df,
        [("Home", "Help", 2, 2 / 3), ("Home", None, 1, 1 / 3), ("Help", None, 1, 1.0)],
    )


def test_missing_song_demand_excludes_exact_and_fuzzy_catalog_matches(spark):
    catalog_df = make_table_df(
        spark,
        STAGING_SONGS,
        [{"song_id": "S1", "title": "Blue Moon", "artist_name": "Star"}],
    )
    rows = [
        (1, 0, "Blue Moon", "Star"),
        (1, 0, " BLUE  MOON", "star"),
        (1, 0, "Blue Mon", "Star"),
        (1, 0, "Blue Moon", "Comet"),
        (1, 1_500, "Red Sun", "Star"),
        (1, 2_500, "Red Sun", "Star"),
        (2, 0, "Red Sun", "Star"),
    ]
    missing_df = matching.compute_missing_song_demand(
        make_events_df(spark, "user_id ts song artist", rows, page="NextSong"),
        catalog_df,
    )
    epoch = datetime(1970, 1, 1)
    two_seconds_later = datetime(1970, 1, 1, 0, 0, 2)
    assert_same_rows(
        missing_df,
        [
            ("Blue Moon", "Comet", 1, 1, epoch),
            ("Red Sun", "Star", 3, 2, two_seconds_later),
        ],
    )


def test_anonymous_events_are_attributed_to_nearest_user_in_session(spark):
    boundary_ms = 200 + 30 * MINUTE_MS
    signed_in_rows = [
        (1, 100, 7),
        (1, 200, 9),
        (1, 200, 8),
        (2, 149, 5),
        (None, 100, 6),
    ]
    expected = [
        (1, 100, 7, 0),
        (1, 149, 7, -49),
        (1, 149, 7, -49),
        (1, 150, 8, 50),
        (1, boundary_ms, 8, 200 - boundary_ms),
        (1, boundary_ms + 1, None, None),
        (1, None, None, None),
        (1, 2**63 - 1, None, None),
        (None, 100, None, None),
    ]
    events_df = make_events_df(
        spark,
        "session_id ts user_id",
        signed_in_rows + [(*row[:2], None) for row in expected],
    )
    assert_same_rows(
        sessions.attribute_anonymous_events(events_df).drop(
            "item_in_session", "page", "auth"
        ),
        expected,
    )
