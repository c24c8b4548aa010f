"""Edge case tests for the column functions."""

import math
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from playmart.functions import columns, epoch, geo, text
from playmart.operators.frames import literal_rows
from playmart.schema import STAGING_EVENTS
from playmart.star import dimensions
from tests.support import assert_same_rows, make_table_df, settings


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression against a `value` column built from the given values."""

    def evaluate_expr(expr, data_type, values):
        df = literal_rows(spark, [(value,) for value in values], f"value {data_type}")
        return df.select(expr).toArrow().column(0).to_pylist()

    return evaluate_expr


def test_truncated_and_floor_division_differ_for_negative_values(evaluate):
    values = [-1_500, -1_000, -1, 0, 1_999, 2**62 + 1]
    assert evaluate(columns.truncated_div("value", 1_000), "bigint", values) == [
        -1,
        -1,
        0,
        0,
        1,
        2**62 // 1_000,
    ]
    assert evaluate(columns.floor_div("value", 1_000), "bigint", values) == [
        value // 1_000 for value in values
    ]


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    votes_df = literal_rows(
        spark, [(None, 9), ("c", 2), ("b", 2), ("a", 1)], "value string, votes bigint"
    )
    assert votes_df.agg(columns.weighted_mode("value", "votes")).first()[0] == "b"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_epoch_conversions_ignore_session_time_zone(spark, evaluate, zone):
    # This wall-clock time falls in New York's daylight saving time (DST) gap.
    dst_gap_ms = epoch.midnight_ms(date(2025, 3, 9)) + 150 * epoch.MINUTE_MS + 999
    values = [
        -1_500,
        -1,
        dst_gap_ms,
        epoch.CALENDAR_START_MS,
        epoch.CALENDAR_END_MS - 1,
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(epoch.to_second_timestamp("value"), "bigint", values) == [
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(1970, 1, 1),
            datetime(2025, 3, 9, 2, 30),
            datetime(1, 1, 1),
            datetime(9999, 12, 31, 23, 59, 59),
        ]
        assert evaluate(
            epoch.to_micros(epoch.to_timestamp("value")), "bigint", values
        ) == [1_000 * v for v in values]
        week_starts = evaluate(
            epoch.week_start(epoch.to_date("value")), "bigint", values[1:4]
        )
        assert week_starts == [date(1969, 12, 29), date(2025, 3, 3), date(1, 1, 1)]


def test_out_of_range_epoch_values_return_null(evaluate):
    values = [epoch.CALENDAR_START_MS - 1, epoch.CALENDAR_END_MS, -(2**63), None, 0]
    assert evaluate(epoch.epoch_ms_or_null("value"), "bigint", values) == [
        None,
        None,
        None,
        None,
        0,
    ]


def test_time_dimension_uses_iso_week_and_calendar_year(spark):
    days = [date(2018, 12, 30), date(2018, 12, 31), date(2021, 1, 1)]
    events_df = make_table_df(
        spark,
        STAGING_EVENTS,
        [{"ts": epoch.midnight_ms(day) + ms} for day in days for ms in (0, 999)],
    )
    assert_same_rows(
        dimensions.time(events_df).select("day", "week", "year", "weekday"),
        [(30, 52, 2018, 0), (31, 1, 2018, 1), (1, 53, 2021, 5)],
    )


def test_truncate_to_bytes_does_not_split_code_points(evaluate):
    strings = [
        "a" * prefix_len + char * 4
        for prefix_len in range(10)
        for char in ("", " ", "é", "夜", "🎵", "�", "́")
    ]
    expected = [value.encode()[:8].decode(errors="ignore") for value in strings]
    assert evaluate(text.truncate_to_bytes("value", 8), "string", [*strings, None]) == [
        *expected,
        None,
    ]


def test_is_mobile_is_case_insensitive_for_ascii_only(evaluate):
    user_agents = ["AutoMOBILE", "a\nmobile", "MOBİLE", "mobıle", "", None]
    assert evaluate(text.is_mobile("value"), "string", user_agents) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_normalize_text_applies_nfc_lowercases_and_collapses_spaces(evaluate):
    strings = ["  A   B ", "CAFÉ", "İSTANBUL", "ΟΔΟΣ", "한", "a\tb ", "ﬁ", ""]
    expected = [
        " ".join(filter(None, unicodedata.normalize("NFC", value).lower().split(" ")))
        for value in strings
    ]
    assert evaluate(text.normalize_text("value"), "string", [*strings, None]) == [
        *expected,
        None,
    ]


def test_distance_handles_antimeridian_and_antipodal_points(evaluate):
    start = geo.position_or_null(lit(0.0), lit(179.5))
    distance = geo.distance_m(start, geo.position_or_null(lit(0.0), "value"))
    meters_per_degree = math.radians(geo.EARTH_RADIUS_M)
    assert evaluate(distance, "double", [179.5, -179.5, -0.5]) == pytest.approx(
        [0, meters_per_degree, 180 * meters_per_degree]
    )
