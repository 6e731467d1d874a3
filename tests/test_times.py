"""Tests for wall-clock arithmetic around daylight saving time (DST) transitions, in a session time zone with DST."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from bandfunnel.domain import TimeWindow
from bandfunnel.functions.times import epoch_millis, hour_start, week_start
from bandfunnel.sources.tables import create_literal_df
from tests.support import assert_same_rows

DAYS = [
    (2014, 10, 5),
    (2014, 11, 2),
    (2015, 3, 8),
    (2015, 4, 5),
    (1970, 1, 1),
    (1931, 6, 1),
]
TIMESTAMPS = [
    datetime(*day) + timedelta(minutes=minutes, microseconds=micros)
    for day in DAYS
    for minutes in range(0, 240, 15)
    for micros in (0, -1)
]


@pytest.fixture(scope="module")
def moments(spark):
    return create_literal_df(
        spark, [(ts,) for ts in TIMESTAMPS], "moment timestamp_ntz"
    ).repartition(2)


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Los_Angeles", "Australia/Lord_Howe", "Asia/Kolkata"]
)
def test_epoch_millis_matches_zoneinfo(moments, zone):
    def to_epoch_millis(ts):
        return (
            ts.replace(tzinfo=ZoneInfo(zone)) - datetime(1970, 1, 1, tzinfo=UTC)
        ) // timedelta(milliseconds=1)

    converted_df = moments.withColumn("millis", epoch_millis("moment", zone))
    assert_same_rows(converted_df, [(ts, to_epoch_millis(ts)) for ts in TIMESTAMPS])


def test_hour_and_week_truncation_ignores_session_time_zone(moments):
    expected = [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(days=ts.weekday()),
        )
        for ts in TIMESTAMPS
    ]
    assert_same_rows(
        moments.select(hour_start("moment"), week_start("moment")), expected
    )


def test_time_window_rejects_time_zone_aware_datetimes():
    with pytest.raises(ValueError, match="zone"):
        TimeWindow(datetime(2014, 12, 1, tzinfo=UTC), datetime(2014, 12, 2))
