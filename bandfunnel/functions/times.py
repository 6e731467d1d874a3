"""Expressions for wall-clock timestamps that are independent of the session time zone.

Several Spark functions, such as ``date_trunc`` and ``timestampdiff``, implicitly apply the session time zone
to a ``TIMESTAMP_NTZ`` and return incorrect results around DST transitions. This module avoids them.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    hour,
    lit,
    make_dt_interval,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_millis,
)

from bandfunnel.domain import TimeWindow
from bandfunnel.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def min_timestamp() -> Column:
    """Return a sentinel timestamp earlier than any event or update."""
    return timestamp_ntz_literal(datetime.min) - lit(timedelta(days=1))


def in_window(timestamp: ColumnOrName, window: TimeWindow) -> Column:
    """Return whether the timestamp is in the window (inclusive), or null for null input."""
    return as_column(timestamp).between(
        timestamp_ntz_literal(window.start), timestamp_ntz_literal(window.end)
    )


def follows_within(
    later: ColumnOrName, earlier: ColumnOrName, horizon: timedelta
) -> Column:
    """Return whether ``later`` is between ``earlier`` and ``earlier + horizon``, inclusive."""
    earlier = as_column(earlier)
    return as_column(later).between(earlier, earlier + lit(horizon))


def event_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(event_day(timestamp), "week")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return event_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Count the whole intervals from ``start`` to ``end``. The count is negated if ``end`` is earlier."""
    return call_function("div", as_column(end) - as_column(start), lit(interval))


def intervals_since_epoch(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Count the whole wall-clock intervals since the Unix epoch. The count is monotonically non-decreasing."""
    return intervals_between(timestamp_ntz_literal(_EPOCH), timestamp, interval)


def epoch_millis(timestamp: ColumnOrName, time_zone: str = "UTC") -> Column:
    """Convert a local timestamp in ``time_zone`` to epoch milliseconds, rounded down.

    Ambiguous times (DST overlap) resolve to the earlier instant. Nonexistent times (DST gap) use the offset
    in effect before the transition.
    """
    # Unlike convert_timezone, to_utc_timestamp resolves the time zone once instead of per row.
    as_if_utc = timestamp_micros(intervals_since_epoch(timestamp, MICROSECOND))
    return unix_millis(
        as_if_utc if time_zone == "UTC" else to_utc_timestamp(as_if_utc, time_zone)
    )
