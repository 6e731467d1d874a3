"""Row filters. All ranges are inclusive and written to support predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bandfunnel.domain import Band, TimeWindow
from bandfunnel.functions.bands import in_band
from bandfunnel.functions.measures import has_code
from bandfunnel.functions.times import timestamp_ntz_literal, epoch_millis, in_window


def filter_kpi_band(df: DataFrame, band: Band, kpi: str = "kpi1") -> DataFrame:
    """Return rows whose KPI is within the band."""
    return df.where(in_band(kpi, band))


def filter_time_window(
    events: DataFrame, window: TimeWindow, column: str = "event_ts"
) -> DataFrame:
    """Return events whose timestamp is within the window."""
    return events.where(in_window(column, window))


def filter_day_window(
    events: DataFrame, window: TimeWindow, column: str = "event_ts"
) -> DataFrame:
    """Return events on the calendar days that overlap the window."""
    return filter_time_window(events, window.whole_days(), column)


def filter_text_window(
    events: DataFrame, window: TimeWindow, column: str = "event_ts"
) -> DataFrame:
    """The events whose unparsed time sorts between the window's ends, written ``2014-12-01 05:36:55``."""
    return events.where(
        col(column).between(
            window.start.isoformat(sep=" "), window.end.isoformat(sep=" ")
        )
    )


def filter_epoch_window(
    events: DataFrame, window: TimeWindow, column: str = "event_date", zone: str = "UTC"
) -> DataFrame:
    """Return events whose epoch milliseconds are within the window, interpreting its bounds in time zone ``zone``."""
    start, end = (
        epoch_millis(timestamp_ntz_literal(bound), zone)
        for bound in (window.start, window.end)
    )
    return events.where(col(column).between(start, end))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN and supports pushdown."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def filter_complete_events(events: DataFrame, *codes: int) -> DataFrame:
    """Return events that match one of ``codes`` and have a non-null consumer, campaign and timestamp."""
    return filter_not_null(events, "consumer_id", "campaign_name", "event_ts").where(
        has_code(*codes)
    )
