"""Timestamp parsing and calendar keys as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp layouts: "YYYY-MM-DD HH:MM:SS" or a bare date "YYYY-MM-DD" (midnight).
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_timestamp(col: Column) -> Column:
    """Text -> zone-less timestamp, or NULL when the layout or the calendar time is invalid.

    The layout is checked first because Spark's cast alone accepts looser forms
    (one-digit fields, a ``T`` separator, fractions, surrounding blanks). The cast
    then rejects impossible times such as 30 February, month 00 or hour 24.
    """
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))


def purchase_date(ts: Column) -> Column:
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month (a date)."""
    return F.trunc(F.to_date(ts), "month")


def month_label(ts: Column) -> Column:
    """``YYYY-MM`` of the timestamp's calendar date."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def week_start(ts: Column) -> Column:
    """The Monday on or before the timestamp's calendar date."""
    return F.trunc(F.to_date(ts), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, zone-less timestamps without fractions.

    Reckoned by calendar day and time of day, so the session's time zone and its
    daylight-saving changes have no part in it.
    """
    day_seconds = [F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts) for ts in (start, end)]
    return F.date_diff(F.to_date(end), F.to_date(start)).cast("long") * 86_400 + day_seconds[1] - day_seconds[0]


def fractional_days(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end``; NULL if either is NULL; may be negative."""
    return seconds_between(start, end).cast("double") / 86_400
