"""Date and time expressions for the order feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates: day and month of one or two digits, a four-digit year.
DAY_FIRST_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"

SECONDS_PER_DAY = 86400


def parse_day_first_date(col: Column) -> Column:
    """Parse ``d/M/yyyy`` text into a date; NULL for any other shape or an
    impossible calendar date (``31/2/2016``).  No trimming is done.

    The regex guard makes the accepted shape exact (the formatter alone would
    take ``001/2/2016``) and ``try_to_date`` keeps ANSI mode from raising.
    """
    return F.when(col.rlike(DAY_FIRST_TEXT), F.try_to_date(col, DAY_FIRST_FORMAT))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.date_diff(later, earlier)
