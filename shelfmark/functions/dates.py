"""Date arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return F.lit(day.isoformat()).cast("date")


def add_days(start: date, offset: Column) -> Column:
    """Return the date `offset` days after `start`."""
    return F.date_add(date_literal(start), offset.cast("int"))


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` (exclusive); null for an empty or reversed range."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end) - 1)
    return F.when(start < end, F.transform(epoch_days, F.date_from_unix_date))
