"""Date expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_range(start: Column | date, end: Column | date) -> Column:
    """Return the dates from ``start`` through ``end``, or null if ``start > end`` (``sequence`` would descend)."""
    start, end = F.lit(start), F.lit(end)
    return F.when(start <= end, F.sequence(start, end))


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or Sunday. Holidays are not taken into account."""
    return F.weekday(day) >= 5


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")
