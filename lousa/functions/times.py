"""Date and timestamp helpers. All table timestamps are timezone-naive and represent UTC."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def utc_timestamp(value: date | datetime) -> Column:
    """Build a UTC timestamp literal, ignoring the session time zone. Dates map to start of day."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_day(timestamp: datetime) -> date:
    """Return the UTC date of a timestamp."""
    return date(*timestamp.utctimetuple()[:3])


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return all dates from ``first_day`` to ``last_day``, inclusive."""
    return [first_day + n * ONE_DAY for n in range((last_day - first_day).days + 1)]
