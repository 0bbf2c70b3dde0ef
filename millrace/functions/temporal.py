"""Date and timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns validate the format; the cast then rejects out-of-range dates and times.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?"


def parse_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd', optionally with a space or 'T' and 'HH:mm[:ss]', as ``timestamp_ntz``; null if invalid."""
    return F.when(
        text.rlike(rf"\A *+{_DATE_PATTERN}(?:{_TIME_PATTERN})? *+\z"), text
    ).try_cast("timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Parse a strict 'yyyy-MM-dd' string as a date; null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
