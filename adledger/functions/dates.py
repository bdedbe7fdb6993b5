"""Date and time expressions. Dates and hours are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DAYS_BACK = 30

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T|\z)"


def parse_iso_date(text: Column) -> Column:
    """Parse `YYYY-MM-DD` or `YYYY-MM-DDT...` as a date, returning null if it is invalid.

    Any time or offset after the `T` is ignored, since converting it could shift the reported date.
    """
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring_index(text, "T", 1).try_cast("date")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(to_epoch_hour(timestamp) * _SECONDS_PER_HOUR)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def lookback_bounds(
    as_of: Column, days_back: Column | int = DEFAULT_DAYS_BACK
) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of a lookback window; 30 days back spans 31 days."""
    return F.date_sub(as_of, days_back), as_of
