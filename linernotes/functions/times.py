"""Date and time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_date,
    unix_millis,
    when,
)

from linernotes.functions.numbers import floor_div

MILLIS_PER_DAY = 86_400_000

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_SECONDS = (2**63 - 1) // 1_000_000


def _millis_to_seconds(epoch_millis: Column) -> Column:
    seconds = floor_div(epoch_millis, 1000)
    return when(F.abs(seconds) <= _MAX_SECONDS, seconds)


def millis_to_timestamp(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp floored to whole seconds; null on overflow."""
    return timestamp_seconds(_millis_to_seconds(epoch_millis))


def millis_to_iso(epoch_millis: Column) -> Column:
    """Format epoch milliseconds as `YYYY-MM-DDTHH:MM:SSZ`, dropping fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("SECOND", _millis_to_seconds(epoch_millis), epoch)
    return concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_millis(timestamp), MILLIS_PER_DAY).cast("int")
    )


def day_start_millis(day: Column) -> Column:
    """Return the start of `day` (midnight UTC) in epoch milliseconds."""
    return unix_date(day).cast("bigint") * MILLIS_PER_DAY


def leading_day(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` prefix as a date; null if it is missing or invalid."""
    return regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def is_iso_instant(text: Column) -> Column:
    """Check whether the text exactly matches the format `YYYY-MM-DDTHH:MM:SSZ`."""
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")


def four_digit_year(text: Column) -> Column:
    """Parse the text as a year; null unless it is exactly four digits."""
    return when(text.rlike(r"^[0-9]{4}\z"), text.try_cast("int"))


def year_at_least(text: Column, min_year: int) -> Column:
    """Check whether an all-digit string is numerically at least `min_year`; null for other input.

    `date_published` holds years, `None`, `TBA` and full timestamps, so it cannot simply be cast.
    """
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast("double") >= min_year)
