"""Date parsing for dirty strings, and date helpers independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_YEAR = "Unknown"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def parse_date(text: Column) -> Column:
    """Parse the `yyyy-M-d` date at the start of `text`, returning null if it is invalid.

    Leading whitespace and anything after the date, such as a time, are ignored.
    """
    date_prefix = F.regexp_substr(text, F.lit(rf"^\s*{_DATE_PATTERN}(?!\d)"))
    return F.coalesce(
        F.when(_is_iso_date(text), text.try_cast("date")), date_prefix.try_cast("date")
    )


def parse_exact_date(text: Column) -> Column:
    """Parse `text` as a `yyyy-M-d` date, returning null unless the whole string matches."""
    return F.regexp_substr(text, F.lit(rf"^{_DATE_PATTERN}\z")).try_cast("date")


def year_label(date_col: Column) -> Column:
    """Return the year as a string, or `UNKNOWN_YEAR` for a null date."""
    return F.coalesce(F.year(date_col).cast("string"), F.lit(UNKNOWN_YEAR))


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def time_bucket(moment: Column, bucket_micros: int) -> Column:
    """Return the index of a timestamp's `bucket_micros`-wide bucket, counted from the Unix epoch."""
    return F.call_function(
        "div", _bucket_start_micros(moment, bucket_micros), F.lit(bucket_micros)
    )


def utc_date(moment: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(moment, _MICROS_PER_DAY).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_bucket_start_micros(moment, _MICROS_PER_HOUR))


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`, for comparison with timestamps."""
    return datetime.combine(day, time(), UTC)


def _is_iso_date(text: Column) -> Column:
    """Check whether `text` looks like `yyyy-MM-dd` and is therefore safe to cast directly.

    Nearly all dates take this fast path, and a cast costs a third as much as a regex.
    """
    has_iso_separators = (F.instr(text, "-") == 5) & (F.locate("-", text, 8) == 8)
    return (F.octet_length(text) == 10) & (text >= "1") & has_iso_separators


def _bucket_start_micros(moment: Column, bucket_micros: int) -> Column:
    epoch_micros = F.unix_micros(moment.cast("timestamp"))
    return epoch_micros - F.pmod(epoch_micros, F.lit(bucket_micros))
