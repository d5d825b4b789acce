"""Row-level booking transformations. All are shuffle-free and support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stayweave.functions.dates import parse_date, parse_exact_date, year_label
from stayweave.functions.stays import (
    has_children,
    night_offsets,
    stay_nights,
    stay_type,
)
from stayweave.operators.projection import with_columns_once


def parse_dates(raw_bookings: DataFrame) -> DataFrame:
    """Parse the check-in and check-out strings as dates; unparseable values become null."""
    parsed_dates = {
        name: parse_date(F.col(name).cast("string")) for name in ("srch_ci", "srch_co")
    }
    return with_columns_once(raw_bookings, parsed_dates)


def swap_reversed_dates(bookings: DataFrame) -> DataFrame:
    """Swap reversed check-in and check-out dates. `swap_ci_co` is true if swapped, else null."""
    check_in = F.col("srch_ci")
    check_out = F.col("srch_co")
    is_reversed = check_out < check_in
    return bookings.withColumns(
        {
            "srch_ci": F.when(is_reversed, check_out).otherwise(check_in),
            "srch_co": F.when(is_reversed, check_in).otherwise(check_out),
            "swap_ci_co": F.when(is_reversed, True),
        }
    )


def repair_dates(raw_bookings: DataFrame) -> DataFrame:
    """Parse both dates and swap them if reversed. This is the first step of nearly every job."""
    return swap_reversed_dates(parse_dates(raw_bookings))


def add_year(df: DataFrame, column: str = "srch_ci") -> DataFrame:
    """Add a string `year` from a date or an exact date string, defaulting to `Unknown`."""
    date_col = F.col(column)
    if isinstance(df.schema[column].dataType, StringType):
        date_col = parse_exact_date(date_col)
    return df.withColumn("year", year_label(date_col))


def add_night_offsets(bookings: DataFrame) -> DataFrame:
    """Add `days`, the number of nights, and `night_offsets`, their zero-based indices."""
    with_days = bookings.withColumn("days", stay_nights())
    return with_days.withColumn("night_offsets", night_offsets(F.col("days")))


def explode_nights(bookings: DataFrame) -> DataFrame:
    """Explode bookings into one row per night, with its `night_offset` and date `stayedDay`.

    Bookings without nights produce no rows.
    """
    return (
        bookings.withColumn("days", stay_nights())
        .withColumn("night_offset", F.explode(night_offsets(F.col("days"))))
        .withColumn("stayedDay", F.date_add("srch_ci", "night_offset"))
    )


def classify_stays(df: DataFrame, nights_column: str | None = None) -> DataFrame:
    """Add `stayType`, derived from `nights_column` if given, otherwise from the booking dates."""
    nights = F.col(nights_column) if nights_column else stay_nights()
    return df.withColumn("stayType", stay_type(nights))


def flag_children(bookings: DataFrame) -> DataFrame:
    """Add the non-null `with_children` flag."""
    return bookings.withColumn("with_children", has_children())
