"""Detect input rows that the jobs would silently drop or miscount.

Each validator keeps every row and adds `reason`: the first rule the row violates, or null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.dates import parse_date
from stayweave.functions.geo import WEATHER_GRID, is_valid_coordinate
from stayweave.functions.numbers import finite, parse_decimal
from stayweave.functions.stays import MAX_STAY_NIGHTS
from stayweave.operators.joins import lookup_join
from stayweave.operators.messages import decode_hotels
from stayweave.operators.projection import with_columns_once

# Maximum allowed difference between a reading's Fahrenheit value and its converted Celsius value.
UNIT_TOLERANCE_F = 1.0


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def flag_known_hotels(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `known_hotel`, true if the row's hotel was ever published, without duplicating rows."""
    known_hotels = (
        listings.select("hotel_id").distinct().withColumn("known_hotel", F.lit(True))
    )
    joined = lookup_join(df, known_hotels, "hotel_id", "left")
    return joined.withColumn("known_hotel", F.col("known_hotel").isNotNull())


def validate_bookings(raw_bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Validate raw bookings, leaving their date strings unchanged. Reversed dates are allowed."""
    parsed_dates = {
        "_one": parse_date(F.col("srch_ci")),
        "_other": parse_date(F.col("srch_co")),
    }
    nights = F.abs(F.datediff("_other", "_one"))
    reason = first_matching_rule(
        {
            "no_id": F.col("id").isNull(),
            "no_hotel_id": F.col("hotel_id").isNull(),
            "unknown_hotel": ~F.col("known_hotel"),
            "no_check_in": F.col("_one").isNull(),
            "no_check_out": F.col("_other").isNull(),
            "zero_nights": nights == 0,
            f"over_{MAX_STAY_NIGHTS}_nights": nights > MAX_STAY_NIGHTS,
        }
    )
    flagged = flag_known_hotels(with_columns_once(raw_bookings, parsed_dates), listings)
    return flagged.withColumn("reason", reason).drop("known_hotel", *parsed_dates)


def validate_hotel_records(records: DataFrame) -> DataFrame:
    """Decode hotel records and validate each independently, so republished hotels are allowed."""
    reason = first_matching_rule(
        {
            "malformed": ~F.col("well_formed"),
            "bad_id": F.col("hotel_id").isNull(),
            "no_name": F.coalesce(F.trim("Name"), F.lit("")) == "",
            "bad_geohash": ~WEATHER_GRID.is_name(F.coalesce("Geohash", F.lit(""))),
        }
    )
    return decode_hotels(records).withColumn("reason", reason).drop("well_formed")


def validate_weather(readings: DataFrame) -> DataFrame:
    """Validate each reading's coordinates, date, temperature and cross-field consistency."""
    reading_date = F.col("_day")
    celsius = finite(F.col("avg_tmpr_c"))
    fahrenheit = finite(F.col("avg_tmpr_f"))
    partition_matches_date = (
        _text_equals_number(F.col("year"), F.year(reading_date))
        & _text_equals_number(F.col("month"), F.month(reading_date))
        & _text_equals_number(F.col("day"), F.dayofmonth(reading_date))
    )
    reason = first_matching_rule(
        {
            "bad_point": ~is_valid_coordinate(F.col("lat"), F.col("lng")),
            "bad_date": reading_date.isNull(),
            "no_temperature": celsius.isNull(),
            "unit_mismatch": F.abs(fahrenheit - (celsius * 1.8 + 32))
            > UNIT_TOLERANCE_F,
            "misfiled": ~partition_matches_date.eqNullSafe(True),
        }
    )
    parsed = with_columns_once(readings, {"_day": parse_date(F.col("wthr_date"))})
    return with_columns_once(parsed, {"reason": reason}).drop("_day")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their `reason`."""
    return validated.where(F.col("reason").isNotNull())


def _text_equals_number(text: Column, number: Column) -> Column:
    """Check whether `text` parses to `number`. The cheap cast short-circuits on matching rows."""
    return (text.try_cast("int") == number) | (parse_decimal(text) == number)
