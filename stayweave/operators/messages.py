"""Decoding the JSON payloads of the hotel and weather topics."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.numbers import parse_integer
from stayweave.operators.projection import with_columns_once

# Payload schemas. JSON keys are case-sensitive.
HOTEL_FIELDS = (
    "Name",
    "Country",
    "City",
    "Address",
    "Latitude",
    "Longitude",
    "Geohash",
)
HOTEL_PAYLOAD = dict.fromkeys(("Id", *HOTEL_FIELDS), "string")
WEATHER_PAYLOAD = {
    "geohash": "string",
    "lng": "double",
    "lat": "double",
    "avg_tmpr_f": "double",
    "avg_tmpr_c": "double",
    "wthr_date": "string",
    "year": "string",
    "month": "string",
    "day": "string",
}

# Messages are ordered by producer timestamp, with partition and offset as tie-breakers.
MESSAGE_ORDER = ("msg_time", "msg_partition", "msg_offset")

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_payloads(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add the `fields` of each record's payload and a `well_formed` flag. No record is dropped.

    A payload is well formed if it is one complete JSON object in UTF-8; otherwise all its fields
    are null. Spark's parser ignores trailing content after an object, so the payload is parsed as
    the first element of an array, followed by a sentinel. The parser only reaches the sentinel if
    there is no trailing content, and the payload cannot forge it because it holds the payload's
    hash. Numbers in string fields keep their original digits.
    """
    payload_hash = F.xxhash64("value")
    json_text = _quote_numbers(
        F.try_validate_utf8(F.col("value").cast("string")), fields
    )
    schema_ddl = ", ".join(
        f"`{name}`: {dtype}" for name, dtype in {**fields, "_seal": "long"}.items()
    )
    json_array = F.concat(
        F.lit("["),
        json_text,
        F.lit(', {"_seal":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    elements = F.from_json(
        json_array, f"array<struct<{schema_ddl}>>", _STRICT_JSON_OPTIONS
    )
    has_sentinel = (F.size("_elements") == 2) & (
        F.get("_elements", 1)["_seal"] == payload_hash
    )
    payload = F.when(has_sentinel, F.get("_elements", 0))
    return (
        with_columns_once(records, {"_elements": elements})
        .withColumn("_payload", payload)
        .select("*", "_payload.*", F.col("_payload").isNotNull().alias("well_formed"))
        .drop("_elements", "_payload", "_seal")
    )


def decode_hotels(records: DataFrame) -> DataFrame:
    """Add the hotel fields as verbatim strings, and `hotel_id` where `Id` is a 64-bit integer."""
    decoded = decode_payloads(records, HOTEL_PAYLOAD)
    return decoded.withColumn("hotel_id", parse_integer(F.col("Id")))


def decode_weather(records: DataFrame) -> DataFrame:
    """Add the weather fields. An invalid numeric field becomes null without affecting the rest."""
    return decode_payloads(records, WEATHER_PAYLOAD)


def _quote_numbers(json_text: Column, fields: Mapping[str, str]) -> Column:
    """Quote the numeric values of string fields, which Spark would otherwise reformat as doubles.

    Quotes inside JSON strings are escaped, so a field name followed by an unescaped quote and a
    colon is always a key.
    """
    key_pattern = "|".join(
        re.escape(name) for name, dtype in fields.items() if dtype == "string"
    )
    return F.regexp_replace(
        json_text,
        rf'("(?:{key_pattern})"\s*:\s*)({_JSON_NUMBER_PATTERN})(?=\s*[,}}])',
        '$1"$2"',
    )
