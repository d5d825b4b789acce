"""Views of the hotel topic: all listings, current state, version history and as-of lookups.

`listings` are decoded hotel messages with a `hotel_id`, one row each time a hotel was published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.geo import is_valid_coordinate
from stayweave.functions.numbers import parse_decimal
from stayweave.operators.joins import lookup_join
from stayweave.operators.messages import HOTEL_FIELDS, MESSAGE_ORDER, decode_hotels
from stayweave.operators.ordering import ChunkedOrder
from stayweave.operators.projection import with_columns_once
from stayweave.workspace import materialize

_HOTEL_MESSAGE_ORDER = ChunkedOrder(["hotel_id"], MESSAGE_ORDER)


def parse_hotel_listings(records: DataFrame) -> DataFrame:
    """Decode the hotel topic and keep the messages whose `Id` is a valid join key for bookings."""
    decoded = decode_hotels(records).where(F.col("hotel_id").isNotNull())
    return decoded.select("hotel_id", *HOTEL_FIELDS, *MESSAGE_ORDER)


def join_listings(
    df: DataFrame, listings: DataFrame, fields: Sequence[str] = HOTEL_FIELDS
) -> DataFrame:
    """Pair each row with every listing of its hotel; rows of unknown hotels drop out."""
    return lookup_join(df, listings.select("hotel_id", *fields), "hotel_id")


def latest_listing(fields: Sequence[str]) -> Column:
    """Return an aggregate that selects `fields` from a group's latest message as a struct."""
    return F.max_by(F.struct(*fields), F.struct(*MESSAGE_ORDER))


def get_current_hotels(
    listings: DataFrame, fields: Sequence[str] = HOTEL_FIELDS
) -> DataFrame:
    """Return one row per hotel, with `fields` taken from its latest message."""
    latest = listings.groupBy("hotel_id").agg(latest_listing(fields).alias("latest"))
    return latest.select("hotel_id", "latest.*")


def add_coordinates(hotels: DataFrame) -> DataFrame:
    """Add numeric `lat` and `lng` columns, both null unless they form a valid coordinate."""
    coords = {
        "lat": parse_decimal(F.col("Latitude")),
        "lng": parse_decimal(F.col("Longitude")),
    }
    is_valid = is_valid_coordinate(F.col("lat"), F.col("lng"))
    valid_coords = {name: F.when(is_valid, F.col(name)) for name in coords}
    return with_columns_once(hotels, coords).withColumns(valid_coords)


def build_hotel_versions(listings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the hotels, with one row per hotel and version.

    A message starts a new version if any field differs from the previous message. Each version is
    valid from its first message until the next version starts.
    """
    attributes = F.struct(*HOTEL_FIELDS)
    with_previous = _HOTEL_MESSAGE_ORDER.add_previous(
        _HOTEL_MESSAGE_ORDER.cut(listings), attributes, "before"
    )
    changes = materialize(
        with_previous.where(~F.col("before").eqNullSafe(attributes)).drop("before")
    )
    versions = _HOTEL_MESSAGE_ORDER.add_next(changes, F.col("msg_time"), "valid_to")
    return _HOTEL_MESSAGE_ORDER.add_position(versions, "version").select(
        "hotel_id",
        F.col("version").cast("int"),
        *HOTEL_FIELDS,
        F.col("msg_time").alias("valid_from"),
        "valid_to",
    )


def attach_listing_as_of(
    df: DataFrame,
    listings: DataFrame,
    time_column: str,
    fields: Sequence[str] = HOTEL_FIELDS,
    max_array_size: int = 64,
) -> DataFrame:
    """Add `published_at` and `fields` from the hotel's latest message as of each row's time.

    Hotels with up to `max_array_size` messages have them collected into an array that each row
    searches. Rows of hotels with more are merged with the messages by a distributed sort, which
    avoids a quadratic comparison for hotels with both many rows and many messages.
    """
    listing = F.struct(*MESSAGE_ORDER, *fields).alias("_listing")
    messages = materialize(listings.select("hotel_id", listing))
    counts = messages.groupBy("hotel_id").count()
    hot_keys = materialize(
        counts.where(F.col("count") > max_array_size).select("hotel_id")
    )
    if hot_keys.isEmpty():
        matched = _as_of_join_by_array(df, messages, time_column)
    else:
        regular_inputs = (
            lookup_join(side, hot_keys, "hotel_id", "anti") for side in (df, messages)
        )
        hot_inputs = (
            lookup_join(side, hot_keys, "hotel_id", "semi") for side in (df, messages)
        )
        matched = _as_of_join_by_array(*regular_inputs, time_column).unionByName(
            _as_of_join_by_merge(*hot_inputs, time_column)
        )
    return matched.select(
        *df.columns,
        F.col("_listing.msg_time").alias("published_at"),
        *(f"_listing.{name}" for name in fields),
    )


def _as_of_join_by_array(
    df: DataFrame, messages: DataFrame, time_column: str
) -> DataFrame:
    listing_arrays = messages.groupBy("hotel_id").agg(
        F.collect_list("_listing").alias("_listings")
    )
    published = F.filter(
        "_listings", lambda listing: listing["msg_time"] <= F.col(time_column)
    )
    joined = lookup_join(df, listing_arrays, "hotel_id", "left")
    return joined.select(*df.columns, F.array_max(published).alias("_listing"))


def _as_of_join_by_merge(
    df: DataFrame, messages: DataFrame, time_column: str
) -> DataFrame:
    # On equal timestamps, messages sort before rows. The input partition ID breaks ties between
    # rows, so that even exact duplicates can be split across several chunks.
    event_order = ChunkedOrder(
        ["hotel_id"], ["_time", "_is_row", "_partition", "_offset"]
    )
    row_events = df.withColumns(
        {
            "_time": F.col(time_column),
            "_is_row": F.lit(True),
            "_partition": F.spark_partition_id(),
        }
    )
    message_events = messages.withColumns(
        {
            "_time": F.col("_listing.msg_time"),
            "_is_row": F.lit(False),
            "_partition": F.col("_listing.msg_partition"),
            "_offset": F.col("_listing.msg_offset"),
        }
    )
    events = event_order.cut(
        row_events.unionByName(message_events, allowMissingColumns=True)
    )
    forward_filled = event_order.add_previous(events, F.col("_listing"), "_standing")
    return forward_filled.where("_is_row").select(
        *df.columns, F.col("_standing").alias("_listing")
    )
