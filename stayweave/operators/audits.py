"""Row count reconciliations and data quality checks across inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.dates import parse_date, year_label
from stayweave.functions.geo import WEATHER_GRID, is_valid_coordinate
from stayweave.functions.numbers import is_finite
from stayweave.functions.stays import has_nights, stay_nights
from stayweave.operators.gaps import (
    DEFAULT_IDLE_BAND,
    IdleBand,
    aggregate_check_in_days,
)
from stayweave.operators.hotels import add_coordinates
from stayweave.operators.joins import lookup_join
from stayweave.operators.messages import MESSAGE_ORDER
from stayweave.operators.ordering import ChunkedOrder
from stayweave.operators.partitioning import apply_with_skew_handling
from stayweave.operators.projection import with_columns_once
from stayweave.operators.temperatures import (
    FREEZING_C,
    aggregate_hotel_climate,
    temperature_per_id,
    weight_by_nights,
)
from stayweave.operators.validation import first_matching_rule
from stayweave.operators.weather import add_geohash_from_cell, select_usable_readings
from stayweave.workspace import materialize

# Maximum difference between two feeds' daily means that still counts as a match.
FEED_TOLERANCE_C = 1e-6

# Slightly wider than the record low and high daily mean temperatures.
PLAUSIBLE_RANGE_C = (-90.0, 55.0)


def count_cleaning_outcomes(
    bookings: DataFrame, listings: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND
) -> DataFrame:
    """Count the cleaning step's input and output rows per check-in year and `outcome`."""
    has_gap = F.bool_or(band.contains(F.col("idle_days"))).over(
        Window.partitionBy("hotel_id")
    )
    hotel_years = (
        aggregate_check_in_days(bookings)
        .withColumns({"invalid": has_gap, "year": year_label(F.col("srch_ci"))})
        .groupBy("hotel_id", "invalid", "year")
        .agg(F.sum("bookings").alias("bookings"))
    )
    listing_counts = listings.groupBy("hotel_id").agg(F.count("*").alias("listings"))
    outcome = first_matching_rule(
        {
            "no_hotel_id": F.col("hotel_id").isNull(),
            "invalid_hotel": F.col("invalid"),
            "unknown_hotel": F.col("listings").isNull(),
            "kept": F.lit(True),
        }
    )
    output_rows = F.when(
        F.col("outcome") == "kept", F.col("bookings") * F.col("listings")
    ).otherwise(0)
    return (
        lookup_join(hotel_years, listing_counts, "hotel_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("year", "outcome")
        .agg(
            F.sum("bookings").alias("input_rows"),
            F.sum(output_rows).alias("output_rows"),
        )
    )


def count_statistics_outcomes(
    bookings: DataFrame, listings: DataFrame, climate: DataFrame
) -> DataFrame:
    """Count the booking rows that the stay statistics drop or include, per `outcome`.

    Rows are grouped by id in a single pass. Rows of unknown hotels must not affect their id's
    temperature, so they are grouped under a null id, along with the rows that have no id.
    """
    hotels = aggregate_hotel_climate(listings, climate, F.count("Name").alias("names"))
    stays = weight_by_nights(lookup_join(bookings, hotels, "hotel_id", "left"))
    is_known = F.col("names").isNotNull()
    has_name = F.col("names") > 0
    count_aggs = [
        F.count_if(~is_known).alias("unknown"),
        F.count_if(F.col("names") == 0).alias("unnamed"),
        F.count_if(has_name).alias("named"),
        F.sum("names").alias("pairs"),
    ]
    id_stats = temperature_per_id(
        stays.withColumn("id", F.when(is_known, F.col("id"))), extra=count_aggs
    )
    drop_reason = first_matching_rule(
        {
            "no_id": F.col("id").isNull(),
            "no_nights": F.col("days").isNull(),
            "no_weather": F.col("avg_tmpr_c").isNull(),
            "cold": F.col("avg_tmpr_c") <= FREEZING_C,
        }
    )
    totals = id_stats.groupBy(drop_reason.alias("lost_as")).agg(
        *(F.sum(name).alias(name) for name in ("unknown", "unnamed", "named", "pairs"))
    )
    counted_pairs = F.when(F.col("lost_as").isNull(), F.col("pairs")).otherwise(0)
    outcome_specs = [
        (F.lit("unknown_hotel"), "unknown", F.lit(0)),
        (F.coalesce("lost_as", F.lit("no_name")), "unnamed", F.lit(0)),
        (F.coalesce("lost_as", F.lit("counted")), "named", counted_pairs),
    ]
    outcome_structs = [
        F.struct(
            outcome.alias("outcome"),
            F.col(count_col).alias("rows"),
            pairs.alias("pairs"),
        )
        for outcome, count_col, pairs in outcome_specs
    ]
    return (
        totals.select(F.inline(F.array(*outcome_structs)))
        .where(F.col("rows") > 0)
        .groupBy("outcome")
        .agg(F.sum("rows").alias("booking_rows"), F.sum("pairs").alias("counted_pairs"))
    )


def find_unpublished_hotels(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return booked hotels that have no listing, with their booking count and check-in date range."""
    booked_hotels = (
        bookings.where(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("bookings"),
            F.min("srch_ci").alias("first_ci"),
            F.max("srch_ci").alias("last_ci"),
        )
    )
    return lookup_join(
        booked_hotels, listings.select("hotel_id").distinct(), "hotel_id", "anti"
    )


def compare_geohashes(hotels: DataFrame) -> DataFrame:
    """Compare each hotel's supplied `Geohash` with the one computed from its coordinates."""
    supplied = F.col("Geohash")
    computed = F.col("computed_geohash")
    status = first_matching_rule(
        {
            "no_point": computed.isNull(),
            "missing": supplied.isNull(),
            "match": supplied == computed,
            "differs": F.lit(True),
        }
    )
    return (
        add_coordinates(hotels)
        .withColumn(
            "computed_geohash", WEATHER_GRID.geohash(F.col("lat"), F.col("lng"))
        )
        .select("hotel_id", supplied, computed, status.alias("status"))
    )


def compare_weather_feeds(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the cells and days on which the two feeds differ, for the dates the topic covers."""
    join_keys = ["cell", "wthr_date"]
    topic_means = materialize(
        select_usable_readings(messages)
        .groupBy(*join_keys)
        .agg(F.avg("avg_tmpr_c").alias("topic_c"))
    )
    # The number of distinct dates is bounded by the calendar, so they are safe to broadcast.
    dates = F.broadcast(topic_means.select("wthr_date").distinct())
    file_readings = select_usable_readings(files).join(dates, "wthr_date", "semi")
    joined = (
        file_readings.groupBy(*join_keys)
        .agg(F.avg("avg_tmpr_c").alias("files_c"))
        .join(topic_means, join_keys, "full")
    )
    status = first_matching_rule(
        {
            "files_only": F.col("topic_c").isNull(),
            "topic_only": F.col("files_c").isNull(),
            "differs": F.abs(F.col("files_c") - F.col("topic_c")) > FEED_TOLERANCE_C,
        }
    )
    mismatches = joined.withColumn("status", status).where(F.col("status").isNotNull())
    return add_geohash_from_cell(mismatches).select(
        "geohash", "wthr_date", "files_c", "topic_c", "status"
    )


def find_reused_ids(bookings: DataFrame) -> DataFrame:
    """Return the ids that map to more than one distinct stay. Exact duplicates count as one stay."""
    # Duplicates are rare, so map-side aggregation would only add memory pressure to the scan tasks.
    rows = bookings.where(F.col("id").isNotNull()).select(
        "id", "hotel_id", "srch_ci", "srch_co"
    )
    return apply_with_skew_handling(
        rows, "id", _find_ids_with_multiple_stays, _find_ids_with_multiple_stays
    )


def _find_ids_with_multiple_stays(rows: DataFrame) -> DataFrame:
    stays = rows.groupBy(*rows.columns).count()
    nights = F.when(has_nights(), stay_nights())
    return (
        stays.groupBy("id")
        .agg(
            F.sum("count").alias("booking_rows"),
            F.count("*").alias("stays"),
            F.coalesce(F.min("hotel_id") != F.max("hotel_id"), F.lit(False)).alias(
                "spans_hotels"
            ),
            F.min(nights).alias("fewest_nights"),
            F.max(nights).alias("most_nights"),
        )
        .where(F.col("stays") > 1)
    )


def summarise_partition_health(decoded: DataFrame) -> DataFrame:
    """Count records, missing offsets, and backdated and malformed records per topic partition.

    A record is `backdated` if its timestamp is earlier than the previous record's. A topic has few
    partitions, so records are ordered in chunks rather than with a single window per partition.
    """
    partition_keys = ["topic", "msg_partition"]
    order = ChunkedOrder(partition_keys, ["msg_offset"])
    records = order.cut(
        materialize(decoded.select("topic", *MESSAGE_ORDER, "well_formed"))
    )
    offset_span = F.max("msg_offset") - F.min("msg_offset") + 1
    return (
        order.add_previous(records, F.col("msg_time"), "time_before")
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("records"),
            (offset_span - F.count("*")).alias("missing_offsets"),
            F.count_if(F.col("msg_time") < F.col("time_before")).alias("backdated"),
            F.count_if(~F.col("well_formed")).alias("malformed"),
        )
    )


def summarise_site_health(readings: DataFrame) -> DataFrame:
    """Return the date range, missing days, spike count and longest flatline per measuring site.

    `longest_flat_days` is the longest run of consecutive days on which it reported a single value.
    """
    site_keys = ["lat", "lng"]
    celsius = F.col("avg_tmpr_c")
    valid_readings = readings.where(
        is_valid_coordinate(F.col("lat"), F.col("lng")) & is_finite(celsius)
    )
    days = (
        with_columns_once(valid_readings, {"date": parse_date(F.col("wthr_date"))})
        .where(F.col("date").isNotNull())
        .groupBy(*site_keys, "date")
        .agg(
            F.when(F.min(celsius) == F.max(celsius), F.min(celsius)).alias(
                "only_value"
            ),
            F.count_if(~celsius.between(*PLAUSIBLE_RANGE_C)).alias("spikes"),
        )
    )
    day_window = Window.partitionBy(*site_keys).orderBy("date")
    expected_in_run = F.lag(F.struct(F.date_add("date", 1), "only_value")).over(
        day_window
    )
    run_start = F.when(
        ~expected_in_run.eqNullSafe(F.struct("date", "only_value")), F.col("date")
    )
    run_days = F.datediff("date", F.max("run_start").over(day_window)) + 1
    return (
        days.withColumn("run_start", run_start)
        .withColumn(
            "flat_days", F.when(F.isnotnull("only_value"), run_days).otherwise(0)
        )
        .groupBy(*site_keys)
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            (F.datediff(F.max("date"), F.min("date")) + 1 - F.count("*")).alias(
                "missing_days"
            ),
            F.sum("spikes").alias("spikes"),
            F.max("flat_days").alias("longest_flat_days"),
        )
    )


def find_double_submissions(bookings: DataFrame) -> DataFrame:
    """Return the stays that the same guest booked under two or more ids."""
    stay_keys = ["user_id", "hotel_id", "srch_ci", "srch_co"]
    return (
        bookings.dropna(subset=["id", *stay_keys])
        .groupBy(*stay_keys)
        .agg(
            F.min("id").alias("first_id"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count("*").alias("booking_rows"),
        )
        .where(F.col("distinct_ids") > 1)
    )
