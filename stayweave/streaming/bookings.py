"""Streaming tables derived from raw bookings. `hotels` must have one row per hotel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayweave.functions.dates import parse_date, utc_hour
from stayweave.functions.numbers import is_finite
from stayweave.functions.stays import has_nights
from stayweave.operators.bookings import (
    classify_stays,
    flag_children,
    add_year,
    repair_dates,
)
from stayweave.operators.gaps import DEFAULT_IDLE_BAND, IdleBand
from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import estimate_key_sizes
from stayweave.operators.projection import with_columns_once
from stayweave.operators.statistics import (
    sum_counts,
    count_stay_types,
    sum_counts_by_name,
    build_stay_report,
)
from stayweave.operators.validation import flag_known_hotels
from stayweave.sources.stored import Journal, KeyedTable
from stayweave.streaming.runner import (
    merge_batch_aggregates,
    append_rows,
    has_stream_started,
)
from stayweave.workspace import materialize

_HEALTH_COUNTS = ("bookings", "reversed", "undated", "without_hotel")

_BROADCAST_HOTELS = 100_000
_HOTEL_LANES = 8

# Skew threshold: fewer than 1,000 geohash cells can each exceed this share of the bookings.
_BUSY_SHARE = 0.001
_TELLING_BOOKINGS = 100_000


def enriched_bookings(stream: DataFrame, hotels: DataFrame) -> DataFrame:
    """Repair booking dates, add `year` and left-join the hotel details."""
    return add_year(_join_hotels(repair_dates(stream), hotels, "left"))


def detect_suspicious_gaps(
    stream: DataFrame, band: IdleBand = DEFAULT_IDLE_BAND
) -> DataFrame:
    """Return the count and maximum length of each hotel's check-in gaps within `band`.

    Later rows can close a reported gap. The state is each hotel's set of check-in dates, so it is
    bounded by the number of calendar days.
    """
    check_in_days = (
        repair_dates(stream)
        .dropna(subset=["hotel_id", "srch_ci"])
        .groupBy("hotel_id")
        .agg(F.sort_array(F.collect_set("srch_ci")).alias("days"))
    )
    next_days = F.slice("days", 2, F.size("days"))
    gaps = F.filter(
        F.zip_with(next_days, "days", lambda a, b: F.datediff(a, b)), band.contains
    )
    return with_columns_once(check_in_days, {"gaps": gaps}).select(
        "hotel_id",
        F.size("gaps").alias("gaps"),
        F.array_max("gaps").alias("max_idle_days"),
    )


def count_feed_health(
    stream: DataFrame, hotels: DataFrame, hours: KeyedTable
) -> DataStreamWriter:
    """Maintain counts of bookings and of each data quality issue per UTC booking hour."""
    flagged = repair_dates(stream).select(
        "hotel_id",
        utc_hour(F.col("booked_at")).alias("hour_start"),
        F.col("swap_ci_co").isNotNull().alias("reversed"),
        (F.col("srch_ci").isNull() | F.col("srch_co").isNull()).alias("undated"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            flag_known_hotels(batch_df, hotels)
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("bookings"),
                F.count_if("reversed").alias("reversed"),
                F.count_if("undated").alias("undated"),
                F.count_if(~F.col("known_hotel")).alias("without_hotel"),
            )
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *(F.sum(c).alias(c) for c in _HEALTH_COUNTS)
        )

    return merge_batch_aggregates(flagged, hours, aggregate_batch, merge_counts)


def count_stays(
    stream: DataFrame, warm_hotels: DataFrame, report: KeyedTable
) -> DataStreamWriter:
    """Incrementally update the stay report for `warm_hotels`, without deduplicating bookings.

    All rows for a hotel name are replaced together, so a stay type that is no longer the most
    frequent is removed.
    """
    stays = flag_children(classify_stays(repair_dates(stream).where(has_nights())))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts = sum_counts_by_name(count_stay_types(batch_df, "hotel_id"), warm_hotels)
        return counts.withColumnRenamed("Name", "name")

    def merge_counts(counts: DataFrame) -> DataFrame:
        return build_stay_report(
            sum_counts(counts.withColumnRenamed("name", "Name"), "Name")
        )

    stay_types = stays.select("hotel_id", "stayType", "with_children")
    return merge_batch_aggregates(stay_types, report, aggregate_batch, merge_counts)


def append_deduplicated(stream: DataFrame, table: Journal) -> DataStreamWriter:
    """Deduplicate rows across the stream's entire history and append the new ones to `table`.

    The state store holds each distinct row with its first-seen and last-seen batch timestamps, and
    a row is new while the two are equal. Unlike `dropDuplicates`, this partially aggregates a
    batch's duplicates before the shuffle, so a heavily duplicated row does not overload one task.
    """
    deduplicated = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return append_rows(deduplicated.where("_is_new").drop("_is_new"), table).outputMode(
        "update"
    )


def get_skewed_cells(
    bookings: DataFrame, hotels: DataFrame, output_dir: str
) -> list[str] | None:
    """Return the geohash cells with skewed booking counts for the stream writing to `output_dir`.

    A new stream estimates skew from the existing `bookings`, persists the cells in `output_dir`
    and reuses them on every restart. Return None if it started with too few bookings to estimate.
    """
    spark = bookings.sparkSession
    skew_table = Journal(spark, f"{output_dir}/_busy_cells")
    if not skew_table.versions() and not has_stream_started(spark, output_dir):
        hotel_counts = lookup_join(
            estimate_key_sizes(bookings, "hotel_id"),
            _select_hotel_cells(hotels),
            "hotel_id",
        )
        cell_counts = materialize(
            hotel_counts.groupBy("Geohash").agg(F.sum("rows").alias("rows"))
        )
        total = cell_counts.agg(F.sum("rows")).first()[0] or 0
        if total >= _TELLING_BOOKINGS:
            skew_table.append(cell_counts.where(F.col("rows") > _BUSY_SHARE * total), 0)
    return (
        [row.Geohash for row in skew_table.read().collect()]
        if skew_table.versions()
        else None
    )


def join_check_in_weather(
    stream: DataFrame,
    weather: DataFrame,
    hotels: DataFrame,
    num_salts: int = 16,
    busy: Sequence[str] | None = None,
) -> DataFrame:
    """Join bookings to decoded `weather` messages on geohash cell and check-in date.

    Either side can arrive arbitrarily late, so both stay in the state store, keyed by cell and
    date. Each match is emitted exactly once, in the micro-batch where its second row arrives.

    Streaming joins have no adaptive skew handling, so bookings in the `busy` cells (all cells by
    default) are salted into `num_salts` buckets, and each reading is replicated to every bucket.
    Other cells store each reading once. Neither argument affects the join result, and neither may
    change once a checkpoint exists.
    """
    cell_salt_count = F.lit(num_salts)
    if busy is not None:
        cell_salt_count = F.when(F.col("geohash").isin(*busy), num_salts).otherwise(1)
    all_salts = F.explode(F.sequence(F.lit(0), cell_salt_count - 1)).alias("lane")
    salt = (
        F.pmod(F.xxhash64("id", "hotel_id"), cell_salt_count).cast("int").alias("lane")
    )
    check_ins = repair_dates(stream).select("id", "hotel_id", "srch_ci")
    check_ins_with_cell = _join_hotels(check_ins, _select_hotel_cells(hotels), "inner")
    reading_columns = ["msg_partition", "msg_offset", "avg_tmpr_c"]
    readings = with_columns_once(
        weather.where(is_finite(F.col("avg_tmpr_c"))),
        {"srch_ci": parse_date(F.col("wthr_date"))},
    ).select("geohash", "srch_ci", *reading_columns, all_salts)
    return (
        check_ins_with_cell.select("hotel_id", salt, "id", "srch_ci", "geohash")
        .join(readings, ["geohash", "srch_ci", "lane"])
        .select(*check_ins.columns, *reading_columns)
    )


def _select_hotel_cells(hotels: DataFrame) -> DataFrame:
    return hotels.where("Geohash IS NOT NULL").select("hotel_id", "Geohash")


def _join_hotels(bookings: DataFrame, hotels: DataFrame, how: str) -> DataFrame:
    """Hash join with `hotels` as the build side, so bookings are not sorted or held in memory.

    Streaming joins have no adaptive skew handling, so the join key is salted when `hotels` is too
    large to broadcast.
    """
    if hotels.count() <= _BROADCAST_HOTELS:
        return lookup_join(bookings, F.broadcast(hotels), "hotel_id", how)
    salted = bookings.withColumn("_lane", F.pmod(F.hash("id", "srch_ci"), _HOTEL_LANES))
    replicated = hotels.withColumn("_lane", F.explode(F.lit(list(range(_HOTEL_LANES)))))
    return lookup_join(
        salted, replicated.hint("shuffle_hash"), ["hotel_id", "_lane"], how
    ).drop("_lane")
