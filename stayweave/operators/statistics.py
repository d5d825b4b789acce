"""Count stays by type and find the most popular type.

`counts` always means a DataFrame with `with_children` and one count column per stay type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.numbers import ZERO_TOLERANCE
from stayweave.functions.stays import STAY_TYPES, count_column, has_children
from stayweave.operators.bookings import classify_stays, flag_children
from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import (
    estimate_key_sizes,
    apply_with_skew_handling,
)
from stayweave.operators.temperatures import (
    FREEZING_C,
    attach_cell_climate,
    attach_night_weather,
    filter_warm,
    join_stays_with_climate,
    temperature_per_id,
    weight_by_nights,
)
from stayweave.workspace import materialize

COUNT_COLUMNS = tuple(map(count_column, STAY_TYPES))


def stay_type_count_columns(weight: Column | None = None) -> list[Column]:
    """Build aggregates that count rows per `stayType`, weighted by `weight`; absent types get 0."""
    row_weight = F.lit(1) if weight is None else weight
    return [
        F.sum(F.when(F.col("stayType") == stay_type, row_weight).otherwise(0)).alias(
            count_column(stay_type)
        )
        for stay_type in STAY_TYPES
    ]


def count_stay_types(
    stays: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Aggregate rows with `stayType` and `with_children` into counts per `key`."""
    return stays.groupBy(key).agg(_any_children(), *stay_type_count_columns(weight))


def sum_counts(counts: DataFrame, key: str) -> DataFrame:
    """Sum counts per `key`."""
    totals = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return counts.groupBy(key).agg(_any_children(), *totals)


def sum_counts_by_name(hotel_counts: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum hotel counts per `Name`, including each hotel once per listing."""
    listing_counts = lookup_join(
        listings.select("hotel_id", "Name"), hotel_counts, "hotel_id"
    )
    return sum_counts(listing_counts, "Name")


def most_common_stay_types() -> Column:
    """Return the stay types tied for a row's largest count, as an array in alphabetical order."""
    max_count = F.greatest(*COUNT_COLUMNS)
    top_types = [
        F.when(F.col(count_column(stay_type)) == max_count, stay_type)
        for stay_type in sorted(STAY_TYPES)
    ]
    return F.array_compact(F.array(*top_types))


def build_stay_report(name_counts: DataFrame) -> DataFrame:
    """Build the eight-column report: one row per non-null name and top stay type, including ties."""
    return name_counts.where(F.col("Name").isNotNull()).select(
        F.col("Name").alias("name"),
        "with_children",
        *COUNT_COLUMNS,
        F.explode(most_common_stay_types()).alias("most_popular_stay_type"),
    )


def count_warm_stays(
    bookings: DataFrame, listings: DataFrame, climate: DataFrame
) -> DataFrame:
    """Count the stays in locations whose mean temperature is above freezing, per hotel `Name`."""
    stays = join_stays_with_climate(bookings, listings, climate)
    return sum_counts_by_name(_count_warm(stays, bookings, "hotel_id"), listings)


def count_warm_stays_from_pairs(pairs: DataFrame, climate: DataFrame) -> DataFrame:
    """Count warm stays per `Name` from bookings already joined to their `Name` and `Geohash`."""
    stays = weight_by_nights(attach_cell_climate(pairs, materialize(climate)))
    return _count_warm(stays, pairs, "Name")


def count_warm_stays_by_night_weather(
    bookings: DataFrame, listings: DataFrame, series: DataFrame
) -> DataFrame:
    """Count warm stays per `Name`, classifying each id by the weather on its booked nights."""
    # A booking joins to every cell its hotel was listed in, but must be counted only once.
    is_first_cell = (
        F.row_number().over(Window.partitionBy("hotel_id").orderBy("Geohash")) == 1
    )
    hotel_cells = (
        listings.groupBy("hotel_id", "Geohash")
        .agg(F.count("*").alias("listings"))
        .withColumn("first_cell", is_first_cell)
    )
    projected_bookings = bookings.select(
        "id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"
    )
    stays = attach_night_weather(
        lookup_join(projected_bookings, hotel_cells, "hotel_id"), series
    ).withColumns(
        {name: F.col(name) * F.col("listings") for name in ("sum_c", "count_c")}
    )
    # Nightly temperatures can sum to exactly zero; rounding error must not make that count as warm.
    counts = _count_warm(
        stays, bookings, "hotel_id", ZERO_TOLERANCE, F.col("first_cell")
    )
    return sum_counts_by_name(counts, listings)


def compute_stay_type_shares(stays: DataFrame) -> DataFrame:
    """Build the report in long format: one row per observed `Name` and `stayType`.

    In addition to its own `count` and `with_children`, each row has the name's `max_stay_count`
    and `any_children`. Each window partition holds at most one row per stay type.
    """
    name_window = Window.partitionBy("Name")
    return (
        stays.groupBy("Name", "stayType")
        .agg(F.count("*").alias("count"), _any_children())
        .withColumns(
            {
                "max_stay_count": F.max("count").over(name_window),
                "any_children": F.bool_or("with_children").over(name_window),
            }
        )
    )


def _count_warm(
    stays: DataFrame,
    bookings: DataFrame,
    key: str,
    threshold_c: float = FREEZING_C,
    is_booking: Column | None = None,
) -> DataFrame:
    """Count, per `key`, the `bookings` whose id is warm according to `stays`.

    Warmth and stay type are determined per id and apply to every row with that id. Nearly all ids
    have a single `key`, so they are counted in the same aggregation that computes their
    temperature. Only the few with multiple keys are joined back to the bookings.
    """
    is_counted = (
        F.isnotnull(key) if is_booking is None else F.isnotnull(key) & is_booking
    )
    extra_aggs = [
        F.when(F.min(key) == F.max(key), F.min(key)).alias(key),
        F.count_if(is_counted).alias("rows"),
        F.bool_or(is_counted & has_children()).alias("with_children"),
    ]
    has_multiple_keys = F.isnull(key)

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        return temperature_per_id(df, extra_aggs)

    # Few ids repeat, so map-side aggregation would only use up memory in the scan tasks.
    has_id = F.col("id").isNotNull()
    key_sizes = estimate_key_sizes(bookings.where(has_id).select("id"), "id")
    id_stats = apply_with_skew_handling(
        stays.where(has_id), "id", aggregate_by_id, aggregate_by_id, key_sizes
    )
    warm_totals = materialize(
        classify_stays(filter_warm(id_stats, threshold_c), "days")
        .groupBy(key, F.when(has_multiple_keys, F.col("id")).alias("id"), "stayType")
        .agg(F.sum("rows").alias("rows"), _any_children())
    )
    weighted_stays = warm_totals.where(~has_multiple_keys).select(
        key, "stayType", "with_children", "rows"
    )
    # Materialize these ids separately so that Spark's size estimate reflects how few there are.
    multi_key_ids = materialize(
        warm_totals.where(has_multiple_keys).select("id", "stayType")
    )
    if not multi_key_ids.isEmpty():
        multi_key_bookings = lookup_join(flag_children(bookings), multi_key_ids, "id")
        weighted_stays = weighted_stays.union(
            multi_key_bookings.select(key, "stayType", "with_children", F.lit(1))
        )
    return count_stay_types(weighted_stays, key, F.col("rows"))


def _any_children() -> Column:
    return F.bool_or("with_children").alias("with_children")
