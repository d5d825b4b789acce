"""Management reports over repaired bookings. `hotels` has one row per hotel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.dates import month_start, utc_date
from stayweave.functions.numbers import ZERO_TOLERANCE
from stayweave.functions.stays import has_nights, stay_nights
from stayweave.operators.bookings import classify_stays, flag_children
from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import (
    estimate_key_sizes,
    apply_with_skew_handling,
)
from stayweave.operators.statistics import (
    COUNT_COLUMNS,
    most_common_stay_types,
    stay_type_count_columns,
)
from stayweave.workspace import materialize


def compute_stay_mix(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count stay types per hotel, separately for bookings with and without children."""
    counts = (
        flag_children(classify_stays(bookings))
        .groupBy("hotel_id", "with_children")
        .agg(*stay_type_count_columns())
    )
    return lookup_join(counts, hotels.select("hotel_id", "Name"), "hotel_id").select(
        "hotel_id",
        "with_children",
        "Name",
        *COUNT_COLUMNS,
        F.array_join(most_common_stay_types(), ",").alias("most_popular_stay_types"),
    )


def roll_up_bookings(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Roll up bookings, nights and distinct guests by country, city and month, with all subtotals.

    `level` is the number of grouping columns for a row, which distinguishes a subtotal from a
    group whose key is null.

    Rows are aggregated per guest first, so the per-task guest counts for a group are additive.
    """
    dimensions = ["Country", "City", "month"]
    stays = bookings.select(
        "user_id",
        "hotel_id",
        month_start(F.col("srch_ci")).alias("month"),
        F.coalesce(stay_nights(), F.lit(0)).alias("nights"),
    )
    locations = materialize(hotels.select("hotel_id", "Country", "City"))
    enriched_stays = lookup_join(
        stays, locations.hint("shuffle_hash"), "hotel_id"
    ).drop("hotel_id")
    level = F.explode(F.sequence(F.lit(0), F.lit(len(dimensions))))
    grouping_columns = {
        name: F.when(F.col("level") > index, F.col(name))
        for index, name in enumerate(dimensions)
    }

    def aggregate_by_guest(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("level", level)
            .withColumns(grouping_columns)
            .groupBy("user_id", "level", *dimensions)
            .agg(F.count("*").alias("bookings"), F.sum("nights").alias("nights"))
        )

    key_sizes = estimate_key_sizes(bookings.select("user_id"), "user_id")
    return (
        apply_with_skew_handling(
            enriched_stays,
            "user_id",
            aggregate_by_guest,
            aggregate_by_guest,
            key_sizes,
            len(dimensions) + 1,
        )
        .groupBy("level", *dimensions)
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("nights").alias("nights"),
            F.count("user_id").alias("guests"),
        )
    )


def rank_busiest_hotels(
    bookings: DataFrame, hotels: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` hotels per city and check-in year by nights booked, including ties.

    Spark also applies the rank limit before the shuffle, so a large city does not overload a task.
    """
    yearly_nights = (
        bookings.where(has_nights())
        .groupBy("hotel_id", F.year("srch_ci").alias("year"))
        .agg(F.sum(stay_nights()).alias("nights"))
    )
    city_year_window = Window.partitionBy("Country", "City", "year").orderBy(
        F.desc("nights")
    )
    return (
        lookup_join(
            yearly_nights,
            hotels.select("hotel_id", "Name", "Country", "City"),
            "hotel_id",
        )
        .withColumn("rank", F.rank().over(city_year_window))
        .where(F.col("rank") <= top_n)
        .select("hotel_id", "year", "Name", "Country", "City", "nights", "rank")
    )


def compute_lead_time_percentiles(bookings: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of lead time per channel and stay type.

    Lead times are whole days, so the percentiles come from a histogram without sorting bookings.
    """
    group_keys = ["channel", "stayType"]
    histogram = (
        classify_stays(bookings.where(F.col("booked_at").isNotNull() & has_nights()))
        .groupBy(
            *group_keys,
            F.datediff("srch_ci", utc_date(F.col("booked_at"))).alias("lead"),
        )
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("lead")),
            "total": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("lead"))
        )

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("bookings"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def booking_pace(bookings: DataFrame, max_weeks: int = 26) -> DataFrame:
    """Compute cumulative bookings and nights per check-in month, 0 to `max_weeks` weeks ahead.

    Each row covers the stays booked at least `weeks_ahead` weeks before arrival. `share` is their
    fraction of the month's total nights.
    """
    lead_days = F.datediff("srch_ci", utc_date(F.col("booked_at")))
    weeks_ahead = F.least(
        F.greatest(F.floor(lead_days / 7), F.lit(0)), F.lit(max_weeks)
    ).cast("int")
    total_nights = F.max("nights").over(Window.partitionBy("month"))
    return (
        bookings.where(F.col("booked_at").isNotNull() & has_nights())
        .groupBy(
            month_start(F.col("srch_ci")).alias("month"), weeks_ahead.alias("earliest")
        )
        .agg(F.count("*").alias("bookings"), F.sum(stay_nights()).alias("nights"))
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(0), "earliest")))
        .groupBy("month", "weeks_ahead")
        .agg(F.sum("bookings").alias("bookings"), F.sum("nights").alias("nights"))
        .withColumn("share", F.col("nights") / total_nights)
    )


def find_busiest_hotel_names(
    bookings: DataFrame, hotels: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the hotel names that account for at least `min_share` of bookings at named hotels.

    Counts are exact. Pre-aggregating by hotel reduces the data more than a frequency sketch of
    names could, since a sketch would need every booking joined to its hotel name.
    """
    counts_by_hotel = bookings.groupBy("hotel_id").count()
    hotel_names = hotels.select("hotel_id", "Name").where(F.col("Name").isNotNull())
    counts_by_name = materialize(
        lookup_join(counts_by_hotel, hotel_names, "hotel_id")
        .groupBy("Name")
        .agg(F.sum("count").alias("bookings"))
    )
    total = counts_by_name.agg(F.sum("bookings")).scalar()
    return counts_by_name.where(F.col("bookings") >= total * min_share - ZERO_TOLERANCE)
