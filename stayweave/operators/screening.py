"""Detect temperature outliers by comparing each reading with nearby sites on the same day.

There is no per-day self-join of sites. Neighbourhoods are computed once, as groups shared by many
sites, and each group's daily readings are shuffled as counts per temperature, once per bucket of
nearby sites. In sparse areas each site is a singleton group, whose counts need no aggregation. A
site's own readings are then subtracted from the sum of its groups. A group with many distinct
temperatures is not replicated to the sites around it; their medians are computed by radix
selection over its counts per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.functions.dates import parse_date
from stayweave.functions.geo import is_valid_coordinate
from stayweave.functions.numbers import is_finite
from stayweave.operators.joins import lookup_join
from stayweave.operators.partitioning import (
    TASK_ROWS,
    bound_tasks,
    apply_with_skew_handling,
)
from stayweave.operators.projection import with_columns_once
from stayweave.operators.selection import compute_union_medians
from stayweave.operators.spatial import build_neighbourhood_groups, singleton_group
from stayweave.workspace import materialize

UNCHECKED = "unchecked"
OUTLIER = "outlier"
PLAUSIBLE = "plausible"

_SITE_DAY = ["site", "wthr_date"]
_GROUP_DAY = ["group", "wthr_date"]
_GROUP_PERIOD = ["group", "period"]

# Max distinct temperatures per group and day to replicate to each site. Both strategies are exact.
_FEW_TEMPERATURES = 128
# Sites in smaller groups rarely share a temperature, so aggregating their counts saves no rows.
_MIN_MEMBERS = 8

# Site ids are assigned in grid tile order, so sites in one bucket share most of their groups.
_PATCH_DEGREES = 2
# A site's offset within its bucket must fit in a tinyint.
_BUNDLE_SITES = 128
_PERIOD_DAYS = 32
# Number of maximum-size batches that fit in a task. Batches spread unevenly, so leave headroom.
_LOTS_PER_TASK = 10
_HEADROOM = 1.5


def screen_by_neighbours(
    weather: DataFrame,
    radius_km: float = 50.0,
    min_sites: int = 3,
    tolerance_c: float = 10.0,
) -> DataFrame:
    """Return each reading that has valid coordinates, date and temperature, with its `status`.

    `neighbour_c` is the exact median of that day's readings at the other sites within `radius_km`,
    duplicates included, and `neighbour_sites` counts those sites. With fewer than `min_sites` the
    reading is unchecked. It is an outlier if it differs from the median by more than `tolerance_c`.
    """
    is_valid = is_valid_coordinate(F.col("lat"), F.col("lng")) & is_finite(
        F.col("avg_tmpr_c")
    )
    valid_weather = weather.where(is_valid).select(
        "lat", "lng", "wthr_date", "avg_tmpr_c"
    )
    parsed = with_columns_once(
        valid_weather, {"wthr_date": parse_date(F.col("wthr_date"))}
    )
    tile_keys = (F.floor(F.col(axis) / _PATCH_DEGREES) for axis in ("lat", "lng"))
    points = (
        valid_weather.select("lat", "lng").distinct().orderBy(*tile_keys, "lat", "lng")
    )
    sites = materialize(points.withColumn("site", F.monotonically_increasing_id()))
    readings = materialize(
        lookup_join(parsed.dropna(subset="wthr_date"), sites, ["lat", "lng"])
    )

    with_medians = lookup_join(
        readings,
        _compute_neighbour_medians(readings, sites, radius_km).hint("merge"),
        _SITE_DAY,
    )
    status = (
        F.when(F.col("neighbour_sites") < min_sites, UNCHECKED)
        .when(F.abs(F.col("avg_tmpr_c") - F.col("neighbour_c")) > tolerance_c, OUTLIER)
        .otherwise(PLAUSIBLE)
    )
    return with_medians.drop("site").withColumn("status", status)


def _compute_neighbour_medians(
    readings: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Compute `neighbour_sites` and `neighbour_c` for each site and day with readings."""
    temperatures = readings.select(*_SITE_DAY, "avg_tmpr_c")
    site_counts = materialize(
        apply_with_skew_handling(temperatures, "site", _count_by_window, _count_by_join)
    )
    site_days = site_counts.where("sites = 1").select(*_SITE_DAY)
    row_count = site_counts.count()

    singleton = singleton_group(F.col("site"))
    neighbour_groups, members = build_neighbourhood_groups(
        sites, radius_km, min_members=_MIN_MEMBERS
    )
    neighbour_groups = materialize(neighbour_groups)
    shared_members = materialize(members.where(F.col("group") != singleton))
    member_counts = bound_tasks(
        lookup_join(site_counts, shared_members, "site"),
        2 * row_count,
        *_GROUP_DAY,
        "avg_tmpr_c",
    )
    shared_counts = materialize(_tally(member_counts, _GROUP_DAY))
    singleton_counts = site_counts.withColumn("group", singleton).drop("site")
    group_counts = shared_counts.unionByName(singleton_counts)
    high_cardinality = materialize(
        _find_high_cardinality_days(singleton_counts, shared_counts, 2 * row_count)
    )
    if high_cardinality.isEmpty():
        return _by_listing(
            _get_neighbour_groups_by_period(site_days, neighbour_groups),
            group_counts,
            site_counts,
        )

    daily_groups = lookup_join(site_days, neighbour_groups.hint("shuffle_hash"), "site")
    near_high_cardinality = lookup_join(
        daily_groups, high_cardinality, _GROUP_DAY, "semi"
    )
    selection_days = materialize(near_high_cardinality.select(*_SITE_DAY).distinct())
    direct_days, direct_counts = (
        lookup_join(df, selection_days, _SITE_DAY, "anti")
        for df in (site_days, site_counts)
    )
    direct_groups = _get_neighbour_groups_by_period(direct_days, neighbour_groups)
    direct_medians = _by_listing(
        direct_groups,
        lookup_join(group_counts, high_cardinality, _GROUP_DAY, "anti"),
        direct_counts,
    )
    return direct_medians.union(
        _compute_medians_by_selection(selection_days, neighbour_groups, group_counts)
    )


def _find_high_cardinality_days(
    singleton_counts: DataFrame, shared_counts: DataFrame, expected_rows: int
) -> DataFrame:
    """Return the groups and days with too many distinct temperatures to replicate to each site."""
    # A site's first temperature of a day is usually its only one, so keep it out of the shuffle.
    extra_values = singleton_counts.where("sites = 0").select(
        *_GROUP_DAY, F.lit(1).alias("skipped")
    )
    rows = extra_values.union(shared_counts.select(*_GROUP_DAY, F.lit(0)))
    cardinalities = (
        bound_tasks(rows, expected_rows, *_GROUP_DAY).groupBy(*rows.columns).count()
    )
    return cardinalities.where(
        F.col("count") + F.col("skipped") > _FEW_TEMPERATURES
    ).select(*_GROUP_DAY)


def _get_neighbour_groups_by_period(
    days: DataFrame, neighbour_groups: DataFrame
) -> DataFrame:
    """Return each site's neighbour groups, for only the first of its `days` in each period."""
    periods = days.groupBy("site", _period_index()).agg(
        F.min("wthr_date").alias("first")
    )
    first_dates = periods.groupBy("site").agg(
        F.sort_array(F.collect_list("first")).alias("firsts")
    )
    site_groups = materialize(lookup_join(neighbour_groups, first_dates, "site"))
    row_count = site_groups.agg(F.sum(F.size("firsts"))).first()[0] or 0
    partitioned = bound_tasks(site_groups, row_count, "group", _site_bucket())
    return partitioned.select("site", "group", F.explode("firsts").alias("wthr_date"))


def _period_index(days: int = _PERIOD_DAYS) -> Column:
    return F.floor(F.unix_date("wthr_date") / days)


def _site_bucket() -> Column:
    return F.expr(f"site DIV {_BUNDLE_SITES}")


def _count_by_window(readings: DataFrame) -> DataFrame:
    """Count readings per site, day and temperature. `sites` is 1 only for the day's lowest."""
    counts = readings.groupBy(*_SITE_DAY, "avg_tmpr_c").count()
    row_number = F.row_number().over(
        Window.partitionBy(*_SITE_DAY).orderBy("avg_tmpr_c")
    )
    return counts.withColumn("sites", (row_number == 1).cast("long"))


def _count_by_join(readings: DataFrame) -> DataFrame:
    counts = readings.groupBy(*_SITE_DAY, "avg_tmpr_c").count()
    daily_min = readings.groupBy(*_SITE_DAY).agg(F.min("avg_tmpr_c").alias("lowest"))
    is_lowest = (F.col("avg_tmpr_c") == F.col("lowest")).cast("long")
    return (
        lookup_join(counts, daily_min, _SITE_DAY)
        .withColumn("sites", is_lowest)
        .drop("lowest")
    )


def _tally(counts: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    sums = F.sum("count").alias("count"), F.sum("sites").alias("sites")
    return counts.groupBy(*keys, "avg_tmpr_c").agg(*sums, *extra)


def _by_listing(
    surroundings: DataFrame, of_groups: DataFrame, own: DataFrame
) -> DataFrame:
    """Compute neighbour medians for the days in `own` directly from the per-temperature counts.

    Counts are exploded to individual sites only after the shuffle, and a site is joined to its
    groups only for periods in which it has readings. The days of a site bucket (`bundle`) are
    partitioned in batches (`lot`), because rows for consecutive days repeat the same array of
    site offsets (`listeners`) and so compress well.
    """
    period = _period_index().alias("period")
    bucket = _site_bucket().alias("bundle")
    site_offset = (F.col("site") % _BUNDLE_SITES).cast("tinyint")
    site_offsets = F.sort_array(F.collect_set(site_offset)).alias("listeners")
    group_targets = materialize(
        surroundings.groupBy("group", period, bucket).agg(site_offsets)
    )
    shuffled_rows, exploded_rows, batch_days = _estimate_shuffle_volume(group_targets)
    period_counts = bound_tasks(
        of_groups.select("*", period), shuffled_rows, *_GROUP_PERIOD
    )
    group_targets = bound_tasks(group_targets, shuffled_rows, *_GROUP_PERIOD)
    neighbour_counts = period_counts.join(
        group_targets.hint("shuffle_hash"), _GROUP_PERIOD
    ).select("bundle", "listeners", "wthr_date", "avg_tmpr_c", "count", "sites")
    negated_own_counts = own.select(
        bucket,
        F.array(site_offset),
        "wthr_date",
        "avg_tmpr_c",
        -F.col("count"),
        -F.col("sites"),
    )
    batch_key = F.hash("bundle", _period_index(batch_days))
    exploded = (
        bound_tasks(
            neighbour_counts.union(negated_own_counts),
            _HEADROOM * exploded_rows,
            batch_key,
        )
        .withColumn("lot", batch_key)
        .withColumn("seat", F.explode("listeners"))
        .withColumn("site", F.col("bundle") * _BUNDLE_SITES + F.col("seat"))
    )
    keys = ["lot", *_SITE_DAY]
    is_own = F.bool_or(F.col("count") < 0).alias("is_own")
    return (
        _tally(exploded, keys, is_own)
        .groupBy(*keys)
        .agg(
            F.bool_or("is_own").alias("reports"),
            F.sum("sites").alias("neighbour_sites"),
            F.expr("percentile(avg_tmpr_c, 0.5, count)").alias("neighbour_c"),
        )
        .where("reports")
        .select(*_SITE_DAY, "neighbour_sites", "neighbour_c")
    )


def _estimate_shuffle_volume(group_targets: DataFrame) -> tuple[int, int, int]:
    """Estimate the rows shuffled to buckets, the rows exploded to sites, and the days per batch.

    The largest bucket determines the batch length, which can drop to one day in dense areas.
    """
    daily_volume = group_targets.groupBy("bundle", "period").agg(
        F.count("*").alias("sent"), F.sum(F.size("listeners")).alias("copies")
    )
    shuffled_rows, exploded_rows, max_bucket_rows = daily_volume.agg(
        F.sum("sent"), F.sum("copies"), F.max("copies")
    ).first()
    if not shuffled_rows:
        return 0, 0, 1
    batch_days = min(
        max(1, TASK_ROWS // (_LOTS_PER_TASK * max_bucket_rows)), _PERIOD_DAYS
    )
    return shuffled_rows * _PERIOD_DAYS, exploded_rows * _PERIOD_DAYS, batch_days


def _compute_medians_by_selection(
    days: DataFrame, neighbour_groups: DataFrame, of_groups: DataFrame
) -> DataFrame:
    added_groups = lookup_join(days, neighbour_groups, "site").withColumn(
        "sign", F.lit(1)
    )
    unions = materialize(
        added_groups.union(days.select("*", singleton_group(F.col("site")), F.lit(-1)))
    )
    sites_per_group = of_groups.groupBy(*_GROUP_DAY).agg(F.sum("sites").alias("sites"))
    by_site_day = lookup_join(unions, sites_per_group, _GROUP_DAY).groupBy(*_SITE_DAY)
    neighbour_sites = by_site_day.agg(F.expr("sum(sign * sites) AS neighbour_sites"))
    value_counts = of_groups.withColumnRenamed("avg_tmpr_c", "value")
    medians = compute_union_medians(unions, value_counts, _SITE_DAY, _GROUP_DAY)
    return lookup_join(
        neighbour_sites,
        medians.withColumnRenamed("median", "neighbour_c"),
        _SITE_DAY,
        "left",
    )
