"""Recommend hotels by item-to-item collaborative filtering on guests' booking histories."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import CHUNK, ChunkedOrder
from stayweave.operators.partitioning import (
    bound_tasks,
    estimate_key_sizes,
    spread,
    apply_with_skew_handling,
)
from stayweave.workspace import materialize

# Pseudo-count that shrinks the affinities of hotels with few links.
_PRIOR_LINKS = 10
# Weight of overall popularity relative to the guest's personalised affinity score.
_POPULARITY_WEIGHT = 0.2
# Large accounts' candidates are first ranked in salted buckets (lanes). The result is unaffected.
_HOTELS_PER_LANE = 256
# Factor by which the scan depth of the related-hotel lists grows per iteration.
_DEPTH_GROWTH = 4
_PLACES_PER_PAGE = 32
# Number of top hotels by demand to broadcast, which is enough for nearly all guests.
_FIRST_PLACES = 10_000
_HALF_LIFE = timedelta(days=14)


def recommend(bookings: DataFrame, cutoff: datetime, count: int = 5) -> DataFrame:
    """Rank `count` unbooked hotels for every guest, using only rows booked before `cutoff`.

    A hotel's score is the maximum of its signals: co-occurrence with one of the guest's hotels,
    scaled by its expected demand after the cutoff, or that demand alone. The list is therefore
    full whenever enough hotels exist. `hit` flags whether the guest later booked the hotel, for
    model evaluation.

    The ranking is exact over all hotels. Each signal orders the hotels identically for every
    guest, so scanning its list stops early once the next hotel cannot enter the guest's ranking.
    """
    valid_bookings = bookings.dropna(subset=["user_id", "hotel_id", "booked_at"])
    is_before_cutoff = F.col("booked_at") < F.lit(cutoff)
    history = valid_bookings.where(is_before_cutoff)
    visits = materialize(
        _aggregate_visits(history.select("user_id", "hotel_id", "booked_at"))
    )
    guests = materialize(visits.select("user_id", "hotels").distinct())
    demand = materialize(_rank_by_demand(history, cutoff))

    related = materialize(_rank_related_hotels(visits, guests, demand))
    # The top `hotels + count` hotels always include at least `count` that the guest has not booked.
    positions = spread(guests, guests.count() * count, "user_id").withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("hotels") + count))
    )
    is_top = F.col("place") <= _FIRST_PLACES
    popular = lookup_join(
        positions.where(is_top), F.broadcast(demand.where(is_top)), "place"
    ).union(lookup_join(positions.where(~is_top), demand.hint("shuffle_hash"), "place"))
    demand_candidates = popular.select(
        "user_id",
        "hotels",
        "hotel_id",
        (F.col("share") * _POPULARITY_WEIGHT).alias("score"),
    )
    ranked = _rank(
        demand_candidates, visits.drop("first_booked"), related, demand, count
    )
    holdout = (
        valid_bookings.where(~is_before_cutoff)
        .select("user_id", "hotel_id", F.lit(True).alias("hit"))
        .distinct()
    )
    return lookup_join(ranked, holdout, ["user_id", "hotel_id"], "left").select(
        "user_id", "rank", "hotel_id", F.isnotnull("hit").alias("hit")
    )


def _aggregate_visits(history: DataFrame) -> DataFrame:
    """Return one row per guest and hotel, with the guest's totals in `hotels` and `all_bookings`."""
    guest_aggs = {"hotels": F.count("*"), "all_bookings": F.sum("bookings")}

    def aggregate_per_hotel(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "hotel_id").agg(
            F.count("*").alias("bookings"), F.min("booked_at").alias("first_booked")
        )

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        guest_window = Window.partitionBy("user_id")
        return aggregate_per_hotel(df).withColumns(
            {name: agg.over(guest_window) for name, agg in guest_aggs.items()}
        )

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        visits = materialize(aggregate_per_hotel(df))
        guests = visits.groupBy("user_id").agg(
            *(agg.alias(name) for name, agg in guest_aggs.items())
        )
        return lookup_join(visits, guests, "user_id")

    return apply_with_skew_handling(
        history, "user_id", aggregate_with_window, aggregate_with_join
    )


def _rank(
    candidates: DataFrame,
    visits: DataFrame,
    related: DataFrame,
    demand: DataFrame,
    count: int,
) -> DataFrame:
    """Return each guest's top `count` among `candidates` and hotels related to those they booked.

    Each related-hotel list is scanned to increasing depth while it can still change the result. For
    an account that has booked nearly all hotels, these lists hold few new ones, so it switches to
    a reverse lookup from its unbooked hotels once that is cheaper.
    """
    lengths = related.groupBy("hotel_id").agg(F.count("*").alias("length"))
    active = visits = materialize(
        lookup_join(visits, lengths, "hotel_id", "left").fillna(0, "length")
    )
    results, offset, depth = [], 0, 2 * count
    while True:
        max_rank = F.least(F.lit(depth), F.col("hotels") + count, "length")
        new_candidates = _by_taste(
            _join_related_hotels(
                active.where(max_rank > offset), related, offset, depth, max_rank
            )
        )
        expected_rows = max(active.count() * (depth - offset), visits.count())
        top_n = materialize(
            _top_unbooked_hotels(
                candidates.union(new_candidates), visits, count, expected_rows
            )
        )
        active = materialize(
            _filter_visits_to_expand(active, related, top_n, depth, count)
        )
        if active.isEmpty():
            return reduce(lambda acc, df: acc.union(df), results, top_n)

        pending_users = materialize(active.select("user_id").distinct())
        results.append(lookup_join(top_n, pending_users, "user_id", "anti"))
        visits = materialize(lookup_join(visits, pending_users, "user_id", "semi"))
        offset, depth = depth, depth * _DEPTH_GROWTH
        reverse_cost = related.count() + demand.count() - F.sum("length")
        costs = visits.groupBy("user_id").agg(
            (reverse_cost <= F.count("*") * depth).alias("turns")
        )
        reverse_users = materialize(costs.where("turns").drop("turns"))
        active = materialize(lookup_join(active, reverse_users, "user_id", "anti"))
        candidates = lookup_join(top_n, pending_users, "user_id", "semi").select(
            *new_candidates.columns
        )
        if not reverse_users.isEmpty():
            reverse_visits = lookup_join(visits, reverse_users, "user_id", "semi")
            candidates = candidates.union(
                _get_unbooked_candidates(reverse_visits, related, demand)
            )


def _join_related_hotels(
    visits: DataFrame, related: DataFrame, offset: int, depth: int, max_rank: Column
) -> DataFrame:
    """Join each visit to its hotel's related hotels ranked from `offset + 1` to `max_rank`.

    The lists are grouped into pages, so a visit is shuffled once per page rather than per rank.
    """
    page = F.floor((F.col("place") - offset - 1) / _PLACES_PER_PAGE).alias("page")
    pages = (
        related.where(F.col("place").between(offset + 1, depth))
        .groupBy("hotel_id", page)
        .agg(F.collect_list(F.struct("place", "related", "affinity")).alias("links"))
    )
    page_numbers = F.sequence(
        F.lit(0), F.floor((max_rank - offset - 1) / _PLACES_PER_PAGE)
    )
    visit_pages = visits.withColumn("page", F.explode(page_numbers))
    joined = lookup_join(visit_pages, pages.hint("shuffle_hash"), ["hotel_id", "page"])
    return joined.select(*visits.columns, F.inline("links")).where(
        F.col("place") <= max_rank
    )


def _by_taste(links: DataFrame) -> DataFrame:
    return links.select(
        "user_id", "hotels", F.col("related").alias("hotel_id"), _affinity_score()
    )


def _affinity_score() -> Column:
    return (F.col("affinity") * F.col("bookings") / F.col("all_bookings")).alias(
        "score"
    )


def _filter_visits_to_expand(
    visits: DataFrame, related: DataFrame, top_n: DataFrame, depth: int, count: int
) -> DataFrame:
    """Keep the visits whose next related hotel after `depth` could enter the guest's `top_n`."""
    expandable = visits.where(F.least(F.col("hotels") + count, "length") > depth)
    next_related = lookup_join(
        expandable.withColumn("place", F.lit(depth + 1)), related, ["hotel_id", "place"]
    )
    thresholds = top_n.where(F.col("rank") == count).selectExpr(
        "user_id", "score", "hotel_id AS last"
    )
    return (
        lookup_join(
            next_related.withColumn("next", _affinity_score()),
            thresholds,
            "user_id",
            "left",
        )
        .where("score IS NULL OR next > score OR next = score AND related < last")
        .select(*visits.columns)
    )


def _get_unbooked_candidates(
    visits: DataFrame, related: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return a scored candidate for every link from a guest's booked hotel to an unbooked one."""
    all_positions = F.explode(F.sequence(F.lit(1), F.lit(demand.count()))).alias(
        "place"
    )
    user_positions = (
        visits.select("user_id").distinct().select("user_id", all_positions)
    )
    user_hotels = lookup_join(user_positions, demand, "place").select(
        "user_id", "hotel_id"
    )
    unbooked = lookup_join(user_hotels, visits, user_hotels.columns, "anti").toDF(
        "user_id", "related"
    )
    return _by_taste(
        lookup_join(
            lookup_join(unbooked, related, "related"), visits, user_hotels.columns
        )
    )


def _top_unbooked_hotels(
    candidates: DataFrame, visits: DataFrame, count: int, expected_rows: int
) -> DataFrame:
    # Mark booked hotels with a null score to filter them out without an anti join.
    booked = visits.select("user_id", "hotels", "hotel_id", F.lit(None))
    salted = candidates.union(booked).withColumn("lane", _lane())
    scored = (
        bound_tasks(salted, expected_rows, "user_id", "lane")
        .groupBy("user_id", "hotels", "lane", "hotel_id")
        .agg(F.max("score").alias("score"), F.count_if(F.isnull("score")).alias("own"))
        .where(F.col("own") == 0)
    )
    return _top_n_by_score(
        _top_n_by_score(scored, count, "user_id", "lane"), count, "user_id"
    ).drop("lane", "own")


def _lane() -> Column:
    """Return a salt that splits a very large account's hotels into buckets; 0 for other guests."""
    return F.pmod(F.xxhash64("hotel_id"), F.ceil(F.col("hotels") / _HOTELS_PER_LANE))


def _top_n_by_score(scored: DataFrame, count: int, *keys: str) -> DataFrame:
    score_window = Window.partitionBy(*keys).orderBy(F.desc("score"), "hotel_id")
    return scored.withColumn("rank", F.row_number().over(score_window)).where(
        F.col("rank") <= count
    )


def _rank_by_demand(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each hotel's `share` of forecast demand, its rank by share (`place`) and its `trend`.

    Demand is estimated from recent bookings and from the same season a year earlier. The trend
    is the share of forecast demand divided by the share of all past bookings.
    """
    age = (
        F.lit(cutoff.timestamp()) - F.unix_seconds("booked_at")
    ) / _HALF_LIFE.total_seconds()
    year_ago = cutoff.date() - timedelta(days=365)
    same_season = F.col("srch_ci").between(year_ago, year_ago + timedelta(days=150))
    weight = 4 * F.pow(0.5, age) + F.when(same_season, 0.7).otherwise(0) + 0.03
    hotels = history.groupBy("hotel_id").agg(
        F.round(F.sum(weight), 6).alias("demand"), F.count("*").alias("past")
    )
    order = ChunkedOrder([], ["least_wanted", "hotel_id"])
    chunked = order.cut(
        materialize(hotels).withColumn("least_wanted", -F.col("demand"))
    )
    # Decimal sums are order-independent, which keeps ties between scores deterministic.
    exact_demand = F.col("demand").cast("decimal(28, 6)")
    total_demand, total_bookings = chunked.agg(
        F.sum(exact_demand), F.sum("past")
    ).first()
    share = F.col("demand") / float(total_demand or 1)
    return order.add_position(chunked, "place").select(
        "hotel_id",
        "place",
        share.alias("share"),
        (share * (total_bookings or 1) / F.col("past")).alias("trend"),
    )


def _rank_related_hotels(
    visits: DataFrame, guests: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return each hotel's `related` hotels with their `affinity` and rank by affinity (`place`).

    A guest's hotels are sorted by first booking and paired at offsets 1, 2, 4, ... This uses the
    full history, favours bookings close in sequence, and avoids a quadratic number of pairs.
    """
    key_sizes = guests.selectExpr("user_id", "hotels AS rows")
    projected = visits.select("user_id", "hotel_id", "first_booked", "hotels")
    pairs = apply_with_skew_handling(
        projected,
        "user_id",
        _pair_hotels_with_arrays,
        _pair_hotels_by_offset,
        key_sizes,
    )
    symmetric_pairs = (
        "stack(2, earlier, hotel_id, hotel_id, earlier) AS (hotel_id, related)"
    )
    links = materialize(
        pairs.selectExpr(symmetric_pairs)
        .groupBy("hotel_id", "related")
        .agg(F.count("*").alias("links"))
    )
    trends = demand.select(F.col("hotel_id").alias("related"), "trend")
    affinity_order = ChunkedOrder(["hotel_id"], ["weakness", "related"])

    def compute_affinity(df: DataFrame) -> DataFrame:
        affinity = F.col("links") / (F.col("all_links") + _PRIOR_LINKS) * F.col("trend")
        return df.select(
            "hotel_id",
            "related",
            affinity.alias("affinity"),
            (-affinity).alias("weakness"),
        )

    def rank_with_window(df: DataFrame) -> DataFrame:
        hotel_window = Window.partitionBy("hotel_id")
        scored = compute_affinity(
            df.withColumn("all_links", F.sum("links").over(hotel_window))
        )
        return scored.withColumn(
            "place", F.row_number().over(hotel_window.orderBy(*affinity_order.order))
        )

    def rank_in_chunks(df: DataFrame) -> DataFrame:
        totals = df.groupBy("hotel_id").agg(F.sum("links").alias("all_links"))
        scored = materialize(compute_affinity(lookup_join(df, totals, "hotel_id")))
        return affinity_order.add_position(affinity_order.cut(scored), "place").drop(
            CHUNK
        )

    key_sizes = estimate_key_sizes(links.select("hotel_id"), "hotel_id")
    links_with_trend = lookup_join(links, trends, "related")
    ranked = apply_with_skew_handling(
        links_with_trend, "hotel_id", rank_with_window, rank_in_chunks, key_sizes
    )
    return ranked.select("hotel_id", F.col("place").cast("long"), "related", "affinity")


def _pair_hotels_with_arrays(visits: DataFrame) -> DataFrame:
    """Return the linked (`earlier`, `hotel_id`) pairs for guests whose history fits in one task."""
    sorted_hotels = F.sort_array(F.collect_list(F.struct("first_booked", "hotel_id")))[
        "hotel_id"
    ]
    return (
        visits.groupBy("user_id")
        .agg(sorted_hotels.alias("booked"))
        .where("size(booked) > 1")
        .selectExpr(
            "booked",
            "explode(sequence(0, length(bin(size(booked) - 1)) - 1)) AS doubling",
        )
        .selectExpr("booked", "shiftleft(1, doubling) AS apart")
        .selectExpr(
            "inline(arrays_zip(slice(booked, 1, size(booked) - apart), "
            "slice(booked, 1 + apart, size(booked)))) AS (earlier, hotel_id)"
        )
    )


def _pair_hotels_by_offset(visits: DataFrame) -> DataFrame:
    """Return the same pairs as `_pair_hotels_with_arrays` via a self-join, for any account size."""
    booking_order = ChunkedOrder(["user_id"], ["first_booked", "hotel_id"])
    indexed = materialize(
        booking_order.add_position(booking_order.cut(visits), "step").select(
            "user_id", "step", "hotel_id", "hotels"
        )
    )
    exponents = F.sequence(
        F.lit(0), F.length(F.bin(F.col("hotels") - F.col("step"))) - 1
    )
    shifted = (
        indexed.where("step < hotels")
        .withColumn("doubling", F.explode(exponents))
        .selectExpr(
            "user_id", "step + shiftleft(1L, doubling) AS step", "hotel_id AS earlier"
        )
    )
    return lookup_join(shifted, indexed.hint("merge"), ["user_id", "step"]).select(
        "earlier", "hotel_id"
    )
