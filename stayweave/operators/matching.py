"""Hotel matching: duplicate listing detection and similarity by shared guests."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.operators.graphs import connected_components
from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import ChunkedOrder
from stayweave.operators.partitioning import spread
from stayweave.workspace import materialize

_PAIR = ["hotel_a", "size_a", "heavy_a", "hotel_b", "size_b", "heavy_b"]
_TILE = ["user_id", "block_of_ones", "block_of_others"]
_BLOCK_HOTELS = 256


def group_duplicate_listings(hotels: DataFrame) -> DataFrame:
    """Cluster hotels that are transitively linked by equal names or addresses within a `Geohash`.

    Each hotel is linked only to the smallest ID with the same text, rather than to every match,
    so the number of edges grows linearly with the number of duplicates.
    """
    hotels = materialize(hotels.select("hotel_id", "Geohash", "Name", "Address"))
    match_keys = ["Geohash", "field", "text"]
    match_values = hotels.select(
        "hotel_id",
        "Geohash",
        F.posexplode(
            F.array(_normalise_text("Name"), _normalise_text("Address"))
        ).alias("field", "text"),
    ).where(F.col("text") != "")
    duplicate_values = (
        match_values.groupBy(*match_keys)
        .agg(F.min("hotel_id").alias("target"), F.count("*").alias("hotels"))
        .where(F.col("hotels") > 1)
    )
    edges = lookup_join(match_values, duplicate_values, match_keys).withColumnRenamed(
        "hotel_id", "source"
    )
    return connected_components(
        hotels.withColumn("node", F.col("hotel_id")), edges, "hotel_id"
    )


def find_similar_hotels(
    bookings: DataFrame,
    min_jaccard: float = 0.1,
    min_guests: int = 5,
    heavy_hotels: int = 32,
) -> DataFrame:
    """Return all hotel pairs whose guest sets have a Jaccard similarity of at least `min_jaccard`.

    Light guests, with up to `heavy_hotels` hotels, generate candidate pairs directly, a bounded
    number per visit. Heavy guests, such as agencies, would generate far too many. They are counted
    only for pairs that can still reach the threshold, so the result is exact and complete.
    """
    visits = materialize(bookings.select("hotel_id", "user_id").dropna().distinct())
    heavy_guests = materialize(
        visits.groupBy("user_id")
        .agg(F.count("*").alias("degree"))
        .where(F.col("degree") > heavy_hotels)
    )
    visits = lookup_join(visits, heavy_guests, "user_id", "left")
    guest_counts = materialize(
        visits.groupBy("hotel_id")
        .agg(F.count("*").alias("size"), F.count("degree").alias("heavy"))
        .where(F.col("size") >= min_guests)
    )
    visits = lookup_join(visits, guest_counts, "hotel_id")
    heavy_visits = materialize(visits.where(F.col("degree").isNotNull()))

    # A pair qualifies if its overlap is at least this fraction of the sum of its two set sizes.
    min_overlap_ratio = min_jaccard / (1 + min_jaccard) - 1e-12
    sum_of_sizes = F.col("size_a") + F.col("size_b")
    light_visits = visits.where(F.col("degree").isNull())
    candidates = materialize(
        _join_candidate_pairs(light_visits, light_visits, min_jaccard)
        .select(*_PAIR, F.lit(1).alias("light"))
        .union(
            _find_heavy_guest_pairs(
                heavy_visits, min_jaccard, min_overlap_ratio, min_guests
            ).select(*_PAIR, F.lit(0))
        )
        .groupBy(*_PAIR)
        .agg(F.sum("light").alias("shared"))
        .where(
            F.col("shared") + F.least("heavy_a", "heavy_b")
            >= sum_of_sizes * min_overlap_ratio
        )
    )

    heavy_visit_keys = heavy_visits.select("hotel_id", "user_id")
    heavy_guests_a = lookup_join(candidates, heavy_visit_keys, {"hotel_a": "hotel_id"})
    shared_heavy_guests = lookup_join(
        heavy_guests_a, heavy_visit_keys, {"hotel_b": "hotel_id", "user_id": "user_id"}
    )
    overlap = F.col("shared_guests")
    return (
        candidates.union(shared_heavy_guests.select(*_PAIR, F.lit(1)))
        .groupBy(*_PAIR)
        .agg(F.sum("shared").alias("shared_guests"))
        .select(
            F.least("hotel_a", "hotel_b").alias("hotel_a"),
            F.greatest("hotel_a", "hotel_b").alias("hotel_b"),
            overlap,
            (overlap / (sum_of_sizes - overlap)).alias("jaccard"),
        )
        .where(F.col("jaccard") >= min_jaccard)
    )


def _find_heavy_guest_pairs(
    heavy_visits: DataFrame,
    min_jaccard: float,
    min_overlap_ratio: float,
    min_guests: int,
) -> DataFrame:
    """Return the candidate pairs that could reach the threshold through heavy guests alone.

    With each hotel's heavy guests sorted by ascending degree, such a pair has a first common
    guest, and from that guest on both hotels must have enough heavy guests remaining. This is
    the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
    """
    size, remaining = F.col("size"), F.col("left")
    guest_order = ChunkedOrder(["hotel_id"], ["degree", "user_id"])
    chunked_df = guest_order.cut(
        heavy_visits.where(F.col("heavy") >= size * (min_jaccard - 1e-12))
    )
    ranked = guest_order.add_position(chunked_df, "position")
    ranked = materialize(
        ranked.withColumn("left", F.col("heavy") - F.col("position") + 1)
    )
    smaller_prefix = ranked.where(remaining >= size * (2 * min_overlap_ratio))
    min_sum_of_sizes = F.greatest(size + min_guests, size * (1 + min_jaccard))
    larger_prefix = ranked.where(remaining >= min_sum_of_sizes * min_overlap_ratio)
    return _join_candidate_pairs(
        *tile_by_guest(smaller_prefix, larger_prefix), min_jaccard, _TILE
    )


def tile_by_guest(df: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partition two visit tables so that each pair of a guest's visits joins in exactly one tile.

    Spark sizes a join by its input, but the number of pairs per guest grows quadratically. Each
    guest's hotels are therefore hashed into blocks, and the partition count scales with the
    number of pairs.
    """
    tagged_visits = df.withColumn("is_one", F.lit(True)).union(
        other.withColumn("is_one", F.lit(False))
    )
    visit_counts = materialize(
        tagged_visits.groupBy("user_id").agg(
            F.count_if("is_one").alias("ones"),
            F.count_if(~F.col("is_one")).alias("others"),
        )
    )
    num_pairs = (
        visit_counts.agg(F.sum(F.col("ones").cast("double") * F.col("others"))).first()[
            0
        ]
        or 0
    )

    def assign_tiles(visits: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks = {
            side: F.ceil(F.col(side) / _BLOCK_HOTELS)
            for side in (this_side, other_side)
        }
        other_block_ids = F.explode(F.sequence(F.lit(0), num_blocks[other_side] - 1))
        tiled_visits = (
            lookup_join(
                visits, visit_counts.where("ones > 0 AND others > 0"), "user_id"
            )
            .withColumn(
                f"block_of_{this_side}",
                F.pmod(F.xxhash64("hotel_id"), num_blocks[this_side]),
            )
            .withColumn(f"block_of_{other_side}", other_block_ids)
        )
        return spread(tiled_visits, int(num_pairs), *_TILE)

    return assign_tiles(df, "ones", "others"), assign_tiles(other, "others", "ones")


def _join_candidate_pairs(
    smaller: DataFrame,
    larger: DataFrame,
    min_jaccard: float,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Join visits on `keys`, smaller hotel first, keeping pairs close enough in size to qualify."""
    left_df, right_df = (
        side.select(*keys, "hotel_id", "size", "heavy").toDF(*keys, *aliases)
        for side, aliases in ((smaller, _PAIR[:3]), (larger, _PAIR[3:]))
    )
    is_ordered = F.expr("size_a < size_b OR (size_a = size_b AND hotel_a < hotel_b)")
    size_filter = F.col("size_a") / F.col("size_b") >= min_jaccard
    return left_df.join(right_df.hint("shuffle_hash"), list(keys)).where(
        is_ordered & size_filter
    )


def _normalise_text(column: str) -> Column:
    """Trim leading and trailing spaces, and lowercase ASCII letters only."""
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)
