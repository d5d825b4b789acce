"""Exact medians of many overlapping unions of groups, without materializing any union's values.

Uses radix selection over the ranks of the distinct values. Each median starts with the full rank
range, and every pass narrows it to one of 16 buckets, using counts computed once per group. A pass
therefore costs two rows per union and group, regardless of how many values the groups hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import ChunkedOrder
from stayweave.workspace import materialize

_RADIX_BITS = 4
_NUM_BUCKETS = 1 << _RADIX_BITS


def compute_union_medians(
    unions: DataFrame,
    value_counts: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
) -> DataFrame:
    """Compute the `median` per `keys`, averaging the two middle values when the count is even.

    `value_counts` has the `count` of each `value` per `group_keys`. Each row of `unions` adds a
    group to the union identified by its `keys` or, with a `sign` of -1, subtracts a group that the
    added ones contain. `keys` and `group_keys` may share columns. Null values are ignored, and an
    empty union produces no row.
    """
    ranks = _rank_values(materialize(value_counts.select("value").dropna().distinct()))
    rank_counts = materialize(
        lookup_join(value_counts, ranks, "value").select(*group_keys, "place", "count")
    )
    search_state = unions.select(*keys).distinct()
    search_state = search_state.selectExpr(
        "*", "explode(array(0, 1)) AS upper", "0L AS span", "NULL AS below"
    )
    for shift in reversed(
        range(0, max(ranks.count() - 1, 1).bit_length(), _RADIX_BITS)
    ):
        bucket_counts = _count_by_bucket(rank_counts, group_keys, shift)
        union_counts = lookup_join(
            lookup_join(search_state, unions, keys),
            bucket_counts,
            [*group_keys, "span"],
        )
        search_state = materialize(_narrow_to_median_bucket(union_counts, keys))
    middle_values = lookup_join(search_state, ranks, {"span": "place"}).groupBy(*keys)
    return middle_values.agg((F.min("value") / 2 + F.max("value") / 2).alias("median"))


def _rank_values(values: DataFrame) -> DataFrame:
    order = ChunkedOrder([], ["value"])
    return order.add_position(order.cut(values), "place").selectExpr(
        "value", "place - 1 AS place"
    )


def _count_by_bucket(
    rank_counts: DataFrame, group_keys: Sequence[str], shift: int
) -> DataFrame:
    """Compute cumulative counts (`up_to`) per group and `span`, in buckets of 2^`shift` ranks."""
    bucket = F.shiftright("place", shift) % _NUM_BUCKETS
    cumulative_counts = (
        F.sum(F.when(bucket <= i, F.col("count")).otherwise(0))
        for i in range(_NUM_BUCKETS)
    )
    by_span = rank_counts.groupBy(
        *group_keys, F.shiftright("place", shift + _RADIX_BITS).alias("span")
    )
    return by_span.agg(F.array(*cumulative_counts).alias("up_to"))


def _narrow_to_median_bucket(union_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow `span` to the bucket holding each middle value; `below` is its offset in that bucket."""
    signed_sums = (
        F.sum(F.col("up_to")[i] * F.col("sign")) for i in range(_NUM_BUCKETS)
    )
    totals = union_counts.groupBy(*keys, "upper", "span", "below").agg(
        F.array(*signed_sums).alias("up_to")
    )
    offset = F.expr(f"coalesce(below, (up_to[{_NUM_BUCKETS - 1}] - 1 + upper) DIV 2)")
    bucket = F.size(F.filter("up_to", lambda count: count <= offset))
    return totals.where(F.col("up_to")[_NUM_BUCKETS - 1] > 0).select(
        *keys,
        "upper",
        (F.col("span") * _NUM_BUCKETS + bucket).alias("span"),
        (offset - F.zeroifnull(F.get("up_to", bucket - 1))).alias("below"),
    )
