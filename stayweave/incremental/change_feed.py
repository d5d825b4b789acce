"""Change data feed of the booking rows added and removed by each late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayweave.incremental.deliveries import DELIVERY
from stayweave.operators.joins import lookup_join
from stayweave.workspace import materialize

# Heavily duplicated rows are exploded in chunks of this size to spread them across tasks.
_COPIES_PER_ROW = 10_000


def build_change_feed(original_df: DataFrame, late_bookings: DataFrame) -> DataFrame:
    """Return the changed rows per `delivery_no`, with `change` set to `added` or `removed`.

    A row is added by its own delivery and removed by the next delivery containing its id.
    Identical additions and removals cancel one for one, so a no-op update emits no rows. Rows
    with a null id are append-only.
    """
    late_df = late_bookings.select(*original_df.columns, DELIVERY).where(
        F.col(DELIVERY) > 0
    )
    prev_delivery = F.lag(DELIVERY, default=0).over(
        Window.partitionBy("id").orderBy(DELIVERY)
    )
    replacements_df = materialize(
        late_df.where(F.col("id").isNotNull())
        .select("id", DELIVERY)
        .distinct()
        .select(
            "id", prev_delivery.alias(DELIVERY), F.col(DELIVERY).alias("replaced_by")
        )
    )
    all_deliveries_df = original_df.withColumn(DELIVERY, F.lit(0)).union(late_df)
    removed_df = lookup_join(all_deliveries_df, replacements_df, ["id", DELIVERY]).drop(
        DELIVERY
    )
    net_changes_df = materialize(
        late_df.withColumn("net", F.lit(1))
        .union(removed_df.withColumn("net", F.lit(-1)))
        .groupBy(*late_df.columns)
        .agg(F.sum("net").alias("net"))
        .where("net != 0")
    )
    copy_indices_sql = (
        f"sequence(first, least(first + {_COPIES_PER_ROW} - 1, abs(net)))"
    )
    return (
        net_changes_df.withColumn(
            "first", F.expr(f"explode(sequence(1L, abs(net), {_COPIES_PER_ROW}L))")
        )
        .hint("rebalance", DELIVERY, "first")
        .withColumn("copy", F.explode(F.expr(copy_indices_sql)))
        .select(
            DELIVERY,
            F.expr("IF(net > 0, 'added', 'removed') AS change"),
            *original_df.columns,
        )
    )
