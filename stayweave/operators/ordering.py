"""Window operations for groups that may be too large for one task.

A regular window sends each group to a single task. Here the rows are first range-partitioned into
chunks of similar size. One window then runs within each chunk, and a second one, over one summary
row per chunk, supplies the carry-over from the preceding chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayweave.operators.joins import lookup_join
from stayweave.workspace import materialize

CHUNK = "_chunk"
_BEFORE = "_before_chunk"


class ChunkedOrder:
    """A chunked window, partitioned by `keys` and sorted by `order`.

    `order` must break every tie that could affect the result.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]) -> None:
        self.keys = list(keys)
        self.order = list(order)

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign chunk IDs. The result is materialized because range boundaries are sampled."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned_df.withColumn(CHUNK, F.spark_partition_id()))

    def add_position(self, chunked_df: DataFrame, name: str) -> DataFrame:
        """Add each row's 1-based row number within its group."""
        chunk_sizes = chunked_df.groupBy(*self.keys, CHUNK).count()
        chunk_offset = F.sum("count").over(self._preceding(self.keys, [CHUNK]))
        local_row_number = F.row_number().over(
            Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)
        )
        joined = self._join_summary(
            chunked_df.withColumn(name, local_row_number), chunk_sizes, chunk_offset
        )
        return joined.withColumn(
            name, F.col(name) + F.coalesce(_BEFORE, F.lit(0))
        ).drop(_BEFORE)

    def add_totals(self, chunked_df: DataFrame, **amounts: Column) -> DataFrame:
        """Add each named amount's running total over the group's preceding rows, or 0 if none."""
        sum_exprs = (F.sum(amount).alias(name) for name, amount in amounts.items())
        chunk_sums = chunked_df.groupBy(*self.keys, CHUNK).agg(*sum_exprs)
        preceding_chunks = self._preceding(self.keys, [CHUNK])
        carry_over = F.struct(
            *(F.sum(name).over(preceding_chunks).alias(name) for name in amounts)
        )
        local_df = self._add_totals_within(chunked_df, [*self.keys, CHUNK], amounts)
        joined = self._join_summary(
            local_df,
            chunk_sums,
            F.when(F.count("*").over(preceding_chunks) > 0, carry_over),
        )
        running_totals = {
            name: F.col(name) + F.zeroifnull(F.col(_BEFORE)[name]) for name in amounts
        }
        return joined.withColumns(running_totals).drop(_BEFORE)

    def add_previous(
        self, chunked_df: DataFrame, value: Column, name: str
    ) -> DataFrame:
        """Add the nearest non-null `value` among the group's preceding rows."""
        return self._add_neighbour(chunked_df, value, name, backwards=False)

    def add_next(self, chunked_df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the nearest non-null `value` among the group's following rows."""
        return self._add_neighbour(chunked_df, value, name, backwards=True)

    def _add_totals_within(
        self, df: DataFrame, keys: list[str], amounts: Mapping[str, Column]
    ) -> DataFrame:
        preceding_rows = self._preceding(keys, self.order)
        totals = {
            name: F.sum(amount).over(preceding_rows) for name, amount in amounts.items()
        }
        return df.withColumns(
            {name: F.coalesce(total, F.lit(0)) for name, total in totals.items()}
        )

    def _add_neighbour(
        self, chunked_df: DataFrame, value: Column, name: str, backwards: bool
    ) -> DataFrame:
        agg_func = F.min_by if backwards else F.max_by
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        boundary_values = chunked_df.groupBy(*self.keys, CHUNK).agg(
            agg_func(value, sort_key).alias("_edge")
        )
        carry_over = F.last("_edge", True).over(
            self._preceding(self.keys, [CHUNK], backwards)
        )
        local_window = self._preceding([*self.keys, CHUNK], self.order, backwards)
        local_df = chunked_df.withColumn(name, F.last(value, True).over(local_window))
        joined = self._join_summary(local_df, boundary_values, carry_over)
        return joined.withColumn(name, F.coalesce(name, _BEFORE)).drop(_BEFORE)

    def _join_summary(
        self, df: DataFrame, summary_df: DataFrame, before: Column
    ) -> DataFrame:
        lookup_df = summary_df.select(*self.keys, CHUNK, before.alias(_BEFORE))
        # Most groups fit in one chunk and so need no summary row.
        lookup_df = lookup_df.where(F.col(_BEFORE).isNotNull())
        return lookup_join(df, lookup_df, [*self.keys, CHUNK], "left", match_nulls=True)

    @staticmethod
    def _preceding(
        keys: list[str], order: list[str], backwards: bool = False
    ) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)
