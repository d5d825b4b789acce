"""Time series of daily cell temperatures.

Every function expects one row per `geohash` and `wthr_date`, so a cell's window partition is
bounded by the number of calendar days, regardless of how many readings the cell has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayweave.functions.geo import WEATHER_GRID
from stayweave.functions.numbers import snap_to_zero
from stayweave.operators.temperatures import FREEZING_C
from stayweave.operators.weather import add_geohash_from_cell


def interpolate_gaps(daily: DataFrame) -> DataFrame:
    """Fill each cell's missing days by linear interpolation between the observed days."""
    temperature = F.col("avg_tmpr_c")
    step = F.col("step")
    deltas_to_next = {
        "span": F.coalesce(
            F.datediff(F.lead("wthr_date").over(_daily_cell_window()), "wthr_date"),
            F.lit(1),
        ),
        "rise": F.coalesce(
            F.lead(temperature).over(_daily_cell_window()) - temperature, F.lit(0.0)
        ),
    }
    return (
        daily.withColumns(deltas_to_next)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "geohash",
            F.date_add("wthr_date", step).alias("wthr_date"),
            snap_to_zero(temperature + F.col("rise") * step / F.col("span")).alias(
                "avg_tmpr_c"
            ),
            (step == 0).alias("observed"),
        )
    )


def add_anomalies(daily: DataFrame, baseline_days: int = 30) -> DataFrame:
    """Compare each day with the mean of the cell's preceding `baseline_days` calendar days."""
    baseline_window = _daily_cell_window().rangeBetween(-baseline_days, -1)
    return daily.select(
        "geohash",
        "wthr_date",
        "avg_tmpr_c",
        F.count("avg_tmpr_c").over(baseline_window).cast("int").alias("baseline_days"),
        F.avg("avg_tmpr_c").over(baseline_window).alias("baseline_c"),
    ).withColumns(
        {
            "avg_tmpr_c": snap_to_zero(F.col("avg_tmpr_c")),
            "baseline_c": snap_to_zero(F.col("baseline_c")),
            "anomaly_c": snap_to_zero(F.col("avg_tmpr_c") - F.col("baseline_c")),
        }
    )


def find_frost_spells(daily: DataFrame, frost_c: float = FREEZING_C) -> DataFrame:
    """Return one row per run of consecutive days at or below `frost_c`; a missing day ends a run."""
    # Gaps and islands: the day number minus the row number is constant within a run.
    run_id = F.unix_date("wthr_date") - F.row_number().over(_daily_cell_window())
    return (
        daily.where(F.col("avg_tmpr_c") <= frost_c)
        .withColumn("run", run_id)
        .groupBy("geohash", "run")
        .agg(
            F.min("wthr_date").alias("first_day"),
            F.max("wthr_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.min("avg_tmpr_c").alias("lowest_c"),
        )
        .drop("run")
    )


def impute_from_neighbours(daily: DataFrame, steps: int = 8) -> DataFrame:
    """Impute empty cells with the mean temperature of their eight neighbours, one ring per step.

    Returns `geohash`, `avg_tmpr_c` and `round_no`, the step that filled the cell. Only cells filled
    in the previous step can border empty ones, so only they propagate their value. The grid has
    about a million cells, which bounds the size of every step.
    """
    cells = daily.groupBy("cell").agg(
        F.lit(0).alias("round_no"), F.avg("avg_tmpr_c").alias("avg_tmpr_c")
    )
    move, round_no = F.col("move"), F.col("round_no")
    # Moves 0 to 8 index the 3x3 neighbourhood of a cell; 4 is the cell itself.
    target_cell = WEATHER_GRID.moved(
        F.col("cell"), move % 3 - 1, F.floor(move / 3) - 1
    ).alias("cell")
    target_round = F.when(move == 4, round_no).otherwise(round_no + 1).alias("round_no")
    for step in range(1, steps + 1):
        moves = F.expr(f"IF(round_no = {step - 1}, sequence(0, 8), array(4))")
        existing_value = F.expr(f"max(IF(round_no < {step}, avg_tmpr_c, NULL))")
        cells = (
            cells.withColumn("move", F.explode(moves))
            .select(target_cell, target_round, "avg_tmpr_c")
            .groupBy("cell")
            .agg(
                F.min("round_no").alias("round_no"),
                F.coalesce(existing_value, F.avg("avg_tmpr_c")).alias("avg_tmpr_c"),
            )
        )
    with_geohash = add_geohash_from_cell(cells).where(F.col("geohash").isNotNull())
    return with_geohash.select(
        "geohash", "round_no", snap_to_zero(F.col("avg_tmpr_c")).alias("avg_tmpr_c")
    )


def _daily_cell_window() -> WindowSpec:
    return Window.partitionBy("geohash").orderBy(F.unix_date("wthr_date"))
