"""A stored table of daily cell temperatures that new weather files add to."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.operators.weather import add_geohash_from_cell, select_usable_readings
from stayweave.sources.files import list_weather_files, read_weather
from stayweave.sources.stored import ProcessedInputLog, KeyedTable
from stayweave.workspace import materialize

_DAILY_KEYS = ["geohash", "wthr_date"]


class DailyWeatherTable:
    """Reading counts and mean temperatures per cell and day, with a log of each merge's input files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._days = KeyedTable(spark, f"{self.path}/days", _DAILY_KEYS)
        self._files = ProcessedInputLog(self._days)

    def merge(self, weather_path: str) -> None:
        """Merge the readings from all unprocessed files under `weather_path`."""
        pending_df = materialize(
            self._files.pending(list_weather_files(self.spark, weather_path))
        )
        file_paths = [row.file for row in pending_df.collect()]
        if not file_paths:
            return
        version = self._days.next_version()
        self._files.announce(pending_df, version)
        days = (
            select_usable_readings(
                read_weather(self.spark, *map(unquote, sorted(file_paths)))
            )
            .groupBy("cell", "wthr_date")
            .agg(F.count("*").alias("readings"), F.sum("avg_tmpr_c").alias("sum_c"))
            .withColumns({"first_merge": F.lit(version), "last_merge": F.lit(version)})
        )
        self._days.add_to(
            add_geohash_from_cell(days).drop("cell"), version, _aggregate_daily_totals
        )

    def read(self) -> DataFrame:
        """Read the table, with `change` showing how the latest merge affected each row."""
        days = self._days.read()
        latest_version = self._days.versions()[-1]
        change = (
            F.when(F.col("first_merge") == latest_version, "inserted")
            .when(F.col("last_merge") == latest_version, "updated")
            .otherwise("unchanged")
        )
        avg_temp = F.col("sum_c") / F.col("readings")
        return days.select(
            *_DAILY_KEYS,
            "readings",
            avg_temp.alias("avg_tmpr_c"),
            change.alias("change"),
        )


def _aggregate_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy(*_DAILY_KEYS).agg(
        F.sum("readings").alias("readings"),
        F.sum("sum_c").alias("sum_c"),
        F.min("first_merge").alias("first_merge"),
        F.max("last_merge").alias("last_merge"),
    )
