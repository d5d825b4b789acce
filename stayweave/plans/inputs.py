"""Load a job's configured inputs as the DataFrames that the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayweave.config import Config
from stayweave.operators import weather
from stayweave.operators.bookings import repair_dates
from stayweave.operators.gaps import IdleBand
from stayweave.operators.hotels import get_current_hotels, parse_hotel_listings
from stayweave.operators.messages import decode_weather
from stayweave.sources import folders
from stayweave.sources.files import read_files, read_weather, stream_files
from stayweave.sources.topics import snapshot_topic
from stayweave.streaming.topics import stream_topic_with_backfill
from stayweave.workspace import new_scratch_path

# A full configuration, or the path of a directory containing every input as a Parquet table.
Source = Config | str

_NOTICES_SCHEMA = (
    "notice_id long, hotel_id long, kind string, first_day date, last_day date"
)


class Inputs:
    """Reads the inputs defined by a `Source` and resolves output paths.

    Each topic is snapshotted on first access, so later batch reads return the same records.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.config = (
            source if isinstance(source, Config) else Config.for_folder(str(source))
        )
        self.band = IdleBand(*self.config.idle_band or ())
        self._snapshots: dict[str, DataFrame] = {}

    def raw_bookings(self) -> DataFrame:
        return read_files(self.spark, self.config.required("bookings"))

    def bookings(self) -> DataFrame:
        """Return bookings with check-in and check-out dates parsed, and swapped if reversed."""
        return repair_dates(self.raw_bookings())

    def late_bookings(self) -> DataFrame:
        return read_files(self.spark, self.config.required("late_bookings"))

    def notices(self) -> DataFrame:
        """Return the optional staff notices about booking gaps, or an empty DataFrame if absent."""
        notice_files = self.config.hotel_notices
        if (
            notice_files is None
            or self.config.trial
            and not folders.exists(self.spark, notice_files.path)
        ):
            return self.spark.createDataFrame([], _NOTICES_SCHEMA)
        return read_files(self.spark, notice_files)

    def hotel_records(self) -> DataFrame:
        return self._records("hotel_topic")

    def listings(self) -> DataFrame:
        """Return all hotel messages with an integer id, including duplicates."""
        return parse_hotel_listings(self.hotel_records())

    def hotels(self, *fields: str) -> DataFrame:
        """Return one row per hotel, with `fields` from its latest message."""
        return get_current_hotels(self.listings(), fields)

    def weather(self) -> DataFrame:
        return read_weather(self.spark, *self.config.required("weather"))

    def weather_records(self) -> DataFrame:
        return self._records("weather_topic")

    def weather_messages(self) -> DataFrame:
        return decode_weather(self.weather_records())

    def climate(self) -> DataFrame:
        """Return the all-time sum and count of daily Celsius means per geohash cell."""
        return weather.aggregate_cell_climate(self.weather())

    def daily_temperatures(self) -> DataFrame:
        return weather.daily_temperatures(self.weather())

    def booking_stream(self) -> DataFrame:
        return stream_files(self.spark, self.config.required("bookings"))

    def hotel_stream(self, output_path: str) -> DataFrame:
        """Stream hotel records, including archived ones, for the query writing to `output_path`."""
        return stream_topic_with_backfill(
            self.spark, self.config.required("hotel_topic"), output_path
        )

    def weather_stream(self, output_path: str) -> DataFrame:
        """Stream weather records, including archived ones, for the query writing to `output_path`."""
        return stream_topic_with_backfill(
            self.spark, self.config.required("weather_topic"), output_path
        )

    def output(self, name: str) -> str:
        """Resolve the path of the output `name`.

        In a trial run with no configured path, each call returns a new scratch path.
        """
        if name in self.config.outputs:
            return self.config.outputs[name].rstrip("/")
        if self.config.output_root:
            return f"{self.config.output_root.rstrip('/')}/{name}"
        if not self.config.trial:
            raise ValueError(
                f"this job needs the setting 'output_root', or '{name}' in 'outputs'"
            )
        return new_scratch_path(self.spark, name)

    def _records(self, topic: str) -> DataFrame:
        if topic not in self._snapshots:
            self._snapshots[topic] = snapshot_topic(
                self.spark, self.config.required(topic)
            )
        return self._snapshots[topic]
