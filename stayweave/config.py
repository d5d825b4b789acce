"""Configuration of job inputs and outputs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class Files:
    """A file source: a file, directory or glob, with its Spark format and reader options."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Topic:
    """A Kafka topic source. `options` are passed through to Spark's Kafka reader.

    `format` may name another connector with the same options and schema. `archive` is the
    directory where the topic's archiving job stores records beyond the broker's retention period.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "kafka"
    archive: str | None = None


@dataclass(frozen=True)
class Config:
    """Deployment settings. Inputs that the selected jobs do not read may be omitted.

    A topic can be replaced by `Files` pointing to an archive of its records. Each output is
    written to its path in `outputs`, falling back to a directory of the same name under
    `output_root`. If neither is set, the job fails at startup, unless `trial` allows it to use the
    run's scratch directory. Streams stop once they have caught up, unless `trigger_interval` is set.

    `idle_band` overrides the minimum and maximum suspicious gap for all jobs. Models train on
    bookings made before `training_cutoff`, and forecasts start on `forecast_from`; both dates are
    interpreted as midnight UTC.
    """

    app_name: str = "stayweave"
    bookings: Files | None = None
    late_bookings: Files | None = None
    hotel_notices: Files | None = None
    weather: tuple[str, ...] = ()
    hotel_topic: Topic | Files | None = None
    weather_topic: Topic | Files | None = None
    output_root: str | None = None
    outputs: Mapping[str, str] = field(default_factory=dict)
    trial: bool = False
    trigger_interval: str | None = None
    idle_band: tuple[int, int] | None = None
    training_cutoff: date = date(2024, 9, 1)
    forecast_from: date = date(2024, 11, 1)

    @classmethod
    def for_folder(cls, data_dir: str) -> Config:
        """Build a trial-run config that reads every input from a Parquet table in `data_dir`."""
        root = data_dir.rstrip("/")
        return cls(
            bookings=Files(f"{root}/bookings.parquet"),
            late_bookings=Files(f"{root}/late_bookings.parquet"),
            hotel_notices=Files(f"{root}/hotel_notices.parquet"),
            weather=(f"{root}/weather.parquet", f"{root}/weather_v2.parquet"),
            hotel_topic=Files(f"{root}/hotel_messages.parquet"),
            weather_topic=Files(f"{root}/weather_messages.parquet"),
            trial=True,
        )

    @classmethod
    def load(cls, path: str) -> Config:
        """Load a config from a JSON file whose keys match the fields of this class."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = sorted(
            settings.keys() - {config_field.name for config_field in fields(cls)}
        )
        if unknown_keys:
            raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
        for name in (
            "bookings",
            "late_bookings",
            "hotel_notices",
            "hotel_topic",
            "weather_topic",
        ):
            if name in settings:
                settings[name] = _parse_input_config(name, settings[name])
        for name in ("training_cutoff", "forecast_from"):
            if name in settings:
                settings[name] = date.fromisoformat(settings[name])
        if "idle_band" in settings:
            settings["idle_band"] = tuple(settings["idle_band"])
        weather = settings.get("weather", ())
        settings["weather"] = (weather,) if isinstance(weather, str) else tuple(weather)
        return cls(**settings)

    def required(self, name: str) -> Any:
        """Return a required setting, raising `ValueError` if it is unset or empty."""
        value = getattr(self, name)
        if not value:
            raise ValueError(f"this job needs the setting '{name}'")
        return value


def _parse_input_config(name: str, setting: str | Mapping[str, Any]) -> Files | Topic:
    if isinstance(setting, str):
        return Files(setting)
    source_cls = Topic if name.endswith("_topic") and "servers" in setting else Files
    try:
        return source_cls(**setting)
    except TypeError as error:
        expected_keys = ", ".join(
            source_field.name for source_field in fields(source_cls)
        )
        raise ValueError(
            f"the setting '{name}' takes the keys {expected_keys}"
        ) from error
