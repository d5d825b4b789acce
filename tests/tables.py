"""Small input tables for tests. All names, locations and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import geohash

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_BOOKING_FIELDS = {
    "id": pa.int64(),
    "hotel_id": pa.int64(),
    "srch_ci": pa.string(),
    "srch_co": pa.string(),
    "srch_children_cnt": pa.int32(),
    "srch_adults_cnt": pa.int32(),
    "srch_rm_cnt": pa.int32(),
    "user_id": pa.int64(),
    "booked_at": _TIMESTAMP_TYPE,
    "channel": pa.string(),
    "note": pa.string(),
}
_TOPIC_RECORD_FIELDS = {
    "msg_offset": pa.int64(),
    "msg_partition": pa.int64(),
    "topic": pa.string(),
    "msg_time": _TIMESTAMP_TYPE,
    "msg_key": pa.binary(),
    "value": pa.binary(),
}
_DATE_PARTITION_FIELDS = dict.fromkeys(("year", "month", "day"), pa.string())
SCHEMAS = {
    "bookings": _BOOKING_FIELDS,
    "late_bookings": {**_BOOKING_FIELDS, "delivery_no": pa.int32()},
    "hotel_messages": _TOPIC_RECORD_FIELDS,
    "weather_messages": _TOPIC_RECORD_FIELDS,
    "weather": {
        **dict.fromkeys(("lng", "lat", "avg_tmpr_f", "avg_tmpr_c"), pa.float64()),
        "wthr_date": pa.string(),
        **_DATE_PARTITION_FIELDS,
    },
    "weather_v2": {
        "wthr_date": pa.string(),
        **dict.fromkeys(("lat", "lng", "avg_tmpr_c", "precip_mm"), pa.float64()),
        **_DATE_PARTITION_FIELDS,
    },
}

Rows = list[dict]

FIRST_DAY = date(2024, 7, 20)
_START_TIME = datetime(2024, 6, 1)
_LOCATIONS = [
    (48.85, 2.35, 12),
    (64.1, 179.99, -4),
    (-33.9, 151.2, 1),
    (89.95, 10.0, -20),
    (0, 0, 25),
]
_HOTEL_NAMES = [
    "Alpha",
    "alpha ",
    " Alpha",
    "",
    "  ",
    None,
    'Inn, "The"',
    "Two\nlines",
    "Été",
    "a\\b",
]
_BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-08-155",
    "0000-01-01",
    "05/08/2024",
    "2024-08   ",
]
_BAD_PAYLOADS = [
    None,
    b"",
    b"retry",
    b"[]",
    b'{"Id":"3"',
    b'{"Id":"3"} x',
    b'{"Id":"\xff"}',
]


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the schema of `table_name`. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, files: int = 1, **tables: Rows) -> str:
    """Write a full dataset with `files` part files per table. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        rows = tables.get(table_name, [])
        for part in range(files):
            write_table(
                output_dir / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                rows[part::files],
            )
    return str(output_dir)


def records(payloads: Iterable[Mapping | bytes | None], topic: str = "hotels") -> Rows:
    """Build topic records for a single partition, with timestamps one day apart."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "topic": topic,
            "msg_time": _START_TIME + timedelta(days=offset),
            "value": (
                json.dumps(payload).encode()
                if isinstance(payload, Mapping)
                else payload
            ),
        }
        for offset, payload in enumerate(payloads)
    ]


def make_reading(lat: float, lng: float, date_str: str, celsius: float) -> dict:
    year, month, day_of_month = date_str.split("-")
    return {
        "lat": lat,
        "lng": lng,
        "wthr_date": date_str,
        "avg_tmpr_c": celsius,
        "avg_tmpr_f": celsius * 1.8 + 32,
        "year": year,
        "month": month,
        "day": day_of_month,
    }


def generate_dirty_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate tables with every type of data quality issue and hot keys holding about a third of the rows."""
    rng = random.Random(seed)
    bookings = _generate_bookings(rng, 2400)
    late_bookings = _generate_bookings(rng, 240)
    for row in late_bookings:
        row["delivery_no"] = rng.choice([1, 2, 5])
    readings = _generate_readings(rng)
    return {
        "bookings": bookings,
        "late_bookings": late_bookings,
        "hotel_messages": _generate_out_of_order_records(
            rng, _generate_hotel_payloads(rng), "hotels"
        ),
        "weather": [row for row in readings if rng.random() < 0.8],
        "weather_v2": [
            {**row, "precip_mm": 0.5} for row in readings if rng.random() < 0.3
        ],
        "weather_messages": _generate_out_of_order_records(
            rng, _generate_weather_payloads(rng, readings), "weather"
        ),
    }


def _generate_bookings(rng: random.Random, min_rows: int) -> Rows:
    rows: Rows = []
    while len(rows) < min_rows:
        hotel_id = rng.choice([1, rng.randrange(2, 12), rng.randrange(2, 46)])
        # Vary the check-in date range by hotel so that only some hotels have gaps.
        check_in = FIRST_DAY + timedelta(
            days=rng.randrange(90 if hotel_id < 4 else 2 + hotel_id % 13)
        )
        nights = rng.choice([0, 1, 1, 1, 2, 2, 3, 6, 7, 13, 14, 30, 31, -2, 400])
        lead_time = timedelta(
            days=rng.choice([-1, 3, 40]), minutes=15 * rng.randrange(9)
        )
        row = {
            "id": rng.choice(
                [7, rng.randrange(2**33, 2**33 + 6000), rng.randrange(2**40)]
            ),
            "hotel_id": hotel_id,
            "srch_ci": _format_noisy_date(rng, check_in),
            "srch_co": _format_noisy_date(rng, check_in + timedelta(days=nights)),
            "srch_children_cnt": rng.choice([0] * 12 + [-1, 2]),
            "srch_adults_cnt": rng.randrange(4),
            "srch_rm_cnt": rng.choice([1, 1, 2, 0, -1, 2**31 - 1]),
            "user_id": rng.choice([5, rng.randrange(60), rng.randrange(400)]),
            "booked_at": datetime.combine(check_in, datetime.min.time()) - lead_time,
            "channel": rng.choice(["web", "web", "app", "Web", ""]),
            "note": rng.choice([None, None, "late arrival", " "]),
        }
        row = {
            column: None if rng.random() < 0.03 else value
            for column, value in row.items()
        }
        rows += [dict(row) for _ in range(rng.choice([1] * 20 + [2, 4]))]
    rng.shuffle(rows)
    return rows


def _format_noisy_date(rng: random.Random, day: date) -> str | None:
    unpadded = f"{day.year}-{day.month}-{day.day}"
    noisy_variants = [
        unpadded,
        f" {day} ",
        f"{day} 14:00:00",
        f"\t{unpadded}x",
        rng.choice(_BAD_DATES),
    ]
    return rng.choice(noisy_variants) if rng.random() < 0.12 else str(day)


def _generate_hotel_payloads(rng: random.Random) -> list:
    payloads: list = list(_BAD_PAYLOADS)
    for hotel_id in [*range(1, 42), *rng.choices(range(1, 42), k=25), *[3] * 70]:
        lat, lng, _ = rng.choice(_LOCATIONS)
        lat += rng.choice([0, 0.003, 0.006, 0.02])
        lng += rng.choice([0, 0.004, 0.02, 0.9])
        cell = geohash(lat, lng)
        payload = {
            "Id": rng.choice(
                [str(hotel_id)] * 8
                + [hotel_id, f" +{hotel_id} ", f"{hotel_id}.0", "9" * 20]
            ),
            "Name": rng.choice(
                [f"Hotel {hotel_id}", f"Hotel {hotel_id}", rng.choice(_HOTEL_NAMES)]
            ),
            "Country": rng.choice(["North", "South", None]),
            "City": rng.choice(["Port", "port", None]),
            "Address": rng.choice(["{} High St", " {} HIGH ST", ""]).format(
                rng.randrange(12)
            ),
            "Latitude": rng.choice([str(lat)] * 9 + ["NA", "90", "NaN"]),
            "Longitude": rng.choice([str(lng)] * 9 + [str(lng + 360), None, "1d"]),
            "Geohash": rng.choice([cell] * 12 + [cell.upper(), cell + "0", None]),
        }
        payloads += [payload] * rng.choice([1] * 9 + [2])
    return [*payloads, {"id": "44", "name": "lower-case keys"}]


def _generate_readings(rng: random.Random) -> Rows:
    rows = []
    for lat, lng, base_celsius in _LOCATIONS:
        for lat_offset, lng_offset in [(0, 0), (0.01, 0.005), (-0.2, 0), (0, -0.4)]:
            for day in (FIRST_DAY + timedelta(days=offset) for offset in range(-5, 60)):
                row = make_reading(
                    lat + lat_offset,
                    lng + lng_offset,
                    str(day),
                    base_celsius + rng.randrange(-24, 25) / 4,
                )
                row["wthr_date"] = _format_noisy_date(rng, day)
                if rng.random() < 0.12:
                    column = rng.choice(["lat", "lng", "avg_tmpr_c", "avg_tmpr_f"])
                    row[column] = rng.choice(
                        [None, math.nan, math.inf, -math.inf, 99.0, lng + 360]
                    )
                if rng.random() < 0.04:
                    row[rng.choice(list(_DATE_PARTITION_FIELDS))] = rng.choice(
                        [None, "x", "8", "08.0"]
                    )
                rows += [row] * rng.choice([0, 0, 1, 1, 1, 1, 2])
    return rows


def _generate_weather_payloads(rng: random.Random, readings: Rows) -> list:
    payloads: list = list(_BAD_PAYLOADS)
    for row in rng.sample(readings, len(readings) // 2):
        payload = {
            column: (
                "n/a"
                if isinstance(value, float) and not math.isfinite(value)
                else value
            )
            for column, value in row.items()
        }
        has_coordinates = all(
            isinstance(payload[column], int | float) for column in ("lat", "lng")
        )
        cell = geohash(payload["lat"], payload["lng"]) if has_coordinates else None
        supplied_geohash = rng.choice([cell] * 9 + ["U09T", None])
        payloads.append({**payload, "geohash": supplied_geohash, "extra": [1]})
    return payloads


def _generate_out_of_order_records(
    rng: random.Random, payloads: list, topic: str
) -> Rows:
    """Generate records with timestamps that contain ties and do not follow offset order."""
    rng.shuffle(payloads)
    rows = records(payloads, topic)
    for row in rows:
        row["msg_partition"] = rng.randrange(3)
        row["msg_time"] = _START_TIME + timedelta(days=rng.randrange(100))
    return rows
