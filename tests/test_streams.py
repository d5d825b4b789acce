"""Check that streaming results do not depend on batching, arrival order or restarts."""

import os
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from stayweave import Config
from stayweave.plans import streams
from stayweave.plans.catalog import PLANS, get_plan_sql
from stayweave.plans.inputs import Inputs
from stayweave.sources.stored import Journal
from stayweave.streaming import bookings, runner
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.tables import records, generate_dirty_tables, write_table, write_tables

STREAMED_TABLES = {
    "stream_hotel_directory": ["hotel_messages"],
    "stream_daily_cell_weather": ["weather_messages"],
    "stream_check_in_weather": ["bookings", "weather_messages"],
}
STREAMS = [name for name, plan in PLANS.items() if plan.__module__ == streams.__name__]


class IncrementalDataset:
    """A test dataset that receives new files between runs of a streaming query."""

    def __init__(self, folder, **static_tables):
        self.folder = folder / "data"
        self.output = folder / "out"
        write_tables(self.folder, **static_tables)
        self.config = replace(
            Config.for_folder(str(self.folder)), output_root=str(self.output)
        )
        self.delivered = 0

    def deliver(self, table, rows, age=timedelta()):
        self.delivered += 1
        path = self.folder / f"{table}.parquet" / f"delivery-{self.delivered}.parquet"
        write_table(path, table, rows)
        mtime = time.time() - age.total_seconds()
        os.utime(path, (mtime, mtime))

    def forget_last_commit(self):
        """Delete the last commit log entry to simulate a crash between batch write and commit."""
        commits_dir = next(self.output.glob("*/_checkpoint/commits"))
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_replays_and_late_files_do_not_change_the_result(
    spark, tmp_path, name
):
    tables = generate_dirty_tables(seed=1)
    streamed_tables = STREAMED_TABLES.get(name, ["bookings"])
    static_tables = {
        table: rows for table, rows in tables.items() if table not in streamed_tables
    }
    dataset = IncrementalDataset(tmp_path, **static_tables)
    for run_index, age in enumerate([timedelta(), timedelta(days=60), timedelta()]):
        for table in streamed_tables:
            dataset.deliver(table, tables[table][run_index::3], age)
        result = PLANS[name](spark, dataset.config)
        if run_index == 1:
            dataset.forget_last_commit()
    assert_matches_sql(result, dataset.folder, get_plan_sql(PLANS[name]))


def test_single_run_processes_multiple_micro_batches(spark, tmp_path):
    dataset = IncrementalDataset(tmp_path)
    for booking_id in (1, 2, 1):
        dataset.deliver("bookings", [{"id": booking_id}, {}])
    rate_limited_source = replace(
        dataset.config.bookings, options={"maxFilesPerTrigger": "1"}
    )
    result = streams.stream_distinct_bookings(
        spark, replace(dataset.config, bookings=rate_limited_source)
    )
    assert_rows_equal(result.select("id"), [(1,), (2,), (None,)])
    assert len(Journal(spark, f"{dataset.output}/distinct_bookings").versions()) == 4


@pytest.fixture
def rows_reread(spark, monkeypatch):
    """Track the total row count of the stored Parquet files opened by each micro-batch."""
    row_counts_by_batch = Counter()
    original_read = DataFrameReader.parquet

    def read_spy(reader, *paths):
        df = original_read(reader, *paths)
        batch_id = spark.sparkContext.getLocalProperty("streaming.sql.batchId")
        files = (unquote(urlparse(file).path) for file in df.inputFiles())
        row_counts_by_batch[batch_id] += sum(
            pq.read_metadata(file).num_rows for file in files
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_spy)
    return row_counts_by_batch


@pytest.mark.parametrize(
    "name",
    ["stream_distinct_bookings", "stream_check_in_weather", "stream_guest_sessions"],
)
def test_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, settings, rows_reread, name
):
    def make_booking(booking_id, day):
        booked_at = datetime(2024, 1, 1, 12) + timedelta(days=day)
        fields = {
            "user_id": booking_id % 50,
            "booked_at": booked_at,
            "srch_ci": str(booked_at.date()),
        }
        return {"id": booking_id, "hotel_id": 1, **fields}

    settings({"spark.sql.shuffle.partitions": 2})
    weather = {"geohash": "u09t", "wthr_date": "2024-01-01", "avg_tmpr_c": 1.0}
    dataset = IncrementalDataset(
        tmp_path,
        hotel_messages=records([{"Id": "1", "Geohash": "u09t"}]),
        weather_messages=records([weather]),
    )
    for day in range(20):
        rows = [make_booking(200 * day + offset, day) for offset in range(200)]
        dataset.deliver(
            "bookings", [*rows, make_booking(0, 0)], age=timedelta(hours=-1 - day)
        )
    rate_limited_source = replace(
        dataset.config.bookings, options={"maxFilesPerTrigger": "1"}
    )
    result = PLANS[name](spark, replace(dataset.config, bookings=rate_limited_source))

    assert next(dataset.output.glob("*/_checkpoint/commits/20"))
    assert rows_reread["20"] <= 1.2 * rows_reread["4"]
    assert (rows_reread["4"] > 0) == (name == "stream_guest_sessions")
    assert_matches_sql(result, dataset.folder, get_plan_sql(PLANS[name]))


def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    dataset = IncrementalDataset(tmp_path, bookings=[{}])
    default_session = spark.newSession()
    configured_session = spark.newSession()
    streams.stream_distinct_bookings(default_session, dataset.config)
    assert (
        "RocksDBStateStore"
        in next(dataset.output.glob("*/_checkpoint/offsets/0")).read_text()
    )

    on_heap_provider = configured_session.conf.get(conf_key)
    configured_session.conf.set(conf_key, on_heap_provider)
    runner.enable_rocksdb_state_store(configured_session)
    assert (
        configured_session.conf.get(conf_key)
        == on_heap_provider
        != default_session.conf.get(conf_key)
    )


def test_skewed_join_key_is_distributed_across_tasks(spark, tmp_path):
    weather = {"geohash": "u09t", "wthr_date": "2024-01-01", "avg_tmpr_c": 1.0}
    dataset = IncrementalDataset(
        tmp_path,
        bookings=[
            {"id": booking_id, "hotel_id": 1, "srch_ci": "2024-01-01"}
            for booking_id in range(3000)
        ],
        hotel_messages=records([{"Id": "1", "Geohash": "u09t"}]),
        weather_messages=records([weather]),
    )
    files = streams.stream_check_in_weather(spark, dataset.config).inputFiles()
    rows_per_task = [
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
    ]
    assert sum(rows_per_task) == 3000 and max(rows_per_task) < 1100


def test_only_initially_hot_cells_are_salted(spark, tmp_path, monkeypatch):
    def make_bookings(hotel_id, booking_ids):
        return [
            {"id": booking_id, "hotel_id": hotel_id, "srch_ci": "2024-01-01"}
            for booking_id in booking_ids
        ]

    monkeypatch.setattr(bookings, "_TELLING_BOOKINGS", 1000, raising=False)
    cells = {"1": "u09t", "2": "u09w"}
    weather = [
        {"geohash": c, "wthr_date": "2024-01-01", "avg_tmpr_c": 1.0}
        for c in cells.values()
    ]
    readings = records(weather * 2)
    dataset = IncrementalDataset(
        tmp_path,
        hotel_messages=records(
            {"Id": hotel_id, "Geohash": cell} for hotel_id, cell in cells.items()
        ),
    )
    dataset.deliver("bookings", make_bookings(1, range(3000)))
    dataset.deliver("weather_messages", readings[:2])
    files = streams.stream_check_in_weather(spark, dataset.config).inputFiles()
    assert (
        max(pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files)
        < 1100
    )

    # The second cell is now equally hot, but its stored reading is only in the first salt bucket.
    dataset.deliver("bookings", make_bookings(2, range(3000, 6000)))
    dataset.deliver("weather_messages", readings[2:])
    result = streams.stream_check_in_weather(spark, dataset.config)
    assert_matches_sql(
        result, dataset.folder, get_plan_sql(streams.stream_check_in_weather)
    )
    assert result.count() == 12_000
    state_reader = spark.read.format("statestore").option("joinSide", "right")
    state_df = state_reader.load(f"{dataset.output}/check_in_weather/_checkpoint")
    assert_rows_equal(
        state_df.groupBy("value.geohash").count(), [("u09t", 2 * 16), ("u09w", 2)]
    )


def test_stream_with_small_initial_input_keeps_all_salt_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bookings, "_TELLING_BOOKINGS", 1000, raising=False)
    weather = {"geohash": "u09t", "wthr_date": "2024-01-01", "avg_tmpr_c": 1.0}
    dataset = IncrementalDataset(
        tmp_path,
        hotel_messages=records(
            [{"Id": "1", "Geohash": "u09t"}, {"Id": "2", "Geohash": "u09w"}]
        ),
    )
    dataset.deliver(
        "bookings",
        [{"id": n, "hotel_id": 1, "srch_ci": "2024-01-01"} for n in range(20)],
    )
    assert streams.stream_check_in_weather(spark, dataset.config).count() == 0
    dataset.deliver("bookings", [{"id": n, "hotel_id": 2} for n in range(100_000)])
    dataset.deliver("weather_messages", records([weather]))
    assert streams.stream_check_in_weather(spark, dataset.config).count() == 20


def test_late_event_merges_multi_day_sessions(spark, tmp_path):
    start = datetime(2024, 1, 1)
    dataset = IncrementalDataset(tmp_path)
    rows = [
        {"user_id": 1, "booked_at": start + timedelta(minutes=30 * n)}
        for n in range(600)
    ]
    dataset.deliver("bookings", rows[:300] + rows[301:])
    assert streams.stream_guest_sessions(spark, dataset.config).count() == 2
    dataset.deliver("bookings", [rows[300]])
    assert_rows_equal(
        streams.stream_guest_sessions(spark, dataset.config).select("bookings"),
        [(600,)],
    )


def test_processing_time_trigger_keeps_query_active(spark, tmp_path):
    dataset = IncrementalDataset(tmp_path)
    table = Journal(spark, str(tmp_path / "table"))
    writer = bookings.append_deduplicated(
        Inputs(spark, dataset.config).booking_stream(), table
    )
    query = runner.start(writer, table.path, "100 milliseconds")
    try:
        query.processAllAvailable()
        write_table(tmp_path / "new.parquet", "bookings", [{"id": 1}])
        (tmp_path / "new.parquet").replace(
            dataset.folder / "bookings.parquet" / "new.parquet"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(table.read().select("id"), [(1,)])


def test_invalid_hotel_is_retracted_when_booking_gaps_are_filled(spark, tmp_path):
    dataset = IncrementalDataset(tmp_path)
    steps = [
        (["01", "11"], [(1, 1, 10)]),
        (["05"], [(1, 2, 6)]),
        (["03", "07", "09"], []),
    ]
    for days, expected in steps:
        dataset.deliver(
            "bookings", [{"hotel_id": 1, "srch_ci": f"2024-01-{day}"} for day in days]
        )
        assert_rows_equal(
            streams.stream_invalid_hotels(spark, dataset.config), expected
        )


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_booking(offset_minutes, hotel_id):
        booked_at = datetime(2024, 1, 1) + timedelta(minutes=offset_minutes)
        return {"user_id": 1, "hotel_id": hotel_id, "booked_at": booked_at}

    dataset = IncrementalDataset(tmp_path)
    dataset.deliver(
        "bookings",
        [
            make_booking(0, 1),
            make_booking(20, 2),
            make_booking(80, 1),
            make_booking(111, 3),
        ],
    )
    assert streams.stream_guest_sessions(spark, dataset.config).count() == 3
    dataset.deliver("bookings", [{"id": 1}])
    assert streams.stream_guest_sessions(spark, dataset.config).count() == 3
    dataset.deliver("bookings", [make_booking(50, None)])
    sessions = streams.stream_guest_sessions(spark, dataset.config)
    assert_rows_equal(sessions.select("bookings", "hotels"), [(4, 2), (1, 1)])


def test_out_of_order_message_does_not_overwrite_newer_record(spark, tmp_path):
    older, newer = records({"Id": "1", "Name": name} for name in ("Old", "New"))
    dataset = IncrementalDataset(tmp_path)
    for message in (newer, older):
        dataset.deliver("hotel_messages", [message])
        directory = streams.stream_hotel_directory(spark, dataset.config)
    assert_rows_equal(directory.select("Name", "messages"), [("New", 2)])
