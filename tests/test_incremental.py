from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayweave import Config
from stayweave.incremental import deliveries
from stayweave.incremental.daily_weather import DailyWeatherTable
from stayweave.incremental.hotel_history import HotelHistory
from stayweave.plans import incremental_sql
from stayweave.plans.incremental import refresh_cleaned_bookings, upsert_late_bookings
from stayweave.plans.inputs import Inputs
from stayweave.sources.stored import KeyedTable
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.tables import make_reading, records, write_table, write_tables

REFRESHED_COLUMNS = ["id", "hotel_id", "srch_ci", "srch_co", "Name", "year"]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_upsert_resumes_after_crash_and_is_idempotent(spark, untidy_folder, tmp_path):
    config = replace(Config.for_folder(untidy_folder), output_root=str(tmp_path))
    inputs = Inputs(spark, config)
    table = deliveries.booking_table(spark, inputs.output("stored_bookings"))
    deliveries.store_first_delivery(table, inputs.raw_bookings())
    deliveries.upsert_deliveries(
        table, inputs.late_bookings().where("delivery_no <= 2")
    )
    (tmp_path / "stored_bookings/changes/0000000002/_SUCCESS").unlink()
    committed_mtimes = get_parquet_mtimes(
        tmp_path / "stored_bookings/changes/0000000001"
    )

    upsert_late_bookings(spark, config)
    mtimes = get_parquet_mtimes(tmp_path)
    result = upsert_late_bookings(spark, config)

    assert_matches_sql(result, untidy_folder, incremental_sql.UPSERT_LATE_BOOKINGS)
    assert (
        committed_mtimes.items() <= mtimes.items()
        and get_parquet_mtimes(tmp_path) == mtimes
    )


def test_upsert_handles_partial_and_out_of_order_deliveries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", bookings=[{"id": key} for key in (1, 2, 3)]
    )
    config = replace(Config.for_folder(data_dir), output_root=str(tmp_path / "out"))
    batches = [
        [(1, 1), (None, 1)],
        [(1, 1), (4, 1), (None, 1)],
        [(2, 3), (2, 3)],
        [(1, 2), (2, 2), (None, 2), (3, 1), (3, 3)],
        [],
    ]
    for index, batch in enumerate(batches):
        rows = [
            {"id": key, "delivery_no": seq, "note": f"file {index}"}
            for key, seq in batch
        ]
        path = Path(data_dir, f"late_bookings.parquet/new {index}.parquet")
        write_table(path, "late_bookings", rows)
        result = upsert_late_bookings(spark, config)
        assert_matches_sql(result, data_dir, incremental_sql.UPSERT_LATE_BOOKINGS)
    assert_rows_equal(
        result.select("id", "delivery_no"),
        [(1, 2), (2, 3), (2, 3), (3, 3), (4, 1), (None, 1), (None, 1), (None, 2)],
    )


class TestRefresh:
    @pytest.fixture
    def small(self, tmp_path):
        def booking(booking_id, hotel_id, day, **more):
            return {
                "id": booking_id,
                "hotel_id": hotel_id,
                "srch_ci": day,
                "srch_co": day,
                **more,
            }

        return write_tables(
            tmp_path / "data",
            hotel_messages=records(
                {"Id": str(n), "Name": f"Hotel {n}"} for n in range(1, 5)
            ),
            bookings=[
                *(booking(100 + n, 1, "2022-05-01") for n in range(20)),
                booking(1, 2, "2024-05-01"),
                booking(2, 2, "2024-05-05"),
                booking(3, 3, "2024-06-01"),
                booking(4, 3, "2031-06-01"),
                booking(5, 4, "2023-01-01"),
            ],
            late_bookings=[
                # The first row closes hotel 2's check-in gap, the second creates one for hotel 3,
                # and the third reassigns hotel 4's only booking to an unpublished hotel.
                booking(6, 2, "2024-05-03", delivery_no=1),
                booking(7, 3, "2024-06-10", delivery_no=1),
                booking(5, 9, "2023-01-01", delivery_no=2),
            ],
        )

    @staticmethod
    def before_deliveries(spark, data_dir, tmp_path):
        inputs = Inputs(spark, data_dir)
        table = deliveries.booking_table(spark, str(tmp_path / "stored"))
        deliveries.store_first_delivery(table, inputs.raw_bookings())
        cleaned_table = deliveries.CleanedBookingsTable(
            spark, str(tmp_path / "cleaned")
        )
        cleaned_table.refresh(table, inputs.listings())
        return inputs, table, cleaned_table

    def test_rewrites_only_changed_partitions_and_drops_empty_ones(
        self, spark, small, tmp_path
    ):
        inputs, table, cleaned_table = self.before_deliveries(spark, small, tmp_path)
        mtimes = get_parquet_mtimes(tmp_path / "cleaned/year=2022")
        deliveries.upsert_deliveries(table, inputs.late_bookings())
        result = cleaned_table.refresh(table, inputs.listings()).select(
            *REFRESHED_COLUMNS
        )

        assert_matches_sql(result, small, incremental_sql.REFRESH_CLEANED_BOOKINGS)
        partitions = sorted(path.name for path in (tmp_path / "cleaned").glob("year=*"))
        assert partitions == ["year=2022", "year=2024"]
        assert get_parquet_mtimes(tmp_path / "cleaned/year=2022") == mtimes

    def test_recovers_from_interrupted_refresh(
        self, spark, small, tmp_path, monkeypatch
    ):
        inputs, table, cleaned_table = self.before_deliveries(spark, small, tmp_path)
        deliveries.upsert_deliveries(table, inputs.late_bookings())
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(deliveries, "replace_years", stop)
            cleaned_table.refresh(table, inputs.listings())
        for path in get_parquet_mtimes(tmp_path / "cleaned/year=2022"):
            path.unlink()

        result = cleaned_table.refresh(table, inputs.listings()).select(
            *REFRESHED_COLUMNS
        )
        assert_matches_sql(result, small, incremental_sql.REFRESH_CLEANED_BOOKINGS)

    def test_restores_files_deleted_after_successful_refresh(
        self, spark, small, tmp_path
    ):
        inputs, table, cleaned_table = self.before_deliveries(spark, small, tmp_path)
        for path in get_parquet_mtimes(tmp_path / "cleaned/year=2022"):
            path.unlink()
        deliveries.upsert_deliveries(table, inputs.late_bookings())

        result = cleaned_table.refresh(table, inputs.listings()).select(
            *REFRESHED_COLUMNS
        )
        assert_matches_sql(result, small, incremental_sql.REFRESH_CLEANED_BOOKINGS)

    @pytest.mark.parametrize("patch_up_to", [0, 1])
    def test_applies_hotel_topic_updates(self, spark, small, tmp_path, patch_up_to):
        inputs, table, cleaned_table = self.before_deliveries(spark, small, tmp_path)
        deliveries.upsert_deliveries(table, inputs.late_bookings())
        cleaned_table.patch_up_to = patch_up_to
        cleaned_table.refresh(table, inputs.listings())
        published = (9, "Hotel 9")
        renamed = (2, "Other")
        republished = (2, "Hotel 2")
        for index, (hotel_id, name) in enumerate([published, renamed, republished]):
            message = records([{"Id": str(hotel_id), "Name": name}])[0] | {
                "msg_offset": 9 + index
            }
            path = Path(small, f"hotel_messages.parquet/new-{index}.parquet")
            write_table(path, "hotel_messages", [message])
            new_inputs = Inputs(spark, small)
            result = cleaned_table.refresh(table, new_inputs.listings()).select(
                *REFRESHED_COLUMNS
            )
            assert_matches_sql(result, small, incremental_sql.REFRESH_CLEANED_BOOKINGS)
        assert result.where("hotel_id = 2").count() == 9

    def test_idle_band_change_triggers_full_refresh(self, spark, small, tmp_path):
        config = replace(Config.for_folder(small), output_root=str(tmp_path / "out"))
        assert refresh_cleaned_bookings(spark, config).where("hotel_id = 3").isEmpty()
        narrow_band_df = refresh_cleaned_bookings(
            spark, replace(config, idle_band=(2, 5))
        )
        assert_rows_equal(narrow_band_df.groupBy("hotel_id").count(), [(1, 20), (3, 3)])

    def test_incremental_refreshes_match_full_refresh(
        self, spark, untidy_folder, tmp_path
    ):
        inputs, table, cleaned_table = self.before_deliveries(
            spark, untidy_folder, tmp_path
        )
        cleaned_table.patch_up_to = 1
        for max_delivery_no in (1, 5):
            delivered_df = inputs.late_bookings().where(
                F.col("delivery_no") <= max_delivery_no
            )
            deliveries.upsert_deliveries(table, delivered_df)
            incremental_df = cleaned_table.refresh(table, inputs.listings())
        rebuilt_table = deliveries.CleanedBookingsTable(spark, str(tmp_path / "anew"))
        assert_rows_equal(
            incremental_df, rebuilt_table.refresh(table, inputs.listings()).collect()
        )


class TestHotelHistory:
    def test_merge_handles_late_and_duplicate_messages(
        self, spark, untidy_folder, tmp_path
    ):
        listings = Inputs(spark, untidy_folder).listings()
        history = HotelHistory(spark, str(tmp_path))
        history.merge(listings.where(F.col("msg_offset") % 3 == 0))
        history.merge(listings.where(F.col("msg_offset") % 3 != 1))
        history.merge(listings)
        mtimes = get_parquet_mtimes(tmp_path)
        history.merge(listings)
        assert get_parquet_mtimes(tmp_path) == mtimes
        assert_matches_sql(history.read(), untidy_folder, incremental_sql.HOTEL_HISTORY)

    def test_late_update_between_duplicates_splits_version(
        self, spark, tmp_path, monkeypatch
    ):
        messages = records({"Id": "1", "Name": name} for name in ("Old", "New", "Old"))
        listings = Inputs(
            spark, write_tables(tmp_path / "data", hotel_messages=messages)
        ).listings()
        history = HotelHistory(spark, str(tmp_path / "history"))
        history.merge(listings.where("Name = 'Old'"))
        assert_rows_equal(history.read().select("version", "Name"), [(1, "Old")])

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(KeyedTable, "upsert", stop)
            history.merge(listings)
        history.merge(listings)
        assert_rows_equal(
            history.read().select("version", "Name"),
            [(1, "Old"), (2, "New"), (3, "Old")],
        )


def test_weather_files_are_merged_exactly_once(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "weather files"
    table = DailyWeatherTable(spark, str(tmp_path / "daily"))
    first_batch = [
        make_reading(0, 0, "2024-01-01", 1),
        make_reading(0, 0, "2024-01-02", 2),
    ] * 2
    write_table(data_dir / "a.parquet", "weather", first_batch)
    table.merge(str(data_dir))

    second_batch = [
        make_reading(0, 0, "2024-01-02", 8),
        make_reading(0, 0, "2024-01-03", 3),
    ]
    write_table(data_dir / "b.parquet", "weather_v2", second_batch)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", stop)
        table.merge(str(data_dir))
    for _ in range(2):
        table.merge(str(data_dir))
    assert_rows_equal(
        table.read().select(
            F.dayofmonth("wthr_date"), "readings", "avg_tmpr_c", "change"
        ),
        [(1, 2, 1.0, "unchanged"), (2, 3, 4.0, "updated"), (3, 1, 3.0, "inserted")],
    )
