from pathlib import Path
from types import SimpleNamespace

import pytest

from stayweave import Files, workspace
from stayweave.sources import folders, sinks
from stayweave.sources.files import (
    AVRO_FORMAT,
    WEATHER_COLUMNS,
    read_files,
    read_weather,
)
from stayweave.sources.sinks import (
    read_by_year,
    read_csv,
    replace_years,
    write_by_year,
    write_csv,
)
from stayweave.sources.stored import Journal, KeyedTable
from tests.comparing import assert_rows_equal


def test_avro_round_trip_preserves_schema_and_values(spark, untidy_folder, tmp_path):
    bookings = spark.read.parquet(f"{untidy_folder}/bookings.parquet")
    bookings.write.format(AVRO_FORMAT).save(str(tmp_path / "avro"))
    avro_df = read_files(spark, Files(str(tmp_path / "avro"), "avro"))
    assert avro_df.dtypes == bookings.dtypes
    assert_rows_equal(avro_df, bookings.collect())


def test_read_weather_preserves_zero_padded_partitions_and_extra_columns(
    spark, tmp_path
):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "lat double, lng double, wind double")
    df.write.parquet(str(tmp_path / "year=2024/month=01/day=05"))
    weather = read_weather(spark, str(tmp_path))
    assert weather.dtypes == [*WEATHER_COLUMNS.items(), ("wind", "double")]
    assert_rows_equal(
        weather, [(2.0, 1.0, None, None, None, "2024", "01", "05", None, 3.0)]
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "back\\slash,",
        "end\\",
        "#1",
        "旅館",
    ]
    report = spark.createDataFrame(
        [(name, 1) for name in names], "name string, stays int"
    )
    write_csv(report, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), report.schema), report.collect())


def test_replace_years_overwrites_and_drops_only_target_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "id int, year string")

    write_by_year(make_df((1, "2023"), (2, "2024"), (3, "2025")), str(tmp_path))
    original_files = sorted((tmp_path / "year=2023").iterdir())
    replace_years(make_df((4, "2024")), str(tmp_path), emptied_years=["2025"])
    assert_rows_equal(read_by_year(spark, str(tmp_path)), [(1, "2023"), (4, "2024")])
    assert sorted((tmp_path / "year=2023").iterdir()) == original_files
    assert not (tmp_path / "year=2025").exists()


def test_write_by_year_compacts_only_partitions_with_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "_TINY_FILE_BYTES", 5_000)
    year_expr = "CASE WHEN id % 2000 = 0 THEN '0024' WHEN id % 2000 = 1 THEN 'n/a' ELSE '2024' END"
    df = spark.range(40_000, numPartitions=20).selectExpr("id", f"{year_expr} AS year")
    assert_rows_equal(write_by_year(df, str(tmp_path)), df.collect())
    file_counts = {
        year_dir.name: len(list(year_dir.glob("*.parquet")))
        for year_dir in tmp_path.glob("year=*")
    }
    assert file_counts == {"year=0024": 1, "year=n%2Fa": 1, "year=2024": 20}


class TestStoppedYearWriters:
    class Stop(Exception):
        pass

    @pytest.fixture
    def rows(self, spark):
        """Return two years of rows, each spread over enough files to trigger compaction."""
        return spark.range(400, numPartitions=20).selectExpr(
            "id", "string(2023 + id % 2) AS year"
        )

    def stop_at(self, step, write_fn):
        def raise_stop(*_):
            raise self.Stop

        with pytest.MonkeyPatch.context() as patch, pytest.raises(self.Stop):
            patch.setattr(step, raise_stop)
            write_fn()

    @pytest.mark.parametrize(
        "step", ["sinks._gather_scattered_years", "folders.write_text"]
    )
    def test_success_marker_is_written_last(self, spark, tmp_path, rows, step):
        path = str(tmp_path)
        write_by_year(rows.limit(1), path)
        self.stop_at(f"stayweave.sources.{step}", lambda: write_by_year(rows, path))
        assert any(tmp_path.glob("year=*")) and not any(tmp_path.rglob("_SUCCESS"))
        with pytest.raises(OSError, match="incomplete"):
            sinks.read_validated_years(spark, path)

        write_by_year(rows, path)
        assert (tmp_path / "_SUCCESS").exists()
        assert_rows_equal(sinks.read_validated_years(spark, path), rows.collect())

    def test_interrupted_overwrite_invalidates_success_marker(
        self, spark, tmp_path, rows
    ):
        path = str(tmp_path)
        subset_df = rows.where("year = '2023' AND id < 10")
        write_by_year(rows, path)
        step = "stayweave.sources.sinks._empty_year"
        self.stop_at(step, lambda: replace_years(subset_df, path, ["2024"]))
        assert not sinks.is_complete(spark, path)

        replace_years(subset_df, path, ["2024"])
        assert_rows_equal(sinks.read_validated_years(spark, path), subset_df.collect())

    def test_detects_interrupted_overwrite_with_unchanged_file_size(
        self, spark, tmp_path, settings
    ):
        def make_booking_df(booking_id, year):
            return spark.range(booking_id, booking_id + 1, 1, 1).selectExpr(
                "id", f"'{year}' AS year"
            )

        settings({"spark.sql.parquet.compression.codec": "uncompressed"})
        path = str(tmp_path)
        write_by_year(make_booking_df(1, 2023).union(make_booking_df(2, 2024)), path)
        original_stats = folders.get_file_count_and_size(spark, f"{path}/year=2023")
        step = "stayweave.sources.sinks._empty_year"
        self.stop_at(
            step, lambda: replace_years(make_booking_df(2, 2023), path, ["2024"])
        )
        assert (
            folders.get_file_count_and_size(spark, f"{path}/year=2023")
            == original_stats
        )
        assert not sinks.is_complete(spark, path)

    @pytest.mark.parametrize("lost", ["year=2024/*.parquet", "_SUCCESS"])
    def test_replace_years_raises_when_another_partition_fails_validation(
        self, spark, tmp_path, rows, lost
    ):
        path = str(tmp_path)
        write_by_year(rows, path)
        next(tmp_path.glob(lost)).unlink()
        with pytest.raises(OSError, match="written: 2024$"):
            replace_years(rows.where("year = '2023'"), path)
        assert not sinks.is_complete(spark, path)

        replace_years(rows, path)
        assert_rows_equal(sinks.read_validated_years(spark, path), rows.collect())

    def test_replace_years_accepts_native_spark_success_marker(
        self, spark, tmp_path, rows
    ):
        path = str(tmp_path / "years")
        rows.write.partitionBy("year").parquet(path)
        replace_years(rows.where("id = 0"), path)
        expected = rows.where("id = 0 OR year = '2024'").collect()
        assert_rows_equal(sinks.read_validated_years(spark, path), expected)

    def test_validation_detects_missing_file_and_accepts_empty_output(
        self, spark, tmp_path, rows
    ):
        path = str(tmp_path)
        write_by_year(rows, path)
        next(tmp_path.glob("year=2024/*.parquet")).unlink()
        assert not sinks.is_complete(spark, path)

        write_by_year(rows.limit(0), path)
        assert_rows_equal(sinks.read_validated_years(spark, path, rows.schema), [])


class TestStoredTables:
    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(
            list(values), "key int, value string"
        )

    def test_append_skips_committed_version(self, spark, tmp_path, rows):
        table = Journal(spark, str(tmp_path))
        table.append(rows((1, "first")), 0)
        table.append(rows((1, "repeat")), 0)
        assert_rows_equal(table.read(), [(1, "first")])

    def test_uncommitted_version_is_ignored_and_overwritten_on_retry(
        self, spark, tmp_path, rows
    ):
        interrupted_table = Journal(spark, str(tmp_path))
        interrupted_table.append(rows((1, "kept")), 0)
        interrupted_table.append(rows((2, "torn")), 1)
        (Path(interrupted_table.folder(1)) / "_SUCCESS").unlink()

        reopened_table = Journal(spark, str(tmp_path))
        assert_rows_equal(reopened_table.read(), [(1, "kept")])
        reopened_table.append(rows((2, "whole")), 1)
        assert_rows_equal(reopened_table.read(), [(1, "kept"), (2, "whole")])

    @pytest.mark.parametrize("snapshot_every", [2, 32])
    def test_upsert_keeps_latest_version_per_key(
        self, spark, tmp_path, rows, snapshot_every
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=snapshot_every)
        table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")), 0)
        table.upsert(
            rows((1, "f"), (None, "g"), (2, "gone")), 1, keep="value != 'gone'"
        )
        table.upsert(rows((4, "h"), (4, "h")), 5, removed=rows((3, None), (4, None)))
        assert_rows_equal(table.read(), [(1, "f"), (None, "g"), (4, "h"), (4, "h")])
        assert_rows_equal(table.read(as_of=4), [(1, "f"), (None, "g"), (3, "d")])
        with pytest.raises(ValueError, match="too late"):
            table.upsert(rows((1, "old")), 3)

    def test_read_raises_for_missing_table(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            KeyedTable(spark, str(tmp_path), ["key"]).read()


class TestScratchFolder:
    @staticmethod
    def session(master, checkpoint_dir):
        """Return a stub session, since the test SparkSession cannot simulate a cluster."""
        context = type(
            "Context", (), {"master": master, "getCheckpointDir": lambda self: None}
        )()
        return SimpleNamespace(
            sparkContext=context, conf={workspace.CHECKPOINT_DIR_KEY: checkpoint_dir}
        )

    def test_scratch_path_is_under_checkpoint_dir(self):
        path = workspace.new_scratch_path(
            self.session("yarn", "hdfs:///shared/"), "table"
        )
        assert path.startswith("hdfs:///shared/stayweave-")

    def test_cluster_requires_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_run_folder(self.session("yarn", None))

    def test_cleanup_deletes_only_tables_created_in_context(self, spark):
        existing_df = workspace.materialize(spark.range(3))
        with workspace.short_lived_tables(spark):
            files = workspace.materialize(spark.range(3)).inputFiles()
        assert files and not any(folders.exists(spark, file) for file in files)
        assert existing_df.count() == 3

    def test_delete_materialized_accepts_only_scratch_tables(
        self, spark, untidy_folder
    ):
        materialized_df = workspace.materialize(spark.range(3))
        files = materialized_df.inputFiles()
        workspace.delete_materialized(materialized_df)
        assert files and not any(folders.exists(spark, file) for file in files)
        with pytest.raises(KeyError):
            workspace.delete_materialized(
                spark.read.parquet(f"{untidy_folder}/bookings.parquet")
            )

    def test_delete_run_folder_preserves_parent_folder(self, spark):
        workspace.materialize(spark.range(3))
        run_folder = Path(workspace.get_run_folder(spark).removeprefix("file:"))
        assert run_folder.exists()
        workspace.delete_run_folder(spark)
        assert not run_folder.exists() and run_folder.parent.exists()
