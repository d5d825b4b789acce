"""End-to-end tests of the two main jobs, using a dataset small enough to verify by hand."""

import csv
import json
import os
import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stayweave import Config, Files, Topic
from stayweave.cli import describe_plans, parse_arguments, run_job
from stayweave.plans import quality
from stayweave.plans.catalog import PLANS
from stayweave.plans.cleaning import clean_bookings
from stayweave.plans.statistics import booking_temperatures, stay_statistics
from stayweave.sources.files import AVRO_FORMAT
from stayweave.workspace import get_run_folder
from tests.comparing import assert_rows_equal
from tests.tables import make_reading, records, write_table

REPO_ROOT = Path(__file__).parent.parent

HOTELS = [
    {"Id": "10", "Name": "Alpha", "City": "Paris", "Geohash": "u09t"},
    {"Id": "20", "Name": "Alpha", "City": "London", "Geohash": "gcpv"},
    {"Id": "30", "Name": "Cold", "City": "Skagen", "Geohash": "u4pr"},
    {"Id": "40", "Name": "NoWeather", "City": "Sydney", "Geohash": "r3gx"},
    {"Id": "50", "Name": "Twice", "City": "Paris", "Geohash": "u09t"},
    {"Id": "50", "Name": "Twice", "City": "Paris", "Geohash": "u09t"},
    b"oops",
]

# The first geohash cell is warm only when averaging its daily means; both the mean of its raw
# readings and its January mean are below zero.
OLD_WEATHER = [
    make_reading(48.8566, 2.3522, "2017-01-01", -4),
    make_reading(48.8566, 2.3522, "2017-01-01", -8),
    make_reading(57.64911, 10.40744, "2017-01-01", 0),
]
NEW_WEATHER = [
    make_reading(48.8566, 2.3522, "2017-07-01", 10),
    make_reading(51.5074, -0.1278, "2017-01-01", 5),
]

BOOKINGS = [
    (1, 10, "2017-01-01", "2017-01-02", 0, "one night"),
    (2, 10, "2017-01-06", "2017-01-03", 0, "reversed; gap of 2"),
    (3, 10, "2017-02-02", "2017-03-05", 0, "gap of 30; 31 nights"),
    (4, 20, "2017-01-01", "2017-01-02", 2, "children; shared name"),
    (5, 20, "2017-01-04", "2017-01-06", 0, "gap of 3"),
    (6, 30, "2016-12-31", "2017-01-07", 0, "exactly 0 degrees"),
    (7, 40, "2017-01-01", "2017-01-15", 0, "no weather"),
    (8, 50, "2017-01-01", "2017-01-31", None, "30 nights; unknown children"),
    (9, 50, "2017-01-01", "2017-01-01", 3, "zero nights"),
    (10, 50, "2017-55-01", "2017-01-05", 0, "bad date"),
    (11, 99, "2017-01-01", "2017-01-02", 0, "unknown hotel"),
]

EXPECTED_REPORT = [
    ["Alpha", "true", "1", "2", "2", "0", "0", "short_stay"],
    ["Alpha", "true", "1", "2", "2", "0", "0", "standard_stay"],
    ["Twice", "false", "0", "0", "0", "0", "2", "long_stay"],
]


def write_avro_bookings(spark, folder, rows):
    schema = "id long, hotel_id long, srch_ci string, srch_co string, srch_children_cnt int, why string"
    spark.createDataFrame(rows, schema).coalesce(2).write.format(AVRO_FORMAT).save(
        str(folder)
    )
    return Files(str(folder), "avro")


def read_csv_rows(folder):
    lines = [
        line for part in folder.glob("*.csv") for line in part.read_text().splitlines()
    ]
    return sorted(csv.reader(lines))


@pytest.fixture
def config_file(spark, tmp_path):
    write_avro_bookings(spark, tmp_path / "bookings", BOOKINGS)
    write_table(tmp_path / "hotels" / "0.parquet", "hotel_messages", records(HOTELS))
    write_table(tmp_path / "weather" / "old.parquet", "weather", OLD_WEATHER)
    write_table(tmp_path / "weather" / "new.parquet", "weather_v2", NEW_WEATHER)
    settings = {
        "bookings": {"path": str(tmp_path / "bookings"), "format": "avro"},
        "hotel_topic": {"path": str(tmp_path / "hotels")},
        "weather": str(tmp_path / "weather"),
        "output_root": str(tmp_path / "out"),
        "outputs": {"stay_statistics": str(tmp_path / "report")},
    }
    path = tmp_path / "config.json"
    path.write_text(json.dumps(settings))
    return str(path)


@pytest.fixture
def config(config_file):
    return Config.load(config_file)


def test_cleaning_partitions_by_year_and_prints_reports(
    spark, config, tmp_path, capsys
):
    cleaned = clean_bookings(spark, config)

    assert sorted(row.id for row in cleaned.collect()) == [
        1,
        2,
        3,
        6,
        7,
        8,
        8,
        9,
        9,
        10,
        10,
    ]
    assert cleaned.where("id = 2").first().why == "reversed; gap of 2"
    assert_rows_equal(
        cleaned.groupBy("year").count(), [("2016", 1), ("2017", 8), ("Unknown", 2)]
    )
    partitions = sorted(
        path.name for path in (tmp_path / "out/cleaned_bookings").glob("year=*")
    )
    assert partitions == ["year=2016", "year=2017", "year=Unknown"]
    stdout = capsys.readouterr().out.replace(" ", "")
    for line in ("|20|Alpha|NULL|London|gcpv|3|", "|Twice|6|", "|Paris|9|"):
        assert line in stdout


def test_cleaning_rerun_overwrites_all_partitions(spark, config, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    clean_bookings(spark, config)
    output = tmp_path / "out/cleaned_bookings"
    # Simulate the staging directory left behind by an interrupted write.
    (output / "_temporary/0").mkdir(parents=True)

    subset_config = replace(
        config, bookings=write_avro_bookings(spark, tmp_path / "fewer", BOOKINGS[:2])
    )
    assert_rows_equal(
        clean_bookings(spark, subset_config).select("id", "year"),
        [(1, "2017"), (2, "2017")],
    )
    assert [path.name for path in output.iterdir() if path.is_dir()] == ["year=2017"]


def test_statistics_write_headerless_csv_idempotently(spark, config, tmp_path):
    for _ in range(2):
        report = stay_statistics(spark, config)
    assert read_csv_rows(tmp_path / "report") == EXPECTED_REPORT
    assert report.count() == len(EXPECTED_REPORT)


def test_booking_id_shared_across_hotels_is_averaged_over_all_nights(
    spark, config, tmp_path
):
    rows = [
        (1, 20, "2017-01-01", "2017-01-03", 0, "2 nights, 1 daily mean of 5"),
        (1, 10, "2017-01-01", "2017-01-09", 0, "8 nights, daily means of -6 and 10"),
        (1, 40, "2017-01-01", "2017-01-01", 1, "no nights and no weather, but counted"),
    ]
    shared_id_config = replace(
        config, bookings=write_avro_bookings(spark, tmp_path / "shared", rows)
    )
    temperatures = booking_temperatures(spark, shared_id_config).drop("avg_tmpr_f")
    assert_rows_equal(temperatures, [(1, 2, (2 * 5 + 8 * (-6 + 10)) / (2 + 8 * 2))])
    assert_rows_equal(
        stay_statistics(spark, shared_id_config).select(
            "name", "with_children", "standard_stay_cnt"
        ),
        [("Alpha", False, 2), ("NoWeather", True, 1)],
    )


def test_quarantine_jobs_split_input_without_losing_rows(
    spark, untidy_folder, tmp_path
):
    config = replace(Config.for_folder(untidy_folder), output_root=str(tmp_path))
    cases = {
        "bookings": (quality.quarantine_bookings, [config.bookings.path]),
        "hotels": (quality.quarantine_hotel_messages, [config.hotel_topic.path]),
        "weather": (quality.quarantine_weather, config.weather),
    }
    outputs = {}
    for name, (job, paths) in cases.items():
        job(spark, config)
        accepted, rejected = outputs[name] = [
            spark.read.parquet(f"{tmp_path}/{status}_{name}")
            for status in ("accepted", "rejected")
        ]
        assert accepted.count() + rejected.count() == spark.read.parquet(*paths).count()
        assert not accepted.isEmpty() and not rejected.isEmpty()
    assert outputs["bookings"][0].where(F.col("srch_co") <= F.col("srch_ci")).isEmpty()
    assert b'{"Id":"\xff"}' in [row.value for row in outputs["hotels"][1].collect()]


def test_configured_idle_band_applies_to_every_job(spark, config):
    # Hotel 10 has gaps of 2 and 30 days; hotel 20 has a single 3-day gap.
    band_config = replace(config, idle_band=(20, 30))
    assert clean_bookings(spark, band_config).where("hotel_id IN (10, 20)").count() == 2
    for job in ("invalid_hotel_ids", "invalid_hotel_report", "stream_invalid_hotels"):
        assert_rows_equal(
            PLANS[job](spark, band_config).select("hotel_id", "max_idle_days"),
            [(10, 30)],
        )
    counts = PLANS["reconcile_cleaning"](spark, band_config).where(
        "outcome = 'invalid_hotel'"
    )
    assert_rows_equal(counts.select("input_rows"), [(3,)])


def test_save_to_rejects_existing_path(spark, config, tmp_path):
    run_job(spark, "invalid_hotel_ids", config, save_to=str(tmp_path / "saved"))
    with pytest.raises(AnalysisException, match="already exists"):
        run_job(spark, "unknown_hotel_ids", config, save_to=str(tmp_path / "saved"))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "saved")), [(20, 3)])


def test_cli_runs_job_by_name(config_file, tmp_path):
    args = ["--job", "stay_statistics", "--config", config_file]
    command = [sys.executable, "-m", "stayweave", *args]
    disable_ui_env = {
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"
    }
    subprocess.run(
        command, cwd=REPO_ROOT, env=os.environ | disable_ui_env, check=True, timeout=300
    )
    assert read_csv_rows(tmp_path / "report") == EXPECTED_REPORT


def test_cli_lists_jobs_and_rejects_invalid_arguments():
    assert all(name in describe_plans() for name in PLANS)
    for args in (["--job", "no_such_job", "--data", "x"], ["--job", "clean_bookings"]):
        with pytest.raises(SystemExit):
            parse_arguments(args)


def test_example_config_loads():
    config = Config.load(str(REPO_ROOT / "config.example.json"))
    archive = "hdfs:///data/hotel_records"
    assert config.hotel_topic == Topic(
        "broker.example.com:9092", "hotels", archive=archive
    )
    assert config.bookings.format == "avro"
    assert (config.idle_band, config.forecast_from) == ((3, 29), date(2024, 11, 1))


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"booking": {}}', "unknown settings: booking"),
        (
            '{"bookings": {"folder": "x"}}',
            "'bookings' takes the keys path, format, options",
        ),
        ("{", "Expecting property name"),
    ],
)
def test_invalid_config_reports_descriptive_error(tmp_path, capsys, text, complaint):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(SystemExit):
        parse_arguments(
            ["--job", "clean_bookings", "--config", str(tmp_path / "config.json")]
        )
    assert complaint in capsys.readouterr().err


def test_error_names_missing_setting(spark):
    with pytest.raises(ValueError, match="'bookings'"):
        clean_bookings(spark, Config())


@pytest.mark.parametrize(
    "job",
    [
        "clean_bookings",
        "stay_statistics",
        "quarantine_weather",
        "stream_distinct_bookings",
    ],
)
def test_job_fails_fast_without_output_path(spark, config, job):
    no_output_config = replace(config, output_root=None, outputs={})
    scratch_dir = Path(get_run_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("*"))
    with pytest.raises(ValueError, match="output_root"):
        run_job(spark, job, no_output_config)
    assert set(scratch_dir.glob("*")) == paths_before
