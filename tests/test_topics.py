"""Tests for jobs that read Kafka topics, using a fake Kafka data source."""

import shutil
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stayweave import Config, Files, Topic
from stayweave.plans.catalog import PLANS, get_plan_sql
from stayweave.plans.inputs import Inputs
from stayweave.plans.streams import archive_hotel_topic, archive_weather_topic
from stayweave.sources.topics import kafka_options, read_topic
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.tables import records, generate_dirty_tables, write_table, write_tables
from tests.topic_stand_in import FORMAT, KAFKA_SCHEMA, FakeKafkaDataSource


@pytest.fixture(scope="module", autouse=True)
def connector(spark):
    spark.dataSource.register(FakeKafkaDataSource)


def make_topic_config(data_dir):
    return replace(
        Config.for_folder(data_dir),
        hotel_topic=Topic(data_dir, "hotel_messages", format=FORMAT),
        weather_topic=Topic(data_dir, "weather_messages", format=FORMAT),
    )


def test_starting_offsets_default_to_earliest_and_can_be_overridden():
    topic = Topic("broker:9092", "hotels", {"minPartitions": "64"})
    assert topic.format == "kafka"
    assert kafka_options(topic) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "hotels",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
        "minPartitions": "64",
    }
    overridden_topic = replace(topic, options={"startingOffsets": "latest"})
    assert kafka_options(overridden_topic)["startingOffsets"] == "latest"


def test_read_topic_renames_kafka_columns_in_archived_records(spark, tmp_path):
    sent_at = datetime(2024, 1, 1)
    archive_path = str(tmp_path / "archive")
    record = (b"k", b"v", "hotels", 2, 9, sent_at, 0)
    spark.createDataFrame([record], KAFKA_SCHEMA).write.parquet(archive_path)
    result_df = read_topic(spark, Files(archive_path))
    assert result_df.dtypes[:2] == [
        ("msg_offset", "bigint"),
        ("msg_partition", "bigint"),
    ]
    assert_rows_equal(result_df, [(9, 2, "hotels", sent_at, b"k", b"v")])


@pytest.mark.parametrize(
    "name",
    [
        "hotel_topic_records",
        "weather_topic_records",
        "clean_bookings",
        "stay_statistics_from_topic",
    ],
)
def test_jobs_read_all_records_through_connector(spark, untidy_folder, name):
    result_df = PLANS[name](spark, make_topic_config(untidy_folder))
    assert_matches_sql(result_df, untidy_folder, get_plan_sql(PLANS[name]))


def test_large_partition_is_split_across_tasks(spark, tmp_path):
    data_dir = write_tables(tmp_path, hotel_messages=records([{"Id": "1"}] * 100))
    topic = Topic(data_dir, "hotel_messages", {"maxRecordsPerPartition": "40"}, FORMAT)
    partition_counts_df = (
        read_topic(spark, topic).groupBy(F.spark_partition_id()).count()
    )
    assert_rows_equal(partition_counts_df.select("count"), [(40,), (40,), (20,)])


def test_stream_resumes_from_checkpointed_offsets(spark, tmp_path):
    messages = generate_dirty_tables()["hotel_messages"]
    plan = PLANS["stream_hotel_directory"]
    data_dir = write_tables(tmp_path / "data", hotel_messages=messages[:60])
    config = replace(make_topic_config(data_dir), output_root=str(tmp_path / "out"))
    assert_matches_sql(plan(spark, config), data_dir, get_plan_sql(plan))

    new_messages_path = tmp_path / "data" / "hotel_messages.parquet" / "later.parquet"
    write_table(new_messages_path, "hotel_messages", messages[60:])
    assert_matches_sql(plan(spark, config), data_dir, get_plan_sql(plan))


@pytest.mark.parametrize(
    "name", ["stream_daily_cell_weather", "stream_check_in_weather"]
)
def test_new_weather_streams_backfill_expired_readings_from_archive(
    spark, untidy_folder, tmp_path, name
):
    messages = sorted(
        generate_dirty_tables()["weather_messages"], key=lambda msg: msg["msg_offset"]
    )
    log_path = tmp_path / "weather_messages.parquet" / "0.parquet"
    one_third = len(messages) // 3
    topic = Topic(
        str(tmp_path), "weather_messages", format=FORMAT, archive=str(tmp_path / "kept")
    )
    config = replace(Config.for_folder(untidy_folder), weather_topic=topic)
    write_table(log_path, "weather_messages", messages[: 2 * one_third])
    archive_weather_topic(spark, config)
    write_table(log_path, "weather_messages", messages[one_third:])
    assert_matches_sql(
        PLANS[name](spark, config), untidy_folder, get_plan_sql(PLANS[name])
    )


class TestTopicThatChanges:
    """Simulate publishing and expiring records by overwriting a single-file broker log."""

    HISTORY = records({"Id": str(hotel_id)} for hotel_id in range(40))

    @pytest.fixture
    def retain(self, tmp_path):
        log_path = tmp_path / "broker" / "hotel_messages.parquet" / "0.parquet"
        return lambda messages: write_table(log_path, "hotel_messages", messages)

    @pytest.fixture
    def config(self, tmp_path, untidy_folder):
        broker_path = str(tmp_path / "broker")
        archive_path = str(tmp_path / "archive")
        topic = Topic(
            broker_path, "hotel_messages", format=FORMAT, archive=archive_path
        )
        outputs = {"hotel_directory": str(tmp_path / "directory")}
        return replace(
            Config.for_folder(untidy_folder), hotel_topic=topic, outputs=outputs
        )

    def assert_records(self, df, messages):
        columns = ["msg_partition", "msg_offset", "value"]
        assert_rows_equal(
            df.select(columns), [[msg[name] for name in columns] for msg in messages]
        )

    def assert_streamed_once(self, spark, config, hotel_ids):
        directory_df = PLANS["stream_hotel_directory"](spark, config)
        assert_rows_equal(
            directory_df.select("hotel_id", "messages"),
            [(hotel_id, 1) for hotel_id in hotel_ids],
        )

    def test_job_steps_read_same_snapshot(self, spark, config, retain):
        retain(self.HISTORY[:20])
        inputs = Inputs(spark, config)
        snapshot_df = inputs.hotel_records()
        retain(self.HISTORY[10:])
        for df in (snapshot_df, inputs.hotel_records()):
            self.assert_records(df, self.HISTORY[:20])
        self.assert_records(Inputs(spark, config).hotel_records(), self.HISTORY[10:])

    def test_jobs_read_expired_and_unarchived_records_exactly_once(
        self, spark, config, retain
    ):
        for start, end in [(0, 15), (10, 25), (10, 25)]:
            retain(self.HISTORY[start:end])
            self.assert_records(archive_hotel_topic(spark, config), self.HISTORY[:end])
        backdated_msg = self.HISTORY[0] | {"msg_offset": 99}
        new_partition_msg = self.HISTORY[0] | {"msg_partition": 7}
        retain([*self.HISTORY[20:], backdated_msg, new_partition_msg])
        result_df = Inputs(spark, config).hotel_records()
        self.assert_records(
            result_df, [*self.HISTORY, backdated_msg, new_partition_msg]
        )

    def test_recreated_topic_is_unioned_with_archive(self, spark, config, retain):
        retain(self.HISTORY)
        archive_hotel_topic(spark, config)
        new_msg = self.HISTORY[0] | {
            "msg_time": self.HISTORY[-1]["msg_time"] + timedelta(days=1)
        }
        retain([new_msg])
        self.assert_records(
            Inputs(spark, config).hotel_records(), [*self.HISTORY, new_msg]
        )

    def test_interrupted_batch_does_not_produce_duplicates(
        self, spark, config, retain, tmp_path
    ):
        retain(self.HISTORY[:20])
        archive_hotel_topic(spark, config)
        part_file = next(tmp_path.glob("archive/msg_month=*/*.parquet"))
        shutil.copy(part_file, part_file.with_name("part-of-a-stopped-batch.parquet"))
        for commit_file in tmp_path.glob("archive/_checkpoint/commits/*"):
            commit_file.unlink()
        retain(self.HISTORY)
        self.assert_records(Inputs(spark, config).hotel_records(), self.HISTORY)
        archive_hotel_topic(spark, config)
        self.assert_records(archive_hotel_topic(spark, config), self.HISTORY)

    def test_bookings_are_kept_after_hotel_records_expire(
        self, spark, config, retain, untidy_folder
    ):
        messages = sorted(
            generate_dirty_tables()["hotel_messages"], key=lambda msg: msg["msg_offset"]
        )
        retain(messages[:60])
        archive_hotel_topic(spark, config)
        retain(messages[40:])
        plan = PLANS["clean_bookings"]
        assert_matches_sql(plan(spark, config), untidy_folder, get_plan_sql(plan))

    def test_partial_archive_does_not_exclude_earlier_records_and_can_be_streamed(
        self, spark, config, retain
    ):
        retain(self.HISTORY[10:])
        archive_hotel_topic(spark, config)
        retain(self.HISTORY)
        self.assert_records(Inputs(spark, config).hotel_records(), self.HISTORY)
        archive_config = replace(config, hotel_topic=Files(config.hotel_topic.archive))
        directory_df = PLANS["stream_hotel_directory"](spark, archive_config)
        assert_rows_equal(
            directory_df.select("hotel_id"), [(hotel_id,) for hotel_id in range(10, 40)]
        )

    def test_new_stream_reads_history_exactly_once_as_topic_and_archive_advance(
        self, spark, config, retain
    ):
        retain(self.HISTORY[:15])
        archive_hotel_topic(spark, config)
        retain(self.HISTORY[10:25])
        self.assert_streamed_once(spark, config, range(25))

        backdated_msg = self.HISTORY[0] | {"msg_offset": 40, "value": b'{"Id": "40"}'}
        new_partition_msg = self.HISTORY[0] | {
            "msg_partition": 7,
            "value": b'{"Id": "41"}',
        }
        retain([*self.HISTORY[15:], backdated_msg, new_partition_msg])
        archive_hotel_topic(spark, config)
        self.assert_streamed_once(spark, config, range(42))

        no_archive_config = replace(
            config, hotel_topic=replace(config.hotel_topic, archive=None)
        )
        with pytest.raises(ValueError, match="began with an archive"):
            PLANS["stream_hotel_directory"](spark, no_archive_config)

    def test_stream_stopped_before_first_batch_resumes_without_data_loss(
        self, spark, config, retain
    ):
        retain(self.HISTORY[:10])
        archive_hotel_topic(spark, config)
        Inputs(spark, config).hotel_stream(config.outputs["hotel_directory"])
        retain(self.HISTORY[10:35])
        archive_hotel_topic(spark, config)
        retain(self.HISTORY[33:])
        self.assert_streamed_once(spark, config, range(40))

    def test_existing_stream_resumes_after_archive_is_created(
        self, spark, config, retain
    ):
        retain(self.HISTORY[:20])
        self.assert_streamed_once(spark, config, range(20))
        retain(self.HISTORY[10:])
        archive_hotel_topic(spark, config)
        self.assert_streamed_once(spark, config, range(40))
