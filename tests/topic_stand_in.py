"""A fake Spark data source that mimics the Kafka connector's options and schema without a broker.

`kafka.bootstrap.servers` points to a directory containing one Parquet dataset per topic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "topic_stand_in"
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)
_ARCHIVE_COLUMNS = [
    "msg_key",
    "value",
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_time",
]

Offsets = dict[str, int]


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return KAFKA_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


class _BaseTopicReader:
    def __init__(self, options: Mapping[str, str]) -> None:
        assert options["startingOffsets"] == "earliest"
        self.path = (
            f"{options['kafka.bootstrap.servers']}/{options['subscribe']}.parquet"
        )
        self.per_task = int(options["maxRecordsPerPartition"])

    def records(self) -> list[tuple]:
        table = pq.read_table(self.path, columns=_ARCHIVE_COLUMNS)
        return sorted(
            ((*row.values(), 0) for row in table.to_pylist()), key=lambda row: row[3:5]
        )

    def ends(self) -> Offsets:
        return {str(record[3]): record[4] + 1 for record in self.records()}

    def tasks(self, start: Offsets, end: Offsets) -> list[InputPartition]:
        chunks = []
        for partition_id, records in groupby(
            self.records(), lambda record: str(record[3])
        ):
            in_range = [
                row
                for row in records
                if start.get(partition_id, 0) <= row[4] < end.get(partition_id, 0)
            ]
            chunks += [
                in_range[i : i + self.per_task]
                for i in range(0, len(in_range), self.per_task)
            ]
        return list(map(InputPartition, chunks or [[]]))

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return iter(partition.value)


class _BatchReader(_BaseTopicReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.tasks({}, self.ends())


class _StreamReader(_BaseTopicReader, DataSourceStreamReader):
    def initialOffset(self) -> Offsets:
        return {"0": 0}

    def latestOffset(self) -> Offsets:
        return self.ends()

    def partitions(self, start: Offsets, end: Offsets) -> list[InputPartition]:
        return self.tasks(start, end)
