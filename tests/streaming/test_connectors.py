"""Tests for the options and rows passed to the Kafka and Delta connectors.

The connectors are separate packages, so a fake data source records the options and rows it
receives. These tests check the wiring only, without a real broker or Delta table.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from millrace.schemas import LONG, MESSAGE_SCHEMA, record
from millrace.sinks.batches import Batch, create_path_sink
from millrace.streaming.publisher import publish_people
from millrace.streaming.runner import AVAILABLE_NOW, append_to_folder
from millrace.streaming.topics import open_topic
from tests.support import write_text_file

BROKER = "kafka://broker.invalid:9092"


def recording_source(log_path: str) -> type[DataSource]:
    """Return a fake data source class, defined locally so Spark pickles it by value for workers."""

    def record_call(options, rows=()):
        entry = {"options": dict(options), "rows": [repr(tuple(row)) for row in rows]}
        with open(log_path, "w") as file:
            json.dump(entry, file)
        return WriterCommitMessage()

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, iterator):
            return record_call(self.options, iterator)

    class StreamWriter(DataSourceStreamWriter):
        __init__, write = Writer.__init__, Writer.write

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            sent_at = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
            return iter(
                [(b"k", b"v", "people", 3, 2**40, sent_at, 0)][start["read"] :]
            ), {"read": 1}

    class Recorder(DataSource):
        @classmethod
        def name(cls):
            return "recorder"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long,"
                " timestamp timestamp, timestampType int"
            )

        def simpleStreamReader(self, schema):
            record_call(self.options)
            return Reader()

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

        def writer(self, schema, overwrite):
            return Writer({**self.options, "overwrite": overwrite})

    return Recorder


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    def wrap_format(original):
        return lambda self, name: original(
            self, "recorder" if name in ("kafka", "delta") else name
        )

    for builder in (DataStreamReader, DataStreamWriter, DataFrameWriter):
        monkeypatch.setattr(builder, "format", wrap_format(builder.format))
    spark.dataSource.register(recording_source(f"{tmp_path}/asked.json"))
    return spark


@pytest.fixture
def asked(tmp_path):
    return lambda: json.loads((tmp_path / "asked.json").read_text())


def test_subscription_starts_at_earliest_offset(session, tmp_path, checkpoint, asked):
    messages_df = open_topic(BROKER, "people").subscribe(session, batch_size=9)
    append_to_folder(
        messages_df, f"{tmp_path}/out", checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    output_df = session.read.parquet(f"{tmp_path}/out")
    assert output_df.schema.toNullable() == MESSAGE_SCHEMA
    assert output_df.first()[:-1] == (
        2**40,
        3,
        "people",
        b"k",
        b"v",
        datetime(2024, 3, 10, 2, 30),
        0,
    )
    assert asked()["options"] == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "people",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "9",
    }


def test_people_are_published_without_keys(session, tmp_path, checkpoint, asked):
    write_text_file(tmp_path / "in", "a", '{"id": 1}')
    topic = open_topic(BROKER, "people")
    publish_people(
        session, f"{tmp_path}/in", topic, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    expected_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "people",
    }
    assert expected_options.items() <= asked()["options"].items()
    assert asked()["rows"] == [repr((None, b'{"id":1}'))]


def test_delta_append_sets_transaction_options(session, tmp_path, asked):
    sink = create_path_sink(f"{tmp_path}/table", record(id=LONG), "delta")
    sink.write(session.range(0, 1, 1, 1), Batch("w", 4))
    txn_options = {"txnappid": "w", "txnversion": "4", "overwrite": False}
    assert asked()["options"] == {**txn_options, "path": f"{tmp_path}/table"}
