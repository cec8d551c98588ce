from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.schemas import MESSAGE_SCHEMA
from millrace.sources.streams import stream_parquet
from tests.support import create_messages_df


@dataclass
class MessageStream:
    """A Parquet-backed message stream that tests append to between job runs."""

    spark: SparkSession
    folder: str

    def add(self, *messages: tuple) -> None:
        create_messages_df(self.spark, messages).coalesce(2).write.mode(
            "append"
        ).parquet(self.folder)

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.folder, MESSAGE_SCHEMA)


@pytest.fixture
def inbox(spark, tmp_path) -> MessageStream:
    (tmp_path / "inbox").mkdir()
    return MessageStream(spark, f"{tmp_path}/inbox")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return f"{tmp_path}/checkpoint"
