"""Publish/subscribe topics backed by a Kafka broker or a folder."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import storage
from millrace.functions.tasks import row_index_in_task
from millrace.functions.times import as_utc_time
from millrace.schemas import INT, LONG, MESSAGE_SCHEMA, record
from millrace.sinks.batches import Batch, BatchFolder
from millrace.sources.streams import (
    Option,
    files_per_batch,
    stream_kafka,
    stream_parquet,
)
from millrace.streaming.runner import start, start_foreach_batch

# The topics that carry person records, records with split names, and plain text.
PEOPLE_TOPIC = "test-events"
SPLIT_NAME_TOPIC = "test"
TEXT_TOPIC = "topic1"

_KAFKA_SCHEME = "kafka://"
_CREATE_TIME_TYPE = 0
_PARTITION_COUNT_SCHEMA = record(partition_no=INT, messages=LONG)


class Topic(Protocol):
    """A named log of messages."""

    name: str

    def subscribe(
        self, spark: SparkSession, batch_size: int = 0, **options: Option
    ) -> DataFrame:
        """Stream messages from the earliest offset as rows of ``schemas.MESSAGE_SCHEMA``.

        ``batch_size`` limits the messages (Kafka) or files (folder) per batch; 0 means no limit.
        """

    def publish(
        self, messages: DataFrame, checkpoint: str, trigger: str
    ) -> StreamingQuery:
        """Publish a stream with a ``value`` column and an optional ``key`` column."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing."""

    servers: str
    name: str

    def subscribe(
        self, spark: SparkSession, batch_size: int = 0, **options: Option
    ) -> DataFrame:
        """Stream messages from the earliest offset. ``received_at`` is the batch start time."""
        rate_limit = {"maxOffsetsPerTrigger": batch_size} if batch_size else {}
        return stream_kafka(
            spark, self.servers, self.name, **rate_limit, **options
        ).select(
            F.col("offset").alias("offset_no"),
            F.col("partition").alias("partition_no"),
            "topic",
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            as_utc_time(F.col("timestamp")).alias("ts"),
            F.col("timestampType").alias("ts_type"),
            as_utc_time(F.current_timestamp()).alias("received_at"),
        )

    def publish(
        self, messages: DataFrame, checkpoint: str, trigger: str
    ) -> StreamingQuery:
        """Publish a stream with a ``value`` column and an optional ``key`` column."""
        kafka_options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records_df = messages.select(
            _key(messages).alias("key"), _binary_value().alias("value")
        )
        writer = records_df.writeStream.format("kafka").options(**kafka_options)
        return start(messages.sparkSession, writer, checkpoint, trigger)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic under ``root/name``, with one publisher and exactly-once writes."""

    root: str
    name: str

    def subscribe(
        self, spark: SparkSession, batch_size: int = 0, **options: Option
    ) -> DataFrame:
        """Stream messages from the earliest offset. Subscribers may start before the publisher."""
        folder = self._log().path
        storage.make_folder(spark, folder)
        rate_limit = files_per_batch(batch_size)
        return stream_parquet(
            spark,
            folder,
            MESSAGE_SCHEMA,
            recursiveFileLookup=True,
            **rate_limit,
            **options,
        )

    def publish(
        self, messages: DataFrame, checkpoint: str, trigger: str
    ) -> StreamingQuery:
        """Publish a stream, using the batch time as each message's timestamp.

        Each write task maps to a topic partition, whose offsets are contiguous across batches.
        """

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            start_offsets = F.lit(
                self._lengths_before(batch_df.sparkSession, batch)
            ).cast("array<long>")
            start_offset = F.coalesce(
                F.get(start_offsets, F.spark_partition_id()), F.lit(0)
            )
            position_columns = {
                "partition_no": F.spark_partition_id(),
                "offset_no": start_offset + row_index_in_task(),
            }
            self._log().write(batch_df.withColumns(position_columns), batch)

        now = as_utc_time(F.current_timestamp())
        records_df = messages.select(
            F.lit(self.name).alias("topic"),
            _key(messages).alias("msg_key"),
            _binary_value().alias("msg_value"),
            now.alias("ts"),
            F.lit(_CREATE_TIME_TYPE).alias("ts_type"),
            now.alias("received_at"),
        )
        return start_foreach_batch(records_df, write_batch, checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a static DataFrame."""
        return self._log().read(spark)

    def _log(self) -> BatchFolder:
        return BatchFolder(f"{self.root}/{self.name}", MESSAGE_SCHEMA)

    def _lengths_before(self, spark: SparkSession, batch: Batch) -> list[int]:
        """Incrementally update and return the message count of each partition before ``batch``."""
        if batch.number == 0:
            return []
        previous_batch = Batch(batch.writer, batch.number - 1)
        counts_table = BatchFolder(
            f"{self._log().path}/_lengths", _PARTITION_COUNT_SCHEMA
        )
        increments_df = (
            self._log()
            .read_batch(spark, previous_batch.number)
            .select("partition_no", F.lit(1))
        )
        prior_counts_df = counts_table.read_batch(spark, previous_batch.number - 1)
        by_partition = prior_counts_df.union(increments_df).groupBy("partition_no")
        counts_table.write(
            by_partition.agg(F.sum("messages").alias("messages")), previous_batch
        )
        counts = dict(counts_table.read_batch(spark, previous_batch.number).collect())
        return [
            counts.get(partition, 0) for partition in range(max(counts, default=-1) + 1)
        ]


def open_topic(address: str, name: str) -> Topic:
    """Return a Kafka topic for a ``kafka://host:port[,host:port]`` address, else a folder topic."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopic(address.removeprefix(_KAFKA_SCHEME), name)
    return FolderTopic(address.rstrip("/"), name)


def _key(messages: DataFrame) -> Column:
    return (F.col("key") if "key" in messages.columns else F.lit(None)).cast("binary")


def _binary_value() -> Column:
    return F.col("value").cast("binary")
