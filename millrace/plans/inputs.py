"""Batch and streaming readers for the stored message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.execution import repartition_if_needed
from millrace.sources.files import read_table
from millrace.sources.replay import BatchReplayer, replay_table
from millrace.streaming.topics import PEOPLE_TOPIC

MESSAGE_LOG = "topic_messages"


def read_topic(
    spark: SparkSession, data_dir: str, topic: str = PEOPLE_TOPIC
) -> DataFrame:
    """Read a topic's messages as a batch DataFrame."""
    return repartition_if_needed(read_table(spark, data_dir, MESSAGE_LOG)).where(
        F.col("topic") == topic
    )


def replay_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = PEOPLE_TOPIC,
    batches: int | None = 1,
) -> DataFrame:
    """Replay a topic's messages as a streaming DataFrame."""
    return replay_table(spark, data_dir, MESSAGE_LOG, batches, F.col("topic") == topic)


def replay_topic_by_day(
    spark: SparkSession, data_dir: str, topic: str = PEOPLE_TOPIC
) -> BatchReplayer:
    """Return a replayer that emits a topic's messages in one batch per ``received_at`` date."""
    messages = read_table(spark, data_dir, MESSAGE_LOG).where(F.col("topic") == topic)
    return BatchReplayer(messages, F.col("received_at").cast("date"))
