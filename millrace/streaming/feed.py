"""End-to-end feed pipeline: publish person files to a topic, then consume the topic."""

from pyspark.sql import SparkSession

from millrace.streaming.consumer import PeopleOutputs, consume_people
from millrace.streaming.publisher import publish_people
from millrace.streaming.runner import AVAILABLE_NOW
from millrace.streaming.topics import Topic


def drain_feed(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    outputs: PeopleOutputs,
    checkpoint_dir: str,
    batch_size: int = 0,
) -> None:
    """Publish new person files from ``input_dir``, then store the new messages in ``topic``.

    The two queries share only the topic. They checkpoint to ``publisher`` and ``consumer`` under
    ``checkpoint_dir``, so each can also be restarted independently. ``batch_size`` applies to the
    consumer's subscription.
    """
    publisher = publish_people(
        spark, input_dir, topic, f"{checkpoint_dir}/publisher", AVAILABLE_NOW
    )
    publisher.awaitTermination()
    messages = topic.subscribe(spark, batch_size)
    consumer = consume_people(
        messages, outputs, f"{checkpoint_dir}/consumer", AVAILABLE_NOW
    )
    consumer.awaitTermination()
