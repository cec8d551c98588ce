"""Streaming queries that publish to a topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.payloads import parse_json_record
from millrace.functions.text import decode_utf8
from millrace.operators.messages import encode_json
from millrace.schemas import PERSON_SCHEMA
from millrace.sources.streams import Option, stream_json, stream_lines
from millrace.streaming.runner import AS_FAST_AS_POSSIBLE
from millrace.streaming.topics import Topic


def publish_people(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    checkpoint: str,
    trigger: str = AS_FAST_AS_POSSIBLE,
    **options: Option,
) -> StreamingQuery:
    """Publish each record of the person files in ``folder`` as one keyless JSON message.

    Malformed lines are published as ``{}``. ``options`` are passed to the file reader.
    """
    people_df = stream_json(spark, folder, PERSON_SCHEMA, **options)
    return topic.publish(encode_json(people_df), checkpoint, trigger)


def publish_lines(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    checkpoint: str,
    trigger: str = AS_FAST_AS_POSSIBLE,
    **options: Option,
) -> StreamingQuery:
    """Publish each line of the text files in ``folder``, unchanged, as one keyless message."""
    return topic.publish(stream_lines(spark, folder, **options), checkpoint, trigger)


def republish(
    messages: DataFrame,
    schema: StructType,
    target: Topic,
    checkpoint: str,
    trigger: str = AS_FAST_AS_POSSIBLE,
) -> StreamingQuery:
    """Parse each payload with ``schema`` and publish it to another topic as normalized JSON.

    Payloads that are not JSON objects become ``{}``. The new key encodes the source partition
    and offset for traceability; see :func:`parse_source_offset`.
    """
    parsed_df = messages.select(
        F.concat_ws(":", "partition_no", "offset_no").alias("key"),
        parse_json_record(F.col("msg_value").cast("string"), schema).alias("record"),
    )
    fields = [F.col("record")[name].alias(name) for name in schema.names]
    normalized_df = encode_json(parsed_df.select("key", *fields), keep=["key"])
    return target.publish(normalized_df, checkpoint, trigger)


def parse_source_offset(key: Column) -> tuple[Column, Column]:
    """Extract the source ``partition_no`` and ``offset_no`` from a republished message's key."""
    parts = F.split(decode_utf8(key), ":")
    return parts[0].cast("int").alias("partition_no"), parts[1].cast("long").alias(
        "offset_no"
    )
