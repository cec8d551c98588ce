"""Stateful aggregations over a message stream, backed by Spark's state store.

Spark runs a partial aggregation before the shuffle, so a hot key sends only one row per task to
the partition that holds its state. Run these with ``runner.write_changelog``, except for
:func:`closed_window_salaries` and :func:`sender_sessions`, which are append-only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import lines, decode_utf8
from millrace.jobs import people, words
from millrace.schemas import PERSON_SCHEMA
from millrace.streaming.event_time import LATENESS, SLIDE, aggregate_windows, with_clock

SESSION_GAP = "10 minutes"

_DEDUP_BUCKETS = 1024

# A theta sketch of 2^14 hashes is exact up to that many IDs, with about 0.8% error beyond that.
_SKETCH_BITS = 14


def sliding_value_counts(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Count messages per payload and sliding window. Windows behind the watermark are final."""
    values_df = messages.select("ts", decode_utf8(F.col("msg_value")).alias("value"))
    message_count = F.count("*").alias("messages")
    return aggregate_windows(
        values_df, ["value"], [message_count], slide=SLIDE, lateness=lateness
    )


def sliding_key_counts(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Count messages and payload bytes per topic, key and sliding window, to detect hot keys."""
    keys = ["topic", "key_text"]
    return aggregate_windows(
        _select_sender_fields(messages),
        keys,
        _traffic_aggregates(),
        slide=SLIDE,
        lateness=lateness,
    )


def closed_window_salaries(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Compute salary statistics per window. Only person messages advance the watermark."""
    aggregates = [
        F.count("*").alias("people"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("mean_salary"),
    ]
    return aggregate_windows(
        people.decode(messages, "salary"), [], aggregates, lateness=lateness
    )


def distinct_people_per_hour(
    messages: DataFrame, lateness: str | None = None
) -> DataFrame:
    """Compute the exact record count and approximate distinct ID count per hour.

    The sketch depends only on the set of IDs, so duplicate messages never change the estimate.
    """
    approx_distinct = F.theta_sketch_estimate(F.theta_sketch_agg("id", _SKETCH_BITS))
    aggregates = [F.count("*").alias("people"), approx_distinct.alias("distinct_ids")]
    ids_df = people.decode(messages, "id")
    hourly_df = aggregate_windows(
        ids_df, [], aggregates, size="1 hour", lateness=lateness
    )
    return hourly_df.drop("window_end").withColumnRenamed("window_start", "hour_start")


def person_counts(messages: DataFrame) -> DataFrame:
    """Compute the record count, first and last event time, and mean salary per person ID."""
    by_id = people.decode(messages, "id", "salary").groupBy("id")
    return by_id.agg(
        F.count("*").alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("salary").alias("mean_salary"),
    )


def first_people(messages: DataFrame) -> DataFrame:
    """Return the first person received and the record count per event time, across all batches."""
    first_record = F.min(F.struct(*people.ARRIVAL_ORDER, *PERSON_SCHEMA.names)).alias(
        "first"
    )
    first_df = (
        people.decode(messages)
        .groupBy("ts")
        .agg(first_record, F.count("*").alias("people"))
    )
    return first_df.select("ts", "first.*", "people").drop("received_at", "pos")


def word_counts(messages: DataFrame) -> DataFrame:
    """Count the occurrences of each token across all payload lines."""
    line = F.explode(lines(decode_utf8(F.col("msg_value")))).alias("value")
    return words.count_tokens(messages.select(line))


def sender_sessions(
    messages: DataFrame, gap: str = SESSION_GAP, lateness: str = LATENESS
) -> DataFrame:
    """Sessionize messages by topic and key, closing a session once inactivity exceeds ``gap``.

    Messages with a null key are dropped and do not advance the watermark.
    """
    senders_df = _select_sender_fields(messages.where(F.col("msg_key").isNotNull()))
    return (
        with_clock(senders_df, lateness)
        .groupBy("topic", "key_text", F.session_window("clock", gap))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *_traffic_aggregates()
        )
        .drop("session_window")
    )


def first_sightings(messages: DataFrame) -> DataFrame:
    """Deduplicate by key, payload and event time, emitting each message in its first batch.

    The state store holds a SHA-256 digest instead of the full message. Duplicates are first
    dropped within salted buckets, so a heavily repeated message does not overload a single task.
    """
    lengths = [
        F.coalesce(F.length(name), F.lit(-1)) for name in ("msg_key", "msg_value")
    ]
    prefix = F.concat_ws(",", *lengths, "ts", F.lit("")).cast("binary")
    content = [F.coalesce(name, F.lit(b"")) for name in ("msg_key", "msg_value")]
    hashed_df = messages.select(
        "msg_key",
        "msg_value",
        "ts",
        F.unhex(F.sha2(F.concat(prefix, *content), 256)).alias("digest"),
        F.pmod(F.hash("partition_no", "offset_no"), F.lit(_DEDUP_BUCKETS)).alias(
            "group"
        ),
    )
    bucket_deduped_df = hashed_df.dropDuplicates(["digest", "group"])
    return bucket_deduped_df.dropDuplicates(["digest"]).drop("digest", "group")


def _select_sender_fields(messages: DataFrame) -> DataFrame:
    return messages.select(
        "ts",
        "topic",
        decode_utf8(F.col("msg_key")).alias("key_text"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("bytes"),
    )


def _traffic_aggregates() -> list[Column]:
    return [F.count("*").alias("messages"), F.sum("bytes").alias("value_bytes")]
