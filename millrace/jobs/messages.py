"""Message log health checks: payload quality, offset gaps, late data and partition skew."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.payloads import (
    field_types,
    parse_json_records,
    parse_untyped_records,
)
from millrace.functions.text import decode_utf8
from millrace.functions.times import micros_between
from millrace.operators.execution import evaluate_once
from millrace.operators.windows import ordered_groups, running_max
from millrace.schemas import (
    INT,
    MESSAGE_SCHEMA,
    PERSON_SCHEMA,
    STRING,
    extend_schema,
    record,
)
from millrace.sinks.files import export

BAD_MESSAGE_SCHEMA = extend_schema(MESSAGE_SCHEMA, reason=STRING, people=INT)

ALLOWED_LATENESS = timedelta(minutes=10)
LATENESS_THRESHOLDS_MINUTES = (0, 1, 5, 10, 30, 60, 360, 1440)

_INTEGER_FIELDS = [field.name for field in PERSON_SCHEMA if field.dataType == INT]

# Offset ranges are merged in blocks of 2**bits offsets at each level, then per partition.
_BLOCK_BITS = (20, 42)


def decode_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, then the decoded key and payload as ``key_text`` and ``value_text``."""
    return messages.select(
        *columns,
        decode_utf8(F.col("msg_key")).alias("key_text"),
        decode_utf8(F.col("msg_value")).alias("value_text"),
    )


def bad_messages(messages: DataFrame) -> DataFrame:
    """Return person messages that fail to parse fully, with ``reason`` and ``people`` added.

    The reason is the first match among null_value, no_people, bad_field (a supplied value that
    is not a 32-bit integer) and empty_person.
    """
    payload = F.col("msg_value").cast("string")
    parsed_records = F.col("_decoded")
    record_count = F.coalesce(F.array_size(parsed_records), F.lit(0))

    def has_null_integer(person: Column) -> Column:
        return reduce(or_, (person[name].isNull() for name in _INTEGER_FIELDS))

    def has_invalid_integer(person: Column, raw_person: Column) -> Column:
        failed_casts = (
            person[name].isNull() & raw_person[name].isNotNull()
            for name in _INTEGER_FIELDS
        )
        return reduce(or_, failed_casts)

    def is_empty(person: Column) -> Column:
        return ~reduce(or_, (person[name].isNotNull() for name in PERSON_SCHEMA.names))

    # Parsing as strings preserves every value. Only payloads with a null integer are reparsed.
    raw_records = parse_json_records(
        payload, record(**dict.fromkeys(_INTEGER_FIELDS, STRING))
    )
    invalid_flags = F.zip_with(parsed_records, raw_records, has_invalid_integer)
    reason = (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(record_count == 0, "no_people")
        .when(
            F.exists(parsed_records, has_null_integer)
            & F.array_contains(invalid_flags, True),
            "bad_field",
        )
        .when(F.exists(parsed_records, is_empty), "empty_person")
    )
    classified_df = evaluate_once(
        messages, "_decoded", parse_json_records(payload, PERSON_SCHEMA)
    )
    classified_df = classified_df.select(
        *messages.columns, reason.alias("reason"), record_count.alias("people")
    )
    return classified_df.where(F.col("reason").isNotNull())


def quarantine_bad(messages: DataFrame, quarantine_dir: str) -> None:
    """Write the :func:`bad_messages`, with their original bytes, to a new directory."""
    export(bad_messages(messages), quarantine_dir, "parquet", files=None)


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range and gaps for each topic partition.

    Offsets are first pre-aggregated in groups of 64 within each task. Adjacent ranges are then
    merged in progressively larger blocks, whose size limits how much a single task must sort.
    """
    partition_keys = ["topic", "partition_no"]
    offset_ranges = _summarize_offset_ranges(messages, partition_keys)
    for bits in _BLOCK_BITS:
        blocks = offset_ranges.withColumn("block", F.shiftright("first_offset", bits))
        offset_ranges = _merge_offset_ranges(blocks, [*partition_keys, "block"])
    missing_count = (
        F.col("last_offset") - F.col("first_offset") - (F.col("messages") - 1)
    )
    return _merge_offset_ranges(offset_ranges, partition_keys).select(
        *partition_keys,
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        missing_count.alias("missing_offsets"),
        "largest_gap",
    )


def _summarize_offset_ranges(
    messages: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Summarize each 64-offset range using a bitmap, where a gap is a run of zeros between ones."""
    offset_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("offset_no", F.lit(64))
    )
    bitmap = F.bit_or(offset_bit)
    run_starts = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    zero_runs = F.split(F.btrim(F.bin(bitmap), F.lit("0")), "1+")
    return messages.groupBy(*partition_keys, F.shiftright("offset_no", 6)).agg(
        F.count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        (F.bit_count(run_starts) - 1).alias("gaps"),
        F.length(F.array_max(zero_runs)).alias("largest_gap"),
    )


def _merge_offset_ranges(offset_ranges: DataFrame, keys: list[str]) -> DataFrame:
    prev_last_offset = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        offset_ranges.withColumn("gap", F.col("first_offset") - prev_last_offset - 1)
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
            F.max(F.greatest("largest_gap", "gap")).alias("largest_gap"),
        )
    )


def find_late_messages(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return messages more than ``allowed_lateness`` behind the maximum event time seen so far."""
    lag_micros = micros_between(F.col("ts"), F.col("newest_ts")).alias("behind_micros")
    late_df = _with_max_event_time(messages).where(_is_late(allowed_lateness))
    return late_df.select(
        "topic", "partition_no", "offset_no", "ts", "newest_ts", lag_micros
    )


def count_late_by_threshold(
    messages: DataFrame, minutes: Sequence[int] = LATENESS_THRESHOLDS_MINUTES
) -> DataFrame:
    """Count late messages per topic for each lateness threshold in ``minutes``."""
    late_counts = F.array(
        *[F.count_if(_is_late(timedelta(minutes=threshold))) for threshold in minutes]
    )
    counts_by_threshold = F.explode(F.map_from_arrays(F.lit(list(minutes)), "late"))
    return (
        _with_max_event_time(messages)
        .groupBy("topic")
        .agg(F.count("*").alias("messages"), late_counts.alias("late"))
        .select(
            "topic",
            "messages",
            counts_by_threshold.alias("allowed_minutes", "late_messages"),
        )
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
    )


def _with_max_event_time(messages: DataFrame) -> DataFrame:
    """Add the running maximum event time per topic as ``newest_ts``.

    Messages with the same arrival time are ordered by event time, so none of them can make
    another late and a plain running maximum is sufficient.
    """
    sort_keys = ["received_at", "ts", "partition_no", "offset_no"]
    topic_groups = ordered_groups(
        messages.select("topic", *sort_keys), ["topic"], sort_keys
    )
    return topic_groups.add(newest_ts=running_max("ts")).rows()


def _is_late(allowed_lateness: timedelta) -> Column:
    return F.col("newest_ts") - F.col("ts") > F.lit(allowed_lateness)


def summarize_partition_load(messages: DataFrame) -> DataFrame:
    """Report each partition's message count, payload bytes, share of its topic and hottest key."""
    key_stats = messages.groupBy("topic", "partition_no", "msg_key").agg(
        F.count("*").alias("sent"), F.sum(F.octet_length("msg_value")).alias("bytes")
    )
    has_key = F.col("msg_key").isNotNull()
    hottest_key = F.min_by(
        "msg_key", F.when(has_key, F.struct(-F.col("sent"), "msg_key"))
    )
    partition_stats = key_stats.groupBy("topic", "partition_no").agg(
        F.sum("sent").alias("messages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("value_bytes"),
        decode_utf8(hottest_key).alias("busiest_key"),
        F.max(F.when(has_key, F.col("sent"))).alias("busiest_key_messages"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("topic_share", F.col("messages") / topic_total)


def detect_schema_drift(messages: DataFrame, schema: StructType) -> DataFrame:
    """Report the record count and first and last seen times per payload field and JSON type.

    ``is_declared`` indicates whether the field is in ``schema``. A new field or type reveals when
    a producer changed its schema, which parsing alone would mask as nulls.
    """
    records = parse_untyped_records(F.col("msg_value").cast("string"))
    return (
        messages.select("received_at", F.explode(records).alias("record"))
        .select("received_at", F.inline(field_types(F.col("record"))))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field").isin(schema.names))
    )
