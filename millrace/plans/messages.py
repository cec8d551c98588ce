"""Plans that run data quality checks on the stored message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import decode_utf8
from millrace.jobs import messages
from millrace.plans.inputs import MESSAGE_LOG, read_topic
from millrace.plans.sql_parts import WITH_PEOPLE
from millrace.schemas import PERSON_SCHEMA
from millrace.sources.files import read_back, read_table
from millrace.storage import create_scratch_folder

_WITH_RUNNING_MAX_TS = """
WITH timed AS (
    SELECT *, max(ts) OVER (PARTITION BY topic ORDER BY received_at
                            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest_ts
    FROM topic_messages
)"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages the consumer would drop or store with data loss, recording the reason."""
    quarantine_path = f"{create_scratch_folder(spark, 'bad-messages')}/quarantine"
    messages.quarantine_bad(read_topic(spark, data_dir), quarantine_path)
    quarantined = read_back(
        spark, quarantine_path, "parquet", messages.BAD_MESSAGE_SCHEMA
    )
    value = decode_utf8(F.col("msg_value")).alias("value")
    return quarantined.select("partition_no", "offset_no", "reason", "people", value)


BAD_MESSAGES_SQL = f"""{WITH_PEOPLE}, findings AS (
    SELECT partition_no, offset_no,
           bool_or(id IS NULL AND (item ->> '$.id') IS NOT NULL
                OR dob_year IS NULL AND (item ->> '$.dob_year') IS NOT NULL
                OR dob_month IS NULL AND (item ->> '$.dob_month') IS NOT NULL
                OR salary IS NULL AND (item ->> '$.salary') IS NOT NULL) AS bad_field,
           bool_or(coalesce(id, dob_year, dob_month, salary) IS NULL
               AND coalesce(name, gender) IS NULL) AS empty_person
    FROM people JOIN items USING (partition_no, offset_no, pos)
    GROUP BY ALL
)
SELECT partition_no, offset_no,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN coalesce(len(payloads.items), 0) = 0 THEN 'no_people'
            WHEN bad_field THEN 'bad_field'
            WHEN empty_person THEN 'empty_person' END AS reason,
       coalesce(len(payloads.items), 0)::INTEGER AS people,
       decode(msg_value) AS value
FROM payloads LEFT JOIN findings USING (partition_no, offset_no)
WHERE reason IS NOT NULL
"""


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps for each topic partition."""
    return messages.audit_offsets(read_table(spark, data_dir, MESSAGE_LOG))


OFFSET_GAPS_SQL = """
SELECT topic, partition_no, count(*) AS messages,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS largest_gap
FROM (SELECT *, offset_no - 1
                - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS gap
      FROM topic_messages)
GROUP BY topic, partition_no
"""


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived over 10 minutes behind their topic's latest event time."""
    return messages.find_late_messages(read_table(spark, data_dir, MESSAGE_LOG))


LATE_MESSAGES_SQL = f"""{_WITH_RUNNING_MAX_TS}
SELECT topic, partition_no, offset_no, ts, newest_ts,
       epoch_us(newest_ts) - epoch_us(ts) AS behind_micros
FROM timed
WHERE ts < newest_ts - INTERVAL 10 MINUTE
"""


def late_ratio_by_watermark_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's late message ratio for several candidate watermark delays."""
    return messages.count_late_by_threshold(read_table(spark, data_dir, MESSAGE_LOG))


LATE_RATIOS_SQL = f"""{_WITH_RUNNING_MAX_TS}
SELECT topic, count(*) AS messages, allowed_minutes,
       count(*) FILTER (ts < newest_ts - to_minutes(allowed_minutes)) AS late_messages,
       late_messages / messages AS late_share
FROM (SELECT *, unnest([0, 1, 5, 10, 30, 60, 360, 1440]) AS allowed_minutes FROM timed)
GROUP BY topic, allowed_minutes
"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew and the most frequent key in each partition."""
    return messages.summarize_partition_load(read_table(spark, data_dir, MESSAGE_LOG))


PARTITION_LOAD_SQL = """
WITH busiest AS (
    SELECT topic, partition_no, decode(msg_key) AS busiest_key, count(*) AS busiest_key_messages
    FROM topic_messages
    WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY count(*) DESC, msg_key) = 1
)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS topic_share
FROM (SELECT topic, partition_no, count(*) AS messages,
             coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
      FROM topic_messages GROUP BY topic, partition_no)
LEFT JOIN busiest USING (topic, partition_no)
"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and JSON types in person messages and when each was seen."""
    return messages.detect_schema_drift(read_topic(spark, data_dir), PERSON_SCHEMA)


FIELD_DRIFT_SQL = f"""{WITH_PEOPLE}
SELECT field, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN 'integer'
                   WHEN kind = 'DOUBLE' THEN 'number'
                   WHEN kind = 'VARCHAR' THEN 'string'
                   ELSE lower(kind) END AS json_type,
       count(*) AS records, min(received_at) AS first_seen, max(received_at) AS last_seen,
       field IN {PERSON_SCHEMA.names} AS is_declared
FROM (SELECT received_at, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
      FROM items)
GROUP BY ALL
"""
