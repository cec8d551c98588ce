"""Plans that run streaming aggregations over the replayed message log and return final results."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.messages import decode_messages
from millrace.plans.inputs import MESSAGE_LOG, replay_topic_by_day, replay_topic
from millrace.plans.sql_parts import (
    PERSON_FIELDS,
    WITH_PEOPLE,
    json_integer,
    token_counts,
)
from millrace.sinks.batches import BatchFolder
from millrace.sources.files import read_back
from millrace.sources.replay import SINGLE_BATCH, DEFAULT_BATCHES, replay_table
from millrace.storage import create_scratch_folder
from millrace.streaming import figures
from millrace.streaming.matching import match_people
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    append_to_folder,
    write_changelog,
    read_latest_aggregates,
)
from millrace.streaming.topics import SPLIT_NAME_TOPIC, TEXT_TOPIC

_SLIDING_WINDOW_STARTS_SQL = """unnest([time_bucket(INTERVAL 5 MINUTE, ts),
    time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE])"""


def _run_to_changelog(agg_df: DataFrame) -> BatchFolder:
    work_dir = create_scratch_folder(agg_df.sparkSession, "figures")
    changelog = BatchFolder(f"{work_dir}/changes", agg_df.schema)
    write_changelog(
        agg_df, changelog, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return changelog


def _materialize_stream(stream: DataFrame) -> DataFrame:
    work_dir = create_scratch_folder(stream.sparkSession, "appended")
    append_to_folder(
        stream, f"{work_dir}/rows", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return read_back(stream.sparkSession, f"{work_dir}/rows", "parquet", stream.schema)


def stream_sliding_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per payload and sliding window over daily batches, dropping late data."""
    work_dir = create_scratch_folder(spark, "figures")
    replayer = replay_topic_by_day(spark, data_dir)
    counts = figures.sliding_value_counts(replayer.stream())
    changelog = BatchFolder(f"{work_dir}/changes", counts.schema)
    replayer.feed(
        write_changelog(
            counts, changelog, f"{work_dir}/checkpoint", AS_FAST_AS_POSSIBLE
        )
    )
    return read_latest_aggregates(spark, changelog, ["window_start", "value"])


SLIDING_VALUE_COUNTS_SQL = f"""
WITH feed AS (
    SELECT received_at::DATE AS day, ts, decode(msg_value) AS value
    FROM topic_messages WHERE topic = 'test-events'
), watermarks AS (
    SELECT day, max(max(ts)) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
                - INTERVAL 10 MINUTE AS watermark
    FROM feed GROUP BY day
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, value, count(*) AS messages
FROM (SELECT *, {_SLIDING_WINDOW_STARTS_SQL} AS window_start FROM feed) JOIN watermarks USING (day)
WHERE watermark IS NULL OR window_end > watermark
GROUP BY window_start, value
"""


def stream_sliding_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per topic, key and sliding window, backfilling the full log."""
    counts = figures.sliding_key_counts(
        replay_table(spark, data_dir, MESSAGE_LOG, SINGLE_BATCH)
    )
    return read_latest_aggregates(
        spark, _run_to_changelog(counts), ["window_start", "topic", "key_text"]
    )


SLIDING_KEY_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, topic,
       decode(msg_key) AS key_text, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, {_SLIDING_WINDOW_STARTS_SQL} AS window_start FROM topic_messages)
GROUP BY window_start, topic, key_text
"""


def stream_closed_window_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final salary statistics for each 10-minute window closed by the watermark."""
    messages = replay_topic(spark, data_dir, batches=SINGLE_BATCH)
    return _materialize_stream(figures.closed_window_salaries(messages))


CLOSED_WINDOW_SALARIES_SQL = f"""{WITH_PEOPLE}
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS people,
       min(salary) AS min_salary, max(salary) AS max_salary, avg(salary) AS mean_salary
FROM people
WHERE window_end <= (SELECT max(ts) - INTERVAL 10 MINUTE FROM people)
GROUP BY ALL
"""


def stream_running_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running record count and mean salary per person ID."""
    counts = figures.person_counts(
        replay_topic(spark, data_dir, batches=DEFAULT_BATCHES)
    )
    return read_latest_aggregates(spark, _run_to_changelog(counts), ["id"])


PERSON_COUNTS_SQL = f"""{WITH_PEOPLE}
SELECT id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts, avg(salary) AS mean_salary
FROM people
GROUP BY id
"""


def stream_first_person_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first person received for each event time, regardless of batch boundaries."""
    first_records = figures.first_people(
        replay_topic(spark, data_dir, batches=DEFAULT_BATCHES)
    )
    return read_latest_aggregates(spark, _run_to_changelog(first_records), ["ts"])


FIRST_PEOPLE_SQL = f"""{WITH_PEOPLE}
SELECT ts, partition_no, offset_no, {PERSON_FIELDS}, count(*) OVER (PARTITION BY ts) AS people
FROM people
QUALIFY row_number() OVER (PARTITION BY ts ORDER BY received_at, partition_no, offset_no, pos) = 1
"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over the text topic."""
    counts = figures.word_counts(
        replay_topic(spark, data_dir, TEXT_TOPIC, batches=DEFAULT_BATCHES)
    )
    return read_latest_aggregates(spark, _run_to_changelog(counts), ["word"])


TOPIC_WORD_COUNTS_SQL = token_counts(
    "(SELECT decode(msg_value) AS text FROM topic_messages WHERE topic = 'topic1')"
)


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by at-least-once publishing from the people topic."""
    deduped = figures.first_sightings(
        replay_topic(spark, data_dir, batches=DEFAULT_BATCHES)
    )
    return decode_messages(_run_to_changelog(deduped).read(spark), "ts").select(
        "key_text", "value_text", "ts"
    )


DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT decode(msg_key) AS key_text, decode(msg_value) AS value_text, ts
FROM topic_messages
WHERE topic = 'test-events'
"""


def approx_distinct_people_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per hour in the people topic."""
    hourly_counts = figures.distinct_people_per_hour(replay_topic(spark, data_dir))
    return read_latest_aggregates(
        spark, _run_to_changelog(hourly_counts), ["hour_start"]
    )


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's closed sessions, backfilling the full log."""
    return _materialize_stream(
        figures.sender_sessions(
            replay_table(spark, data_dir, MESSAGE_LOG, SINGLE_BATCH)
        )
    )


CLOSED_SESSIONS_SQL = """
WITH sent AS (
    SELECT topic, decode(msg_key) AS key_text, ts, coalesce(octet_length(msg_value), 0) AS bytes,
           ts - lag(ts) OVER (PARTITION BY topic, key_text ORDER BY ts) > INTERVAL 10 MINUTE
               AS is_new
    FROM topic_messages WHERE msg_key IS NOT NULL
)
SELECT topic, key_text, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages,
       sum(bytes)::BIGINT AS value_bytes
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY topic, key_text ORDER BY ts) AS run
      FROM sent)
GROUP BY topic, key_text, run
HAVING last_ts <= (SELECT date_trunc('millisecond', max(ts)) - INTERVAL 20 MINUTE FROM sent)
"""


def stream_join_person_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two person topics on ID within 10 minutes and flag whether the salaries match."""
    split_names = replay_topic(spark, data_dir, SPLIT_NAME_TOPIC, SINGLE_BATCH)
    return _materialize_stream(
        match_people(split_names, replay_topic(spark, data_dir, batches=SINGLE_BATCH))
    )


MATCHED_PEOPLE_SQL = f"""{WITH_PEOPLE}, tests AS (
    SELECT *, TRY_CAST(decode(msg_value) AS JSON) AS item,
           {json_integer("item", "id")} AS id, {json_integer("item", "salary")} AS salary
    FROM topic_messages WHERE topic = 'test'
)
SELECT t.id, t.partition_no AS test_partition_no, t.offset_no AS test_offset_no, t.ts AS test_ts,
       t.salary AS test_salary, e.partition_no AS event_partition_no,
       e.offset_no AS event_offset_no, e.pos AS event_pos, e.ts AS event_ts,
       e.salary AS event_salary, t.salary IS NOT DISTINCT FROM e.salary AS same_salary
FROM tests t
JOIN people e USING (id)
WHERE e.ts BETWEEN t.ts - INTERVAL 10 MINUTE AND t.ts + INTERVAL 10 MINUTE
"""
