"""CLI command implementations.

Each parameter after ``spark`` becomes a CLI option, as does each :class:`StreamConfig` field. The
CLI awaits a returned streaming query, and displays or writes a returned DataFrame.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace import plans
from millrace.formats import FILE_FORMATS
from millrace.jobs import erasure, nested, orders, person_files, upkeep, words
from millrace.operators import paging, views
from millrace.operators.execution import materialize
from millrace.operators.inference import infer_column_types, with_inferred_types
from millrace.operators.joins import join_lookup
from millrace.operators.profiling import profile_columns
from millrace.schemas import (
    SPLIT_NAME_PERSON_SCHEMA,
    STORED_PERSON_SCHEMA,
    USER_CSV_SCHEMA,
)
from millrace.sinks import files as file_sinks
from millrace.sinks.batches import BatchFolder
from millrace.sources.files import read_csv, read_documents, read_files, read_parquet
from millrace.sources.streams import files_per_batch
from millrace.sources.synthetic import (
    PEOPLE_PER_FILE,
    synthetic_people,
    write_person_files,
)
from millrace.streaming import consumer, figures, publisher
from millrace.streaming.feed import drain_feed
from millrace.streaming.files import (
    ingest_delimited,
    query_person_files,
    aggregate_car_loads,
)
from millrace.streaming.matching import match_people
from millrace.streaming.runner import EVERY_SECOND, append_to_folder, write_changelog
from millrace.streaming.topics import (
    PEOPLE_TOPIC,
    SPLIT_NAME_TOPIC,
    TEXT_TOPIC,
    open_topic,
)

AGGREGATIONS = {
    "sliding-value-counts": figures.sliding_value_counts,
    "sliding-key-counts": figures.sliding_key_counts,
    "distinct-people-per-hour": figures.distinct_people_per_hour,
    "person-counts": figures.person_counts,
    "first-people": figures.first_people,
    "word-counts": figures.word_counts,
    "first-sightings": figures.first_sightings,
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger and maximum micro-batch size for a streaming query."""

    checkpoint: str
    trigger: str = EVERY_SECOND
    batch_size: int = 0


def generate(
    spark: SparkSession,
    output: str,
    count: int,
    seed: int = 0,
    per_file: int = PEOPLE_PER_FILE,
) -> None:
    """Write synthetic person records as JSON Lines files for the publisher."""
    write_person_files(synthetic_people(spark, count, seed), output, per_file)


def publish(
    spark: SparkSession,
    folder: str,
    sink: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
    multiline: bool = False,
) -> StreamingQuery:
    """Publish each record from incoming person files as a JSON message."""
    target_topic = open_topic(sink, topic)
    options = {"multiline": multiline, **files_per_batch(pace.batch_size)}
    return publisher.publish_people(
        spark, folder, target_topic, pace.checkpoint, pace.trigger, **options
    )


def relay(
    spark: SparkSession,
    folder: str,
    sink: str,
    pace: StreamConfig,
    topic: str = TEXT_TOPIC,
) -> StreamingQuery:
    """Publish each line from incoming text files as a message."""
    target_topic = open_topic(sink, topic)
    options = files_per_batch(pace.batch_size)
    return publisher.publish_lines(
        spark, folder, target_topic, pace.checkpoint, pace.trigger, **options
    )


def republish(
    spark: SparkSession,
    source: str,
    sink: str,
    sink_topic: str,
    pace: StreamConfig,
    topic: str = SPLIT_NAME_TOPIC,
) -> StreamingQuery:
    """Republish split-name person messages as normalized JSON."""
    source_topic = open_topic(source, topic)
    target_topic = open_topic(sink, sink_topic)
    if source_topic == target_topic:
        raise ValueError("a topic cannot be republished into itself")
    messages = source_topic.subscribe(spark, pace.batch_size)
    return publisher.republish(
        messages, SPLIT_NAME_PERSON_SCHEMA, target_topic, pace.checkpoint, pace.trigger
    )


def consume(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
    table_format: str = "parquet",
    rows_per_file: int = 500_000,
) -> StreamingQuery:
    """Append person records from a topic to a table and to JSON, CSV and Parquet directories."""
    messages = open_topic(source, topic).subscribe(spark, pace.batch_size)
    outputs = consumer.PeopleOutputs.under(output, table_format)
    return consumer.consume_people(
        messages, outputs, pace.checkpoint, pace.trigger, rows_per_file
    )


def feed(
    spark: SparkSession,
    folder: str,
    sink: str,
    output: str,
    checkpoint: str,
    topic: str = PEOPLE_TOPIC,
    table_format: str = "parquet",
    batch_size: int = 0,
) -> None:
    """Run the publisher and consumer until all person files are processed."""
    outputs = consumer.PeopleOutputs.under(output, table_format)
    drain_feed(spark, folder, open_topic(sink, topic), outputs, checkpoint, batch_size)


def audit(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
) -> StreamingQuery:
    """Write a text audit log of each micro-batch read from a topic."""
    messages = open_topic(source, topic).subscribe(spark, pace.batch_size)
    return consumer.audit_batches(messages, output, pace.checkpoint, pace.trigger)


def archive(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
    table_format: str = "parquet",
) -> StreamingQuery:
    """Append messages from a topic to a catalog table."""
    messages = open_topic(source, topic).subscribe(spark, pace.batch_size)
    target_table = consumer.archive_table(table, output, table_format)
    return consumer.archive_messages(
        messages, target_table, pace.checkpoint, pace.trigger
    )


def upsert(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
) -> StreamingQuery:
    """Upsert each person's latest record from a topic into a table."""
    messages = open_topic(source, topic).subscribe(spark, pace.batch_size)
    return consumer.upsert_people(
        messages, output, quarantine, pace.checkpoint, pace.trigger
    )


def track(
    spark: SparkSession,
    figure: str,
    source: str,
    output: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
) -> StreamingQuery:
    """Run a streaming aggregation over a topic and write each batch's updates to a changelog."""
    aggregated_df = AGGREGATIONS[figure](
        open_topic(source, topic).subscribe(spark, pace.batch_size)
    )
    changelog_sink = BatchFolder(output, aggregated_df.schema)
    return write_changelog(aggregated_df, changelog_sink, pace.checkpoint, pace.trigger)


def close_windows(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
) -> StreamingQuery:
    """Append salary aggregates for each 10-minute window once it closes."""
    messages = open_topic(source, topic).subscribe(spark, pace.batch_size)
    salaries = figures.closed_window_salaries(messages)
    return append_to_folder(salaries, output, pace.checkpoint, pace.trigger)


def close_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig,
    topic: str = PEOPLE_TOPIC,
) -> StreamingQuery:
    """Append each sender's activity sessions once they close."""
    sessions = figures.sender_sessions(
        open_topic(source, topic).subscribe(spark, pace.batch_size)
    )
    return append_to_folder(sessions, output, pace.checkpoint, pace.trigger)


def match_topics(
    spark: SparkSession, source: str, output: str, pace: StreamConfig
) -> StreamingQuery:
    """Join the two person topics within a time interval and append the matched pairs."""
    topics = (open_topic(source, name) for name in (SPLIT_NAME_TOPIC, PEOPLE_TOPIC))
    matched_df = match_people(
        *(topic.subscribe(spark, pace.batch_size) for topic in topics)
    )
    return append_to_folder(matched_df, output, pace.checkpoint, pace.trigger)


def query_people(
    spark: SparkSession, folder: str, sql: str, output: str, pace: StreamConfig
) -> StreamingQuery:
    """Run SQL over incoming person files (the "people" view) and append results to a directory."""
    result_df = query_person_files(
        spark, folder, sql, **files_per_batch(pace.batch_size)
    )
    return append_to_folder(result_df, output, pace.checkpoint, pace.trigger)


def ingest_users(
    spark: SparkSession,
    folder: str,
    output: str,
    quarantine: str,
    pace: StreamConfig,
    sep: str = ";",
) -> StreamingQuery:
    """Parse incoming delimited user files into typed rows and quarantine malformed lines."""
    options = {"sep": sep, **files_per_batch(pace.batch_size)}
    return ingest_delimited(
        spark,
        folder,
        USER_CSV_SCHEMA,
        output,
        quarantine,
        pace.checkpoint,
        pace.trigger,
        **options,
    )


def car_loads(
    spark: SparkSession, folder: str, trains: str, output: str, pace: StreamConfig
) -> StreamingQuery:
    """Maintain running car load totals per direction from incoming CSV files."""
    trains_df = read_csv(spark, trains)
    options = files_per_batch(pace.batch_size)
    return aggregate_car_loads(
        folder, trains_df, output, pace.checkpoint, pace.trigger, **options
    )


def query(
    spark: SparkSession,
    folder: str,
    sql: str,
    view: str = "records",
    file_format: str = "parquet",
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Run SQL over files."""
    return views.sql(
        sql, **{view: read_files(spark, folder, file_format, infer, multiline)}
    )


def join(
    spark: SparkSession,
    folder: str,
    lookup: str,
    key: str,
    lookup_key: str = "",
    file_format: str = "csv",
) -> DataFrame:
    """Join rows to a lookup table using null-safe equality on the join key."""
    fact_df, lookup_df = (
        read_files(spark, path, file_format) for path in (folder, lookup)
    )
    return join_lookup(fact_df, lookup_df, key, lookup_key or key)


def page(
    spark: SparkSession, folder: str, after: int, key: str = "id", size: int = 20
) -> DataFrame:
    """Fetch the next page of a Parquet table using keyset pagination."""
    return paging.get_page(read_parquet(spark, folder), key, after, size)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the space-separated words in text files."""
    return words.count_tokens_in_files(spark, folder)


def load_people(spark: SparkSession, folder: str) -> DataFrame:
    """Load person files in any supported layout."""
    return person_files.parse_person_files(read_documents(spark, folder))


def describe_csv(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Infer column types from CSV files."""
    return infer_column_types(read_csv(spark, folder, multiline=multiline))


def describe_json(spark: SparkSession, folder: str) -> DataFrame:
    """Infer one nested schema from JSON documents."""
    return nested.describe_fields(read_documents(spark, folder))


def load_csv(
    spark: SparkSession,
    folder: str,
    table: str,
    table_format: str = "parquet",
    multiline: bool = False,
) -> None:
    """Append CSV files to a catalog table, casting each column to its narrowest lossless type."""
    typed_df = with_inferred_types(read_csv(spark, folder, multiline=multiline))
    file_sinks.append_table(typed_df, table, table_format)


def convert_json(spark: SparkSession, folder: str, output: str) -> None:
    """Convert JSON documents of unknown schema to one nested Parquet table."""
    nested.convert_to_parquet(read_documents(spark, folder), output)


def profile(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Profile the completeness, cardinality and value range of each column."""
    return profile_columns(read_files(spark, folder, file_format))


def export(
    spark: SparkSession,
    folder: str,
    output: str,
    file_format: str = "csv",
    files: int = 1,
    sep: str = ",",
    header: bool = False,
) -> None:
    """Export a Parquet table to a new directory, by default as a single file."""
    options = {"sep": sep, "header": header} if file_format == "csv" else {}
    file_sinks.export(
        read_parquet(spark, folder), output, file_format, files or None, **options
    )


def merge_orders(
    spark: SparkSession, folder: str, load_no: int, output: str, quarantine: str
) -> None:
    """Merge one CSV order export into the table of current orders."""
    orders.merge_load(orders.read_export(spark, folder), load_no, output, quarantine)


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the consumer's JSON and CSV copies with its Parquet copy."""
    dfs_by_format = {
        file_format: BatchFolder(
            f"{folder}/{file_format}", STORED_PERSON_SCHEMA, file_format
        ).read(spark)
        for file_format in FILE_FORMATS
    }
    return upkeep.find_mismatched_records(dfs_by_format.pop("parquet"), dfs_by_format)


def compact(
    spark: SparkSession,
    folder: str,
    output: str,
    file_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> None:
    """Compact the consumer's small Parquet files into a few large files per day."""
    upkeep.compact_by_day(
        BatchFolder(folder, STORED_PERSON_SCHEMA).read(spark), output, file_bytes
    )


def erase(
    spark: SparkSession,
    folder: str,
    requests: str,
    retired: str,
    topic: str = PEOPLE_TOPIC,
) -> None:
    """Apply a topic's person erasure requests to the consumer's batch directories."""
    messages = read_parquet(spark, requests)
    erasure_requests = materialize(
        erasure.extract_erasure_requests(messages.where(messages["topic"] == topic))
    )
    outputs = consumer.PeopleOutputs.under(folder, "parquet")
    for sink in (*outputs.copies.values(), outputs.report):
        if sink.numbers(spark):
            erasure.erase_people(sink, erasure_requests, retired)


def run(spark: SparkSession, plan: str, folder: str) -> DataFrame:
    """Run a named plan over a directory of input tables."""
    return plans.get_plans()[plan](spark, folder)
