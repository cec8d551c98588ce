"""Write indexed WARC archives and read them back with byte-range requests.

Executors access the archives through Arrow filesystems: a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm.tasks import map_rows
from millrace.llm.texts import utf8_bytes
from millrace.llm.warc_records import Capture, decode, encode, payload_digest, record_id
from millrace.operators.execution import materialize
from millrace.operators.joins import join_lookup
from millrace.session import get_shuffle_parallelism

_INDEX_ENTRY_SCHEMA = (
    "page_id long, url string, record_type string, payload_digest string, "
    "record_id string, response_id string, archive string, offset long, length long"
)
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, response_id string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    stored as a response record and the rest as revisit records. The index holds each record's
    ``archive``, ``offset``, ``length``, ``url`` and ``payload_digest``. It is committed last and
    acts as the sole manifest, so orphan files from failed tasks are never read.

    A null ``html`` is treated as empty, while a null ``url`` or id is preserved. Null ids sort
    lowest. Rows with the same id and payload as a response are also stored as responses. Other
    columns are ignored. Fails if the folder already contains an index.
    """
    spark = pages.sparkSession
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    duplicates_df = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    df = join_lookup(df, materialize(duplicates_df), "content", keep_unmatched=True)
    refers_to = F.when(~F.col("owner").eqNullSafe(F.col("page_id")), F.col("owner"))
    df = df.select("page_id", "url", refers_to.alias("refers_to"), "content", "payload")

    storage.make_folder(spark, f"{folder}/archives")
    write_partition = partial(
        _write_archives,
        _resolve_archive_uri(spark, folder),
        date,
        archive_bytes,
        compression_level,
    )
    map_rows(df, write_partition, _INDEX_ENTRY_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of an archive folder. Filter the result to select which records to read."""
    return spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(f"{folder}/index")


def read_records(
    entries: DataFrame, folder: str, max_gap: int = 64 << 10, range_bytes: int = 4 << 20
) -> DataFrame:
    """Fetch the record for each index entry and verify its payload digest.

    Entries are sorted by offset, and those at most ``max_gap`` bytes apart are coalesced into one
    read of up to roughly ``range_bytes``. Entries are partitioned by archive and byte range, so a
    large archive is read by many tasks. The output columns are ``page_id``, ``url``,
    ``record_type``, ``refers_to`` (the page a revisit references), ``payload_bytes``,
    ``payload_digest``, ``payload`` (responses only) and ``response_id``.
    """
    spark = entries.sparkSession
    sorted_df = (
        entries.select("offset", "length", "archive", "response_id")
        .repartition(
            get_shuffle_parallelism(spark),
            "archive",
            F.floor(F.col("offset") / range_bytes),
        )
        .sortWithinPartitions("archive", "offset")
    )
    read_partition = partial(
        _read_archive_records, _resolve_archive_uri(spark, folder), max_gap, range_bytes
    )
    return map_rows(sorted_df, read_partition, _CAPTURE_SCHEMA)


def read_pages(entries: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each index entry, resolving revisit records.

    Each payload is read once, even if multiple entries reference it.
    """
    requested_df = entries.select("page_id", "url", "response_id")
    responses_df = read_index(entries.sparkSession, folder).where(
        F.col("record_type") == "response"
    )
    referenced_df = responses_df.join(
        requested_df.select("response_id").distinct(), "response_id", "left_semi"
    )
    payloads_df = read_records(referenced_df.dropDuplicates(["response_id"]), folder)
    payloads_df = payloads_df.select(
        "response_id", F.col("payload").cast("string").alias("html")
    )
    return join_lookup(requested_df, materialize(payloads_df), "response_id").select(
        "page_id", "url", "html"
    )


def coalesce_byte_ranges(
    entries: Iterable[tuple], max_gap: int, range_bytes: int
) -> Iterator[list]:
    """Group ``(offset, length, ...)`` entries, sorted by offset, into one batch per range read."""
    batch: list[tuple] = []
    start = end = 0
    for entry in entries:
        offset, length = entry[:2]
        if batch and (offset - end > max_gap or offset + length - start > range_bytes):
            yield batch
            batch = []
        batch.append(entry)
        start, end = batch[0][0], offset + length
    if batch:
        yield batch


def _resolve_archive_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow-compatible URI of the archives directory."""
    location = quote(storage.qualify_path(spark, f"{folder}/archives"), safe=":/@")
    return re.sub("^s3a:", "s3:", location)


def _write_archives(
    location: str, date: str, archive_bytes: int, level: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Write pages to uniquely named archives and yield an index entry for each record."""
    filesystem, folder = FileSystem.from_uri(location)
    for first_page in pages:
        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with filesystem.open_output_stream(
            f"{folder}/{archive}", compression=None
        ) as output:
            for page_id, url, refers_to, content_hash, payload in chain(
                [first_page], pages
            ):
                is_response, digest = refers_to is None, payload_digest(payload)
                record_type, stored_payload = (
                    ("response", payload) if is_response else ("revisit", None)
                )
                response_id = record_id(
                    f"{content_hash}/{page_id if is_response else refers_to}"
                )
                warc_record_id = (
                    response_id if is_response else record_id(f"{archive}/{offset}")
                )
                capture = Capture(
                    page_id,
                    url,
                    record_type,
                    refers_to,
                    len(payload),
                    digest,
                    stored_payload,
                )
                length = output.write(
                    encode(capture, warc_record_id, response_id, date, level)
                )
                yield page_id, url, record_type, digest, warc_record_id, response_id, archive, offset, length
                offset += length
                if offset >= archive_bytes:
                    break


def _read_archive_records(
    location: str, max_gap: int, range_bytes: int, entries: Iterator[tuple]
) -> Iterator[tuple]:
    filesystem, folder = FileSystem.from_uri(location)
    for archive, archive_entries in groupby(entries, lambda entry: entry[2]):
        with filesystem.open_input_file(f"{folder}/{archive}") as source:
            for batch in coalesce_byte_ranges(archive_entries, max_gap, range_bytes):
                start, end = batch[0][0], sum(batch[-1][:2])
                data = source.read_at(end - start, start)
                for offset, length, _, response_id in batch:
                    yield *decode(
                        data[offset - start : offset - start + length]
                    ), response_id
