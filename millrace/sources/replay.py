"""Replay stored tables to jobs that expect files or streams, for backfills and test runs.

Row contents are unchanged; only the format and file layout differ. Copies go to scratch storage.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import storage
from millrace.formats import writer_options
from millrace.functions.tasks import row_index_in_task
from millrace.functions.text import guard_byte_order_mark
from millrace.operators.execution import estimate_size_bytes, repartition_if_needed
from millrace.operators.paging import KeyRange
from millrace.session import settings
from millrace.sources.files import SMALL_FILES_CONF, read_bytes, read_table, table_path
from millrace.sources.streams import files_per_batch, stream_parquet

# Number of micro-batches to replay a table in.
DEFAULT_BATCHES = 3
SINGLE_BATCH = None

_MIN_ROWS_PER_TASK = 5_000
_MAX_BYTES_PER_CORE = 128 * 1024 * 1024
_DOCUMENTS_PER_FOLDER = 2_000
_FOLDERS_PER_READ = 48


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batches: int | None = 1,
    predicate: Column | None = None,
) -> DataFrame:
    """Stream a stored table, optionally filtered by ``predicate``; see :func:`batch_limit_options`.

    ``SINGLE_BATCH`` replays the whole table as one micro-batch, so no row can be late. The table
    is read in place unless it has too few files for the requested number of batches.
    """
    df = read_table(spark, data_dir, table_name)
    row_filter = F.lit(True) if predicate is None else predicate
    num_files = len(df.inputFiles())
    if batches is not SINGLE_BATCH and num_files < batches:
        path = _new_scratch_path(df)
        _small_files_writer(df.where(row_filter), batches).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    else:
        # The file stream source accepts a single file only if its path is a glob pattern.
        path = table_path(
            data_dir, table_name if num_files > 1 else f"{{{table_name}}}"
        )
    options = {} if batches is SINGLE_BATCH else batch_limit_options(df, batches)
    return repartition_if_needed(
        stream_parquet(spark, path, df.schema, **options), like=df
    ).where(row_filter)


def batch_limit_options(df: DataFrame, batches: int) -> dict[str, int]:
    """Return the reader option that splits the files of ``df`` into about ``batches`` batches.

    Uses more batches if one would otherwise exceed the cluster's cache capacity.
    """
    max_batch_bytes = (
        df.sparkSession.sparkContext.defaultParallelism * _MAX_BYTES_PER_CORE
    )
    num_batches = max(batches, estimate_size_bytes(df) / max_batch_bytes)
    return files_per_batch(math.ceil(len(df.inputFiles()) / num_batches))


def stage_text_files(rows: DataFrame, column: str) -> str:
    """Write exactly the lines in ``column`` to scratch text files and return their directory."""
    text = F.col(column)
    # Strip one trailing LF, because the writer appends one to every row.
    stripped = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    staging_dir = _new_scratch_path(rows)
    rows.where(text != "").select(guard_byte_order_mark(stripped)).write.text(
        staging_dir
    )
    return staging_dir


def round_trip_documents(df: DataFrame) -> DataFrame:
    """Write each ``body`` to its own file, then read the files back with their ``file_id``.

    Spark holds a scan's entire file listing on the driver, so the subdirectories are read in
    groups. The result is materialized as Parquet so that later passes do not reopen the files.
    """
    spark = df.sparkSession
    df = df.select("file_id", "body")
    if df.isEmpty():
        return df
    staging_dirs = _stage_document_files(df)
    output_path = _new_scratch_path(df)
    hex_id = F.regexp_extract("path", r"-([0-9A-F]+)\.json(?:/[^/]+)?\z", 1)
    decoded_id = F.unhex(F.nullif(hex_id, F.lit(""))).cast("string")
    file_id = decoded_id.cast(df.schema["file_id"].dataType).alias("file_id")
    body = F.col("content").cast("string").alias("body")
    with settings(spark, SMALL_FILES_CONF):
        for start in range(0, len(staging_dirs), _FOLDERS_PER_READ):
            documents_df = read_bytes(
                spark, staging_dirs[start : start + _FOLDERS_PER_READ]
            )
            documents_df.select(file_id, body).write.parquet(output_path, mode="append")
    return spark.read.schema(df.schema).parquet(output_path)


def _stage_document_files(df: DataFrame) -> list[str]:
    """Write one file per ``body``, with its hex-encoded ``file_id`` in the file name.

    Returns the staging directories, each of which holds a bounded number of files.
    """
    spark = df.sparkSession
    root = _new_scratch_path(df)
    dir_index = F.floor(row_index_in_task() / _DOCUMENTS_PER_FOLDER)
    stem = F.concat_ws("-", row_index_in_task(), F.hex(F.col("file_id").cast("string")))
    files_df = df.select(
        F.concat_ws("-", F.spark_partition_id(), dir_index).alias("folder"),
        F.concat(stem, F.lit(".json")).alias("name"),
        "body",
    )
    local_root = storage.mounted_path(spark, root)
    if local_root is None:
        files_df.write.partitionBy("folder", "name").text(root)
        return [
            f"{root}/{name}" for name in storage.children(spark, root) if "=" in name
        ]

    # Write directly on a mount. Spark's writer would add a directory and a checksum per file and,
    # without Hadoop's native library, spawn a process for each of the three.
    def write_partition(rows: Iterable[Row]) -> Iterator[str]:
        for _, documents in groupby(rows, lambda row: row["folder"]):
            # Use a unique name per attempt, so a failed task's partial output is never read.
            staging_dir = Path(local_root, uuid.uuid4().hex)
            staging_dir.mkdir(parents=True)
            for _, name, body in documents:
                (staging_dir / name).write_bytes((body or b"") + b"\n")
            yield f"{root}/{staging_dir.name}"

    return (
        files_df.withColumn("body", F.col("body").cast("binary"))
        .rdd.mapPartitions(write_partition)
        .collect()
    )


def stage_csv_files(rows: DataFrame, header: bool = True, batches: int = 1) -> str:
    """Write ``rows`` to enough quoted CSV files for ``batches`` batches; return their directory."""
    staging_dir = _new_scratch_path(rows)
    writer = _small_files_writer(rows, batches).options(**writer_options("csv"))
    writer.csv(staging_dir, header=header, quoteAll=True)
    return staging_dir


def split_by_key_range(
    rows: DataFrame, key: str, num_splits: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``rows`` into consecutive, equal-width ranges of an integer key."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bounds = [
        min_key + (max_key - min_key) * i // num_splits for i in range(1, num_splits)
    ]
    ranges = (KeyRange(*key_range) for key_range in pairwise([None, *bounds, None]))
    return [rows.where(key_range.holds(F.col(key))) for key_range in ranges]


class BatchReplayer:
    """Replays stored rows into a stream one batch at a time, ordered by batch label.

    A batch can span any number of files, so batch boundaries do not limit parallelism.
    """

    def __init__(self, rows: DataFrame, batch_label: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = _new_scratch_path(rows)
        self._inbox = storage.create_scratch_folder(self._spark, "inbox")
        writer = _small_files_writer(
            rows.withColumn("delivery", batch_label), DEFAULT_BATCHES
        )
        writer.partitionBy("delivery").parquet(self._waiting)

    def stream(self) -> DataFrame:
        """Return a stream of the batches already delivered and those delivered later."""
        return stream_parquet(
            self._spark, self._inbox, self._schema, recursiveFileLookup=True
        )

    def waiting(self) -> list[str]:
        """Return the labels of the pending batches in lexicographic order."""
        name_parts = (
            name.partition("=") for name in storage.children(self._spark, self._waiting)
        )
        return [
            batch_label for prefix, _, batch_label in name_parts if prefix == "delivery"
        ]

    def deliver(self, batch_label: str) -> None:
        """Atomically move the given batch, if it exists, into the stream's input directory."""
        batch_dir = f"{self._waiting}/delivery={batch_label}"
        if storage.exists(self._spark, batch_dir):
            storage.move_into_place(
                self._spark, batch_dir, f"{self._inbox}/{batch_label}"
            )

    def feed(self, query: StreamingQuery) -> None:
        """Deliver each pending batch as one micro-batch, then stop the query.

        ``query`` must be a running query over :meth:`stream`.
        """
        try:
            for batch_label in self.waiting():
                previous_offset = _get_committed_offset(query)
                self.deliver(batch_label)
                query.processAllAvailable()
                # A poll that started before the batch was delivered can report no new data.
                while (
                    query.isActive and _get_committed_offset(query) == previous_offset
                ):
                    query.processAllAvailable()
            if error := query.exception():
                raise error
        finally:
            query.stop()


def _get_committed_offset(query: StreamingQuery) -> str | None:
    """Return the query's last committed source offset, or None if it has no progress yet."""
    progress = query.lastProgress
    return json.loads(progress.json)["sources"][0]["endOffset"] if progress else None


def _small_files_writer(rows: DataFrame, batches: int) -> DataFrameWriter:
    """Return a writer that produces about one file per batch per core, without a shuffle."""
    rows_per_batch = rows.count() / batches
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_files = min(max(rows_per_batch // _MIN_ROWS_PER_TASK, 1), num_cores)
    return rows.write.option("maxRecordsPerFile", math.ceil(rows_per_batch / num_files))


def _new_scratch_path(rows: DataFrame) -> str:
    return f"{storage.create_scratch_folder(rows.sparkSession, 'replay')}/files"
