"""Table maintenance: sink reconciliation and small-file compaction."""

import math
import uuid
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from millrace import storage
from millrace.operators.execution import (
    estimate_size_bytes,
    materialize,
    deterministic_salt,
)
from millrace.operators.grouping import count_by
from millrace.operators.joins import join_lookup
from millrace.operators.stacking import union_with_labels
from millrace.schemas import INT, record
from millrace.sources.records import from_records

TARGET_FILE_BYTES = 128 * 1024 * 1024

_SAMPLE_ROWS = 20_000


class RowCountMismatchError(RuntimeError):
    """Raised when the row count of a rewritten directory differs from that of its source."""


def compute_daily_totals(people: DataFrame) -> DataFrame:
    """Compute control totals per event date for quick reconciliation between sinks."""
    return people.groupBy(F.col("ts").cast("date").alias("ts_day")).agg(
        F.count("*").alias("people"),
        F.count_distinct("id").alias("ids"),
        F.sum("salary").alias("salary_sum"),
    )


def find_mismatched_records(
    expected: DataFrame, actual_by_sink: Mapping[str, DataFrame]
) -> DataFrame:
    """Return records whose count in a ``sink`` differs from their count in ``expected``.

    The comparison is null-safe. All sinks are counted in a single shuffle.
    """
    columns = expected.columns
    tables = dict(enumerate([expected, *actual_by_sink.values()]))
    expected_count, *actual_counts = (
        F.count_if(F.col("_table") == index) for index in tables
    )
    counts_by_sink = F.map_from_arrays(
        F.lit(list(actual_by_sink)), F.array(*actual_counts)
    )
    return (
        union_with_labels("_table", tables)
        .groupBy(*columns)
        .agg(expected_count.alias("expected_rows"), counts_by_sink.alias("_found"))
        .select("*", F.explode("_found").alias("sink", "found_rows"))
        .where(F.col("found_rows") != F.col("expected_rows"))
        .select("sink", *columns, "expected_rows", "found_rows")
    )


def compact_by_day(
    df: DataFrame, target_path: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact ``df`` into files of about ``file_bytes``, partitioned by ``ts_day``; read it back.

    Output is written to a hidden staging directory and renamed to ``target_path`` once its row
    count is validated, so an interrupted job is safe to rerun. Source cleanup is left to its owner.
    """
    spark = df.sparkSession
    with_day = df.withColumn("ts_day", F.col("ts").cast("date"))
    rows_by_day = dict(count_by(with_day, "ts_day").collect())
    total_rows = sum(rows_by_day.values())

    def validate_row_count(path: str) -> None:
        actual_rows = spark.read.schema(with_day.schema).parquet(path).count()
        if actual_rows != total_rows:
            raise RowCountMismatchError(
                f"{path} holds {actual_rows} rows but its source has {total_rows}"
            )

    if storage.exists(spark, target_path):
        validate_row_count(target_path)
    else:
        parent, separator, _ = target_path.rstrip("/").rpartition("/")
        staging_path = f"{parent}{separator}_drafts/{uuid.uuid4().hex}"
        rows_per_file = file_bytes / _estimate_bytes_per_row(df, total_rows)
        files_by_day = {
            day: math.ceil(count / rows_per_file) for day, count in rows_by_day.items()
        }
        _repartition_by_file(with_day, files_by_day).write.partitionBy(
            "ts_day"
        ).parquet(staging_path)
        validate_row_count(staging_path)
        storage.move_into_place(spark, staging_path, target_path)
    return spark.read.schema(with_day.schema).parquet(target_path)


def _estimate_bytes_per_row(df: DataFrame, total_rows: int) -> float:
    """Estimate row size from one sample file, since small files are mostly headers and footers."""
    fraction = min(1.0, _SAMPLE_ROWS / max(total_rows, 1))
    sample = materialize(df.sample(fraction=fraction, seed=0).repartition(1))
    return estimate_size_bytes(sample) / max(fraction * total_rows, 1)


def _repartition_by_file(
    df: DataFrame, files_by_day: Mapping[date | None, int]
) -> DataFrame:
    file_counts = files_by_day.values()
    *file_offsets, total_files = accumulate(file_counts, initial=0)
    layout = from_records(
        df.sparkSession,
        zip(files_by_day, file_offsets, file_counts, strict=True),
        record(ts_day=DateType(), _first_file=INT, _files=INT),
    )
    partition_id = F.col("_first_file") + deterministic_salt(F.col("_files"))
    salted = join_lookup(df, layout, "ts_day").select(
        *df.columns, partition_id.alias("_file")
    )
    return salted.repartitionById(max(total_files, 1), "_file").drop("_file")
