"""Tests for parallel writes and reads of a single file, using synthetic CSV edge cases."""

import csv
import random
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace import storage
from millrace.schemas import DOUBLE, STRING, TIMESTAMP, record
from millrace.session import settings
from millrace.sinks.files import export, export_csv
from millrace.sources import files, split_csv
from millrace.sources.files import read_back
from tests.support import EDGE_CASE_TEXTS, to_multiset, list_data_files, table

SCHEMA = record(first=STRING, amount=DOUBLE, ts=TIMESTAMP, last=STRING)
MICROSECOND_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "\ufdd0",
    "\ufdd0\ufdd1",
    "\ufdd0\ufdd2",
    "\n\n",
    "\na,1.0,,b\n",
    "first",
]


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    monkeypatch.setattr(split_csv, "_LINES_PER_CHUNK", 7)
    monkeypatch.setattr(files, "_MOST_UNSPLIT_BYTES", 4001)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4001"}):
        yield


def count_nonempty_partitions(spark, df) -> int:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return len(to_multiset(df.select(F.spark_partition_id())))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_single_file_export_has_no_single_task_stage(spark, tmp_path, file_format):
    sc = spark.sparkContext
    job_group = f"export-{file_format}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        export(spark.range(0, 100, 1, 4), f"{tmp_path}/an export", file_format)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    assert {
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    } == {4}
    assert [path.name for path in tmp_path.iterdir()] == ["an export"]
    assert len(list_data_files(tmp_path)) == 1
    actual_df = read_back(
        spark, f"{tmp_path}/an export", file_format, spark.range(0).schema
    )
    assert to_multiset(actual_df) == to_multiset((number,) for number in range(100))


@pytest.mark.parametrize("layout", [{}, {"sep": ";", "header": True}])
def test_single_csv_file_is_read_in_parallel(spark, tmp_path, tiny_splits, layout):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(TEXTS, k=4)) for _ in range(1000)]
    rows = [
        (a, 0.1 + 0.2, MICROSECOND_TIMESTAMP, b)
        for a in [None, *TEXTS]
        for b in [None, *TEXTS]
    ]
    rows += [(a, None, None, b) for a, b in zip(random_texts, reversed(random_texts))]
    rows += [(None,) * 4, ("longer than a split\n" * 1000, -0.0, None, "x" * 9000)] * 2
    export_csv(table(spark, SCHEMA, rows).repartition(5), f"{tmp_path}/out", **layout)
    assert len(list_data_files(tmp_path)) == 1
    actual_df = read_back(spark, f"{tmp_path}/out", "csv", SCHEMA, **layout)
    assert actual_df.schema == SCHEMA
    assert to_multiset(actual_df) == to_multiset(rows)
    assert count_nonempty_partitions(spark, actual_df) > 4


@pytest.mark.parametrize("header", [True, False])
def test_merged_file_has_single_header_or_bom(spark, tmp_path, tiny_splits, header):
    columns = ["\ufeffmark", 'two\n"lines"']
    range_df = spark.range(0, 800, 1, 4).where("id >= 200")
    df = range_df.select(*[F.lit(name).alias(name) for name in columns])
    export_csv(df, f"{tmp_path}/out", header=header)
    with list_data_files(tmp_path)[0].open(
        encoding="utf-8" if header else "utf-8-sig"
    ) as csv_file:
        assert list(csv.reader(csv_file)) == [columns] * (600 + header)
    actual_df = read_back(spark, f"{tmp_path}/out", "csv", df.schema, header=header)
    assert to_multiset(actual_df) == to_multiset([columns] * 600)


def test_split_single_column_csv_preserves_blank_values(spark, tmp_path, tiny_splits):
    schema = record(only=STRING)
    rows = [(text,) for text in [None, *TEXTS]] * 40
    export_csv(table(spark, schema, rows).repartition(3), f"{tmp_path}/out")
    assert to_multiset(
        read_back(spark, f"{tmp_path}/out", "csv", schema)
    ) == to_multiset(rows)


def test_empty_export_writes_header(spark, tmp_path):
    export_csv(spark.range(0, 8, 1, 4).where("id > 8"), f"{tmp_path}/out", header=True)
    assert [path.read_text() for path in list_data_files(tmp_path)] == ['"id"\n']


def test_failed_export_leaves_no_files(spark, tmp_path):
    failing_df = spark.range(0, 8, 1, 1).where(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(SparkRuntimeException):
        export_csv(failing_df, f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())


def test_export_to_unmounted_storage_writes_single_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    export_csv(spark.range(0, 8, 1, 4), f"{tmp_path}/out")
    (file,) = list_data_files(tmp_path)
    assert sorted(file.read_text().split()) == [f'"{number}"' for number in range(8)]
