import pytest
from pyspark.sql import functions as F

from millrace.jobs import upkeep
from millrace.operators.execution import materialize
from tests.support import timestamp_at, to_multiset, list_data_files, table

MINUTES_PER_DAY = 24 * 60
SCHEMA = "name string, ts timestamp_ntz"


def test_finds_duplicate_missing_and_unexpected_records(spark):
    def create_df(*names):
        return table(spark, SCHEMA, [(name, timestamp_at(0)) for name in names])

    mismatches_df = upkeep.find_mismatched_records(
        create_df(None, "a", "a"),
        {"same": create_df("a", None, "a"), "off": create_df("", "a", "a", "a")},
    )
    expected = [("off", None, 1, 0), ("off", "", 0, 1), ("off", "a", 2, 3)]
    assert to_multiset(mismatches_df.drop("ts")) == to_multiset(expected)


def test_control_totals_count_rows_and_distinct_ids(spark):
    rows = [
        (1, 2**31 - 1, timestamp_at(0)),
        (1, 2**31 - 1, timestamp_at(1)),
        (None, None, timestamp_at(MINUTES_PER_DAY)),
    ]
    totals_df = upkeep.compute_daily_totals(
        table(spark, "id int, salary int, ts timestamp_ntz", rows)
    )
    assert to_multiset(totals_df) == to_multiset(
        [
            (timestamp_at(0).date(), 2, 1, 2**32 - 2),
            (timestamp_at(MINUTES_PER_DAY).date(), 1, 0, None),
        ]
    )


def test_compaction_splits_large_partition_into_files_near_target_size(spark, tmp_path):
    ts = (
        F.when(F.col("id") < 10, "2024-03-05")
        .otherwise("2024-03-04")
        .cast("timestamp_ntz")
    )
    fragmented_df = materialize(
        spark.range(0, 50_000, 1, 40).select(F.uuid(), ts).toDF("name", "ts")
    )
    compacted_df = upkeep.compact_by_day(
        fragmented_df, f"{tmp_path}/days", file_bytes=400_000
    )

    assert to_multiset(compacted_df.drop("ts_day")) == to_multiset(fragmented_df)
    assert len(list_data_files(tmp_path / "days" / "ts_day=2024-03-05")) == 1
    file_sizes = [
        path.stat().st_size
        for path in list_data_files(tmp_path / "days" / "ts_day=2024-03-04")
    ]
    assert file_sizes == pytest.approx([400_000] * 5, rel=0.25)


def test_compaction_is_idempotent_and_rejects_stale_target(spark, tmp_path):
    rows = [
        ("a", timestamp_at(0)),
        ("a", timestamp_at(0)),
        (None, timestamp_at(MINUTES_PER_DAY)),
        ("undated", None),
    ]
    target_path = f"{tmp_path}/days"
    for _ in range(2):
        compacted_df = upkeep.compact_by_day(table(spark, SCHEMA, rows), target_path)
        assert to_multiset(compacted_df) == to_multiset(
            (name, ts, ts and ts.date()) for name, ts in rows
        )
    with pytest.raises(upkeep.RowCountMismatchError):
        upkeep.compact_by_day(table(spark, SCHEMA, rows * 2), target_path)


def test_compaction_handles_empty_input(spark, tmp_path):
    assert (
        upkeep.compact_by_day(table(spark, SCHEMA, []), f"{tmp_path}/days").count() == 0
    )
