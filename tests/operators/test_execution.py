import pytest
from pyspark.sql import functions as F

from millrace.operators.execution import (
    cached,
    evaluate_once,
    materialize,
    repartition_if_needed,
)
from millrace.operators.grouping import first_per_group
from millrace.operators.views import sql
from tests.support import to_multiset, plan_text, values


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10).select(F.uuid()))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert to_multiset(materialized_df) == to_multiset(materialized_df.repartition(3))


def test_evaluate_once_prevents_reevaluation_in_filter(spark):
    df = evaluate_once(spark.range(3), "digest", F.md5(F.col("id").cast("string")))
    assert plan_text(df.where(F.col("digest") > "a")).count("md5") == 1


def test_repartitions_only_large_underpartitioned_scans(spark):
    def create_materialized_df(num_rows: int, num_files: int):
        return materialize(spark.range(0, num_rows, 1, num_files).select(F.uuid()))

    cores = spark.sparkContext.defaultParallelism
    assert (
        "Exchange"
        in plan_text(repartition_if_needed(create_materialized_df(100_000, 1)))
    ) == (cores > 1)
    assert "Exchange" not in plan_text(
        repartition_if_needed(create_materialized_df(100_000, cores))
    )
    assert "Exchange" not in plan_text(
        repartition_if_needed(create_materialized_df(10, 1))
    )


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    first_rows_df = first_per_group(spark.range(100), [F.col("id") % 2], [F.desc("id")])
    assert "row_number(), 1, Partial" in plan_text(first_rows_df)
    assert sorted(values(first_rows_df)) == [98, 99]


def test_views_remain_registered_after_query(spark):
    result = sql(
        "SELECT id FROM digits WHERE id > :bound", {"bound": 8}, digits=spark.range(10)
    )
    assert values(result) == [9]
    assert spark.table("digits").count() == 10
