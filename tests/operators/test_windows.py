import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import windows
from millrace.operators.sampling import sample_slice_boundaries
from millrace.session import settings
from tests.support import (
    EDGE_CASE_TEXTS,
    timestamp_at,
    to_multiset,
    plan_text,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def rows(spark):
    """Skewed data with two hot keys, one null. The sort columns include nulls and microseconds."""
    rng = random.Random(0)
    records = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice([None, *EDGE_CASE_TEXTS]),
            timestamp_at(rng.randrange(5) / 60e6),
            number,
            rng.choice([None, rng.randrange(1000)]),
        )
        for number in range(1500)
    ]
    return table(
        spark,
        "key string, text string, ts timestamp_ntz, number int, value int",
        records,
    )


@pytest.mark.parametrize("by", [["key"], []], ids=["groups", "whole table"])
def test_sliced_window_functions_match_native_windows(rows, by):
    order_cols = ["text", "ts", "number"]
    sliced = windows.ordered_groups(rows, by, order_cols).add(
        place=windows.row_number(),
        size=windows.group_size(),
        most=windows.group_max("value"),
        least=windows.group_min("value"),
        so_far=windows.running_max("value"),
        before=windows.lag_row("value"),
        after=windows.lead_row("value", "ts"),
    )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(*order_cols)
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(group_window),
        F.max("value").over(group_window),
        F.min("value").over(group_window),
        F.max("value").over(ordered_window),
        F.lag(F.struct("value")).over(ordered_window),
        F.lead(F.struct("value", "ts")).over(ordered_window),
    )
    assert sample_slice_boundaries(rows, by, order_cols)
    assert to_multiset(sliced.rows()) == to_multiset(expected_df)


def test_window_functions_skip_slices_emptied_by_filter(rows):
    sparse_filter = F.col("number") % 97 == 0
    sliced = (
        windows.ordered_groups(rows, ["key"], ["number"])
        .add(place=windows.row_number())
        .where(sparse_filter)
        .add(after=windows.lead_row("place"))
    )
    ordered_window = Window.partitionBy("key").orderBy("number")
    filtered_df = rows.withColumn("place", F.row_number().over(ordered_window)).where(
        sparse_filter
    )
    assert to_multiset(sliced.rows()) == to_multiset(
        filtered_df.select("*", F.lead(F.struct("place")).over(ordered_window))
    )


@pytest.mark.parametrize(
    "order", [F.col, lambda name: F.lit(0)], ids=["distinct", "copies"]
)
def test_skewed_group_is_split_across_partitions(spark, order):
    df = spark.range(6000).select(F.lit("hot").alias("key"), order("id").alias("order"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = windows.with_row_number(df, ["key"], ["order"], "place")
        actual = numbered_df.select("place", F.spark_partition_id()).collect()
    assert sorted(row_number for row_number, _ in actual) == list(range(1, 6001))
    assert (
        max(to_multiset((partition_id,) for _, partition_id in actual).values())
        < 6000 / 5
    )


def test_window_functions_share_one_shuffle(rows):
    groups = windows.ordered_groups(rows, ["key"], ["number"]).add(
        place=windows.row_number()
    )
    with_lead = groups.where(F.col("place") > 1).add(after=windows.lead_row("place"))
    main_branch = plan_text(with_lead.rows()).partition("LocalTableScan")[0]
    assert main_branch.count("Exchange") == 1


def test_small_groups_use_native_window(spark):
    df = spark.range(6000).select("id", (F.col("id") % 2000).alias("key"))
    plan = plan_text(windows.with_row_number(df, ["key"], ["id"], "place"))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_row_number_handles_empty_input(rows):
    assert (
        values(windows.with_row_number(rows.limit(0), ["key"], ["number"], "place"))
        == []
    )
