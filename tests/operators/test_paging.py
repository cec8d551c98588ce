import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.execution import materialize
from millrace.operators.paging import KeyRange, get_page, pages, paginate, range_start
from tests.support import to_multiset, plan_text, table, values

IDS = [-(2**62), -21, -20, 0, *range(1, 300, 2), 2**62]


@pytest.fixture
def rows(spark):
    shuffled = random.Random(0).sample(IDS, len(IDS))
    return table(
        spark, "id long, label string", [(key, f"row {key}") for key in shuffled]
    )


def test_get_page_returns_next_keys_in_order(rows):
    assert values(get_page(rows, "id", size=3)) == IDS[:3]
    assert values(get_page(rows, "id", after=0, size=3)) == [1, 3, 5]


def test_supports_overlapping_partial_and_empty_pages(rows):
    ranges = [
        KeyRange(upto=-20),
        KeyRange(-20),
        KeyRange(0),
        KeyRange(3, 7),
        KeyRange(2**62),
    ]
    expected_keys = [IDS[:3], [0, 1, 3, 5], [1, 3, 5, 7], [5, 7], []]
    assert to_multiset(pages(rows, "id", ranges, size=4)) == to_multiset(
        (page_no, slot, key, f"row {key}")
        for page_no, page_keys in enumerate(expected_keys, 1)
        for slot, key in enumerate(page_keys, 1)
    )


def test_pages_handles_empty_input(rows):
    assert values(pages(rows.limit(0), "id", [KeyRange()])) == []


@pytest.mark.usefixtures("tiny_slices")
def test_paginate_assigns_page_and_cursor_to_each_key(rows):
    assert to_multiset(paginate(rows, "id", size=7)) == to_multiset(
        (
            key,
            index // 7 + 1,
            index % 7 + 1,
            IDS[index - index % 7 - 1] if index >= 7 else None,
        )
        for index, key in enumerate(IDS)
    )


def test_range_upper_bound_is_inclusive(spark):
    keys = table(spark, "id long", [(key,) for key in (-20, -19, 0, 1, 20, 21)])
    assert values(keys.select(range_start(F.col("id"), 20))) == [
        -40,
        -20,
        -20,
        0,
        0,
        20,
    ]


def test_pages_is_lazy_and_uses_single_scan(spark, rows):
    materialized_df = materialize(rows)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    pages_df = pages(
        materialized_df, "id", [KeyRange(upto=20), KeyRange(20), KeyRange(40)]
    )
    assert set(get_job_ids()) == initial_job_ids
    assert plan_text(pages_df).count("FileScan") == 1
