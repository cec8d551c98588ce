"""Operators that split a skewed group must partition it deterministically across stage retries."""

import pytest
from pyspark.sql import functions as F

from millrace.operators.execution import materialize
from millrace.operators.joins import join_lookup
from millrace.operators.windows import with_row_number
from tests.support import collect_with_shuffle_loss

pytestmark = pytest.mark.usefixtures("tiny_slices", "no_broadcast")

ROW_COUNT = 4000


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(0)
    return materialize(spark.range(0, ROW_COUNT, 1, 4).select("id", key.alias("key")))


def test_salted_join_does_not_drop_or_duplicate_rows_on_retry(spark, skewed):
    joined = join_lookup(skewed, spark.range(50).toDF("key"), "key")
    assert collect_with_shuffle_loss(joined.select("id")) == list(range(ROW_COUNT))


def test_tied_rows_get_consecutive_row_numbers_on_retry(skewed):
    numbered = with_row_number(skewed, [], ["key"], "place")
    assert collect_with_shuffle_loss(numbered.select("place")) == list(
        range(1, ROW_COUNT + 1)
    )
