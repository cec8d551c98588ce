"""Keyset pagination over a unique integer key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.grouping import top_n_per_group
from millrace.operators.windows import ordered_groups, lag_row, row_number


class KeyRange(NamedTuple):
    """The key range ``after < key <= upto``. None leaves that side unbounded."""

    after: int | None = None
    upto: int | None = None

    def holds(self, key: Column) -> Column:
        """Return a range predicate on ``key`` that Spark can push down to the scan."""
        in_range = key.isNotNull()
        if self.after is not None:
            in_range &= key > self.after
        if self.upto is not None:
            in_range &= key <= self.upto
        return in_range


def get_page(
    df: DataFrame, key: str, after: int | None = None, size: int = 20
) -> DataFrame:
    """Return the first ``size`` rows with a key greater than ``after``, in key order."""
    return df.where(KeyRange(after).holds(F.col(key))).orderBy(key).limit(size)


def pages(
    df: DataFrame, key: str, ranges: Sequence[KeyRange], size: int = 20
) -> DataFrame:
    """Return the first ``size`` rows per range, prepending 1-based ``page_no`` and ``slot``.

    The table is scanned once for all pages. Each task emits at most ``size`` rows per segment
    between adjacent range bounds, and only those rows are replicated to their candidate pages.
    """
    page_nos = [
        F.when(key_range.holds(F.col(key)), i) for i, key_range in enumerate(ranges, 1)
    ]
    segment = F.concat_ws(",", *page_nos)
    candidates = top_n_per_group(
        df.where(segment != ""), [segment], [key], size, name="slot"
    )
    exploded = candidates.withColumn(
        "page_no", F.explode(F.array_compact(F.array(*page_nos)))
    )
    ranked = top_n_per_group(exploded, ["page_no"], [key], size, name="slot")
    return ranked.select("page_no", "slot", *df.columns)


def paginate(df: DataFrame, key: str, size: int = 20) -> DataFrame:
    """Return each key with its ``page_no``, its ``slot`` and its page's cursor ``after_<key>``."""
    numbered = (
        ordered_groups(df.select(key), [], [key])
        .add(position=row_number(), before=lag_row(key))
        .rows()
    )
    offset = F.col("position") - 1
    paged = numbered.select(
        key,
        (F.call_function("div", offset, F.lit(size)) + 1).alias("page_no"),
        (offset % size + 1).cast("int").alias("slot"),
        F.when(offset % size == 0, F.col("before")[key]).alias("bound"),
    )
    cursor = F.max("bound").over(Window.partitionBy("page_no"))
    return paged.select(key, "page_no", "slot", cursor.alias(f"after_{key}"))


def range_start(key: Column, width: int) -> Column:
    """Return the exclusive lower bound of the range containing ``key``, a multiple of ``width``."""
    return key - 1 - F.pmod(key - 1, F.lit(width))
