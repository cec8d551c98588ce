"""Keyset pagination over the user table by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.paging import KeyRange, pages, range_start
from millrace.operators.views import sql

# Default page size and the id boundaries used as pagination cursors.
PAGE_SIZE = 20
PAGE_BOUNDS = (20, 40, 60, 80, 100)


def fetch_keyset_pages(
    users: DataFrame, bounds: Sequence[int] = PAGE_BOUNDS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Fetch a page up to the first bound and a page after each bound from the ``users`` view."""
    ranges = [KeyRange(upto=bounds[0]), *(KeyRange(after=bound) for bound in bounds)]
    return pages(sql("SELECT * FROM users", users=users), "id", ranges, page_size)


def summarize_key_ranges(users: DataFrame, width: int = PAGE_SIZE) -> DataFrame:
    """Return the user count and min and max id for each non-empty id range of the given width."""
    ranges = users.groupBy(range_start(F.col("id"), width).alias("after_id")).agg(
        F.count("*").alias("users"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    upper_bound = (F.col("after_id") + width).alias("upto_id")
    return ranges.select("after_id", upper_bound, "users", "first_id", "last_id")
