"""Grouped aggregations and top-N selection. All reduce rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Count rows per distinct key, treating null as its own key."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def mean_by(
    df: DataFrame, keys: Sequence[str], column: str, count_name: str = "count"
) -> DataFrame:
    """Return the row count and the mean of non-null values (``mean_<column>``) per key."""
    return df.groupBy(*keys).agg(
        F.count("*").alias(count_name), F.avg(column).alias(f"mean_{column}")
    )


def min_max_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``max_<column>`` and ``min_<column>`` per key, ignoring null values."""
    return df.groupBy(*keys).agg(
        F.max(column).alias(f"max_{column}"), F.min(column).alias(f"min_{column}")
    )


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in column ``name``.

    Filtering directly on the row number lets Spark keep only ``n`` rows per group in each map
    task, so even a very large group shuffles little data.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(name, row_number).where(F.col(name) <= n)


def first_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, partition_by, order_by, 1, name="_place").drop("_place")
