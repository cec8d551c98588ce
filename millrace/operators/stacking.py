"""Unions of DataFrames that share a schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_labels(
    label_col: str, tables: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the tables by column name, prepending each table's label as ``label_col``."""
    labelled = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)
