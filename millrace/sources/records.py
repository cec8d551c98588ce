"""Small DataFrames built from local records."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame, such as a lookup table, from tuples. Nulls are preserved.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their size
    and reading them needs no Python worker.
    """
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
