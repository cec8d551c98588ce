"""SQL over DataFrames."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame


def sql(
    text: str, args: Mapping[str, Any] | None = None, /, **views: DataFrame
) -> DataFrame:
    """Register batch or streaming DataFrames as temporary views and run a query over them.

    ``args`` binds the query's ``:name`` parameters. The views remain registered for later queries.
    """
    if not views:
        raise ValueError("give at least one view")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark = next(iter(views.values())).sparkSession
    return spark.sql(text, args=dict(args or {}))
