"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from millrace.schemas import DOUBLE, STRING, TIMESTAMP, record

_VALUE_SCHEMA = record(text=STRING, time=TIMESTAMP, number=DOUBLE, exact=STRING)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its completeness, cardinality and value range.

    Ranges cover string, timestamp and numeric columns. All counts are exact and come from a single
    scan with partial aggregation. All NaNs count as one value, as do 0.0 and -0.0. The numeric
    min, max and mean include only finite values.
    """
    dtypes = [field.dataType for field in df.schema]
    indexed_df = df.toDF(*map(str, range(len(dtypes))))
    values = [_to_comparable(indexed_df[i], dtype) for i, dtype in enumerate(dtypes)]
    value_counts = (
        indexed_df.select(F.posexplode(F.array(*values)).alias("place", "value"))
        .select("place", "value.*")
        .groupBy("place", *_VALUE_SCHEMA.names)
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero-count placeholder per column so that an empty table still lists its columns.
    placeholders = (
        df.sparkSession.range(0, len(dtypes), 1, 1)
        .toDF("place")
        .withColumn("rows", F.lit(0))
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    is_not_null = F.greatest(*map(F.isnotnull, _VALUE_SCHEMA.names))
    finite = F.when(F.abs("number") < float("inf"), F.col("number"))
    range_cols = {"text": F.col("text"), "time": F.col("time"), "number": finite}
    mean = F.try_divide(
        F.sum(finite * F.col("rows")), F.sum(row_count_if(finite.isNotNull()))
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            F.get(F.lit(df.columns), F.col("place").cast("int")).alias("column_name")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(row_count_if(~is_not_null)).alias("null_count"),
            F.sum(row_count_if(F.col("text") == "")).alias("empty_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(row_count_if(is_not_null)).alias("top_count"),
            *[
                agg_fn(value).alias(f"{prefix}_{name}")
                for name, value in range_cols.items()
                for prefix, agg_fn in (("min", F.min), ("max", F.max))
            ],
            mean.alias("mean_number"),
        )
    )


def _to_comparable(column: Column, dtype: DataType) -> Column:
    """Convert a column to a common struct type. ``exact`` keeps values distinct despite casting."""
    uses_field = {
        "text": dtype == STRING,
        "time": dtype == TIMESTAMP,
        "number": isinstance(dtype, NumericType),
        "exact": dtype not in (STRING, TIMESTAMP, DoubleType(), FloatType()),
    }
    return F.struct(
        *[column if uses_field[name] else F.lit(None) for name in _VALUE_SCHEMA.names]
    ).cast(_VALUE_SCHEMA)
