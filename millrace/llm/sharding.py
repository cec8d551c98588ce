"""Split an ordered DataFrame into contiguous shards of nearly equal size, without Python UDFs."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.execution import materialize
from millrace.schemas import INT, LONG, record
from millrace.session import get_shuffle_parallelism
from millrace.sources.records import from_records

_RANGE_START_SCHEMA = record(part=INT, bytes_before=LONG, rows_before=LONG)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_column: str = "size",
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` in that shard.

    Rows are sorted by ``order_by``, the cumulative size is divided into equal ranges, and each row
    is assigned to the range containing its midpoint. A shard therefore deviates from its target size
    by at most the size of the largest row. A row's offset is a running sum within its range
    partition plus the totals of the preceding partitions, so only one row per partition is
    collected. All columns are shuffled, so drop any you don't need first.

    Nulls sort first. Ties are ordered by a hash of the row, and every row gets its own slot,
    including duplicates. A null or negative size counts as 0. Shards may be empty if rows are few or
    very large. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    sort_keys = [
        F.col(name).alias(f"key{index}") for index, name in enumerate(order_by)
    ]
    tie_breakers = F.xxhash64(F.to_json(F.struct("*"))), F.monotonically_increasing_id()
    keyed_df = df.select(
        F.struct(*sort_keys, *tie_breakers).alias("key"),
        F.greatest(F.col(size_column).cast("long"), F.lit(0)).alias("bytes"),
        F.struct("*").alias("row"),
    )
    # Range bounds come from a random sample, so materialize the partitions before summing them.
    partitioned_df = materialize(keyed_df).repartitionByRange(
        get_shuffle_parallelism(spark), "key"
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("part", F.spark_partition_id())
    )
    partition_totals = sorted(
        partitioned_df.groupBy("part").agg(F.sum("bytes"), F.count("*")).collect()
    )
    *bytes_before, total_bytes = accumulate(
        (row[1] for row in partition_totals), initial=0
    )
    rows_before = accumulate((row[2] for row in partition_totals), initial=0)
    partition_offsets = zip(
        (row[0] for row in partition_totals), bytes_before, rows_before
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.col("bytes_before") + F.sum("bytes").over(running_window)
    doubled_midpoint = (2 * end_offset - F.col("bytes")).cast("decimal(20,0)")
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(max(2 * total_bytes, 1))
    )
    sharded_df = partitioned_df.join(
        F.broadcast(from_records(spark, partition_offsets, _RANGE_START_SCHEMA)), "part"
    ).select(
        "row",
        F.least(shard, F.lit(num_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(running_window)).alias("number"),
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - F.col("first"))
    )
    return (
        sharded_df.join(F.broadcast(shard_starts_df), "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard.

    Several tasks may write to one shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
