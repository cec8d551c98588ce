"""Control DataFrame caching, materialization and parallelism."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.session import settings

_MIN_TASK_BYTES = 128 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist it on exit."""
    # For a short-lived cache, compression costs as much as all other caching overhead combined.
    with settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist(level)
        try:
            yield rows
        finally:
            rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates lineage and snapshots the values. Unlike a cache, it survives executor loss.
    """
    spark = rows.sparkSession
    path = f"{storage.create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure.

    The actions inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Predicate pushdown inlines projected expressions into the filter. Wrapping the expression in
    a generator prevents this, because Spark does not push the filter through it.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_needed(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a Parquet scan before expensive per-row work if most cores would be idle.

    Each row group is read by a single task, so only tables with few row groups are shuffled.
    For a streaming DataFrame, pass a batch scan of the same files as ``like``.
    """
    scan_df = rows if like is None else like
    spark = scan_df.sparkSession
    size_bytes = estimate_size_bytes(scan_df)
    files = scan_df.inputFiles()
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if not files or len(files) * 2 > target_partitions:
        return rows
    num_row_groups = sum(
        storage.count_row_groups(spark, unquote(file)) for file in files
    )
    scan_parallelism = min(num_row_groups, len(files) + size_bytes // _MIN_SPLIT_BYTES)
    return (
        rows
        if scan_parallelism * 2 > target_partitions
        else rows.repartition(target_partitions)
    )


def deterministic_salt(num_salts: Column) -> Column:
    """Return a uniform salt in ``[0, num_salts)``, hashed from the row and its partition id.

    Duplicate rows in the same partition get the same salt. The salt is independent of row order,
    so a retried task produces the same values.
    """
    return F.pmod(F.xxhash64(F.spark_partition_id(), "*"), num_salts).cast("int")
