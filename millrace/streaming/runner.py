"""Helpers for configuring and starting streaming queries."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace import storage
from millrace.operators.grouping import first_per_group
from millrace.session import is_local, settings
from millrace.sinks.batches import Batch, BatchFolder

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and stop.
EVERY_SECOND = "1 second"
AS_FAST_AS_POSSIBLE = "0 seconds"
AVAILABLE_NOW = "until-drained"

# Applied unless the session overrides them. RocksDB allows state larger than the heap. Changelog
# checkpointing uploads only each batch's changes, and disabling row count tracking avoids a read
# per write. Session windows are merged before the shuffle, like other partial aggregates.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# With a single stateful operator, Spark filters late rows by the current watermark instead of the
# previous one, so updated aggregates are correct without no-data micro-batches in between.
_SINGLE_AGGREGATE_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# A query copies the session config at startup and must not inherit another query's overrides.
_QUERY_START_LOCK = threading.RLock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start ``writer``, resuming after the last batch committed in ``checkpoint``."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    with _QUERY_START_LOCK, settings(spark, _state_settings(spark)):
        return (
            writer.trigger(**trigger_options)
            .option("checkpointLocation", checkpoint)
            .start()
        )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, default) for key, default in defaults.items()}


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. An uncommitted batch is replayed on restart."""
    spark = stream_df.sparkSession
    writer_id = storage.claim_folder(spark, checkpoint, uuid.uuid4().hex)
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, Batch(writer_id, batch_id))
    )
    return start(spark, writer, checkpoint, trigger)


def append_to_folder(
    stream_df: DataFrame, folder: str, checkpoint: str, trigger: str = EVERY_SECOND
) -> StreamingQuery:
    """Append a stream to a Parquet folder exactly once, using Spark's built-in file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", folder)
    return start(stream_df.sparkSession, writer, checkpoint, trigger)


def write_changelog(
    aggregate_df: DataFrame,
    changelog: BatchFolder,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
) -> StreamingQuery:
    """Write the updated rows of a streaming aggregate to ``changelog`` after each batch."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if changelog.holds(batch_df.sparkSession, batch):
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            changelog.write(batch_df, batch)

    with _QUERY_START_LOCK, settings(aggregate_df.sparkSession, _SINGLE_AGGREGATE_CONF):
        return start_foreach_batch(
            aggregate_df, write_batch, checkpoint, trigger, mode="update"
        )


def read_latest_aggregates(
    spark: SparkSession, changelog: BatchFolder, keys: list[str], since_batch: int = 0
) -> DataFrame:
    """Return the latest row per key written by :func:`write_changelog` from ``since_batch`` on.

    Earlier batches are pruned, so an incremental reader scans only new data.
    """
    changes_df = changelog.read_with_batch_id(spark).where(
        F.col("batch_id") >= since_batch
    )
    if sum(batch_id >= since_batch for batch_id in changelog.numbers(spark)) > 1:
        changes_df = first_per_group(changes_df, keys, [F.desc("batch_id")])
    return changes_df.drop("batch_id")
