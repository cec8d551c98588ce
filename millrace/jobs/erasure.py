"""Apply person erasure requests from a topic to the consumer's output directories."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.formats import writer_options
from millrace.functions import cells
from millrace.functions.text import decode_utf8
from millrace.operators.joins import join_lookup
from millrace.schemas import INT
from millrace.sinks.batches import BatchFolder, list_partition_numbers


def extract_erasure_requests(messages: DataFrame) -> DataFrame:
    """Return each ``id`` with a tombstone (null payload) and the latest one's time as ``until``."""
    person_id = cells.parse_cell(
        decode_utf8(F.col("msg_key")), INT, spelling="0|-?[1-9][0-9]*"
    )
    tombstones = messages.where(F.col("msg_value").isNull()).select(
        person_id.alias("id"), "ts"
    )
    return tombstones.dropna().groupBy("id").agg(F.max("ts").alias("until"))


def erase_people(sink: BatchFolder, requests: DataFrame, retired_dir: str) -> None:
    """Remove rows from ``sink`` that match :func:`extract_erasure_requests`, up to ``until``.

    Only affected batches are rewritten, and they keep their batch ids so the consumer still
    recognizes them. No files are deleted: the originals move to ``retired_dir``, outside the sink,
    and erasure is complete only once its owner deletes that directory. A batch is briefly missing
    between two renames; if the job stops at that point, rerunning it completes the swap.
    """
    spark = requests.sparkSession
    _swap_batches(spark, sink, retired_dir)
    stored_df = sink.read_with_batch_id(spark)
    should_erase = F.coalesce(F.col("ts") <= F.col("until"), F.lit(False))
    matched_df = join_lookup(
        stored_df.select("id", "ts", "batch_id"), requests, "id"
    ).where(should_erase)
    affected_batch_ids = [
        row.batch_id for row in matched_df.select("batch_id").distinct().collect()
    ]
    if not affected_batch_ids:
        return

    joined_df = join_lookup(
        stored_df.where(stored_df.batch_id.isin(affected_batch_ids)),
        requests,
        "id",
        keep_unmatched=True,
    )
    run_id = uuid.uuid4().hex
    staging_dir = f"{sink.path}/_drafts/{run_id}"
    writer = (
        joined_df.where(~should_erase)
        .select(*stored_df.columns)
        .write.partitionBy("batch_id")
    )
    writer.save(staging_dir, sink.file_format, **writer_options(sink.file_format))
    for batch_id in affected_batch_ids:
        storage.make_folder(spark, f"{staging_dir}/batch_id={batch_id}")
    storage.make_folder(spark, f"{sink.path}/_replacements")
    storage.move_into_place(spark, staging_dir, f"{sink.path}/_replacements/{run_id}")
    _swap_batches(spark, sink, retired_dir)


def _swap_batches(spark: SparkSession, sink: BatchFolder, retired_dir: str) -> None:
    for run_id in storage.children(spark, f"{sink.path}/_replacements"):
        replacements_dir = f"{sink.path}/_replacements/{run_id}"
        for batch_id in list_partition_numbers(spark, replacements_dir, "batch_id"):
            partition = f"batch_id={batch_id}"
            if storage.exists(spark, f"{sink.path}/{partition}"):
                storage.make_folder(spark, f"{retired_dir}/{run_id}")
                storage.move_into_place(
                    spark,
                    f"{sink.path}/{partition}",
                    f"{retired_dir}/{run_id}/{partition}",
                )
            storage.move_into_place(
                spark, f"{replacements_dir}/{partition}", f"{sink.path}/{partition}"
            )
