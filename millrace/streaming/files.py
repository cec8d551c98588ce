"""Streaming ingestion from files to storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.jobs import trains
from millrace.operators.delimited import parse_lines
from millrace.operators.execution import cached, materialize
from millrace.operators.joins import fits_broadcast
from millrace.operators.views import sql
from millrace.schemas import (
    CAR_SCHEMA,
    LONG,
    PERSON_SCHEMA,
    STRING,
    to_string_schema,
    record,
)
from millrace.sinks.batches import Batch, BatchFolder
from millrace.sources.streams import Option, stream_csv, stream_json, stream_lines
from millrace.streaming.runner import EVERY_SECOND, start_foreach_batch

REJECTED_LINE_SCHEMA = record(file=STRING, line_text=STRING, problem=STRING)
LOAD_TOTALS_SCHEMA = record(
    direction=STRING, load_shape=STRING, car_count=LONG, load_total=LONG
)


def query_person_files(
    spark: SparkSession, folder: str, query: str, **options: Option
) -> DataFrame:
    """Run a SQL query over the stream of person files, exposed as the view ``people``."""
    return sql(query, people=stream_json(spark, folder, PERSON_SCHEMA, **options))


def ingest_delimited(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    output: str,
    quarantine: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    sep: str = ";",
    **options: Option,
) -> StreamingQuery:
    """Parse delimited files with ``schema`` and append the valid rows to ``output``.

    Headers and empty lines are skipped. Malformed lines are written to ``quarantine`` with
    their source file, raw text and rejection reason.
    """
    valid_sink = BatchFolder(output, schema)
    quarantine_sink = BatchFolder(quarantine, REJECTED_LINE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) as parsed_df:
            valid_sink.write(
                parsed_df.where(F.col("problem").isNull()).select("record.*"), batch
            )
            quarantine_sink.write(parsed_df.where(F.col("problem").isNotNull()), batch)

    lines_df = stream_lines(spark, folder, **options).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line_text")
    )
    return start_foreach_batch(
        parse_lines(lines_df, "line_text", schema, sep),
        write_batch,
        checkpoint,
        trigger,
    )


def load_totals_table(path: str) -> BatchFolder:
    """Return the table of running load totals, which holds one snapshot per batch."""
    return BatchFolder(path, LOAD_TOTALS_SCHEMA)


def aggregate_car_loads(
    folder: str,
    stored_trains: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    **options: Option,
) -> StreamingQuery:
    """Join cars streamed from headerless CSV files to the trains and maintain running load totals.

    Each batch is pre-aggregated by train, which also removes skew on the train id, and added to
    the previous totals in :func:`load_totals_table`. The train lookup is materialized and sized
    once. If it is too large to broadcast, the batch aggregates are broadcast instead, so the lookup
    is shuffled only when both sides are large. Empty strings are treated as null on both sides.
    """
    totals_table = load_totals_table(table)
    directions_df = materialize(
        trains.build_direction_lookup(stored_trains.replace("", None))
    )
    can_broadcast_directions = fits_broadcast(directions_df)

    def update_totals(loads_df: DataFrame, lookup_df: DataFrame, batch: Batch) -> None:
        previous_df = totals_table.read_batch(loads_df.sparkSession, batch.number - 1)
        combined_df = trains.aggregate_loads_by_direction(
            loads_df, lookup_df
        ).unionByName(previous_df)
        sums = [F.sum(name).alias(name) for name in ("car_count", "load_total")]
        totals_table.write(
            combined_df.groupBy("direction", "load_shape").agg(*sums), batch
        )

    def process_batch(cars_df: DataFrame, batch: Batch) -> None:
        if can_broadcast_directions:
            update_totals(
                trains.loads_per_train(cars_df), F.broadcast(directions_df), batch
            )
            return
        with cached(trains.loads_per_train(cars_df)) as loads_df:
            # Materialize the cache so the optimizer has accurate size statistics.
            loads_df.count()
            can_broadcast_loads = fits_broadcast(loads_df.select("*"))
            update_totals(
                F.broadcast(loads_df) if can_broadcast_loads else loads_df,
                directions_df,
                batch,
            )

    spark = stored_trains.sparkSession
    raw_df = stream_csv(
        spark, folder, to_string_schema(CAR_SCHEMA), multiLine=True, **options
    )
    projected_df = raw_df.select("train_id", "load_shape", "load_num")
    return start_foreach_batch(projected_df, process_batch, checkpoint, trigger)
