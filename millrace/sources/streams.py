"""Streaming readers. File streams read both existing files and those that arrive later.

Additional keyword options are passed to Spark's reader.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.formats import CSV_DIALECT
from millrace.operators.messages import parse_documents

Option = str | int | bool


def files_per_batch(max_files: int) -> dict[str, int]:
    """Return the reader option that limits files per micro-batch; 0 means no limit."""
    return {"maxFilesPerTrigger": max_files} if max_files else {}


def stream_lines(spark: SparkSession, folder: str, **options: Option) -> DataFrame:
    """Stream text files as one row per line, in the column ``value``."""
    return spark.readStream.options(**options).text(folder)


def stream_json(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    multiline: bool = False,
    **options: Option
) -> DataFrame:
    """Stream JSON Lines files, or one JSON document per file if ``multiline`` is set.

    An array yields one row per element, and malformed input yields one all-null row.
    """
    raw_df = spark.readStream.options(**options).text(folder, wholetext=multiline)
    return parse_documents(raw_df, "value", schema).select(*schema.names)


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    sep: str = ",",
    **options: Option
) -> DataFrame:
    """Stream delimited files, without a header by default. Empty fields are read as null."""
    return spark.readStream.options(**{**CSV_DIALECT, **options}).csv(
        folder, schema, sep=sep
    )


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, **options: Option
) -> DataFrame:
    """Stream Parquet files."""
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: Option
) -> DataFrame:
    """Stream a Kafka topic with the connector's schema. Requires the spark-sql-kafka package."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return spark.readStream.format("kafka").options(**kafka_options, **options).load()
