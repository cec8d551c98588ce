"""Batch readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.formats import (
    CSV_DIALECT,
    STRICT_JSON_OPTIONS,
    preserves_dialect,
    reader_options,
)
from millrace.sources.split_csv import parse_splits

# Spark's default file open cost is 4 MB, which results in one task per 32 small files.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(64 * 1024)}

# Up to this size, reading a CSV file in one task is faster than splitting it across several.
_MOST_UNSPLIT_BYTES = 32 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory."""
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, in the column ``value``."""
    return spark.read.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with its path as ``file_id`` and its full text as ``body``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("body")
    )


def read_bytes(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the ``path`` and ``content`` of each file under ``folders``, without decompressing."""
    files_df = spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "content")


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Empty fields are read as null.

    Columns are strings unless ``infer`` is set, which costs an extra pass. ``multiline`` allows
    line breaks in quoted fields, but each file is then read by a single task.
    """
    reader = spark.read.options(**CSV_DIALECT)
    return reader.csv(
        path, sep=sep, header=True, inferSchema=infer, multiLine=multiline
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read one JSON document per file, or JSON Lines if ``multiline`` is False.

    If ``schema`` is omitted, it is inferred in an extra pass.
    """
    return spark.read.options(**STRICT_JSON_OPTIONS).json(
        path, schema=schema, multiLine=multiline
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read files in a format chosen at runtime."""
    if file_format == "csv":
        return read_csv(spark, path, infer=infer, multiline=multiline)
    if file_format == "json":
        return read_json(spark, path, multiline=multiline)
    return spark.read.load(path, file_format)


def read_back(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    **options: str | bool,
) -> DataFrame:
    """Read back exactly the rows that one of this library's sinks wrote to ``path``.

    A large single-file CSV export is read in parallel, in which case row order is not preserved.
    """
    merged_options = {**reader_options(file_format), **options}
    splittable = file_format == "csv" and preserves_dialect(options)
    file = storage.find_single_file(spark, path) if splittable else None
    if file and storage.size(spark, file) > _MOST_UNSPLIT_BYTES:
        return parse_splits(
            spark.read.text(file, lineSep=merged_options["lineSep"]),
            schema,
            merged_options,
        )
    return spark.read.load(path, file_format, schema, **merged_options)
