"""Batch writers. Their output round-trips exactly through ``millrace.sources.files.read_back``."""

from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from millrace import storage
from millrace.formats import (
    has_header,
    preserves_dialect,
    table_options,
    writer_options,
)
from millrace.functions.text import guard_byte_order_mark
from millrace.schemas import STRING
from millrace.sinks.single_file import write_single_file


def export(
    rows: DataFrame,
    path: str,
    file_format: str,
    files: int | None = 1,
    **options: str | bool
) -> None:
    """Write ``rows`` to a new directory. Fails without modifying anything if ``path`` exists.

    Writes one data file by default. On a mounted file system, a CSV or JSON file with no options
    other than ``sep`` and ``header`` is written in parallel. Any other file is written by a single
    task, so for a large table increase ``files``, or pass None to write one file per task.
    """
    spark = rows.sparkSession
    can_concat = (
        files == 1 and file_format in ("csv", "json") and preserves_dialect(options)
    )
    local_dir = storage.mounted_path(spark, path) if can_concat else None
    if local_dir and not storage.exists(spark, path):
        header = file_format == "csv" and has_header(options)
        write_single_file(
            spark,
            _build_writer(rows, file_format, None, options),
            Path(local_dir),
            header,
        )
    else:
        _build_writer(rows, file_format, files, options).mode("errorifexists").save(
            path
        )


def export_csv(
    rows: DataFrame, path: str, sep: str = ",", header: bool = False
) -> None:
    """Export ``rows`` as one CSV file."""
    export(rows, path, "csv", sep=sep, header=header)


def append(
    rows: DataFrame,
    path: str,
    file_format: str,
    files: int | None = None,
    **options: str | bool
) -> None:
    """Append ``rows`` to a directory or Delta table, in parallel unless ``files`` is given."""
    _build_writer(rows, file_format, files, options).mode("append").save(path)


def append_table(
    rows: DataFrame, table_name: str, file_format: str, **options: str
) -> None:
    """Append ``rows`` to a catalog table, creating it if it does not exist."""
    catalog = rows.sparkSession.catalog
    if not catalog.tableExists(table_name):
        # Create the table explicitly, because the writer would first clear its location.
        create_options = {**table_options(file_format), **options}
        catalog.createTable(
            table_name, source=file_format, schema=rows.schema, **create_options
        )
    _build_writer(rows, file_format, None, options).mode("append").saveAsTable(
        table_name
    )


def _build_writer(
    rows: DataFrame, file_format: str, files: int | None, options: dict[str, str | bool]
) -> DataFrameWriter:
    if files is not None:
        rows = rows.repartition(files)
    merged_options = {**writer_options(file_format), **options}
    if file_format == "csv" and len(rows.columns) == 1:
        # An unquoted null in a single-column file would be a blank line, which readers skip.
        merged_options = {**table_options(file_format), "quoteAll": True, **options}
    elif (
        file_format == "csv"
        and not options.get("header")
        and rows.schema[0].dataType == STRING
    ):
        rows = _preserve_leading_bom(rows, options.get("sep", ","))
    return rows.write.format(file_format).options(**merged_options)


def _preserve_leading_bom(rows: DataFrame, sep: str) -> DataFrame:
    """Preserve a byte-order mark in a file's first field. Quoted fields need no guard."""
    first_col = rows[0]
    is_quoted = first_col.contains(sep) | first_col.rlike(r'["\r\n]')
    # The guard counts rows, so it must be evaluated for every row.
    guarded_df = rows.withColumn("_guarded", guard_byte_order_mark(first_col))
    safe_col = F.when(is_quoted, first_col).otherwise(F.col("_guarded"))
    return guarded_df.withColumn(rows.columns[0], safe_col).drop("_guarded")
