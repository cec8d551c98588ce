"""Parallel reads of a single CSV file whose quoted fields may contain line breaks.

In files written by this library, quotes either enclose a field or are escaped by doubling. A line
with an odd number of quotes is therefore a boundary line (the ``edge`` column): the first or last
line of a multiline record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.formats import has_header
from millrace.functions.tasks import row_index_in_task

_LINES_PER_CHUNK = 20_000
_CHUNK_COLS = ["split_start", "split_length", "chunk"]

# ``from_csv`` ends a record at U+FFFF and strips a leading BOM from a task's first record, so both
# are escaped wherever they occur in the data, along with the escape character itself.
_RECORD_END = "\uffff"
_ESCAPE_SEQUENCES = {
    "\ufdd0": "\ufdd0\ufdd1",
    _RECORD_END: "\ufdd0\ufdd2",
    "\ufeff": "\ufdd0\ufdd3",
}


def parse_splits(
    lines_df: DataFrame, schema: StructType, options: dict[str, str | bool]
) -> DataFrame:
    """Parse a text scan of a single CSV file into typed rows."""
    records_df = _assemble_records(_assign_record_runs(lines_df))
    if has_header(options):
        records_df = records_df.where(F.col("line_no") > 1)
    text = F.col("value")
    for char, escaped in _ESCAPE_SEQUENCES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    row = F.from_csv(F.concat(text, F.lit(_RECORD_END)), schema.toDDL(), options)

    def unescape_field(name: str) -> Column:
        field = F.col("row")[name]
        if isinstance(schema[name].dataType, StringType):
            for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
                field = F.replace(field, F.lit(escaped), F.lit(char))
        return field.alias(name)

    return records_df.select(row.alias("row")).select(
        *map(unescape_field, schema.names)
    )


def _assign_record_runs(lines_df: DataFrame) -> DataFrame:
    """Tag each line with its ``line_no``, ``edge`` flag and ``run`` (a group of complete records).

    A first pass counts the lines and boundary lines in each chunk. A run corresponds to a chunk,
    except that continuation lines are assigned to the chunk in which their record starts.
    """
    unquoted = F.replace("value", F.lit('"'), F.lit(""))
    row_index = F.col("place")
    boundary_flag = F.col("edge")
    indexed_df = lines_df.select(
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        row_index_in_task().alias("place"),
        ((F.octet_length("value") - F.octet_length(unquoted)) % 2).alias("edge"),
        "value",
    ).withColumn("chunk", F.floor(row_index / _LINES_PER_CHUNK))
    counts_df = indexed_df.groupBy(*_CHUNK_COLS).agg(
        F.count("*").alias("lines"),
        F.sum(boundary_flag).alias("edges"),
        F.min(row_index).alias("first_place"),
        F.coalesce(
            F.min(F.when(boundary_flag == 1, row_index)), F.max(row_index)
        ).alias("head_end"),
    )

    prior_window = Window.orderBy(*_CHUNK_COLS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_in_quotes = F.sum("edges").over(prior_window) % 2 == 1
    last_boundary_run = F.max(F.when(F.col("edges") > 0, F.col("first_line"))).over(
        prior_window
    )
    chunks_df = counts_df.withColumn(
        "first_line", F.coalesce(F.sum("lines").over(prior_window) + 1, F.lit(1))
    )
    chunks_df = chunks_df.withColumn(
        "continued", F.when(starts_in_quotes, last_boundary_run)
    )

    split_mismatch_error = F.raise_error(
        "the two passes over a CSV file split it differently"
    )
    first_line = F.coalesce("first_line", split_mismatch_error)
    return indexed_df.join(F.broadcast(chunks_df), _CHUNK_COLS, "left").select(
        F.coalesce(
            F.when(row_index <= F.col("head_end"), F.col("continued")), first_line
        ).alias("run"),
        (first_line + row_index - F.col("first_place")).alias("line_no"),
        "edge",
        "value",
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into records, each with its text as ``value`` and starting ``line_no``."""
    running_window = (
        Window.partitionBy("run")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    boundary_count = F.col("edges")
    is_single_line = (F.col("edge") == 0) & (boundary_count % 2 == 0)
    # Multiline records get negative IDs to avoid colliding with single-line records' line numbers.
    record_id = F.when(is_single_line, F.col("line_no")).otherwise(
        -F.ceil(boundary_count / 2)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    return (
        lines_df.withColumn("edges", F.sum("edge").over(running_window))
        .groupBy("run", record_id.alias("record"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("value"),
        )
    )
