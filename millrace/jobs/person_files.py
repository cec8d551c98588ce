"""Process person files read as whole text, in rows of ``file_id`` and ``body``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import payloads
from millrace.functions.text import lines
from millrace.operators.execution import evaluate_once, materialize
from millrace.operators.nesting import flatten_records
from millrace.operators.windows import group_min, ordered_groups
from millrace.schemas import PERSON_SCHEMA
from millrace.sinks.files import export


def parse_person_files(files: DataFrame) -> DataFrame:
    """Parse JSON array or JSON Lines files into person records numbered by ``record_no``.

    A single array of objects is parsed as one document. In any other file, each line that starts
    with a complete object yields a record, so truncated files keep their complete records.
    """
    body = F.col("body")
    array_records = F.col("_whole")
    parsed_lines = F.transform(
        lines(body), lambda line: payloads.parse_json_record(line, PERSON_SCHEMA)
    )
    line_records = F.array_compact(parsed_lines)
    people = F.when(
        payloads.all_records_non_null(array_records), array_records
    ).otherwise(line_records)
    parsed = evaluate_once(
        files, "_whole", payloads.parse_single_json_array(body, PERSON_SCHEMA)
    )
    return flatten_records(
        parsed, people, PERSON_SCHEMA.names, "record_no", keep=["file_id"]
    )


def find_malformed_lines(files: DataFrame) -> DataFrame:
    """Return the malformed lines, which the publisher would turn into empty messages."""
    file_lines = files.select(
        "file_id", F.posexplode(lines(F.col("body"))).alias("index", "line")
    )
    line = F.col("line")
    is_valid = payloads.is_blank(line) | payloads.is_json_records(line)
    return file_lines.where(~is_valid).select(
        "file_id", (F.col("index") + 1).alias("line_no"), line.alias("line_text")
    )


def quarantine_malformed_lines(files: DataFrame, quarantine_path: str) -> None:
    """Write the output of :func:`find_malformed_lines` to a new directory."""
    export(find_malformed_lines(files), quarantine_path, "parquet", files=None)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that would republish records, each paired with the earliest identical file.

    Files are ordered by ``arrived_at``. Only a hash of each body is shuffled.
    """
    arrival = F.struct("arrived_at", "file_id").alias("arrival")
    non_blank_files = files.where(~payloads.is_blank(F.col("body")))
    digests = materialize(
        non_blank_files.select(F.sha2("body", 256).alias("digest"), arrival)
    )
    with_first_arrival = (
        ordered_groups(digests, ["digest"], ["arrival"])
        .add(first=group_min("arrival"))
        .rows()
    )
    duplicates = with_first_arrival.where(F.col("arrival") != F.col("first"))
    return duplicates.select(
        "arrival.file_id", F.col("first.file_id").alias("original_file_id")
    )
