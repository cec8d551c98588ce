"""Helpers for building small DataFrames and comparing results."""

import contextlib
import io
import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.schemas import MESSAGE_SCHEMA
from millrace.session import settings
from millrace.sources.records import from_records

BASE_TIMESTAMP = datetime(2024, 3, 4, 12)

# Synthetic strings that exercise edge cases in parsers and writers.
EDGE_CASE_TEXTS = [
    *["", " ", "  padded ", "\t", "plain", "null", "\\N", "NaN", "#comment", "007"],
    *[
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "a,b",
        "a;b",
        ",",
        "\\",
        'end\\"',
        "back\\slash\\",
    ],
    *["\n", "\r", "\r\n", "a\nb", "a\rb", "a\r\nb", "a\n\rb", "end\n", "end\r"],
    *[
        "\x00",
        "a\x00b",
        '\x00"',
        "\x1b",
        "\x7f",
        "\x85",
        "\u2028",
        "\ufeff",
        "\ufeffmark",
    ],
    *["\u00a0", "é", "e\u0301", "\uffff", "\U0001f600", "日本語"],
]

edge_case_text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=3), max_size=4
).map("".join)


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return from_records(spark, rows, struct_type)


def create_value_df(
    spark: SparkSession, values: Iterable, data_type: str = "string"
) -> DataFrame:
    """Create a DataFrame with a single ``value`` column."""
    return table(spark, f"value {data_type}", [(value,) for value in values])


def values(df: DataFrame) -> list:
    """Collect the first column into a list, preserving row order."""
    return [row[0] for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def plan_text(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def collect_with_shuffle_loss(df: DataFrame) -> list:
    """Collect and sort the first column, dropping all shuffle output after the first partition."""
    spark = df.sparkSession
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_iterator = df.toLocalIterator()
        first_row = next(row_iterator)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return sorted(row[0] for row in [first_row, *row_iterator])


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def message(
    offset: int,
    payload: object,
    ts: datetime = BASE_TIMESTAMP,
    received_at: datetime | None = None,
    key: bytes | None = None,
    partition: int = 0,
    topic: str = "people",
) -> tuple:
    """Build a message log row. Payloads other than bytes or None are serialized as JSON."""
    if payload is not None and not isinstance(payload, bytes):
        payload = json.dumps(payload).encode()
    return offset, partition, topic, key, payload, ts, 0, received_at or ts


def create_messages_df(spark: SparkSession, messages: Iterable[tuple]) -> DataFrame:
    return from_records(spark, messages, MESSAGE_SCHEMA)


def write_text_file(folder: Path, name: str, text: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())


def list_data_files(folder: Path) -> list[Path]:
    """List the files under a folder, excluding hidden and metadata paths that Spark ignores."""
    return sorted(
        path
        for path in folder.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(folder).parts)
    )


def open_tables(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert columns and unordered rows match the SQL result, doubles to 12 significant digits."""

    def to_rounded_multiset(rows: Iterable[tuple]) -> Counter:
        return to_multiset(
            [f"{v:.11e}" if isinstance(v, float) else v for v in row] for row in rows
        )

    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert to_rounded_multiset(df.collect()) == to_rounded_multiset(expected.fetchall())
