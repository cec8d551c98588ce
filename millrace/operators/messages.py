"""Serialize and deserialize JSON in batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.payloads import (
    is_blank,
    parse_json_records,
    all_records_non_null,
)
from millrace.operators.execution import evaluate_once
from millrace.operators.nesting import flatten_records


def encode_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize all columns except ``keep`` to compact JSON in ``value``, omitting null fields."""
    payload = F.struct(*[name for name in df.columns if name not in keep])
    return df.select(
        *keep, F.to_json(payload, {"ignoreNullFields": "true"}).alias("value")
    )


def decode_json(
    df: DataFrame, payload: Column, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse payloads into one flat row per record, with its position ``pos`` and ``keep`` columns.

    A JSON object produces one record, and an array of objects or nulls produces one per element.
    All other payloads are dropped.
    """
    records = parse_json_records(payload.cast("string"), schema)
    return flatten_records(df, records, schema.names, "pos", keep)


def parse_documents(
    df: DataFrame, column: str, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse JSON text into one flat row per record, with ``record_no`` and the ``keep`` columns.

    Blank documents produce no records. Any other document that is not an object or an array of
    objects produces a single all-null record, so that it is not silently dropped.
    """
    text, parsed = F.col(column), F.col("_parsed")
    records = F.when(all_records_non_null(parsed), parsed).when(
        ~is_blank(text), F.array(F.lit(None))
    )
    parsed_df = evaluate_once(df, "_parsed", parse_json_records(text, schema))
    return flatten_records(parsed_df, records, schema.names, "record_no", keep)
