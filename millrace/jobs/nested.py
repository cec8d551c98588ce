"""Parse multi-line JSON documents with nested records from rows of ``file_id`` and ``body``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from millrace.formats import STRICT_JSON_OPTIONS
from millrace.functions.payloads import is_json_records
from millrace.operators.execution import materialize
from millrace.operators.inference import infer_json_schema, schema_leaves
from millrace.operators.messages import parse_documents
from millrace.operators.nesting import leaf_values
from millrace.operators.views import sql
from millrace.schemas import NESTED_RECORD_SCHEMA, STRING, record
from millrace.session import settings
from millrace.sinks.files import export
from millrace.sources.files import SMALL_FILES_CONF, read_parquet
from millrace.sources.records import from_records

_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


def load_records(files: DataFrame) -> DataFrame:
    """Parse documents into records numbered by ``record_no``, keeping array and dict nested."""
    return parse_documents(files, "body", NESTED_RECORD_SCHEMA, keep=["file_id"])


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten each record into top-level columns using the ``nested_records`` view."""
    query = """
        SELECT `string` AS string_value, `int` AS int_value, dict.key AS dict_key,
               to_json(`array`) AS array_text
        FROM nested_records
    """
    return sql(query, nested_records=records)


def explode_array_elements(records: DataFrame) -> DataFrame:
    """Explode each record's array into one row per element, alongside its other fields."""
    return records.select("*", F.posexplode("array").alias("index", "element")).select(
        "file_id",
        "record_no",
        (F.col("index") + 1).alias("pos"),
        "element",
        F.col("string").alias("string_value"),
        F.col("dict.key").alias("dict_key"),
    )


def describe_fields(files: DataFrame) -> DataFrame:
    """Return the ``field_path`` and ``inferred_type`` of every leaf field found in any record."""
    leaves = schema_leaves(infer_json_schema(files, "body"))
    return from_records(
        files.sparkSession, leaves, record(field_path=STRING, inferred_type=STRING)
    )


def convert_to_parquet(files: DataFrame, table_path: str) -> None:
    """Write ``file_id`` and ``record`` rows to Parquet, with a schema inferred from all records.

    Files that are not a JSON object or an array of objects are skipped. Parquet does not support
    empty structs, so fields that only ever contain empty objects are dropped.
    """
    with settings(files.sparkSession, {**_CASE_SENSITIVE_CONF, **SMALL_FILES_CONF}):
        schema = _to_parquet_type(infer_json_schema(files, "body"))
        body = F.col("body")
        parsed = F.from_json(
            body, ArrayType(schema or StructType()), STRICT_JSON_OPTIONS
        )
        valid_files = files.where(is_json_records(body))
        records = valid_files.select("file_id", F.explode(parsed).alias("record"))
        export(
            records if schema else records.drop("record"),
            table_path,
            "parquet",
            files=None,
        )


def read_leaf_values(spark: SparkSession, table_path: str) -> DataFrame:
    """Read :func:`convert_to_parquet` output as one row per non-null leaf, with its ``file_id``."""
    with settings(spark, _CASE_SENSITIVE_CONF):
        df = read_parquet(spark, table_path)
        record_type = (
            df.schema["record"].dataType if "record" in df.columns else StructType()
        )
        leaves = leaf_values(F.lit(None), F.col("record"), record_type)
        # Materialize here: names that differ only in case resolve only while this setting is on.
        return materialize(df.select("file_id", F.inline(leaves)))


def _to_parquet_type(data_type: DataType) -> DataType | None:
    if isinstance(data_type, StructType):
        fields = {field.name: _to_parquet_type(field.dataType) for field in data_type}
        return (
            record(**{name: dtype for name, dtype in fields.items() if dtype}) or None
        )
    if isinstance(data_type, ArrayType):
        element_type = _to_parquet_type(data_type.elementType)
        return ArrayType(element_type) if element_type else None
    return data_type
