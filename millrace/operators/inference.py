"""Infer schemas from the full dataset in a single distributed pass."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    StructType,
)

from millrace.functions import cells
from millrace.functions.payloads import is_json_records
from millrace.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, record
from millrace.session import settings

# Candidate types from narrowest to widest, each mapped to the types it can widen to.
_WIDER_TYPES = {INT: (LONG, DOUBLE), LONG: (DOUBLE,), DOUBLE: (), TIMESTAMP: ()}
_TYPE_BITS = {data_type: 1 << index for index, data_type in enumerate(_WIDER_TYPES)}

_JSON_INFERENCE_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return the ``ordinal``, ``column_name`` and ``inferred_type`` of each string column.

    The inferred type is the first of int, bigint, double and timestamp that parses every non-empty
    value, falling back to string.
    """
    values_df = df.select(F.posexplode(F.array("*")).alias("place", "cell"))
    # Add one null per column so that an empty DataFrame still reports all of its columns.
    placeholders_df = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        "id", F.lit(None)
    )
    type_masks_df = (
        values_df.union(placeholders_df)
        .select(
            F.col("place").cast("int"),
            _compatible_type_mask(F.col("cell")).alias("fits"),
        )
        .groupBy("place")
        .agg(F.bit_and("fits").alias("fits"))
    )
    candidate_types = [
        F.when(F.col("fits").bitwiseAND(bit) != 0, type_name(data_type))
        for data_type, bit in _TYPE_BITS.items()
    ]
    return type_masks_df.select(
        (F.col("place") + 1).alias("ordinal"),
        F.get(F.lit(df.columns), "place").alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to the types from :func:`infer_column_types`. Empty strings become null.

    Unlike Spark's CSV schema inference, this accepts one format per type and does not trim values.
    """
    types_by_name = {
        type_name(data_type): data_type for data_type in (*_WIDER_TYPES, STRING)
    }
    column_types = sorted(infer_column_types(df).collect())
    return df.select(
        *[
            cells.parse_cell(df[ordinal - 1], types_by_name[data_type]).alias(name)
            for ordinal, name, data_type in column_types
        ]
    )


def type_name(data_type: DataType) -> str:
    """Return the display name of a data type, as used in reports."""
    return data_type.simpleString().removesuffix("_ntz")


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with ``value``, or null if it is null or empty."""
    mask = F.when(cells.parse_cell(value, STRING).isNull(), None)
    for data_type, wider_types in _WIDER_TYPES.items():
        bits = sum(
            _TYPE_BITS[compatible_type] for compatible_type in (data_type, *wider_types)
        )
        mask = mask.when(cells.parse_cell(value, data_type).isNotNull(), bits)
    return mask.otherwise(0)


def infer_json_schema(df: DataFrame, column: str) -> StructType:
    """Infer a merged record schema from all JSON documents that are objects or arrays of objects.

    Objects are merged by case-sensitive field name and arrays by element type. Leaf types are
    bigint, double or boolean, falling back to string for text, other mixed types and all-null
    fields.
    """
    text = F.col(column)
    with settings(df.sparkSession, _JSON_INFERENCE_CONF):
        valid_df = df.where(is_json_records(text))
        parsed_df = valid_df.select(F.parse_json(text).alias("document"))
        elements = F.try_variant_get("document", "$", "array<variant>")
        records_df = parsed_df.select(
            F.explode(F.coalesce(elements, F.array("document"))).alias("item")
        )
        variant_schema = records_df.agg(F.schema_of_variant_agg("item")).first()[0]
    # Variant schemas use OBJECT where DDL uses STRUCT. Leave backtick-quoted names unchanged.
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _normalize_type(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()


def _normalize_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _normalize_type(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DOUBLE
    return data_type if data_type in (LONG, BooleanType()) else STRING


def schema_leaves(schema: StructType) -> Iterator[tuple[str, str]]:
    """Yield the path and type of each leaf field. Paths have the form ``stops[].place``."""
    for field in schema:
        path, data_type = field.name, field.dataType
        while isinstance(data_type, ArrayType):
            path, data_type = f"{path}[]", data_type.elementType
        if isinstance(data_type, StructType):
            yield from (
                (f"{path}.{subpath}", leaf_type)
                for subpath, leaf_type in schema_leaves(data_type)
            )
        else:
            yield path, data_type.simpleString()
