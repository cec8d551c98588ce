"""Validate and cast DataFrames against a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from millrace.functions import cells
from millrace.functions.flags import true_condition_names
from millrace.schemas import STRING

# Maps each numeric type to the types it can be cast to without loss.
_WIDENING_CASTS = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame is incompatible with the declared schema."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching columns by name and dropping extra columns.

    Unlike ``DataFrame.to``, this rejects missing columns and potentially lossy casts.
    """
    require_columns(df, schema.names)
    source_types = {field.name: field.dataType for field in df.schema}
    unsafe_casts = [
        f"{field.name} from {source_types[field.name].simpleString()} to {field.dataType.simpleString()}"
        for field in schema
        if not _is_lossless_cast(source_types[field.name], field.dataType)
    ]
    if unsafe_casts:
        raise SchemaMismatchError(f"cannot safely cast {', '.join(unsafe_casts)}")
    return df.to(schema)


def cast_string_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Strictly cast an all-string DataFrame to ``schema``. Values that fail to parse become null.

    The ``misfits`` array column lists the columns that failed in each row, in schema order.
    """
    require_columns(df, schema.names)
    fields_to_cast = [field for field in schema if field.dataType != STRING]
    typed_df = df.withColumn("_cells", F.struct(*schema.names)).withColumns(
        {
            field.name: cells.parse_cell(F.col(field.name), field.dataType)
            for field in fields_to_cast
        }
    )
    cast_failures = {
        field.name: (F.col("_cells")[field.name] != "") & F.col(field.name).isNull()
        for field in fields_to_cast
    }
    return typed_df.select(
        *schema.names, true_condition_names(cast_failures).alias("misfits")
    )


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise :class:`SchemaMismatchError` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"missing columns: {', '.join(missing)}")


def _is_lossless_cast(source_type: DataType, target_type: DataType) -> bool:
    source = source_type.simpleString()
    target = target_type.simpleString()
    return (
        source == target
        or isinstance(source_type, NullType)
        or target in _WIDENING_CASTS.get(source, ())
    )
