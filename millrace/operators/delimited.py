"""Strictly parse delimited text lines against a schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import cells
from millrace.operators.execution import evaluate_once
from millrace.schemas import STRING


def parse_lines(df: DataFrame, column: str, schema: StructType, sep: str) -> DataFrame:
    """Add a typed ``record`` struct to each line, and a ``problem`` column with any parse error.

    Empty lines and header lines are dropped wherever they appear. Empty fields become null.
    """
    line, fields = F.col(column), F.col("_fields")
    split_df = evaluate_once(df.where(line != ""), "_fields", _fields(line, sep))

    field_values = [(field, F.get(fields, index)) for index, field in enumerate(schema)]
    typed_columns = [
        cells.parse_cell(value, field.dataType).alias(field.name)
        for field, value in field_values
    ]
    parse_error = F.when(F.size(fields) != len(schema), "wrong number of fields")
    for field, value in field_values:
        if field.dataType != STRING:
            parse_error = parse_error.when(
                cells.misfits(value, field.dataType), f"unreadable {field.name}"
            )
    return split_df.where(fields != F.lit(schema.names)).select(
        *df.columns,
        F.struct(*typed_columns).alias("record"),
        parse_error.alias("problem"),
    )


def _fields(line: Column, sep: str) -> Column:
    """Split a line into all its fields. Quoted fields may contain ``sep`` and doubled quotes."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return F.when(is_quoted, unescaped).otherwise(field)

    if len(sep) != 1:
        raise ValueError("the delimiter must be a single character")
    escaped_sep = re.escape(sep)
    pattern = rf'("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'
    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(pattern)), unquote_field
    )
