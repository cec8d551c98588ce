"""Strict type conversion for string cells.

A plain cast trims whitespace and accepts many formats. These expressions accept one format per
type and return null for anything else, regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millrace.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP

_TYPE_PATTERNS = {
    INT: r"-?[0-9]+",
    LONG: r"-?[0-9]+",
    DOUBLE: r"-?[0-9]+(?:\.[0-9]+)?",
    TIMESTAMP: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_cell(
    cell: Column, data_type: DataType, spelling: str | None = None
) -> Column:
    """Parse a cell as ``data_type``, returning null if it is empty, malformed or out of range.

    Integers are digits with an optional minus sign, and doubles may add a fractional part.
    Timestamps must be valid and formatted as YYYY-MM-DDThh:mm:ss. ``spelling`` is a regular
    expression that overrides the default pattern.
    """
    if data_type == STRING:
        return F.when(cell != "", cell)
    if spelling is None and data_type not in _TYPE_PATTERNS:
        raise TypeError(
            f"no standard spelling for cells of type {data_type.simpleString()}"
        )
    return F.when(
        cell.rlike(rf"\A(?:{spelling or _TYPE_PATTERNS[data_type]})\z"),
        cell.try_cast(data_type),
    )


def parse_count(cell: Column) -> Column:
    """Parse a cell of one to nine digits as an integer, returning null for anything else."""
    return parse_cell(cell, INT, spelling="[0-9]{1,9}")


def misfits(cell: Column, data_type: DataType) -> Column:
    """Check whether a cell is invalid for ``data_type``. Null and empty cells are always valid."""
    return parse_cell(cell, STRING).isNotNull() & parse_cell(cell, data_type).isNull()
