"""Text decoding, line splitting and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.tasks import row_index_in_task

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD and preserving nulls."""
    return F.make_valid_utf8(data.cast("string"))


def lines(text: Column) -> Column:
    """Split text into lines on LF, CR or CRLF. A trailing line ending adds no empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)


def split_tokens(line: Column) -> Column:
    """Split a line into tokens on each space.

    Leading and consecutive spaces produce empty tokens, but trailing spaces do not. A line of
    only spaces has no tokens, while an empty line has one empty token.
    """
    trimmed = F.rtrim(line)
    return F.when((line == "") | (trimmed != ""), F.split(trimmed, " ")).otherwise(
        F.array()
    )


def words(text: Column) -> Column:
    """Split text on spaces and line endings, dropping empty tokens."""
    normalized = F.replace(
        F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return F.array_remove(F.split(normalized, " "), "")


def guard_byte_order_mark(text: Column) -> Column:
    """Double a byte-order mark at the start of a task's file, since readers strip the first."""
    starts_file_with_bom = (row_index_in_task() == 0) & text.startswith(
        _BYTE_ORDER_MARK
    )
    return F.when(
        starts_file_with_bom, F.concat(F.lit(_BYTE_ORDER_MARK), text)
    ).otherwise(text)
