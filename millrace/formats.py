"""Reader and writer options for lossless round trips in each file format."""

FILE_FORMATS = ("json", "csv", "parquet")

# Text formats truncate timestamps to milliseconds by default.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# By default the JSON parser treats very long strings as syntax errors.
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# By default the parser also accepts single quotes and NaN, which are not valid JSON.
STRICT_JSON_OPTIONS = {
    **_UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# RFC 4180: quotes inside a quoted field are doubled, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an unquoted empty field and the empty string as "". The reader maps unquoted
# empty fields to its null marker, so a sentinel absent from real data keeps the two distinct.
_NULL_MARKER = "null:6f1c0e52b7a94d3e"

_WRITER_OPTIONS = {
    "csv": {**CSV_DIALECT, **TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": TIMESTAMP_OPTIONS,
}

_READER_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": _NULL_MARKER,
        "mode": "FAILFAST",
    },
    "json": {**_UNLIMITED_STRING_OPTIONS, "mode": "FAILFAST"},
}


def writer_options(file_format: str) -> dict[str, str]:
    """Return the options for writing ``file_format`` losslessly."""
    return dict(_WRITER_OPTIONS.get(file_format, {}))


def reader_options(file_format: str) -> dict[str, str]:
    """Return the options for reading files written with :func:`writer_options`."""
    return dict(_READER_OPTIONS.get(file_format, {}))


def table_options(file_format: str) -> dict[str, str]:
    """Return the options for a catalog table, which uses one set for both reads and writes."""
    return {**writer_options(file_format), **reader_options(file_format)}


def preserves_dialect(options: dict[str, str | bool]) -> bool:
    """Check whether ``options`` leave quoting, line endings, encoding and compression unchanged."""
    return options.keys() <= {"sep", "header"}


def has_header(options: dict[str, str | bool]) -> bool:
    """Check whether the CSV ``options`` enable a header row."""
    return str(options.get("header")).lower() == "true"
