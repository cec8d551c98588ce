"""Parse JSON payloads against a declared schema.

Field names must match exactly and unknown fields are ignored. A value of the wrong type becomes
null without affecting other fields. Duplicate keys resolve to the last value, and any text after
the first complete JSON value is ignored.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from millrace.formats import STRICT_JSON_OPTIONS
from millrace.schemas import INT, LONG, STRING, extend_schema, record

_CORRUPT_RECORD_COLUMN = "_flawed"

# Field of the wrapper object used to parse arrays. The suffix avoids collisions with payload keys.
_ELEMENTS_FIELD = "elements_6f1c0e52b7a94d3e"

# Read as strings, "12" and 12 are indistinguishable. Before parsing, this marker is prepended to
# each string value that could be mistaken for another type or for an already marked string.
_STRING_MARKER = "~"
_AMBIGUOUS_STRING = r'(:[ \t\r\n]*+")(?=[-0-9\[{\\~]|t[r\\]|f[a\\])'

# Prefix patterns that identify JSON types. Strings and integers are detected separately.
_JSON_TYPE_PATTERNS = {
    "number": "[-0-9]",
    "boolean": "true|false",
    "array": r"\[",
    "object": r"\{",
}


def parse_json_record(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a record, returning null for any other input."""
    return F.when(
        starts_with_bracket(text, "{"), F.get(parse_json_records(text, schema), 0)
    )


def parse_json_records(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, or an array of objects and nulls, into records; otherwise return null.

    Most payloads are a valid object or array and need only one parse. The rest fall back to
    lenient parsing. The records keep the corrupt record field because rebuilding them is
    expensive, so select their fields by name.
    """
    extended_schema = extend_schema(schema, **{_CORRUPT_RECORD_COLUMN: STRING})
    # The parser only reports corrupt records for objects, so wrap arrays in an object.
    wrapped_json = F.concat(F.lit(f'{{"{_ELEMENTS_FIELD}":'), text, F.lit("}"))
    fallback_records = _parse_or_fallback(
        F.when(text.startswith("["), wrapped_json),
        record(**{_ELEMENTS_FIELD: ArrayType(extended_schema)}),
        lambda wrapper: wrapper[_ELEMENTS_FIELD],
        otherwise=_parse_leniently(text, extended_schema),
    )
    object_json = F.when(
        text.startswith("{") & (text.endswith("}") | text.endswith("},")), text
    )
    return _parse_or_fallback(object_json, schema, F.array, otherwise=fallback_records)


def parse_untyped_records(text: Column) -> Column:
    """Like :func:`parse_json_records`, but keep all fields for use with :func:`field_types`."""
    map_type = MapType(STRING, STRING)
    marked_json = _mark_ambiguous_strings(text)
    array_records = F.from_json(marked_json, ArrayType(map_type), STRICT_JSON_OPTIONS)
    object_records = F.array(F.from_json(marked_json, map_type, STRICT_JSON_OPTIONS))
    records = F.when(starts_with_bracket(text, "["), array_records).otherwise(
        object_records
    )
    return F.when(_parse_structure(text).isNotNull(), records)


def parse_single_json_array(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON array with no trailing content, returning null for any other input.

    The parser stops after the first value, so the text is validated inside an outer array. It has
    no trailing content if it counts as one element both alone and when followed by another.
    """
    wrapped_length, padded_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    is_single_array = (
        starts_with_bracket(text, "[") & (wrapped_length == 1) & (padded_length == 2)
    )
    return F.when(is_single_array, parse_json_records(text, schema))


def field_types(untyped_record: Column) -> Column:
    """Return each distinct ``field`` and its ``json_type`` for an untyped record.

    The record must come from :func:`parse_untyped_records`. The type is one of null, boolean,
    integer (within 64 bits), number, string, array or object.
    """
    keys = F.map_keys(untyped_record)
    entries = F.map_entries(untyped_record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    def describe_field(entry: Column) -> Column:
        value = entry["value"]
        json_type = F.when(value.isNull(), "null").when(
            _cast_marked_value(value, LONG).isNotNull(), "integer"
        )
        for type_name, pattern in _JSON_TYPE_PATTERNS.items():
            json_type = json_type.when(value.rlike(rf"\A(?:{pattern})"), type_name)
        return F.struct(
            entry["key"].alias("field"),
            json_type.otherwise("string").alias("json_type"),
        )

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    distinct_entries = F.when(
        has_duplicate_keys, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    return F.transform(distinct_entries, describe_field)


def all_records_non_null(records: Column) -> Column:
    """Check whether the parsed array is non-null and contains no null records."""
    return F.coalesce(
        F.forall(records, lambda element: element.isNotNull()), F.lit(False)
    )


def is_json_records(text: Column) -> Column:
    """Check whether the text starts with a complete object or array of objects, of any schema."""
    return all_records_non_null(_parse_structure(text))


def starts_with_bracket(text: Column, brackets: str) -> Column:
    """Check whether the first character after any JSON whitespace is one of ``brackets``."""
    return text.rlike(rf"\A[ \t\r\n]*+[{re.escape(brackets)}]")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def _parse_or_fallback(
    text: Column,
    schema: StructType,
    on_success: Callable[[Column], Column],
    otherwise: Column,
) -> Column:
    """Parse a JSON object and apply ``on_success``, or return ``otherwise`` on any parse error."""

    def resolve_result(parsed: Column) -> Column:
        is_valid = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        return F.when(is_valid, on_success(parsed)).otherwise(otherwise)

    options = {
        **STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return _evaluate_once(
        F.from_json(
            text, extend_schema(schema, **{_CORRUPT_RECORD_COLUMN: STRING}), options
        ),
        resolve_result,
    )


def _parse_leniently(text: Column, schema: StructType) -> Column:
    """Parse records without relying on ``from_json`` error recovery.

    ``from_json`` skips values it cannot convert, which can retain an earlier value of a duplicate
    key or mask a syntax error as a type mismatch. To avoid this, the syntax is validated
    separately, and values are read as strings, which always succeeds, and then cast.
    """
    raw_records = F.from_json(
        _mark_ambiguous_strings(text),
        ArrayType(_to_lenient_type(schema)),
        STRICT_JSON_OPTIONS,
    )
    typed_records = F.transform(
        raw_records, lambda raw_record: _cast_marked_value(raw_record, schema)
    )
    return F.when(_parse_structure(text).isNotNull(), typed_records)


def _mark_ambiguous_strings(text: Column) -> Column:
    return F.regexp_replace(text, _AMBIGUOUS_STRING, f"$1{_STRING_MARKER}")


def _to_lenient_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _to_lenient_type(field.dataType) for field in data_type}
        )
    return STRING


def _cast_marked_value(value: Column, data_type: DataType) -> Column:
    """Cast a value parsed from marked JSON to ``data_type``, removing any string markers."""
    if isinstance(data_type, StructType):
        fields = [
            _cast_marked_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if data_type == STRING:
        is_nested = value.startswith("{") | value.startswith("[")
        return (
            F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
            .when(
                is_nested, F.replace(value, F.lit(f':"{_STRING_MARKER}'), F.lit(':"'))
            )
            .otherwise(value)
        )
    if data_type in (INT, LONG):
        # A cast also accepts leading whitespace and "+". Both sort before "-", so are excluded.
        return F.when(value.between("-", ":"), value.try_cast(data_type))
    if data_type == ArrayType(LONG):
        return F.when(
            value.rlike(r"\A\[[-0-9,nul]*+\]\z"), F.from_json(value, data_type)
        )
    raise TypeError(f"cannot read JSON fields of type {data_type.simpleString()}")


def _parse_structure(text: Column) -> Column:
    """Parse records with an empty schema, which forces full syntax validation."""
    # Each failed parse incurs the cost of an exception, so skip text that cannot succeed.
    return F.when(
        starts_with_bracket(text, "[{"),
        F.from_json(text, ArrayType(StructType()), STRICT_JSON_OPTIONS),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once via an empty aggregate's finish step."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)
