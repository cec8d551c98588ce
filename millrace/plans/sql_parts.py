"""DuckDB SQL fragments shared across plans."""

PERSON_FIELDS = "id, name, dob_year, dob_month, gender, salary"


def json_integer(json_expr: str, field: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that extracts a JSON field if it is an integer in range for ``sql_type``."""
    return f"""CASE WHEN json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({json_expr} ->> '$.{field}' AS {sql_type}) END"""


def json_items(json_expr: str, allowed_types: str = "'OBJECT'") -> str:
    """Build SQL that normalizes a JSON object or array to a list.

    An object becomes a single-element list. An array must contain only ``allowed_types``.
    Any other input yields null.
    """
    return f"""CASE
        WHEN json_type({json_expr}) = 'OBJECT' THEN [{json_expr}]
        WHEN json_type({json_expr}) = 'ARRAY'
         AND list_has_all([{allowed_types}], json_type({json_expr}, '$[*]'))
        THEN json_extract({json_expr}, '$[*]') END"""


def compact_json(fields: str) -> str:
    """Build SQL that serializes comma-separated columns as a JSON object, omitting nulls."""
    members = ", ".join(
        f"""'"{name}":' || to_json({name})""" for name in fields.split(", ")
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def text_lines(text_expr: str) -> str:
    """Build SQL that splits a string into a list of lines."""
    return rf"""CASE WHEN {text_expr} <> '' THEN regexp_split_to_array(
        regexp_replace({text_expr}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END"""


def cast_integer(expr: str, sql_type: str, pattern: str = "-?[0-9]+") -> str:
    """Build SQL that casts a string to an integer, or null if invalid."""
    return f"CASE WHEN {expr} SIMILAR TO '{pattern}' THEN TRY_CAST({expr} AS {sql_type}) END"


def cast_double(expr: str) -> str:
    """Build SQL that casts a string to a double, or null if invalid."""
    return rf"CASE WHEN {expr} SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN {expr}::DOUBLE END"


def cast_timestamp(expr: str) -> str:
    """Build SQL that casts a string to a timestamp, or null if invalid."""
    return rf"""CASE WHEN {expr} SIMILAR TO '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d' AND {expr} >= '0001'
        THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%S') END"""


def token_counts(relation: str) -> str:
    """Build a query that counts each token in the ``text`` column of ``relation``."""
    return f"""
    SELECT word, count(*) AS word_count
    FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
          FROM (SELECT unnest({text_lines("text")}) AS line FROM {relation})
          WHERE line NOT SIMILAR TO ' +')
    GROUP BY word"""


PERSON_FROM_ITEM = f"""
    {json_integer("item", "id")} AS id,
    item ->> '$.name' AS name,
    {json_integer("item", "dob_year")} AS dob_year,
    {json_integer("item", "dob_month")} AS dob_month,
    item ->> '$.gender' AS gender,
    {json_integer("item", "salary")} AS salary"""

WITH_PEOPLE = f"""
WITH payloads AS (
    SELECT *, {json_items("document", "'OBJECT', 'NULL'")} AS items
    FROM (SELECT *, TRY_CAST(decode(msg_value) AS JSON) AS document
          FROM topic_messages WHERE topic = 'test-events')
), items AS (
    SELECT partition_no, offset_no, ts, received_at,
           generate_subscripts(items, 1)::INTEGER AS pos, unnest(items) AS item
    FROM payloads
), people AS (
    SELECT partition_no, offset_no, ts, received_at, pos, {PERSON_FROM_ITEM} FROM items
)"""

# DuckDB rejects text after a JSON value, so strip any trailing comma before parsing.
WITH_FILE_PEOPLE = rf"""
WITH file_lines AS (
    SELECT *, TRY_CAST(regexp_replace(line, ',\s*$', '') AS JSON) AS document
    FROM (SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
          FROM (SELECT file_id, {text_lines("body")} AS lines FROM person_files))
    WHERE line NOT SIMILAR TO '[ \t]*'
), file_people AS (
    SELECT {PERSON_FROM_ITEM}
    FROM (SELECT unnest(coalesce({json_items("document")}, [NULL])) AS item FROM file_lines)
)"""
