"""Pure Python reference implementations of the parsing rules, for verifying Spark expressions."""

import json
import re
from collections.abc import Iterator

from pyspark.sql.types import IntegerType, StructType

from millrace.schemas import PERSON_SCHEMA

INVALID_JSON = object()


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse_first_json_value(text: str | None):
    try:
        decoder = json.JSONDecoder(parse_constant=_reject_constant)
        return decoder.raw_decode((text or "").lstrip(" \t\r\n"))[0]
    except ValueError:
        return INVALID_JSON


def parse_json_objects(text: str | None, nulls: bool = False) -> list | None:
    """Parse a leading JSON object or array of objects into a list; otherwise return None."""
    value = parse_first_json_value(text)
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(
        isinstance(v, dict) or (nulls and v is None) for v in value
    ):
        return value
    return None


def integer(value, bits: int = 32) -> int | None:
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def string(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def fields(item: dict | None, schema: StructType = PERSON_SCHEMA) -> tuple:
    return tuple(
        (integer if field.dataType == IntegerType() else string)(
            (item or {}).get(field.name)
        )
        for field in schema
    )


def parse_people(payload: str | None) -> list[tuple]:
    return [fields(item) for item in parse_json_objects(payload, nulls=True) or []]


def json_leaves(records: list[tuple[int, dict]]) -> Iterator[tuple]:
    """Yield (file, path, type, value) for each leaf, using a schema inferred from all records."""

    def infer_type(value) -> str:
        if type(value) in (int, float):
            return "double" if integer(value, 64) is None else "bigint"
        return {bool: "boolean", str: "string", list: "array", dict: "object"}[
            type(value)
        ]

    def flatten(nodes: list[tuple]) -> Iterator[tuple]:
        nodes = [node for node in nodes if node[2] is not None]
        types = {infer_type(value) for _, _, value in nodes}
        if types == {"object"}:
            for name in {name for _, _, value in nodes for name in value}:
                yield from flatten(
                    [(f, f"{path}.{name}", v.get(name)) for f, path, v in nodes]
                )
        elif types == {"array"}:
            elements = [
                (f, f"{path}[{n}]", e)
                for f, path, v in nodes
                for n, e in enumerate(v, 1)
            ]
            yield from flatten(elements)
        elif types == {"bigint", "double"}:
            yield from (
                (file, path[1:], "double", float(value)) for file, path, value in nodes
            )
        elif len(types) > 1:
            yield from (
                (file, path[1:], "string", string(value)) for file, path, value in nodes
            )
        else:
            yield from ((file, path[1:], *types, value) for file, path, value in nodes)

    return flatten([(file, "", item) for file, item in records])


def lines(text: str | None) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", text or "")
    return parts[:-1] if parts[-1] == "" else parts


def tokenize(line: str) -> list[str]:
    return line.rstrip(" ").split(" ") if line.strip(" ") or not line else []


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \r\n]+", text or "")
