"""Tests for whole-file jobs, using synthetic content that is often deliberately truncated or malformed."""

import json
import random

import pytest

from millrace.jobs import nested, person_files
from millrace.session import settings
from millrace.sources.files import read_documents
from millrace.sources.replay import round_trip_documents
from tests import by_hand
from tests.payloads import EDGE_CASE_PAYLOADS, corrupt_payload, random_payloads
from tests.support import (
    timestamp_at,
    to_multiset,
    list_data_files,
    write_text_file,
    table,
)


def files(spark, bodies):
    return table(spark, "file_id long, body string", enumerate(bodies))


def test_parses_person_files_in_any_layout(spark):
    ids_by_body = {
        '{"id":1}\r\n\r\n  {"id":2},\n{"id"': [1, 2],
        ' [\n{"id":1},\n{\n"id":2,\n"salary":[1]\n}\n]\n': [1, 2],
        '[\n{"id":1},\n{\n"id":2\n},\n{"id":3},\n{"i': [1, 3],
        '[{"id":1}]\n{"id":2}': [2],
        '[{"id":1}],[{"id":2}]': [],
        '[{"id":1}]}': [],
        '[{"id":1}],"more":2': [],
        '[\n{"id":1},\nnull,\n{\n"id":2}]': [1],
        '{\n"id":1\n}': [],
        "[]": [],
        "": [],
    }
    parsed_df = person_files.parse_person_files(files(spark, ids_by_body))
    assert to_multiset(parsed_df.select("file_id", "record_no", "id")) == to_multiset(
        (file_id, record_no, person_id)
        for file_id, ids in enumerate(ids_by_body.values())
        for record_no, person_id in enumerate(ids, 1)
    )


def test_malformed_lines_keep_line_number_and_text(spark):
    lines = [*EDGE_CASE_PAYLOADS, *random_payloads(2000)]
    assert to_multiset(
        person_files.find_malformed_lines(files(spark, ["\r\n".join(lines)]))
    ) == to_multiset(
        (0, line_no, line)
        for line_no, line in enumerate(lines, 1)
        if line.strip(" \t") and by_hand.parse_json_objects(line) is None
    )


def flat_by_hand(item: dict) -> tuple:
    dict_value = item.get("dict")
    array_value = item.get("array")
    is_long_array = isinstance(array_value, list) and all(
        by_hand.integer(n, 64) is n for n in array_value
    )
    return (
        by_hand.string(item.get("string")),
        by_hand.integer(item.get("int"), 64),
        by_hand.string(dict_value.get("key")) if isinstance(dict_value, dict) else None,
        by_hand.string(array_value) if is_long_array else None,
    )


def test_nested_records_match_reference_json_parser(spark):
    rng = random.Random(0)
    field_values = [
        *[
            None,
            "",
            "text",
            2**53 + 1,
            2**63,
            1.5,
            True,
            {},
            {"key": "v"},
            {"key": {"int": 1}},
        ],
        *[
            [],
            [4, None, -2],
            [1, "x", 3],
            [1, [2], {"int": 7}],
            ["x", {"string": "y"}],
            [2**63],
        ],
    ]
    bodies = ["", " \n", "[]", "[null]", "7"]
    for _ in range(3000):
        field_names = rng.sample(["string", "int", "array", "dict", "Int"], 4)
        records = [
            {name: rng.choice(field_values) for name in field_names} for _ in range(2)
        ]
        text = json.dumps(
            rng.choice([records, records[0]]), indent=rng.choice([None, 1])
        )
        bodies.append(rng.choice([text, corrupt_payload(text, rng)]))

    expected = []
    for body in filter(str.strip, bodies):
        items = by_hand.parse_json_objects(body)
        expected += map(flat_by_hand, [{}] if items is None else items)
    assert to_multiset(
        nested.flatten_records(nested.load_records(files(spark, bodies)))
    ) == to_multiset(expected)


def test_explode_preserves_null_elements_and_record_numbers(spark):
    bodies = [
        '[{"array":[]},{"string":"s","array":[5,null,5],"dict":{"key":"k"}}]',
        '{"array":[1]',
    ]
    elements_df = nested.explode_array_elements(
        nested.load_records(files(spark, bodies))
    )
    assert to_multiset(elements_df) == to_multiset(
        (0, 2, pos, n, "s", "k") for pos, n in enumerate([5, None, 5], 1)
    )


def test_conversion_merges_types_preserves_case_and_skips_malformed_files(
    spark, tmp_path
):
    bodies = [
        '{\n"a": [1, null, 2], "A": true, "n": 1, "mixed": {"x": [1]}, "empty": {}\n}',
        '[{"n": 2.5, "mixed": "\\u00e9", "o": [{"b.c": [[7]]}]}, {"n": 2.5, "a": null}]',
        *['[{"cut": 1}, {"off"', '[{"with": 1}, null]', "", "[]"],
    ]
    nested.convert_to_parquet(
        round_trip_documents(files(spark, bodies)), f"{tmp_path}/table"
    )
    leaf_rows = nested.read_leaf_values(spark, f"{tmp_path}/table").collect()
    assert to_multiset(
        [value for value in row if value is not None] for row in leaf_rows
    ) == to_multiset(
        [
            *[
                (0, "a[1]", "bigint", 1),
                (0, "a[3]", "bigint", 2),
                (0, "A", "boolean", True),
            ],
            *[
                (0, "n", "double", 1.0),
                (1, "n", "double", 2.5),
                (1, "n", "double", 2.5),
            ],
            *[(0, "mixed", "string", '{"x":[1]}'), (1, "mixed", "string", "é")],
            (1, "o[1].b.c[1][1]", "bigint", 7),
        ]
    )


@pytest.mark.parametrize("bodies", [[], ["{}"]])
def test_conversion_handles_empty_schema(spark, tmp_path, bodies):
    nested.convert_to_parquet(
        round_trip_documents(files(spark, bodies)), f"{tmp_path}/table"
    )
    assert nested.read_leaf_values(spark, f"{tmp_path}/table").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/table").count() == len(bodies)


def test_conversion_compacts_small_files(spark, tmp_path):
    for i in range(400):
        write_text_file(
            tmp_path / "documents", f"{i}.json", json.dumps({"n": i}, indent=1)
        )
    documents_df = read_documents(spark, f"{tmp_path}/documents")
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        nested.convert_to_parquet(documents_df, f"{tmp_path}/table")
    output_df = spark.read.parquet(f"{tmp_path}/table").select("record.n")
    assert to_multiset(output_df) == to_multiset((i,) for i in range(400))
    assert len(list_data_files(tmp_path / "table")) == 2


def test_duplicate_files_reference_earliest_arrival(spark):
    arrivals = [
        (1, 5, "{}"),
        (2, 0, "{}"),
        (3, 0, "{}"),
        (4, 0, "{} "),
        (5, 0, "\n"),
        (6, 1, "\n"),
    ]
    rows = [
        (file_id, timestamp_at(minutes), body) for file_id, minutes, body in arrivals
    ]
    files_df = table(spark, "file_id long, arrived_at timestamp_ntz, body string", rows)
    assert to_multiset(person_files.find_duplicate_files(files_df)) == to_multiset(
        [(1, 2), (3, 2)]
    )
