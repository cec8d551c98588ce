import json
import random

from millrace.operators.inference import (
    infer_column_types,
    infer_json_schema,
    schema_leaves,
)
from tests import by_hand
from tests.support import to_multiset, create_value_df, table


def expected_leaves(values: list, path: str = ""):
    values = [value for value in values if value is not None]
    if values and all(isinstance(value, dict) for value in values):
        for name in {name for value in values for name in value}:
            field_values = [value.get(name) for value in values]
            yield from expected_leaves(field_values, f"{path}.{name}" if path else name)
    elif values and all(isinstance(value, list) for value in values):
        yield from expected_leaves(
            [item for value in values for item in value], f"{path}[]"
        )
    elif values and all(type(value) in (int, float) for value in values):
        fits_bigint = all(by_hand.integer(value, 64) is not None for value in values)
        yield path, "bigint" if fits_bigint else "double"
    else:
        yield path, (
            "boolean" if {type(value) for value in values} == {bool} else "string"
        )


def infer_schema_leaves(spark, documents):
    return to_multiset(
        schema_leaves(infer_json_schema(create_value_df(spark, documents), "value"))
    )


def test_single_value_can_widen_column_type(spark):
    columns = {
        "small": (["1", "", None], "int"),
        "large": (["1", "-2147483649", "2"], "bigint"),
        "huge": (["1", "9" * 20, "2"], "double"),
        "a.fraction": (["1", "2147483648", "0.5"], "double"),
        "time": (["2024-01-01T00:00:00", None, ""], "timestamp"),
        "time or number": (["2024-01-01T00:00:00", "1", "2"], "string"),
        "padded": (["1", " 2", "3"], "string"),
        "unfilled": (["", None, ""], "string"),
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    df = table(spark, schema, zip(*(values for values, _ in columns.values())))
    assert to_multiset(infer_column_types(df)) == to_multiset(
        (ordinal, name, dtype)
        for ordinal, (name, (_, dtype)) in enumerate(columns.items(), 1)
    )
    assert {row.inferred_type for row in infer_column_types(df.limit(0)).collect()} == {
        "string"
    }


def test_merges_json_types_across_all_records(spark):
    documents = [
        '{"n": 1, "x": 1, "mix": 1, "big": 1, "a": [{"b": 1}], "none": null, "empty": []} trailing',
        '[{"N": true, "x": 2.0, "mix": ""}, {"a": [null, {"c": "x"}]}]',
        '{"big": 99999999999999999999}',
        '{"odd `OBJECT<, name": {"deep": [[1]]}, "hollow": {}, "twice": "x", "twice": 1}',
        *['[{"ignored": 1}, 2]', '[{"ignored": 1}', "", "[]", "7"],
    ]
    assert infer_schema_leaves(spark, documents) == to_multiset(
        [
            *[("n", "bigint"), ("N", "boolean"), ("x", "double"), ("mix", "string")],
            *[
                ("big", "double"),
                ("a[].b", "bigint"),
                ("a[].c", "string"),
                ("none", "string"),
            ],
            *[("empty[]", "string"), ("twice", "bigint")],
            ("odd `OBJECT<, name.deep[][]", "bigint"),
        ]
    )


def test_inferred_schema_matches_reference_on_random_documents(spark):
    rng = random.Random(0)
    names = [
        *"aaAAbb",
        "",
        "1",
        "`",
        "\\",
        "a\nb",
        "é",
        "😀",
        "\uffff",
        "select",
        "${env:HOME}",
    ]

    def generate_value(depth: int):
        scalars = [None, None, 1, 2**63, 10**45, 1.0, 0.25, 1e300, True, "", "x"]
        value_type = rng.choice(["scalar", "array", "object"]) if depth else "scalar"
        if value_type == "array":
            return [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        if value_type == "object":
            return {
                rng.choice(names): generate_value(depth - 1)
                for _ in range(rng.randrange(3))
            }
        return rng.choice(scalars)

    records = [
        {f"f{rng.randrange(300)}": generate_value(3) for _ in range(4)}
        for _ in range(150)
    ]
    assert infer_schema_leaves(spark, map(json.dumps, records)) == to_multiset(
        expected_leaves(records)
    )


def test_schema_is_empty_without_valid_records(spark):
    assert not infer_schema_leaves(spark, ["junk"])
