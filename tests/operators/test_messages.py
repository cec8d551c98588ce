from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators.messages import decode_json, encode_json
from millrace.schemas import PERSON_SCHEMA
from tests import by_hand
from tests.payloads import EDGE_CASE_PAYLOADS, random_payloads
from tests.support import to_multiset, edge_case_text_strategy, table, values

numbers = st.none() | st.integers(-(2**31), 2**31 - 1)
names = st.none() | edge_case_text_strategy
people = st.lists(
    st.tuples(numbers, names, numbers, numbers, names, numbers), min_size=50
)


def test_decode_matches_reference_json_parser(spark):
    payloads = list(enumerate([None, *EDGE_CASE_PAYLOADS, *random_payloads(3000)]))
    messages = table(spark, "number int, payload string", payloads)
    decoded = decode_json(messages, F.col("payload"), PERSON_SCHEMA, keep=["number"])
    assert to_multiset(decoded) == to_multiset(
        (number, pos, *person)
        for number, payload in payloads
        for pos, person in enumerate(by_hand.parse_people(payload), 1)
    )


@given(people)
def test_encode_decode_round_trip(spark, rows):
    decoded = decode_json(
        encode_json(table(spark, PERSON_SCHEMA, rows)), F.col("value"), PERSON_SCHEMA
    )
    assert to_multiset(decoded.drop("pos")) == to_multiset(rows)


def test_encodes_compact_json_with_minimal_escaping(spark):
    df = table(
        spark, "a string, b int", [(None, None), ("", 1), ('"\\/\n\x1b\x7fé😀', None)]
    )
    assert values(encode_json(df)) == [
        "{}",
        '{"a":"","b":1}',
        '{"a":"\\"\\\\/\\n\\u001B\x7fé😀"}',
    ]


def test_passthrough_columns_are_excluded_from_payload(spark):
    df = table(spark, "a int, desk string", [(1, "front")])
    assert to_multiset(encode_json(df, keep=["desk"])) == to_multiset(
        [("front", '{"a":1}')]
    )


def test_decodes_long_string_without_truncation(spark):
    df = spark.range(1).select(
        F.repeat(F.col("id").cast("string"), 21_000_000).alias("name")
    )
    decoded = decode_json(encode_json(df).repartition(1), F.col("value"), PERSON_SCHEMA)
    assert values(decoded.select(F.length("name"))) == [21_000_000]
