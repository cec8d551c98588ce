from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import text
from tests import by_hand
from tests.support import (
    EDGE_CASE_TEXTS,
    create_value_df,
    edge_case_text_strategy,
    values,
)

texts = st.lists(edge_case_text_strategy, min_size=100, max_size=200)


@given(texts)
@example(EDGE_CASE_TEXTS)
def test_lines_splits_on_lf_cr_or_crlf(spark, samples):
    actual = values(create_value_df(spark, samples).select(text.lines(F.col("value"))))
    assert actual == [by_hand.lines(sample) for sample in samples]


@given(texts)
@example(EDGE_CASE_TEXTS)
def test_words_splits_on_spaces_and_line_endings(spark, samples):
    actual = values(create_value_df(spark, samples).select(text.words(F.col("value"))))
    assert actual == [by_hand.words(sample) for sample in samples]


def test_split_tokens_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "   ": [],
        "a\t \u00a0": ["a\t", "\u00a0"],
    }
    actual = values(
        create_value_df(spark, cases).select(text.split_tokens(F.col("value")))
    )
    assert actual == list(cases.values())


@given(st.lists(st.binary(max_size=6), min_size=200, max_size=300))
@example(
    [
        b"",
        b"\xff",
        b"a\xc3",
        b"\xe2\x82a",
        b"\xf0\x9f\x98",
        b"\xc0\x80",
        b"\xed\xa0\x80",
    ]
)
def test_invalid_utf8_decodes_to_replacement_characters(spark, samples):
    decoded_df = create_value_df(spark, [None, *samples], "binary").select(
        text.decode_utf8(F.col("value"))
    )
    assert values(decoded_df) == [
        None,
        *(sample.decode(errors="replace") for sample in samples),
    ]
