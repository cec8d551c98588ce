import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import HASH_BASE
from millrace.llm.repeated_bytes import remove_repeated_bytes
from millrace.llm.suffix_sort import Suffixes
from tests.llm import by_hand
from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import to_multiset


def assert_is_suffix_array(text, base=HASH_BASE):
    starts = np.arange(len(text))
    suffixes = Suffixes(np.frombuffer(text, np.uint8), starts, len(text) - starts)
    order, lcp = suffixes.sort(np.array([len(text)]), base)
    assert order.tolist() == sorted(starts, key=lambda start: text[start:])
    adjacent_suffixes = [
        [text[left:], text[right:]] for left, right in zip(order, order[1:])
    ]
    assert lcp.tolist() == [
        -1,
        *(len(os.path.commonprefix(pair)) for pair in adjacent_suffixes),
    ]


@settings(max_examples=60)
@given(st.text("ab\0", min_size=1, max_size=60), st.sampled_from([HASH_BASE, 1]))
def test_suffix_sort_handles_anagram_hash_collisions(text, base):
    assert_is_suffix_array(text.encode(), base)


def test_suffix_sort_handles_thue_morse_hash_collisions():
    assert_is_suffix_array(bytes(97 + index.bit_count() % 2 for index in range(4096)))


def assert_removal_matches_reference(spark, rows, min_length, **options):
    deduplicated = remove_repeated_bytes(
        create_documents_df(spark, rows), min_length, **options
    )
    assert to_multiset(deduplicated.drop("removed")) == to_multiset(
        by_hand.cut_bytes(rows, min_length)
    )


@pytest.mark.parametrize("group_size", [4096, 4])
def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(
    spark, group_size
):
    passage = generate_text(1, 70)
    line = generate_text(2, 25)
    base = generate_text(3, 400)
    texts = [
        f"{generate_text(n, n)} {passage[n:]} {generate_text(100 + n, 30)} {line} {n}"
        for n in range(4, 44)
    ]
    texts += [
        base,
        base,
        apply_random_edits(base, 5, 0),
        generate_text(0, 20),
        generate_text(0, 20),
        generate_text(50, 60) * 2,
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert_removal_matches_reference(
        spark, rows, 400, group_size=group_size, block_bytes=60_000
    )


@pytest.mark.parametrize("length, group_size", [(1, 50), (12, 4096), (13, 6)])
def test_matches_reference_on_binary_alphabet(spark, length, group_size):
    rng = random.Random(length)
    rows = [(number, "".join(rng.choices("ab", k=number))) for number in range(90)]
    assert_removal_matches_reference(
        spark, rows, length, group_size=group_size, block_bytes=2_000
    )


def test_removes_overlapping_repeats_and_merges_adjacent_spans(spark):
    rows = [(1, "xaaaaay"), (2, "-abcdefgh+"), (3, "abcd efgh"), (4, "abc"), (5, "d")]
    assert sorted(
        remove_repeated_bytes(create_documents_df(spark, rows), 4).collect()
    ) == [
        (1, 7, 5, [(1, 6)], b"xy"),
        (2, 10, 8, [(1, 9)], b"-+"),
        (3, 9, 8, [(0, 4), (5, 9)], b" "),
        (4, 3, 0, [], b"abc"),
        (5, 1, 0, [], b"d"),
    ]


def test_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
