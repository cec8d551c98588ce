import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import mix
from millrace.llm.cgk import WalkHash, substring_edit_distance
from millrace.llm.decontamination import ItemIndex, LeakRule, find_leaks
from tests.llm import by_hand
from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import table


def create_benchmark_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


@settings(max_examples=200)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=40))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(
        list(pattern), list(text)
    ) == by_hand.substring_distance(pattern, text)


def test_unrelated_strings_do_not_collide_and_more_edits_need_more_repetitions():
    hasher = WalkHash.for_recall(40, 8, 0.99)
    keys = hasher.keys(mix(np.arange(1, 4001)).reshape(100, 40))
    assert len(np.unique(keys)) == keys.size
    assert len(WalkHash.for_recall(40, 1, 0.99).repetitions) < len(hasher.repetitions)


def test_index_meets_target_recall_at_max_edits_and_reports_exact_distances():
    rule = LeakRule()
    items = [generate_text(item_id, 10 + item_id % 55) for item_id in range(440)]
    index = ItemIndex(
        [(item_id, item.encode()) for item_id, item in enumerate(items)], rule
    )
    edited_items = [
        apply_random_edits(item, rule.edits(len(words_of(item))), n)
        for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(999, n % 9)} {edited_item} {generate_text(998, n % 7)}"
        for n, edited_item in enumerate(edited_items)
    ]
    leaks_per_text = index.leaks([text.encode() for text in texts])
    for item_id, leaks in enumerate(leaks_per_text):
        distance = by_hand.substring_distance(
            words_of(items[item_id]), words_of(texts[item_id])
        )
        assert leaks in ([], [(distance, item_id)])
    assert np.mean([bool(leaks) for leaks in leaks_per_text]) >= rule.recall


@pytest.mark.parametrize("part_bytes", [1 << 20, 1_500])
def test_find_leaks_handles_edge_cases_with_whole_or_chunked_benchmark(
    spark, part_bytes
):
    first_item = generate_text(11, 20)
    second_item = generate_text(12, 31)
    long_item = generate_text(13, 150)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, long_item),
        (4, "plain"),
        (5, None),
        (6, ""),
    ]
    halves = [
        " ".join(half)
        for half in (words_of(first_item)[:10], words_of(first_item)[10:])
    ]
    cases_by_doc_id = {
        0: (f"{generate_text(20, 5_000)} ({first_item.upper()})", [(0, 1)]),
        1: (first_item.replace(" ", ",\n"), [(0, 1)]),
        2: (
            f"{second_item} {first_item.replace(words_of(first_item)[9], 'other')}",
            [(0, None), (1, 1)],
        ),
        3: (" ".join(words_of(long_item)[45:105]), [(0, 3)]),
        4: (halves[0], []),
        5: (halves[1], []),
        6: (f" {generate_text(21, 5)} ".join(halves), []),
    }
    rows = [
        *((doc_id, text) for doc_id, (text, _) in cases_by_doc_id.items()),
        *edge_case_documents(),
    ]
    documents_df = create_documents_df(spark, rows)
    leaks_df = find_leaks(
        documents_df, create_benchmark_df(spark, items), part_bytes=part_bytes
    )
    assert leaks_df.columns == [*documents_df.columns, "leaks"]
    results = leaks_df.collect()
    assert len(results) == len(rows)
    assert all(
        row.leaks == cases_by_doc_id.get(row.doc_id, (None, []))[1] for row in results
    )


def test_find_leaks_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_leaks(create_documents_df(spark, rows), create_benchmark_df(spark, []))
        .first()
        .leaks
        == []
    )
