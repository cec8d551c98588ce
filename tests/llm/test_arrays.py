import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import merge_spans, window_hashes
from millrace.llm.texts import Words
from tests.llm.corpora import words_of
from tests.support import edge_case_text_strategy


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values), width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + sizes)
    covered_positions = [
        position
        for start, end in zip(merged_starts, merged_ends)
        for position in range(start, end)
    ]
    assert covered_positions == sorted(
        {start + offset for start, size in spans for offset in range(size)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@settings(max_examples=100)
@given(st.lists(st.lists(edge_case_text_strategy, max_size=6).map("".join), max_size=5))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes(texts):
    words = Words([text.encode() for text in texts])
    expected = list(map(words_of, texts))
    flattened_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled_out()[0].decode() == "".join(
        f"{word} " for word in flattened_words
    )
    assert (
        len(set(zip(flattened_words, hashes)))
        == len(set(flattened_words))
        == len(set(hashes))
    )
