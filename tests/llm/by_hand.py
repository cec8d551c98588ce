"""Brute-force reference implementations of the operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.llm.corpora import words_of


def remove_duplicate_windows(rows, width):
    def sliding_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, words in ranked_docs:
        for window in sliding_windows(words):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for rank, doc_id, words in ranked_docs:
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words))
            if min_rank_by_window[window] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def cut_bytes(rows, width):
    def sliding_windows(text):
        return (text[start : start + width] for start in range(len(text) - width + 1))

    encoded_texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(window) for text in encoded_texts for window in sliding_windows(text)
    )
    for (doc_id, _), text in zip(rows, encoded_texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window in enumerate(sliding_windows(text)):
            if hash_counts[hash(window)] > 1:
                duplicate_mask[start : start + width] = True
        yield doc_id, len(text), duplicate_mask.sum(), np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def shingle_set(text, width):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(rows, width):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left_shingles), (j, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 80 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_symbol != text_symbol),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def text_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def pattern_matches(text):
    secret_keywords = "password|passwd|secret|token|api_?key"
    patterns = [
        (
            "assign",
            rf"""(?ai)({secret_keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_gapless_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)
