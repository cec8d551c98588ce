"""Shingling, MinHash signatures, and Jaccard similarity checks for near-duplicate detection."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np

from millrace.llm.arrays import (
    mix,
    odd_multipliers,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    window_hashes,
)
from millrace.llm.texts import Words

PARITY_BYTES = 128

_CACHED_SHINGLES = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Two texts match if their shingle Jaccard similarity is at least ``percent``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, or all words of a shorter text.
    Signatures have ``coordinates`` values. The false negative probability is at most ``miss_chance``
    for a pair at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches() < 1
        ):
            raise ValueError(f"signatures cannot find the pairs of {self}")

    def min_matches(self) -> int:
        """Return the minimum number of matching signature coordinates for a candidate pair."""
        p, n = self.percent / 100, self.coordinates
        probabilities = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(probabilities))

    def prefix_length(self) -> int:
        """Return the prefix length within which every candidate pair must share a posting."""
        return self.coordinates - self.min_matches() + 1

    def shingle_hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles and the count per text."""
        words = Words([text.lower() for text in texts])
        width = self.shingle_words
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        starts = sizes_to_offsets(padded_counts)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(padded_counts - width + 1, 0)
        hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return mix(hashes[is_new[:-1]]), np.diff(sizes_to_offsets(is_new)[offsets])

    def postings(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of posting keys per non-empty set, each a hash of (coordinate, MinHash value)."""
        offsets = sizes_to_offsets(sizes[sizes > 0])
        multipliers = odd_multipliers(self.coordinates)
        min_hashes = np.full(
            (self.coordinates, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
        )
        for chunk_start in range(0, len(hashes), _CACHED_SHINGLES):
            chunk = hashes[chunk_start : chunk_start + _CACHED_SHINGLES]
            first_set, end_set = np.searchsorted(
                offsets, [chunk_start + 1, chunk_start + len(chunk)]
            ) - [1, 0]
            starts = np.maximum(offsets[first_set:end_set] - chunk_start, 0)
            permuted = np.empty_like(chunk)
            for running_min, multiplier in zip(
                min_hashes[:, first_set:end_set], multipliers
            ):
                np.multiply(chunk, multiplier, out=permuted)
                np.minimum(
                    running_min, np.minimum.reduceat(permuted, starts), out=running_min
                )
        return mix(min_hashes.T + multipliers)

    def slack(
        self, total_size: np.ndarray, symmetric_diff_size: np.ndarray
    ) -> np.ndarray:
        """Return the margin over the Jaccard threshold (>= 0 for a match). ``total_size`` is |A| + |B|."""
        return (100 - self.percent) * total_size - (
            100 + self.percent
        ) * symmetric_diff_size

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's shingles as a set of word tuples."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


def compute_parities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each set's shingles into a fixed number of buckets and return each bucket count's parity.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the symmetric difference.
    """
    num_bits = 8 * PARITY_BYTES
    bucket_counts = np.zeros(len(sizes) * num_bits, np.uint8)
    np.add.at(
        bucket_counts,
        segment_ids(sizes) * num_bits + (hashes % num_bits).astype(np.int64),
        np.uint8(1),
    )
    return np.packbits(bucket_counts & 1).reshape(len(sizes), PARITY_BYTES)
