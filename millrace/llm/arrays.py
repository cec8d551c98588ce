"""NumPy utilities for hashing and ragged arrays."""

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic odd multipliers, each a hash function for well-mixed integers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * HASH_BASE + seed) | 1


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values by repeated doubling."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < width:
        return values[:0]
    hashes, span = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * pow(HASH_BASE, span, 1 << 64) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * HASH_BASE + values[span:]
            span += 1
    return hashes * HASH_BASE


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's occurrence count and one representative index per distinct value."""
    order = np.argsort(values)
    offsets = run_offsets(values[order])
    sizes = np.diff(offsets)
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(sizes, sizes)
    return counts, order[offsets[:-1]]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_gap[:-1]], max_ends[is_gap[1:]]
