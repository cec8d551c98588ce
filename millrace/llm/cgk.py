"""Locality-sensitive hashing (LSH) for edit distance using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step
emits the current symbol, then stays or advances as a random function of the symbol and step. Two
walks misaligned by an edit soon resynchronize by chance and remain aligned, so a small edit
distance maps to a small Hamming distance. Sampling a few embedding coordinates then gives an LSH.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from millrace.llm.arrays import HASH_BASE, mix, odd_multipliers

PADDING = 0

_SAMPLED_COORDINATES = 3
_STRIDE = 16
_MIN_EXPECTED_MISSES = 3


@dataclass(frozen=True)
class WalkHash:
    """Independent CGK embeddings, indexed by ``repetitions``, for strings of ``length`` symbols."""

    length: int
    repetitions: range

    @classmethod
    def for_recall(cls, length: int, num_edits: int, recall: float) -> "WalkHash":
        """Choose enough repetitions to reach ``recall`` on simulated copies with ``num_edits``."""
        num_trials = int(_MIN_EXPECTED_MISSES / (1 - recall))
        originals, copies = _generate_edited_strings(num_trials, length, num_edits)
        num_reps = 0
        while len(originals) >= _MIN_EXPECTED_MISSES:
            hasher = cls(length, range(num_reps, num_reps + _STRIDE))
            missed = (hasher.keys(originals) != hasher.keys(copies)).all(axis=0)
            originals = originals[missed]
            copies = copies[missed]
            num_reps = num_reps + _STRIDE
        return cls(length, range(num_reps))

    @cached_property
    def _steps(self) -> list[tuple[np.ndarray, list[tuple[int, int]]]]:
        """Each step's multipliers, one per repetition, and its (sample, repetition) pairs.

        A walk takes two steps per symbol on average; later coordinates are mostly padding.
        """
        seeds = mix(np.array(self.repetitions) + (self.length << 32))
        hashes = mix(odd_multipliers(2 * self.length)[:, None] + seeds)
        steps = [((row | 1).astype(np.uint32)[:, None], []) for row in hashes]
        for sample, step in np.ndenumerate(
            np.argsort(hashes, axis=0)[:_SAMPLED_COORDINATES]
        ):
            steps[step][1].append(sample)
        return steps

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Hash rows of well-mixed, optionally right-padded symbols to one key per repetition."""
        # Padding is 0, which never advances a walk, so no walk runs past the end of its row.
        symbols = np.pad(strings, [(0, 0), (0, 1)], constant_values=PADDING).ravel()
        low_bits = symbols.astype(np.uint32)
        row_starts = np.arange(0, len(symbols), self.length + 1)
        positions = np.tile(row_starts, (len(self.repetitions), 1))
        sampled = np.tile(positions, (_SAMPLED_COORDINATES, 1, 1))
        for multipliers, samples in self._steps:
            for sample_idx, repetition in samples:
                sampled[sample_idx, repetition] = positions[repetition]
            positions += low_bits.take(positions) * multipliers >> 31
        keys = mix(np.array(self.repetitions))[:, None]
        for coordinate in symbols[sampled]:
            keys = keys * HASH_BASE + coordinate
        return keys


def substring_edit_distance(pattern: list[bytes], text: list[bytes]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    match_masks: dict[bytes, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = match_masks.get(symbol, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _generate_edited_strings(
    count: int, length: int, num_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random strings and same-length copies with substitutions, inserts and deletes."""
    rng = np.random.default_rng([length, num_edits])
    originals = rng.integers(1, 1 << 64, (count, length + num_edits + 1), np.uint64)
    copies = originals
    positions = np.arange(originals.shape[1])
    for _ in range(num_edits):
        edit_pos = rng.integers(length, size=(count, 1))
        shift = rng.integers(-1, 2, (count, 1))
        sources = np.clip(positions + shift * (positions >= edit_pos), 0, positions[-1])
        is_new = (positions == edit_pos) & (shift < 1)
        new_symbols = rng.integers(1, 1 << 64, (count, 1), np.uint64)
        copies = np.where(
            is_new, new_symbols, np.take_along_axis(copies, sources, axis=1)
        )
    return originals[:, :length], copies[:, :length]
