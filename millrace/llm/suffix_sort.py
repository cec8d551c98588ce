"""Sparse suffix sorting using hash comparisons instead of byte comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. Merge sort
then takes O(n log n log L) steps for n suffixes of length L. Comparisons are vectorized.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import HASH_BASE, concat_ranges

Extensions = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Suffixes:
    """The suffixes of ``data`` beginning at ``starts``, truncated to ``lengths``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def sort(
        self, group_sizes: np.ndarray, base: int = HASH_BASE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within each consecutive group defined by ``group_sizes``.

        Returns the suffix array, as indices into ``starts``, and the LCP array: the prefix length
        each entry shares with the previous one, or -1 for the first entry of a group. Both are
        verified against the bytes. If a hash collision corrupts the order, the sort falls back to
        exact comparisons.
        """
        non_first_indices = np.flatnonzero(concat_ranges(0, group_sizes))
        for compute_lcp in (self._hashed_extensions(base), self._exact_extensions):
            order = self._merge_sort(group_sizes, compute_lcp)
            previous = order[non_first_indices - 1]
            current = order[non_first_indices]
            adjacent_lcp = self._exact_extensions(previous, current)
            if self._in_order(previous, current, adjacent_lcp).all():
                break
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = adjacent_lcp
        return order, lcp

    def _hashed_extensions(self, base: int) -> Extensions:
        powers = np.cumprod(np.full(len(self.data) + 1, base, np.uint64))
        prefix_hashes = np.zeros_like(powers)
        np.cumsum(powers[:-1] * self.data, out=prefix_hashes[1:])

        def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_starts = self.starts[left]
            right_starts = self.starts[right]
            max_lcp = np.minimum(self.lengths[left], self.lengths[right])
            left_prefix_hash = prefix_hashes[left_starts]
            left_scale = powers[right_starts]
            right_prefix_hash = prefix_hashes[right_starts]
            right_scale = powers[left_starts]
            lcp = np.zeros_like(max_lcp)
            for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
                candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
                left_hash = (
                    prefix_hashes[left_starts + candidate_lcp] - left_prefix_hash
                ) * left_scale
                right_hash = (
                    prefix_hashes[right_starts + candidate_lcp] - right_prefix_hash
                ) * right_scale
                lcp = np.where(left_hash == right_hash, candidate_lcp, lcp)
            return lcp

        return compute_lcp

    def _exact_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        width = max_lcp.max(initial=0) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        is_mismatch = windows[self.starts[left]] != windows[self.starts[right]]
        is_mismatch[np.arange(len(max_lcp)), max_lcp] = True
        return is_mismatch.argmax(axis=1)

    def _in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        def get_next_byte(suffixes: np.ndarray) -> np.ndarray:
            byte = self.data.take(self.starts[suffixes] + lcp, mode="clip").astype(
                np.int16
            )
            return np.where(lcp < self.lengths[suffixes], byte, -1)

        return get_next_byte(left) <= get_next_byte(right)

    def _merge_sort(
        self, group_sizes: np.ndarray, compute_lcp: Extensions
    ) -> np.ndarray:
        """Run a bottom-up merge sort, binary-searching the left run for each right-run element."""
        index_in_group = concat_ranges(0, group_sizes)
        order = np.arange(len(index_in_group))
        run_length = 1
        while run_length < group_sizes.max(initial=0):
            is_right = index_in_group & run_length > 0
            right_indices = np.flatnonzero(is_right)
            left_start = right_indices - index_in_group[right_indices] % (
                2 * run_length
            )
            low = left_start.copy()
            high = left_start + run_length
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                left = order[middle]
                right = order[right_indices[active]]
                is_ordered = self._in_order(left, right, compute_lcp(left, right))
                low[active[is_ordered]] = middle[is_ordered] + 1
                high[active[~is_ordered]] = middle[~is_ordered]
            # The running maximum keeps targets distinct even if a hash collision corrupts a search.
            targets = (
                np.maximum.accumulate(low) + index_in_group[right_indices] % run_length
            )
            is_free = np.ones(len(order), bool)
            is_free[targets] = False
            order[targets], order[is_free] = order[right_indices], order[~is_right]
            run_length *= 2
        return order
