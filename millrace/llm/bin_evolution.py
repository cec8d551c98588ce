"""One island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array mapping each item to its bin. Genes are whole bins, not individual items.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 16
_MAX_MUTATED_BINS = 8
_ORDER_NOISE = 0.03


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``sizes`` into bins of a fixed ``capacity``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with noise in all but the first."""
        unplaced = np.full(len(self.sizes), _UNPLACED)
        return [self.best_fit(unplaced, _ORDER_NOISE * i) for i in range(count)]

    def evolve(
        self, population: list[np.ndarray], size: int, num_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the ``size`` best packings, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_get_cost
        )
        del ranked[size:]
        min_bins = self.lower_bound()
        for _ in range(num_children):
            (num_bins, _), _ = ranked[0]
            if num_bins == min_bins:
                break
            host, donor = sorted(
                self.random.choice(len(ranked), 2, replace=len(ranked) < 2)
            )
            child = self.mutate(self.cross(ranked[host][1], ranked[donor][1]))
            child = self.best_fit(self.trade_down(child))
            cost = self.cost(child)
            if cost not in map(_get_cost, ranked):
                insort(ranked, (cost, child), key=_get_cost)
                del ranked[size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then a higher sum of squared bin loads."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins and empty overlapping host bins."""
        loads = self.fills(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        is_injected = np.isin(donor, self._some(well_filled, _MAX_INJECTED_BINS))
        child = np.where(np.isin(host, host[is_injected]), _UNPLACED, host)
        return np.where(is_injected, donor + host.max() + 1, child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items in a random sample of the least-loaded bins."""
        loads = self.fills(packing)
        underfull = np.flatnonzero((loads > 0) & (loads < self.capacity))
        emptiest = underfull[
            np.argsort(loads[underfull], kind="stable")[: 4 * _MAX_MUTATED_BINS]
        ]
        is_evicted = np.isin(packing, self._some(emptiest, _MAX_MUTATED_BINS))
        return np.where(is_evicted, _UNPLACED, packing)

    def trade_down(self, packing: np.ndarray) -> np.ndarray:
        """Repeatedly swap each unplaced item with a smaller placed one while capacity allows."""
        packing, residuals = packing.copy(), self.capacity - self.fills(packing)
        movable = np.flatnonzero(packing != _UNPLACED)
        movable = movable[residuals[packing[movable]] > 0]
        bins = packing[movable]
        sizes = self.sizes[movable]
        for item in np.flatnonzero(packing == _UNPLACED)[::-1]:
            while len(movable):
                gains = self.sizes[item] - sizes
                gains *= gains <= residuals[bins]
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                residuals[bins[best]] -= gains[best]
                packing[item], packing[movable[best]] = bins[best], _UNPLACED
                sizes[best], movable[best], item = self.sizes[item], item, movable[best]
        return packing

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, largest first, to the fullest bin it fits in, or a new bin."""
        packing, residuals = packing.copy(), self.capacity - self.fills(packing)
        items = np.flatnonzero(packing == _UNPLACED)
        noisy_sizes = self.sizes[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_sizes, kind="stable")]
        min_size = self.sizes[items].min(initial=self.capacity)
        usable = np.flatnonzero((residuals >= min_size) & (residuals < self.capacity))
        open_bins = sorted(zip(residuals[usable].tolist(), usable.tolist()))
        next_id = len(residuals)
        assignments = []
        for size in self.sizes[items].tolist():
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                residual, bin_id = open_bins.pop(index)
            else:
                residual = self.capacity
                bin_id = next_id
                next_id = next_id + 1
            assignments.append(bin_id)
            if residual - size >= min_size:
                insort(open_bins, (residual - size, bin_id))
        packing[items] = assignments
        return np.cumsum(np.bincount(packing) > 0)[packing] - 1

    def lower_bound(self) -> int:
        """Compute the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        counts = np.bincount(self.sizes, minlength=self.capacity + 1)
        small_sizes = np.arange(self.capacity // 2 + 1)
        large_counts = counts[self.capacity - small_sizes] * (
            2 * small_sizes < self.capacity
        )
        excess = np.cumsum(
            ((counts[small_sizes] - large_counts) * small_sizes)[::-1]
        ).max()
        return int(large_counts.sum() + -(-max(excess, 0) // self.capacity))

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        count = min(self.random.integers(1, max_count + 1), len(bins))
        return self.random.choice(bins, count, replace=False)


def _get_cost(entry: tuple) -> tuple[int, int]:
    return entry[0]
