"""A single island (subpopulation) of the grouping genetic algorithm for bin packing.

See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996. Each gene is a whole
bin. A packing is encoded as the bin index of each item, with bins numbered consecutively from 0.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1


class Island:
    """Evolves packings of items with the given `lengths`, each between 1 and `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest = max(
            -(-self._lengths.sum() // capacity), np.sum(2 * lengths > capacity)
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count plus a tiebreaker that favors free space concentrated in few bins."""
        fill_ratios = self._fills(packing) / self._capacity
        return len(fill_ratios) + 1 - float(np.mean(fill_ratios**2))

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        loads = self._fills(packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        bin_count = len(loads)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self._capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            packing[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _trade_down(self, packing: np.ndarray) -> None:
        """Swap unplaced items with shorter placed ones wherever they fit, increasing bin loads."""
        lengths = self._lengths
        free_space = np.append(self._capacity - self._fills(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        bin_ids = packing[candidates]
        candidate_lengths = lengths[candidates]
        unplaced_heap = [
            (-lengths[item], item) for item in np.flatnonzero(packing == _UNPLACED)
        ]
        heapq.heapify(unplaced_heap)
        while unplaced_heap and len(candidates):
            _, item = heapq.heappop(unplaced_heap)
            load_gain = lengths[item] - candidate_lengths
            slack = free_space[bin_ids] - load_gain
            feasible = np.flatnonzero((load_gain > 0) & (slack >= 0))
            if len(feasible):
                best = feasible[
                    np.argmin(slack[feasible] * self._capacity - load_gain[feasible])
                ]
                displaced = candidates[best]
                packing[item], packing[displaced] = bin_ids[best], _UNPLACED
                free_space[bin_ids[best]], candidates[best], candidate_lengths[best] = (
                    slack[best],
                    item,
                    lengths[item],
                )
                heapq.heappush(unplaced_heap, (-lengths[displaced], displaced))

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        self._trade_down(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        longest_first = np.argsort(-self._lengths[unplaced], kind="stable")
        return self._best_fit(packing, unplaced[longest_first])

    def founder(self, disorder: float) -> np.ndarray:
        """Build an initial best-fit decreasing packing, with sort noise scaled by `disorder`."""
        noisy_lengths = self._lengths * (
            1 + disorder * self._random.random(len(self._lengths))
        )
        empty_packing = np.full(len(self._lengths), _UNPLACED)
        return self._best_fit(empty_packing, np.argsort(-noisy_lengths, kind="stable"))

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, remove overlapping bins, then repair."""
        loads = self._fills(donor)
        well_filled_bins = self._random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(donor, well_filled_bins[: self._random.integers(1, 9)])
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favoring emptier ones, and reinsert their items."""
        free_space = self._capacity - self._fills(packing)
        removal_order = np.argsort(
            -(free_space + 1) * self._random.random(len(free_space))
        )
        removed_bins = removal_order[: self._random.integers(2, 7)]
        return self._repair(
            np.where(np.isin(packing, removed_bins), _UNPLACED, packing)
        )

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the top `size` packings, best first, stopping early at the bin count lower bound.

        If `packings` is empty, start from best-fit decreasing and randomized variants of it.
        Selection is elitist, so the result is never worse than the best initial packing.
        """
        packings = packings or [self.founder(disorder=0.1 * i) for i in range(size)]
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            costs = sorted(population)[:size]
            if population[costs[0]].max() + 1 <= self._fewest:
                break
            population = {cost: population[cost] for cost in costs}
            parent_ranks = self._random.integers(len(costs), size=(2, 2)).min(axis=1)
            child = self.mutate(
                self.cross(*(population[costs[rank]] for rank in parent_ranks))
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]
