"""Bounded subset sum over a histogram of sizes. Exact for any budget; memory depends only on the largest size.

Uses dynamic programming with balancing (Pisinger 1999). From any selection near the budget, an optimal one can be
reached by adding a document when the total is under budget and removing one when it is over. The total then never
differs from the budget by more than the largest size, so only totals in that range need a state.
"""

import heapq
import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each size to select so that the total word count is closest to the budget.

    The search starts from the same fraction of every size, which preserves the source's length distribution.
    Sizes must be positive and distinct. Their order doesn't matter: ties are broken by the seed alone.
    """
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    if 2 * budget > total:
        return counts - fit_budget(sizes, counts, total - budget, seed)

    selected = np.zeros_like(counts)
    cumulative_words = 0
    selected_words = 0
    for index in np.argsort(-sizes):
        size = int(sizes[index])
        count = int(counts[index])
        cumulative_words += size * count
        selected[index] = min(
            count, (budget * cumulative_words // total - selected_words) // size
        )
        selected_words += size * int(selected[index])

    order = np.random.default_rng(seed).permutation(np.argsort(sizes))
    solver = _SubsetSumState(
        sizes[order].tolist(), selected[order].tolist(), selected_words - budget
    )
    for index, remaining in enumerate((counts - selected)[order].tolist()):
        solver.offer(index, remaining)
    state = solver.nearest()
    while state.before:
        selected[order[state.index]] += state.change
        state = state.before
    return selected


class _State(NamedTuple):
    """A DP state, reached from its predecessor `before` by applying `change` to the count at `index`.

    The initially selected documents are removed in a fixed order, and the first `passed` are no longer removable.
    Of two states with the same total, the one with the lower `passed` dominates: it allows every move the other does.
    """

    passed: int
    index: int = 0
    change: int = 0
    before: "_State | None" = None


class _SubsetSumState:
    """DP table of the totals reachable so far, keyed by their excess over the budget."""

    def __init__(self, sizes: list[int], selected: list[int], excess: int):
        self._sizes = sizes
        self._ends = list(accumulate(selected))
        self._states = {excess: _State(0)}
        self._given_back_from = {}
        step = math.gcd(*sizes)
        self._best_possible = min(excess % step, excess % -step, key=abs)

    def nearest(self) -> _State:
        return self._states[min(self._states, key=abs)]

    def offer(self, index: int, remaining: int) -> None:
        """Try adding up to `remaining` documents of one size. After the first, only updated states are expanded."""
        under_budget = (
            [excess for excess in self._states if excess < 0]
            if not self._is_solved()
            else []
        )
        while remaining and under_budget and not self._is_solved():
            frontier, updated, remaining = (
                {excess: self._states[excess] for excess in under_budget},
                [],
                remaining - 1,
            )
            for excess, state in frontier.items():
                self._reach(
                    excess + self._sizes[index],
                    _State(state.passed, index, 1, state),
                    updated,
                )
            while updated and updated[0] < 0 and not self._is_solved():
                self._give_back(-heapq.heappop(updated), updated)
            under_budget = [-negated for negated in updated]

    def _is_solved(self) -> bool:
        return self._best_possible in self._states

    def _reach(self, excess: int, state: _State, updated: list[int]) -> None:
        """Record a state if its total is new or it dominates the existing one. `updated` is a max-heap by excess."""
        if excess not in self._states or state.passed < self._states[excess].passed:
            self._states[excess] = state
            heapq.heappush(updated, -excess)

    def _give_back(self, excess: int, updated: list[int]) -> None:
        """Expand an over-budget state by removing the first document of each size not yet tried from that total."""
        state = self._states[excess]
        position = state.passed
        end = self._given_back_from.get(excess, self._ends[-1])
        self._given_back_from[excess] = position
        while position < end:
            index = bisect_right(self._ends, position)
            self._reach(
                excess - self._sizes[index],
                _State(position + 1, index, -1, state),
                updated,
            )
            position = self._ends[index]
