"""Lower levels of the Gray-order index, used to compare two pages of 64-bit codes within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_PAIR_BATCH_SIZE = 1 << 14


class Level(NamedTuple):
    """The nodes of one tree level. `mask` marks the bits common to all codes under a node; `pattern` has their values."""

    mask: np.ndarray
    pattern: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level from the bits common to each group of `_FANOUT` adjacent nodes."""
        starts = np.arange(0, len(self.mask), _FANOUT)
        ones = np.bitwise_and.reduceat(self.pattern, starts)
        zeros = np.bitwise_and.reduceat(self.mask & ~self.pattern, starts)
        return Level(ones | zeros, ones)


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int, equal_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of indices of all left and right codes that agree on `equal_bits` and are within the radius.

    Both trees are traversed together. The Hamming distance between two nodes' common bits never decreases with depth,
    so a node pair that exceeds the radius is pruned along with all its descendants.
    """
    levels = [tuple(Level(~np.zeros_like(codes), codes) for codes in (left, right))]
    while any(len(level.mask) > 1 for level in levels[-1]):
        levels.append(tuple(level.parents() for level in levels[-1]))

    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, i, j = stack.pop()
        left_level, right_level = levels[height]
        in_bounds = (i < len(left_level.mask)) & (j < len(right_level.mask))
        i, j = i[in_bounds], j[in_bounds]
        differing_bits = (
            (left_level.pattern[i] ^ right_level.pattern[j])
            & left_level.mask[i]
            & right_level.mask[j]
        )
        is_candidate = (np.bitwise_count(differing_bits) <= radius) & (
            differing_bits & np.uint64(equal_bits) == 0
        )
        i, j = i[is_candidate], j[is_candidate]
        if height == 0:
            yield i, j
            continue
        for start in range(0, len(i), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            children = (
                i[batch, None] * _FANOUT + left_child,
                j[batch, None] * _FANOUT + right_child,
            )
            stack.append((height - 1, children[0].ravel(), children[1].ravel()))


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each `a`, `b` pair in place. `roots` maps each element to its set's smallest member."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots[:] = compressed
