"""Top-k retrieval for one query over one segment, using MaxScore with term-pair upper bounds.

MaxScore (Turtle and Flood 1995) scans only the essential posting lists, without which no document reaches the threshold.
Non-essential lists are only probed for documents that can still reach it. Their contribution is usually bounded by
the sum of their maximum impacts, although few documents attain the maximum for two terms. The maximum combined impact
over a pair's intersection gives a tighter bound (Kumar, Punera, Suel and Vassilvitskii 2009).
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending document indices and their impact scores."""

    docs: np.ndarray
    impacts: np.ndarray
    maximum: int

    def on(self, docs: np.ndarray) -> np.ndarray:
        """Look up the impacts for `docs` by binary search, returning 0 where the term is absent."""
        indices = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[indices] == docs, self.impacts[indices], 0)


class TermPair(NamedTuple):
    """The indices of two query terms, their maximum combined impact, and the pair's top documents."""

    first: int
    second: int
    joint_maximum: int
    best_docs: Sequence[int] = ()


def intersect(rare: Postings, common: Postings, count: int) -> tuple[int, np.ndarray]:
    """Intersect two posting lists and return the maximum combined impact and the top `count` documents."""
    common_impacts = common.on(rare.docs)
    docs = rare.docs[common_impacts > 0]
    scores = (rare.impacts + common_impacts)[common_impacts > 0]
    return int(scores.max(initial=0)), (
        docs if len(docs) <= count else docs[np.argpartition(-scores, count)[:count]]
    )


def compute_prefix_bounds(
    max_impacts: Sequence[int], pairs: Sequence[TermPair]
) -> list[int]:
    """Return an upper bound on the score of the first n terms, for every n from 0.

    A pair's bound covers documents with either term or both. Dynamic programming partitions the terms into singles
    and non-overlapping pairs to minimize the total bound.
    """
    prefix_sums = [0, *accumulate(max_impacts)]
    pairs_by_end = [[] for _ in max_impacts]
    for pair in pairs:
        pairs_by_end[pair.second].append(pair)
    bounds = [0]
    for last, max_impact in enumerate(max_impacts):
        pair_bounds = (
            bounds[first]
            + max(joint_max, max_impacts[first], max_impact)
            + prefix_sums[last]
            - prefix_sums[first + 1]
            for first, _, joint_max, _ in pairs_by_end[last]
        )
        bounds.append(min([bounds[last] + max_impact, *pair_bounds]))
    return bounds


def best_documents(
    posting_lists: Sequence[Postings], pairs: Sequence[TermPair], count: int, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and scores of the top `count` documents scoring at least `floor`, breaking ties by lowest index.

    `posting_lists` must be ordered from the most to the least frequent term, and `floor` must be positive.
    """
    bounds = compute_prefix_bounds(
        [postings.maximum for postings in posting_lists], pairs
    )
    threshold = max(floor, _top_k_lower_bound(posting_lists, pairs, count))
    n_nonessential = max(
        length for length, bound in enumerate(bounds) if bound < threshold
    )

    partial_scores = np.zeros(
        max(postings.docs[-1] for postings in posting_lists) + 1, np.int64
    )
    for postings in posting_lists[n_nonessential:]:
        partial_scores[postings.docs] += postings.impacts
    docs = np.flatnonzero(partial_scores + bounds[n_nonessential] >= threshold).astype(
        np.int32
    )
    scores = partial_scores[docs]
    for term_index in reversed(range(n_nonessential)):
        scores = scores + posting_lists[term_index].on(docs)
        is_candidate = scores + bounds[term_index] >= threshold
        docs = docs[is_candidate]
        scores = scores[is_candidate]
    top_k = np.argsort(-scores, stable=True)[:count]
    return docs[top_k], scores[top_k]


def _top_k_lower_bound(
    posting_lists: Sequence[Postings], pairs: Sequence[TermPair], count: int
) -> int:
    """Return a lower bound on the `count`-th highest score by scoring each pair's top documents."""
    docs = np.array(sorted({doc for pair in pairs for doc in pair.best_docs}), np.int32)
    return (
        int(np.sort(sum(postings.on(docs) for postings in posting_lists))[-count])
        if len(docs) >= count
        else 0
    )
