"""Exact maximum inner-product search within one shard, using branch and bound over a ball tree.

No vector in a ball with centre ``c`` and radius ``r`` scores above ``q.c + r |q|`` (Ram and Gray,
"Maximum Inner-Product Search Using Cone Trees", KDD 2012). Nodes are visited best-first by that
upper bound, and pruned for queries whose current k-th best score exceeds it.
"""

import heapq
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

_NO_ID = np.iinfo(np.int64).max
_QUERY_BATCH_SIZE = 512
# Relative tolerance added to radii, so that rounding error never makes an upper bound too low.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """A ball tree of integer vectors, where node ``n`` covers rows ``starts[n]`` to ``stops[n]``.

    Node 0 is the root. Internal node ``n`` has children ``2n + 1`` and ``2n + 2``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> "BallTree":
        """Split at the median along the axis between two distant pivots, down to the leaf size."""
        num_leaves = 1
        while num_leaves * max(leaf_rows, 2) < len(ids):
            num_leaves *= 2
        order = np.arange(len(ids))
        spans, centres, radii = [(0, len(ids))], [], []
        for node in range(2 * num_leaves - 1):
            start, stop = spans[node]
            points = vectors[order[start:stop]].astype(float)
            centre = points.mean(axis=0)
            distances = _lengths(points - centre)
            centres.append(centre)
            radii.append(
                distances.max() * (1 + _BOUND_TOLERANCE)
                + _BOUND_TOLERANCE * np.linalg.norm(centre)
            )
            if node < num_leaves - 1:
                pivot_a = points[distances.argmax()]
                pivot_b = points[_lengths(points - pivot_a).argmax()]
                order[start:stop] = order[start:stop][
                    np.argsort(points @ (pivot_b - pivot_a))
                ]
                middle = (start + stop) // 2
                spans += [(start, middle), (middle, stop)]
        downcast = vectors[order].astype(
            np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
        )
        return cls(
            ids[order], downcast, *np.array(spans).T, np.array(centres), np.array(radii)
        )

    @property
    def leaves(self) -> range:
        """The indices of the leaf nodes."""
        return range(len(self.radii) // 2, len(self.radii))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top ``k`` rows that meet its minimum score, excluding its own id.

        Returns query ids, matched ids and scores. Ties are broken by the lowest id. Queries
        that point in similar directions traverse the tree as a batch.
        """
        results = []
        query_tree = BallTree.build(np.arange(len(queries)), queries, _QUERY_BATCH_SIZE)
        for leaf in query_tree.leaves:
            batch = query_tree.ids[query_tree.starts[leaf] : query_tree.stops[leaf]]
            top_k = _Best(min_scores[batch], k)
            self._descend(query_ids[batch], queries[batch], top_k)
            rows, ranks = np.nonzero(top_k.scores > NO_SCORE)
            results.append(
                (
                    query_ids[batch][rows],
                    top_k.ids[rows, ranks],
                    top_k.scores[rows, ranks],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _descend(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: "_Best"
    ) -> None:
        float_queries = queries.astype(float)
        norms = _lengths(float_queries)
        # Floating point is much faster, and is exact as long as every sum stays below 2**53.
        max_abs_score = norms.max() * (np.linalg.norm(self.centres[0]) + self.radii[0])
        exact_queries = float_queries if max_abs_score < 2**53 else queries
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            if node in self.leaves:
                rows = slice(self.starts[node], self.stops[node])
                scores = (
                    exact_queries[active]
                    @ self.vectors[rows].astype(exact_queries.dtype).T
                )
                top_k.offer(
                    active, query_ids[active], self.ids[rows], scores.astype(np.int64)
                )
                continue
            for child in (2 * node + 1, 2 * node + 2):
                bounds = (
                    float_queries[active] @ self.centres[child]
                    + norms[active] * self.radii[child]
                )
                heapq.heappush(heap, (-bounds.max(), child, active, bounds))


class _Best:
    """Running top-k results per query. ``floors`` holds the minimum scores for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.full((len(min_scores), k), _NO_ID)

    def offer(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge candidates into the top k. ``scores`` has a row per query and a column per id."""
        k = self.scores.shape[1]
        loses_tie = (scores == self.scores[queries, -1:]) & (
            ids >= self.ids[queries, -1:]
        )
        eligible = (
            (scores >= self.floors[queries, None])
            & ~loses_tie
            & (ids != query_ids[:, None])
        )
        rows, columns = np.nonzero(eligible)
        changed = queries[eligible.any(axis=1)]
        all_queries = np.concatenate([np.repeat(changed, k), queries[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )
        self.floors[changed] = np.maximum(
            self.floors[changed], self.scores[changed, -1]
        )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
