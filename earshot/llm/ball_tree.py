"""Maximum inner product search in one shard, by branch and bound (Ram and Gray, 2012)."""

import heapq
from typing import NamedTuple

import numpy as np

NO_ID = np.iinfo(np.int64).max
# Relative tolerance added to bounds so that rounding error never prunes a tied vector.
_EPSILON = 1e-9


class BallTree(NamedTuple):
    """Ball tree with vectors stored in tree order. Node 0 is the root and siblings are adjacent."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    first_child: np.ndarray
    """Index of each node's first child, or 0 for a leaf."""
    centres: np.ndarray
    radii: np.ndarray


def build_ball_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
    """Build a ball tree with at most ``leaf_size`` vectors per leaf.

    Each node is split at the median along the axis between two distant pivot vectors.
    """
    ids, vectors = ids.copy(), vectors.copy()
    spans = [(0, len(ids))]
    first_child = []
    centres = []
    radii = []
    for start, stop in spans:
        node_vectors = vectors[start:stop]
        centre = node_vectors.mean(axis=0)
        distances = np.linalg.norm(node_vectors - centre, axis=1)
        centres.append(centre)
        radii.append(
            distances.max() + _EPSILON * (distances.max() + np.linalg.norm(centre))
        )
        first_child.append(len(spans) if len(node_vectors) > leaf_size else 0)
        if first_child[-1]:
            pivot_a = node_vectors[distances.argmax()]
            pivot_b = node_vectors[
                np.linalg.norm(node_vectors - pivot_a, axis=1).argmax()
            ]
            order = np.argsort(node_vectors @ (pivot_a - pivot_b), kind="stable")
            ids[start:stop], vectors[start:stop] = (
                ids[start:stop][order],
                node_vectors[order],
            )
            middle = (start + stop) // 2
            spans += [(start, middle), (middle, stop)]
    return BallTree(ids, vectors, *map(np.array, (spans, first_child, centres, radii)))


class TopKSearch:
    """Tracks the top ``k`` ``scores`` and ``ids`` for a batch of queries, padding scores with -inf.

    ``thresholds`` holds, per query, a score that k vectors elsewhere are known to reach; lower
    scores are discarded. ``scored`` counts the query-vector inner products computed.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._floors = thresholds.copy()
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), NO_ID)
        self.scored = 0

    def run(self, tree: BallTree, skip_own: bool) -> None:
        """Search best-first by upper bound, pruning queries whose results a node cannot improve."""
        norms = np.linalg.norm(self._queries, axis=1)
        heap = [(0.0, 0, np.arange(len(norms)), np.full(len(norms), np.inf))]
        while heap:
            _, node, active_indices, bounds = heapq.heappop(heap)
            active_indices = active_indices[bounds >= self._floors[active_indices]]
            if not len(active_indices):
                continue
            if first_child := int(tree.first_child[node]):
                queries = self._queries[active_indices]
                for child in (first_child, first_child + 1):
                    bounds = (
                        queries @ tree.centres[child]
                        + norms[active_indices] * tree.radii[child]
                    )
                    heapq.heappush(heap, (-bounds.max(), child, active_indices, bounds))
            else:
                leaf = slice(*tree.spans[node])
                self._scan(active_indices, tree.ids[leaf], tree.vectors[leaf], skip_own)

    def _scan(
        self,
        active_indices: np.ndarray,
        ids: np.ndarray,
        leaf_vectors: np.ndarray,
        skip_own: bool,
    ) -> None:
        scores = self._queries[active_indices] @ leaf_vectors.T
        self.scored += scores.size
        rows, columns = np.nonzero(scores >= self._floors[active_indices, None])
        query_indices = active_indices[rows]
        candidate_scores = scores[rows, columns]
        candidate_ids = ids[columns]
        may_improve = (candidate_scores > self.scores[query_indices, -1]) | (
            candidate_ids < self.ids[query_indices, -1]
        )
        if skip_own:
            may_improve &= candidate_ids != self._query_ids[query_indices]
        affected_indices = np.unique(query_indices[may_improve])
        k = self.ids.shape[1]
        query_indices = np.concatenate(
            [query_indices[may_improve], np.repeat(affected_indices, k)]
        )
        candidate_scores = np.concatenate(
            [candidate_scores[may_improve], self.scores[affected_indices].ravel()]
        )
        candidate_ids = np.concatenate(
            [candidate_ids[may_improve], self.ids[affected_indices].ravel()]
        )
        order = np.lexsort([candidate_ids, -candidate_scores, query_indices])
        top_k = order[
            np.searchsorted(query_indices[order], affected_indices)[:, None]
            + np.arange(k)
        ]
        self.scores[affected_indices], self.ids[affected_indices] = (
            candidate_scores[top_k],
            candidate_ids[top_k],
        )
        self._floors[affected_indices] = np.maximum(
            self._floors[affected_indices], self.scores[affected_indices, -1]
        )
