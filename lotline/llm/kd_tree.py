"""A KD-tree for exact maximum inner product search over batches of queries.

The tree is complete, so it is stored in arrays without pointers: node ``i`` has children ``2i + 1`` and ``2i + 2``,
and the sorted points are split evenly among the nodes of each level. Points, queries and scores are integer-valued.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

from lotline.llm.arrays import find_run_offsets

NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
# Scores that overflow int64 are clamped to these limits, which still rank correctly against all other scores.
TOO_LOW = NO_SCORE + 1
TOO_HIGH = np.iinfo(np.int64).max


def _node_slice(node: int, num_points: int) -> slice:
    level = (node + 1).bit_length() - 1
    index = node + 1 - (1 << level)
    return slice(index * num_points >> level, (index + 1) * num_points >> level)


@dataclass
class TopK:
    """The running top-k ``scores`` and ``ids`` per query, best first. The last column is the entry threshold."""

    scores: np.ndarray
    ids: np.ndarray

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each (query, id) score beats that query's k-th best. Ties go to the smaller id."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def add(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k. They must be sorted by query index."""
        k = self.scores.shape[1]
        updated_queries = query_indices[find_run_offsets(query_indices)[:-1]]
        query_indices = np.concatenate([np.repeat(updated_queries, k), query_indices])
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids)
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            find_run_offsets(query_indices[order])[:-1, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


@dataclass(frozen=True)
class KdTree:
    """Points in tree order, with each node's minimum bounding box and maximum squared norm."""

    points: np.ndarray
    ids: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    norms: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, leaf_size: int) -> KdTree:
        """Split each node at the median of its widest dimension until leaves hold one to two times ``leaf_size``."""
        points = points.astype(np.float64)
        ids = ids.copy()
        num_nodes = 2 ** max(1, (len(points) // leaf_size).bit_length()) - 1
        lows = np.empty((num_nodes, points.shape[1]))
        highs = np.empty((num_nodes, points.shape[1]))
        norms = np.empty(num_nodes)
        for node in range(num_nodes):
            rows = _node_slice(node, len(points))
            lows[node], highs[node] = points[rows].min(axis=0), points[rows].max(axis=0)
            norms[node] = np.square(points[rows]).sum(axis=1).max()
            if 2 * node + 1 < num_nodes:
                order = np.lexsort(
                    (ids[rows], points[rows, np.argmax(highs[node] - lows[node])])
                )
                points[rows], ids[rows] = points[rows][order], ids[rows][order]
        return cls(points, ids, lows, highs, norms)

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        points = self.points.astype(np.int32) if self.norms[0] < 2**62 else self.points
        np.savez(buffer := io.BytesIO(), **vars(self) | {"points": points})
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        """Deserialize a tree written by ``to_bytes``."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**arrays | {"points": arrays["points"].astype(np.float64)})

    def _bounds(self, node: int, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against the points in ``node``.

        Takes the tighter of two bounds: the score of the bounding box's best corner, and a bound from the query's
        distance to the box, using ``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``. A small tolerance covers
        floating-point rounding for very large values.
        """
        low, high = self.lows[node], self.highs[node]
        corner_bound = (queries @ (high + low) + np.abs(queries) @ (high - low)) / 2
        deltas = queries - np.clip(queries, low, high)
        distance_bound = (
            norms + self.norms[node] - np.einsum("ij,ij->i", deltas, deltas)
        ) / 2
        upper_bound = np.floor(
            np.minimum(corner_bound, distance_bound)
            + 1e-12 * (norms + self.norms[node])
        )
        return np.where(
            upper_bound < 2**62,
            np.nan_to_num(upper_bound).clip(-(2**62), 2**62).astype(np.int64),
            TOO_HIGH,
        )

    def _scores(self, node: int, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query with each point in ``node``.

        float64 is fastest, so it is used as long as it can represent the products exactly.
        """
        points = self.points[_node_slice(node, len(self.points))]
        max_norm = max(norms.max(), self.norms[node])
        if max_norm < 2**62:
            exact_dtype = np.float64 if max_norm < 2**52 else np.int64
            return (queries.astype(exact_dtype) @ points.astype(exact_dtype).T).astype(
                np.int64
            )
        to_python_int = np.frompyfunc(int, 1, 1)
        return (
            (to_python_int(queries) @ to_python_int(points).T)
            .clip(TOO_LOW, TOO_HIGH)
            .astype(np.int64)
        )

    def search(self, queries: np.ndarray, query_ids: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with this tree's points, excluding self-matches. Return the number of scores computed.

        Uses best-first branch and bound: the node with the highest upper bound is expanded first, and only for queries
        whose k-th best score it can still beat.
        """
        queries = queries.astype(np.float64)
        norms = np.square(queries).sum(axis=1)
        frontier = [(0, 0, np.arange(len(queries)), self._bounds(0, queries, norms))]
        num_scores = 0
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            rows = _node_slice(node, len(self.points))
            active = active[
                top_k.beaten_by(active, bounds[:, None], self.ids[rows].min())[:, 0]
            ]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.norms):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = self._bounds(child, queries[active], norms[active])
                    heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
                continue
            scores = self._scores(node, queries[active], norms[active])
            num_scores += scores.size
            ids = self.ids[rows]
            query_indices, point_indices = np.nonzero(
                top_k.beaten_by(active, scores, ids) & (ids != query_ids[active, None])
            )
            if len(query_indices):
                top_k.add(
                    active[query_indices],
                    scores[query_indices, point_indices],
                    ids[point_indices],
                )
        return num_scores
