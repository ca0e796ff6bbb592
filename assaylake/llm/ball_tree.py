"""Branch-and-bound maximum inner product search within one shard of vectors.

Based on Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012). Scores in a ball with
centre c and radius r are at most <q, c> + |q| r, so a node is pruned when that bound is below the
query's kth score. Queries traverse the tree in batches, each visiting its higher-bound child first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128

_INT64_LIMITS = np.iinfo(np.int64)
_ROUNDING_TOLERANCE = 1e-9


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer results are exact, clamped to the int64 range."""
    left = queries.astype(float)
    right = points.astype(float)
    if queries.dtype.kind == "f":
        return left @ right.T
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    exact_products = queries.astype(object) @ points.astype(object).T
    return np.clip(exact_products, _INT64_LIMITS.min, _INT64_LIMITS.max).astype(
        np.int64
    )


class TopKCandidates:
    """The running top-k `(score, id)` pairs per query, by descending score, then ascending id.

    All slots are initialized to the query's lower bound, which a candidate must beat to be added.
    """

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def offer(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray
    ):
        """Insert the allowed candidates that beat the kth entry of each query in `rows`."""
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        beats_kth = allowed & (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        )
        row, column = np.nonzero(beats_kth)
        if not len(row):
            return
        k = self.ids.shape[1]
        changed = np.unique(rows[row])
        query_rows = np.concatenate([np.repeat(changed, k), rows[row]])
        all_scores = np.concatenate([self.scores[changed].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[column]])
        found = np.concatenate([self.found[changed].ravel(), np.ones(len(row), bool)])
        order = np.lexsort((~all_ids, all_scores, -query_rows))[::-1]
        top_k = order[
            np.searchsorted(query_rows[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = all_scores[top_k], all_ids[top_k]
        self.found[changed] = found[top_k]


@dataclass(frozen=True)
class BallNode:
    """A ball tree node bounding a subset of a shard's vectors. Internal nodes have two children."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallNode, ...]

    @classmethod
    def around(cls, points: np.ndarray, members: np.ndarray) -> BallNode:
        """Build a subtree by splitting midway between two distant pivots.

        Each child gets at least a quarter of the members.
        """
        vectors = points[members]
        centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - centre, axis=1)
        radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(members) <= LEAF_SIZE:
            return cls(members, centre, radius, ())
        pivot_a = vectors[distances.argmax()]
        pivot_b = vectors[np.linalg.norm(vectors - pivot_a, axis=1).argmax()]
        projections = (vectors - (pivot_a + pivot_b) / 2) @ (pivot_a - pivot_b)
        split_index = np.clip(
            np.sum(projections < 0), len(members) // 4, 3 * len(members) // 4
        )
        subsets = np.split(
            members[np.argsort(projections, kind="stable")], [split_index]
        )
        return cls(
            members,
            centre,
            radius,
            tuple(cls.around(points, subset) for subset in subsets),
        )


class BallTree:
    """A ball tree index over the vectors of one shard."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.root = BallNode.around(points.astype(float), np.arange(len(ids)))

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray | None, top_k: TopKCandidates
    ) -> int:
        """Update `top_k` in place and return the number of scores computed.

        Self-matches are excluded when `query_ids` is given.
        """
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)

        def visit(node: BallNode, rows: np.ndarray, bounds: np.ndarray) -> int:
            rows = rows[~(bounds < top_k.scores[rows, -1])]
            if not len(rows):
                return 0
            if not node.halves:
                ids = self.ids[node.members]
                scores = inner_products(queries[rows], self.points[node.members])
                top_k.offer(
                    rows, scores, ids, query_ids is None or ids != query_ids[rows, None]
                )
                return scores.size
            left, right = node.halves
            left_bounds, right_bounds = (
                float_queries[rows] @ child.centre + norms[rows] * child.radius
                for child in node.halves
            )
            left_first = left_bounds >= right_bounds
            return (
                visit(left, rows[left_first], left_bounds[left_first])
                + visit(right, rows, right_bounds)
                + visit(left, rows[~left_first], left_bounds[~left_first])
            )

        return visit(self.root, np.arange(len(queries)), np.full(len(queries), np.inf))
