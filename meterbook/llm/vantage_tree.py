"""A vantage-point tree (Yianilos, 1993) for batched range queries over 64-bit fingerprints.

Each node splits its points at their median Hamming distance from a vantage point, and the triangle
inequality gives a lower bound on a query's distance to either side. Over all 64 bits that bound is
weak, as nearly all distances are close to 32. Each level therefore measures distance on its own
small subset of bits. Bounds on disjoint bits add up along a path, so a query is pruned after
crossing a few boundaries instead of descending into both children at most levels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEVEL_MASKS = [np.uint64(0b111 << shift & 2**64 - 1) for shift in range(0, 64, 3)]


@dataclass(frozen=True)
class _Node:
    level: int
    vantage: np.uint64
    radius: int
    inside: "_Node | int"
    outside: "_Node | int"


def _masked_hamming_distances(
    points: np.ndarray, vantage: np.uint64, level: int
) -> np.ndarray:
    return np.bitwise_count(
        (points ^ vantage) & _LEVEL_MASKS[level % len(_LEVEL_MASKS)]
    )


class VantagePointTree:
    """A tree that partitions distinct ``points`` into indexed ``leaves``."""

    def __init__(self, points: np.ndarray, leaf_size: int = 48):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.unique(points), leaf_size, 0)

    def _grow(self, points: np.ndarray, leaf_size: int, level: int) -> _Node | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        vantage = points[len(points) // 2]
        while not (
            distances := _masked_hamming_distances(points, vantage, level)
        ).any():
            level += 1
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        inside = self._grow(points[distances <= radius], leaf_size, level + 1)
        outside = self._grow(points[distances > radius], leaf_size, level + 1)
        return _Node(level, vantage, radius, inside, outside)

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, query indices) for leaves that may hold a match within ``max_distance``."""
        stack = [
            (self._root, np.arange(len(queries)), np.zeros(len(queries), np.int8), 0)
        ]
        while stack:
            node, query_indices, lower_bounds, mask_cycle = stack.pop()
            if isinstance(node, int):
                yield node, query_indices
                continue
            if node.level // len(_LEVEL_MASKS) > mask_cycle:
                # This path has used all the bits, so reset the bounds to avoid double counting.
                lower_bounds = np.zeros_like(lower_bounds)
                mask_cycle = node.level // len(_LEVEL_MASKS)
            distances = _masked_hamming_distances(
                queries[query_indices], node.vantage, node.level
            )
            margins = distances.view(np.int8) - node.radius
            for child, gap in ((node.inside, margins), (node.outside, 1 - margins)):
                child_bounds = lower_bounds + np.maximum(gap, 0)
                if len(candidates := np.flatnonzero(child_bounds <= max_distance)):
                    stack.append(
                        (
                            child,
                            query_indices[candidates],
                            child_bounds[candidates],
                            mask_cycle,
                        )
                    )

    def close_pairs(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield each leaf's (query, point) pairs within ``max_distance``, excluding self-pairs."""
        for leaf, query_indices in self.reach(queries, max_distance):
            points = self.leaves[leaf]
            leaf_queries = queries[query_indices]
            matches = np.flatnonzero(
                np.bitwise_count(points[:, None] ^ leaf_queries) <= max_distance
            )
            if len(matches):
                pairs = np.column_stack(
                    [
                        leaf_queries[matches % len(leaf_queries)],
                        points[matches // len(leaf_queries)],
                    ]
                )
                yield pairs[pairs[:, 0] != pairs[:, 1]]
