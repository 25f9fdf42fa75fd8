"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under Hamming distance.

Over all 64 bits, most fingerprints lie within distance 3 of a split boundary, so few branches can
be pruned. However, by the pigeonhole principle, two fingerprints that differ in 3 bits differ in
at most 1 bit on one of their halves. Each tree therefore measures distance on one half, where the
pruning bounds are much tighter, and the two trees together find every pair.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

HALF_MASKS = (np.uint64(0x00000000_FFFFFFFF), np.uint64(0xFFFFFFFF_00000000))

_FULL_MASK = HALF_MASKS[0] | HALF_MASKS[1]
_QUERIES_PER_BLOCK = 2048


class _SplitNode(NamedTuple):
    """Routes points within `radius` of `vantage` on the mask `bits` to `inner`, others to `outer`."""

    vantage: np.uint64
    bits: np.uint64
    radius: int
    inner: int
    outer: int


class VantageTree:
    """Partitions distinct points by median distance from a vantage point, down to `leaf_size`.

    Points that are identical under `half_mask` are split by their distance on all bits. Every
    possible fingerprint maps to exactly one leaf, whether or not it is an indexed point.
    """

    def __init__(
        self, points: np.ndarray, half_mask: np.uint64, leaf_size: int = 128
    ) -> None:
        self._points = points
        self._forks: dict[int, _SplitNode] = {}
        self._members: dict[int, np.ndarray] = {}
        rng = np.random.default_rng(0)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_id, point_indices = stack.pop()
            if len(point_indices) <= leaf_size:
                self._members[node_id] = point_indices
                continue
            vantage = points[rng.choice(point_indices)]
            differing_bits = points[point_indices] ^ vantage
            mask = half_mask if (differing_bits & half_mask).any() else _FULL_MASK
            distances = np.bitwise_count(differing_bits & mask)
            cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
            radius = int(np.abs(cumulative_counts - len(point_indices) / 2).argmin())
            split = _SplitNode(
                vantage,
                mask,
                radius,
                2 * len(self._forks) + 1,
                2 * len(self._forks) + 2,
            )
            self._forks[node_id] = split
            stack.append((split.inner, point_indices[distances <= radius]))
            stack.append((split.outer, point_indices[distances > radius]))

    def leaves_near(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indices of the queries that may have a neighbour in it.

        A neighbour is within `max_distance` of the query on all bits, and within half of that on
        this tree's half. By the triangle inequality, its distance from a vantage point differs from
        the query's by at most the same bound. This prunes one side of each split, unless the query
        is near the boundary.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node_id, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if split := self._forks.get(node_id):
                distances = np.bitwise_count(
                    (queries[query_indices] ^ split.vantage) & split.bits
                )
                margin = max_distance if split.bits == _FULL_MASK else max_distance // 2
                stack.append(
                    (split.inner, query_indices[distances <= split.radius + margin])
                )
                stack.append(
                    (split.outer, query_indices[distances > split.radius - margin])
                )
            else:
                yield node_id, query_indices

    def neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query indices, point indices) for pairs within `max_distance` on all bits.

        Only each query's candidate leaves are searched. Results are yielded in bounded-size blocks.
        """
        for leaf_id, query_indices in self.leaves_near(queries, max_distance):
            point_indices = self._members[leaf_id]
            for start in range(0, len(query_indices), _QUERIES_PER_BLOCK):
                block = query_indices[start : start + _QUERIES_PER_BLOCK]
                is_near = (
                    np.bitwise_count(self._points[point_indices, None] ^ queries[block])
                    <= max_distance
                )
                if is_near.any():
                    point_positions, query_positions = np.divmod(
                        np.flatnonzero(is_near), len(block)
                    )
                    yield block[query_positions], point_indices[point_positions]
