"""Connected components over integer node ids, using per-task union-find to reduce iterations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from yardbook.llm.batches import BatchIterator, BatchColumns, map_batches
from yardbook.llm.steps import store
from yardbook.operators.components import flatten_to_stars

EDGE_SCHEMA = "member bigint, lower bigint"

_EDGES_PER_CONTRACTION = 2**20


class UnionFind:
    """Disjoint sets over an array of nodes, addressed by position. Duplicate nodes are allowed."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._parents = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._ranks[left]
        right = self._ranks[right]
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def edges(self) -> BatchColumns:
        """Return an edge from each node to the minimum node of its set, excluding self-loops."""
        indices = np.arange(len(self._nodes))
        roots = self._roots(indices)
        return self._nodes[roots < indices], self._nodes[roots[roots < indices]]

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parents
        while not np.array_equal(
            grandparents := parents[parents[indices]], parents[indices]
        ):
            parents[indices] = grandparents
        return grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``member`` to its component's minimum node, ``lower``, excluding self-loops."""
    return flatten_to_stars(store(edges), _contract_partitions).distinct()


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Shorten paths without a shuffle, preserving components and never increasing the edge count."""
    return store(map_batches(edges, EDGE_SCHEMA, _contract_batches))


def _contract_batches(batches: BatchIterator) -> Iterator[BatchColumns]:
    buffered, edge_count = [], 0
    for batch in batches:
        buffered.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        if (edge_count := edge_count + len(batch)) >= _EDGES_PER_CONTRACTION:
            yield _to_star_edges(np.concatenate(buffered))
            buffered, edge_count = [], 0
    if buffered:
        yield _to_star_edges(np.concatenate(buffered))


def _to_star_edges(edges: np.ndarray) -> BatchColumns:
    union_find = UnionFind(edges.ravel())
    src_positions = np.arange(0, edges.size, 2)
    union_find.unite(src_positions, src_positions + 1)
    return union_find.edges()
