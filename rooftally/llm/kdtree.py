"""A KD-tree for best-first maximum inner product search over one shard of vectors."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rooftally.llm.batches import find_runs

MAX_LEAF_ROWS = 256


class Node(NamedTuple):
    """A tree node: its tight bounding box, its smallest row index, and either two children or leaf row indices."""

    low: np.ndarray
    high: np.ndarray
    first_row: int
    children: tuple
    rows: np.ndarray | None


def build_tree(
    vectors: np.ndarray, rows: np.ndarray | None = None, leaf_size: int = MAX_LEAF_ROWS
) -> Node:
    """Build a KD-tree by median splits on the widest dimension. Duplicates are split too, to bound leaf size."""
    rows = np.arange(len(vectors)) if rows is None else rows
    low = vectors[rows].min(axis=0)
    high = vectors[rows].max(axis=0)
    if len(rows) <= leaf_size:
        return Node(low, high, rows.min(), (), rows)
    halves = np.array_split(
        rows[np.argsort(vectors[rows, np.argmax(high - low)], kind="stable")], 2
    )
    return Node(
        low,
        high,
        rows.min(),
        tuple(build_tree(vectors, half, leaf_size) for half in halves),
        None,
    )


def iter_leaves(node: Node) -> Iterator[np.ndarray]:
    """Yield the row indices of each leaf."""
    if not node.children:
        yield node.rows
    for child in node.children:
        yield from iter_leaves(child)


class Search:
    """Top-k search for a small batch of queries in one tree traversal. Ties go to the lower row index.

    Each query skips its row in ``excluded_rows`` and any score below its threshold in ``min_scores``. After
    ``run``, ``scores`` and ``rows`` hold the results, with row index ``len(vectors)`` marking unfilled slots.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._vectors = vectors
        self._queries = queries
        self._excluded = excluded_rows
        self._positive = np.maximum(queries, 0)
        self._negative = np.minimum(queries, 0)
        self.scores = np.repeat(min_scores.astype(vectors.dtype)[:, None], k, axis=1)
        self.rows = np.full(self.scores.shape, len(vectors))
        self.products = 0

    def run(self, root: Node) -> "Search":
        """Traverse the tree best-first. Each query prunes nodes that cannot beat its current k-th best result."""
        frontier = [self._entry(root, np.arange(len(self._queries)))]
        while frontier:
            *_, node, query_idx, upper_bounds = heapq.heappop(frontier)
            query_idx = query_idx[
                self._beats_kth(query_idx, upper_bounds[:, None], node.first_row)[:, 0]
            ]
            if not len(query_idx):
                continue
            for child in node.children:
                heapq.heappush(frontier, self._entry(child, query_idx))
            if not node.children:
                self._visit(node.rows, query_idx)
        return self

    def _entry(self, node: Node, query_idx: np.ndarray) -> tuple:
        """Build a heap entry with each query's inner product upper bound over the node's bounding box."""
        upper_bounds = (
            self._positive[query_idx] @ node.high + self._negative[query_idx] @ node.low
        )
        return -upper_bounds.max(), node.first_row, node, query_idx, upper_bounds

    def _beats_kth(
        self, query_idx: np.ndarray, scores: np.ndarray, rows: np.ndarray | int
    ) -> np.ndarray:
        kth_scores = self.scores[query_idx, -1:]
        kth_rows = self.rows[query_idx, -1:]
        return (scores > kth_scores) | (scores == kth_scores) & (rows < kth_rows)

    def _visit(self, leaf_rows: np.ndarray, query_idx: np.ndarray) -> None:
        products = self._queries[query_idx] @ self._vectors[leaf_rows].T
        self.products += products.size
        query_pos, leaf_pos = np.nonzero(
            self._beats_kth(query_idx, products, leaf_rows)
            & (leaf_rows != self._excluded[query_idx, None])
        )
        improved_idx = query_idx[np.unique(query_pos)]
        k = self.scores.shape[1]
        candidate_query_idx = np.concatenate(
            [np.repeat(improved_idx, k), query_idx[query_pos]]
        )
        scores = np.concatenate(
            [self.scores[improved_idx].ravel(), products[query_pos, leaf_pos]]
        )
        rows = np.concatenate([self.rows[improved_idx].ravel(), leaf_rows[leaf_pos]])
        order = np.lexsort((rows, ~scores.astype(np.int64), candidate_query_idx))
        top_k_idx = order[
            find_runs(candidate_query_idx[order])[0][:, None] + np.arange(k)
        ]
        self.scores[improved_idx], self.rows[improved_idx] = (
            scores[top_k_idx],
            rows[top_k_idx],
        )
