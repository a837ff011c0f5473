"""An FP-tree (Han, Pei and Yin, 2000) of documents, searched by depth-first branch and bound.

Term ids are assigned by descending frequency, and each document is the path of its terms in that order, so documents
with the same frequent terms share a subtree. Each node stores the maximum count of every term in its subtree and the
minimum length norm. Scores increase with the counts and decrease with the norm, so together these give an upper bound
on every score in the subtree.
"""

from bisect import insort
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from hazegrid.llm.batches import from_flat_bytes, lengths_to_offsets

_COUNT_BITS = 32


def saturate_term_frequency(
    counts: np.ndarray, norm: int, k1_tenths: int
) -> np.ndarray:
    """Compute BM25's tf / (tf + k1 * norm) in millionths, given `norm` in hundredths."""
    return 1_000_000_000 * counts // (1000 * counts + k1_tenths * norm)


class Node(NamedTuple):
    """A branch node or a document leaf. Paths are compressed, so no node has a single child."""

    maxima: (
        np.ndarray
    )  # sorted ascending; term id in the high 32 bits, its max count in the subtree in the low 32
    norm: int  # minimum length norm in the subtree
    children: Sequence["Node"] = ()
    doc_id: object = None

    @classmethod
    def above(cls, children: list[Self]) -> Self:
        if len(children) == 1:
            return children[0]
        merged = np.sort(np.concatenate([child.maxima for child in children]))
        terms = merged >> _COUNT_BITS
        is_max_count = np.append(terms[1:] != terms[:-1], True)
        return cls(
            merged[is_max_count], min(child.norm for child in children), children
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the number of leading terms shared by two paths, each encoded as big-endian 32-bit term ids."""
    n_bytes = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:n_bytes]) ^ int.from_bytes(right[:n_bytes])
    return (8 * n_bytes - diff_bits.bit_length()) // 32


def build_fp_tree(
    doc_ids: list,
    norms: list[int],
    offsets: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
) -> Node:
    """Build an FP-tree. `offsets` delimits each document's `terms`: one or more distinct term ids, in any order."""
    doc_indices = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))
    sort_order = np.argsort(doc_indices << _COUNT_BITS | terms)
    vectors = np.split((terms << _COUNT_BITS | counts)[sort_order], offsets[1:-1])
    paths = from_flat_bytes(terms[sort_order].astype(">u4"), offsets * 4).to_pylist()
    sorted_rows = sorted(range(len(paths)), key=paths.__getitem__)
    branch_depths = [
        _common_prefix_length(paths[row], paths[next_row])
        for row, next_row in pairwise(sorted_rows)
    ]

    # Paths are sorted, so a node is complete as soon as the next path branches off at a shallower depth.
    stack: list[tuple[int, list[Node]]] = []
    for row, depth in zip(sorted_rows, [*branch_depths, -1]):
        node = Node(vectors[row], norms[row], doc_id=doc_ids[row])
        while stack and stack[-1][0] > depth:
            node = Node.above([*stack.pop()[1], node])
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return node


class QueryBatch(NamedTuple):
    """A batch of queries with their terms and weights in flat arrays. Every query has at least one term."""

    items: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, query_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> Self:
        """Build a batch from one entry per (query, term) pair, sorted by query id."""
        unique_ids, starts, sizes = np.unique(
            query_ids, return_index=True, return_counts=True
        )
        return cls(unique_ids, sizes, starts, terms, weights)

    def only(self, mask: np.ndarray) -> Self:
        term_mask = np.repeat(mask, self.sizes)
        sizes = self.sizes[mask]
        return QueryBatch(
            self.items[mask],
            sizes,
            lengths_to_offsets(sizes)[:-1],
            self.terms[term_mask],
            self.weights[term_mask],
        )


class TopKCollector:
    """Collects each query's top `k` documents across trees. Scores from earlier trees are used to prune later ones."""

    def __init__(
        self, queries: QueryBatch, n_terms: int, k: int, k1_tenths: int
    ) -> None:
        self._queries = queries
        self._k = k
        self._k1_tenths = k1_tenths
        self._best: dict[int, list[tuple]] = {
            query_id: [] for query_id in queries.items.tolist()
        }
        self._needed = np.ones(queries.items.max(initial=0) + 1, np.int64)
        self._gains = np.zeros(n_terms, np.int64)
        self.n_visited = 0

    def _bounds(self, node: Node, queries: QueryBatch) -> np.ndarray:
        """Return each query's upper bound on scores in the subtree. For a leaf, this is the exact score."""
        terms = node.maxima >> _COUNT_BITS
        counts = node.maxima & (1 << _COUNT_BITS) - 1
        self._gains[terms] = saturate_term_frequency(counts, node.norm, self._k1_tenths)
        bounds = np.add.reduceat(
            self._gains[queries.terms] * queries.weights, queries.starts
        )
        self._gains[terms] = 0
        return bounds

    def _offer(self, query_id: int, score: int, doc_id: object) -> None:
        top_k = self._best[query_id]
        insort(top_k, (-score, doc_id is not None, doc_id))
        del top_k[self._k :]
        if len(top_k) == self._k:
            self._needed[query_id] = -top_k[-1][0]

    def search(self, tree: Node) -> None:
        """Search `tree` for all queries at once, pruning each where its upper bound is below its k-th best score."""
        stack = [(tree, self._queries)]
        while stack:
            node, queries = stack.pop()
            self.n_visited += len(queries.items)
            bounds = self._bounds(node, queries)
            is_active = bounds >= self._needed[queries.items]
            if not is_active.any():
                continue
            if node.children:
                active_queries = queries if is_active.all() else queries.only(is_active)
                stack += [(child, active_queries) for child in reversed(node.children)]
            else:
                for query_id, score in zip(
                    queries.items[is_active].tolist(), bounds[is_active].tolist()
                ):
                    self._offer(query_id, score, node.doc_id)

    def rows(self) -> list[dict]:
        return [
            {"item": query_id, "doc_id": doc_id, "score": -neg_score}
            for query_id, top_k in self._best.items()
            for neg_score, _, doc_id in top_k
        ]
