"""Merkle subtrees in the van Emde Boas layout (Prokop, "Cache-oblivious algorithms", 1999).

A tree is split at half its height. The top half is stored first, followed by the bottom subtrees from left to right,
each laid out recursively. A leaf-to-root path therefore touches few cache lines or pages, regardless of their size.
No pointers are stored: a node's address is computed from its depth and index.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from hazegrid.llm.batches import from_flat_bytes, lengths_to_offsets

DIGEST_TYPE = np.dtype("V32")
_HEX_DIGITS = 2 * DIGEST_TYPE.itemsize


def node_count(arity: int, levels: int) -> int:
    return (arity**levels - 1) // (arity - 1)


def node_address(
    arity: int, levels: int, depth: int, indices: np.ndarray
) -> np.ndarray:
    """Return the addresses of nodes `indices` at `depth` in a complete tree of `levels` levels. The root has depth 0."""
    if depth == 0:
        return np.zeros_like(indices)
    top, bottom = levels // 2, levels - levels // 2
    if depth < top:
        return node_address(arity, top, depth, indices)
    subtree, local_indices = np.divmod(indices, arity ** (depth - top))
    return (
        node_count(arity, top)
        + subtree * node_count(arity, bottom)
        + node_address(arity, bottom, depth - top, local_indices)
    )


def _to_hex(digests: np.ndarray) -> bytes:
    return digests.tobytes().hex().encode()


@dataclass(frozen=True)
class Subtree:
    """The shape of a block: `n_leaves` left-aligned leaves, `height` levels below the root. Unused nodes are zeroed."""

    arity: int
    height: int
    n_leaves: int

    def _width(self, level: int) -> int:
        return -(-self.n_leaves // self.arity**level)

    def _address(self, level: int, indices: np.ndarray) -> np.ndarray:
        return node_address(self.arity, self.height + 1, self.height - level, indices)

    def build(self, leaves: np.ndarray) -> bytes:
        """Serialize all nodes, root first. A parent is the SHA-256 of its children's hex digests, even with one child."""
        nodes = np.zeros(node_count(self.arity, self.height + 1), DIGEST_TYPE)
        addresses = self._address(0, np.arange(self.n_leaves))
        nodes[addresses] = leaves
        stride = self.arity * _HEX_DIGITS
        for level in range(1, self.height + 1):
            children = _to_hex(nodes[addresses])
            parents = b"".join(
                sha256(children[i : i + stride]).digest()
                for i in range(0, len(children), stride)
            )
            addresses = self._address(level, np.arange(self._width(level)))
            nodes[addresses] = np.frombuffer(parents, DIGEST_TYPE)
        return nodes.tobytes()

    def paths(self, nodes: np.ndarray, leaf_indices: np.ndarray) -> pa.ListArray:
        """Return each leaf's Merkle path: the hex digests of the `left` and `right` siblings per level, bottom-up."""
        addresses = np.zeros((len(leaf_indices), self.height, self.arity), np.int64)
        sides = np.zeros(addresses.shape, np.int8)
        for level in range(self.height):
            path_indices = leaf_indices[:, None] // self.arity**level
            sibling_indices = (
                path_indices - path_indices % self.arity + np.arange(self.arity)
            )
            addresses[:, level] = self._address(level, sibling_indices)
            sides[:, level] = np.sign(sibling_indices - path_indices) * (
                sibling_indices < self._width(level)
            )

        def concat_sibling_digests(mask: np.ndarray) -> pa.Array:
            hex_bytes = np.frombuffer(_to_hex(nodes[addresses[mask]]), np.uint8)
            return from_flat_bytes(
                hex_bytes, lengths_to_offsets(mask.sum(axis=2).ravel()) * _HEX_DIGITS
            ).cast(pa.string())

        steps = pa.StructArray.from_arrays(
            [concat_sibling_digests(sides < 0), concat_sibling_digests(sides > 0)],
            ["left", "right"],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(leaf_indices) + 1) * self.height, steps
        )
