"""BK-tree (Burkhard and Keller, 1973) for 64-bit fingerprints, built and searched breadth-first."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from crowdlens.llm.batches import enumerate_lists, sizes_to_offsets

# Each edge is encoded as parent * _NUM_DISTANCES + distance.
_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """Array-backed BK-tree with nodes stored in breadth-first order.

    `edges` is sorted, and edge i points to node i + 1. Every fingerprint in the subtree under an
    edge with distance d differs from that edge's parent node in exactly d bits.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from a non-empty array of fingerprints, dropping duplicates."""
        values, pending = np.split(np.unique(fingerprints), [1])
        edges = np.zeros(0, np.int64)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                pending, values[parents]
            )
            new_edges, children, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + edge_indices, children)
            values = np.append(values, pending[children])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, children)
        return cls(values, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of queries and stored fingerprints within Hamming distance `radius`.

        By the triangle inequality, a query at distance d from a node only needs to follow edges
        with distances from d - radius to d + radius.
        """
        edge_offsets = sizes_to_offsets(
            np.bincount(self.edges, minlength=len(self.values) * _NUM_DISTANCES)
        )
        nodes = np.zeros(len(queries), np.int64)
        while len(nodes):
            distances = hamming_distance(queries, self.values[nodes])
            matches = np.flatnonzero(distances <= radius)
            yield queries[matches], self.values[nodes[matches]]
            base_keys = nodes * _NUM_DISTANCES
            starts = edge_offsets[base_keys + np.maximum(distances - radius, 0)]
            stops = edge_offsets[
                base_keys + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            ]
            query_indices, positions = enumerate_lists(stops - starts)
            queries = queries[query_indices]
            nodes = 1 + starts[query_indices] + positions
