"""Vectorized construction and search of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is an array of nodes with the root first. Every other node is linked to its ``parent`` by an edge labelled with
their Hamming ``distance``, and all nodes in that edge's subtree are at the same distance from the parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from emberwatch.llm.batches import ranges

NODE_DTYPE = np.dtype([("fingerprint", "<u8"), ("parent", "<u2"), ("distance", "u1")])
MAX_NODES = 2**16
N_DISTANCES = 65


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of distinct fingerprints. ``offsets`` delimits both the segments and the trees.

    Nodes are stored in level order, sorted by parent and distance, so a node's edges can be found by binary search.
    """
    tree_ids, pending = ranges(offsets[:-1] + 1, np.diff(offsets) - 1)
    nodes = np.zeros(len(fingerprints), NODE_DTYPE)
    nodes["fingerprint"][offsets[:-1]] = fingerprints[offsets[:-1]]
    parent = offsets[tree_ids]
    next_free = offsets[:-1] + 1
    while len(pending):
        distance = np.bitwise_count(
            fingerprints[pending] ^ nodes["fingerprint"][parent]
        )
        # The first fingerprint on each edge becomes the child node; the rest descend into its subtree.
        _, first_idx, edge_ids = np.unique(
            parent * N_DISTANCES + distance, return_index=True, return_inverse=True
        )
        n_children = np.bincount(tree_ids[first_idx], minlength=len(next_free))
        _, child = ranges(next_free, n_children)
        next_free += n_children
        nodes["fingerprint"][child] = fingerprints[pending[first_idx]]
        nodes["parent"][child] = parent[first_idx] - offsets[tree_ids[first_idx]]
        nodes["distance"][child] = distance[first_idx]
        tree_ids, pending, parent = (
            np.delete(values, first_idx)
            for values in (tree_ids, pending, child[edge_ids])
        )
    return nodes


def search_trees(
    nodes: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree in ``tree_ids``. Yield probes and matches within ``radius``, excluding exact matches.

    At a node with Hamming distance ``d``, only edges labelled ``d - radius`` to ``d + radius`` can lead to a match.
    """
    node_tree_ids, _ = ranges(offsets[:-1], np.diff(offsets))
    edge_keys = (offsets[node_tree_ids] + nodes["parent"]) * N_DISTANCES + nodes[
        "distance"
    ]
    frontier = offsets[tree_ids]
    while len(frontier):
        candidates = nodes["fingerprint"][frontier]
        distance = np.bitwise_count(probes ^ candidates).astype(np.int64)
        is_match = (distance > 0) & (distance <= radius)
        yield probes[is_match], candidates[is_match]
        start = np.searchsorted(
            edge_keys, frontier * N_DISTANCES + np.maximum(distance - radius, 1)
        )
        end = np.searchsorted(
            edge_keys,
            frontier * N_DISTANCES + np.minimum(distance + radius, 64),
            "right",
        )
        probe_idx, frontier = ranges(start, end - start)
        probes = probes[probe_idx]
