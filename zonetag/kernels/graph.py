"""Connected components over the graph edges of a single partition."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BATCHES_PER_CHUNK = 200


def local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Read edges in bounded chunks and label each node with its component root within the chunk.

    ``is_home`` is true for nodes that appear as the source (``a``) of an edge in that chunk.
    """
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        _, first_indices, inverse = np.unique(
            _permute_ids(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        src, dst = inverse.reshape(endpoints.shape)
        is_source = np.bincount(src, minlength=len(nodes)) > 0
        roots = nodes[find_component_roots(src, dst, len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots, "is_home": is_source})


def _permute_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seed-dependent bijective hash to 64-bit IDs."""
    hashed = ids.view(np.uint64)
    for multiplier in (
        np.random.default_rng(seed).integers(2**63, size=2, dtype=np.uint64) * 2 + 1
    ):
        hashed = (hashed ^ (hashed >> np.uint64(31))) * multiplier
    return hashed


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node ID in each node's component, using union-find with path compression."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
