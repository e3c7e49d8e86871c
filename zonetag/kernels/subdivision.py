"""Subdivide rings into small pieces, each valid for point-in-ring tests within one bounding box.

A ring's box is bisected repeatedly. Each half drops a vertex if it and both its neighbours lie beyond
the split line. The replacement edge also lies beyond that line, so results for points within the half
are unchanged. No new vertex coordinates are computed, which keeps the pieces exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from zonetag.kernels.lists import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    list_offsets,
    list_parent_indices,
)

EDGES_PER_PIECE = 40

# Edges that cross a split are duplicated in both halves. These limits stop bisection when most edges cross.
_GROWTH_PER_CUT, _GROWTH_IN_ALL = 1.75, 6
_MAX_SPLITS = 60


class _Pieces(NamedTuple):
    """Per-piece ring index, bounding box, growth factor and vertex count, plus all vertices concatenated."""

    ring: np.ndarray
    low: np.ndarray
    high: np.ndarray
    growth: np.ndarray
    size: np.ndarray
    positions: np.ndarray

    def where(self, mask: np.ndarray) -> _Pieces:
        if mask.all():
            return self
        positions = self.positions.compress(np.repeat(mask, self.size), axis=0)
        return _Pieces(*(values[mask] for values in self[:-1]), positions)


def subdivide(areas: pa.Array) -> pa.Array:
    """Subdivide each array of polygons into an array of pieces: ``polygon_no``, ``box``, ``xs``, ``ys``.

    A piece is a closed ring. Its edges whose bounding boxes intersect the piece's box are original edges.
    The boxes of one ring's pieces are disjoint, and a point in none of them is outside that ring.
    """
    xs, ys = areas.flatten().flatten().flatten()
    offsets = list_offsets(xs)
    unbounded = np.full((len(xs), 2), np.inf)
    unclosed_rings = np.stack(
        [np.delete(values.flatten(), offsets[1:] - 1) for values in (xs, ys)], axis=1
    )
    ring_ids = np.arange(len(xs))
    growth = np.ones(len(xs))
    vertex_counts = np.diff(offsets) - 1
    pending = _tighten_bounds(
        _Pieces(ring_ids, -unbounded, unbounded, growth, vertex_counts, unclosed_rings)
    )
    completed = []
    for _ in range(_MAX_SPLITS):
        if not (is_oversized := pending.size > EDGES_PER_PIECE).any():
            break
        halves = _bisect_pieces(oversized := pending.where(is_oversized))
        should_split = halves[0].growth <= np.minimum(
            oversized.growth * _GROWTH_PER_CUT, _GROWTH_IN_ALL
        )
        completed += [pending.where(~is_oversized), oversized.where(~should_split)]
        pending = _tighten_bounds(
            _concat_pieces(
                [half.where(should_split & (half.size > 0)) for half in halves]
            )
        )
    return _to_list_column(_concat_pieces([*completed, pending]), areas)


def _bisect_pieces(pieces: _Pieces) -> list[_Pieces]:
    """Split each piece at the midpoint of its bounding box's longer axis."""
    indices = np.arange(len(pieces.size))
    offsets = lengths_to_offsets(pieces.size)
    piece_ids = np.repeat(indices, pieces.size)
    first = offsets[:-1]
    last = offsets[1:] - 1
    axis = (pieces.high - pieces.low).argmax(axis=1)
    midpoints = pieces.low[indices, axis] / 2 + pieces.high[indices, axis] / 2
    signed_distances = (
        np.where(axis[piece_ids], pieces.positions[:, 1], pieces.positions[:, 0])
        - midpoints[piece_ids]
    )

    def include_neighbours(mask: np.ndarray) -> np.ndarray:
        prev_mask = np.roll(mask, 1)
        next_mask = np.roll(mask, -1)
        prev_mask[first], next_mask[last] = mask[last], mask[first]
        return prev_mask | mask | next_mask

    keep_masks = [
        include_neighbours(signed_distances <= 0),
        include_neighbours(signed_distances > 0),
    ]
    sizes = [
        np.bincount(piece_ids[mask], minlength=len(indices)) for mask in keep_masks
    ]
    growth = pieces.growth * sum(sizes) / pieces.size
    high, low = pieces.high.copy(), pieces.low.copy()
    high[indices, axis], low[indices, axis] = midpoints, np.nextafter(midpoints, np.inf)
    return [
        _Pieces(
            pieces.ring, *box, growth, size, pieces.positions.compress(mask, axis=0)
        )
        for box, size, mask in zip(
            [(pieces.low, high), (low, pieces.high)], sizes, keep_masks
        )
    ]


def _tighten_bounds(pieces: _Pieces) -> _Pieces:
    """Shrink each bounding box to its remaining vertices and drop pieces whose box becomes empty."""
    starts = lengths_to_offsets(pieces.size)[:-1]
    low = np.maximum(pieces.low, np.minimum.reduceat(pieces.positions, starts))
    high = np.minimum(pieces.high, np.maximum.reduceat(pieces.positions, starts))
    return pieces._replace(low=low, high=high).where((low <= high).all(axis=1))


def _concat_pieces(batches: list[_Pieces]) -> _Pieces:
    return _Pieces(*map(np.concatenate, zip(*batches)))


def _to_list_column(pieces: _Pieces, areas: pa.ListArray) -> pa.ListArray:
    offsets = lengths_to_offsets(pieces.size)
    closed_rings = np.insert(
        pieces.positions, offsets[1:], pieces.positions[offsets[:-1]], axis=0
    )
    xs, ys = (
        to_list_array(values, lengths_to_offsets(pieces.size + 1))
        for values in closed_rings.T
    )
    (minx, miny), (maxx, maxy) = pieces.low.T, pieces.high.T
    polygon_ids = list_parent_indices(areas.flatten())[pieces.ring]
    area_ids = list_parent_indices(areas)[polygon_ids]
    piece_structs = to_struct_array(
        polygon_no=(polygon_ids - list_offsets(areas)[area_ids]).astype(np.int32),
        box=to_struct_array(minx=minx, maxx=maxx, miny=miny, maxy=maxy),
        xs=xs,
        ys=ys,
    )
    piece_counts = np.bincount(area_ids, minlength=len(areas))
    return to_list_array(
        piece_structs.take(np.argsort(area_ids, kind="stable")),
        lengths_to_offsets(piece_counts),
    )
