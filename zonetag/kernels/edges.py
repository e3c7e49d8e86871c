"""Columnar edge arrays and sweep-line searches that select candidate pairs for geometric tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from zonetag.kernels.lists import expand_ranges_in_batches, list_parent_indices

# Relative tolerance of a few units in the last place (ULPs) of a double.
ROUNDING_TOLERANCE = 5e-16


class Bounds(NamedTuple):
    """Axis-aligned bounding boxes with inclusive bounds."""

    minx: np.ndarray
    maxx: np.ndarray
    miny: np.ndarray
    maxy: np.ndarray

    @classmethod
    def of(cls, boxes: pa.Array) -> Bounds:
        return cls(*map(np.asarray, boxes.flatten()))

    def take(self, selection: np.ndarray) -> Bounds:
        return Bounds(*(values[selection] for values in self))

    def meets(self, other: Bounds) -> np.ndarray:
        overlaps_x = (self.minx <= other.maxx) & (other.minx <= self.maxx)
        return overlaps_x & (self.miny <= other.maxy) & (other.miny <= self.maxy)

    def gap(self, other: Bounds) -> np.ndarray:
        dx = np.maximum(self.minx - other.maxx, other.minx - self.maxx).clip(0)
        dy = np.maximum(self.miny - other.maxy, other.miny - self.maxy).clip(0)
        return np.sqrt(dx**2 + dy**2)


class Edges(NamedTuple):
    """Straight edges, each with the index of its parent ``path``."""

    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    path: np.ndarray

    @classmethod
    def of(cls, xs: pa.Array, ys: pa.Array) -> Edges:
        x = xs.flatten().to_numpy()
        y = ys.flatten().to_numpy()
        path_ids = list_parent_indices(xs)
        return cls(x[:-1], y[:-1], x[1:], y[1:], path_ids[1:]).take(
            path_ids[:-1] == path_ids[1:]
        )

    def take(self, selection: np.ndarray) -> Edges:
        return Edges(*(values[selection] for values in self))

    @property
    def dx(self) -> np.ndarray:
        return self.x2 - self.x1

    @property
    def dy(self) -> np.ndarray:
        return self.y2 - self.y1

    @property
    def length(self) -> np.ndarray:
        return np.sqrt(self.dx**2 + self.dy**2)

    @property
    def bounds(self) -> Bounds:
        endpoints = [(self.x1, self.x2), (self.y1, self.y2)]
        return Bounds(
            *(ufunc(*pair) for pair in endpoints for ufunc in (np.minimum, np.maximum))
        )

    def cross(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the cross product: a point's signed distance left of the edge, times the edge length."""
        return self.dx * (y - self.y1) - self.dy * (x - self.x1)

    def along(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the dot product: a point's projected distance from the start, times the edge length."""
        return self.dx * (x - self.x1) + self.dy * (y - self.y1)

    def ray_crossing(
        self, x: np.ndarray, y: np.ndarray, slack: float = 0.0
    ) -> np.ndarray:
        """For a point in the edge's y range, return 1 if its +x ray crosses the edge, NaN if on it, else 0."""
        cross, box = self.cross(x, y), self.bounds
        tolerance = ROUNDING_TOLERANCE * sum(map(abs, self[:4])) + slack
        in_x_range = (box.minx <= x) & (x <= box.maxx)
        is_on_edge = in_x_range & (
            abs(cross) <= tolerance * (abs(self.dx) + abs(self.dy))
        )
        is_edge_to_right = np.where(
            in_x_range, (cross > 0) == (self.y2 > self.y1), x < box.minx
        )
        return np.where(
            is_on_edge, np.nan, is_edge_to_right & ((self.y1 > y) != (self.y2 > y))
        )

    def ring_sizes(self, num_rings: int) -> np.ndarray:
        """Compute the area of each closed path with the shoelace formula."""
        base_y = self.y1[np.searchsorted(self.path, self.path)]
        return (
            abs(
                np.bincount(
                    self.path,
                    self.dx * (self.y1 - base_y + (self.y2 - base_y)),
                    num_rings,
                )
            )
            / 2
        )


def find_candidate_pairs(
    edges: Edges, edge_groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sweep along x and yield the unique pairs of edges in the same group whose bounding boxes intersect."""
    box = edges.bounds
    order = np.argsort(keys := _composite_sort_keys(edge_groups, box.minx))
    ends = np.searchsorted(
        keys[order], _composite_sort_keys(edge_groups, box.maxx)[order], side="right"
    )
    for first, second in expand_ranges_in_batches(np.arange(len(order)) + 1, ends):
        a, b = order[first], order[second]
        overlaps_y = (box.miny[a] <= box.maxy[b]) & (box.miny[b] <= box.maxy[a])
        yield a[overlaps_y], b[overlaps_y]


def count_ray_crossings(
    points: tuple[np.ndarray, np.ndarray, np.ndarray],
    edges: Edges,
    path_groups: np.ndarray,
    path_labels: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    slack: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cast a ray from each (group, x, y) point and count its crossings with paths in the same group.

    Crossings are filtered by ``predicate(point, path)``, if given, and summed by point and path label.
    Returns the point indices, labels and counts for all nonzero counts; NaN means the point is on an edge.
    """
    point_groups, x, y = points
    order = np.argsort(keys := _composite_sort_keys(point_groups, y))
    box, results = edges.bounds, []
    starts = np.searchsorted(
        keys[order],
        _composite_sort_keys(path_groups[edges.path], box.miny),
        side="left",
    )
    ends = np.searchsorted(
        keys[order],
        _composite_sort_keys(path_groups[edges.path], box.maxy),
        side="right",
    )
    for edge_ids, ranks in expand_ranges_in_batches(starts, ends):
        point_ids = order[ranks]
        candidates = edges.take(edge_ids)
        crossing = candidates.ray_crossing(x[point_ids], y[point_ids], slack)
        mask = (crossing != 0) & (
            predicate(point_ids, candidates.path) if predicate else True
        )
        results.append(
            (
                _composite_sort_keys(point_ids, path_labels[candidates.path])[mask],
                crossing[mask],
            )
        )
    keys, crossings = map(np.concatenate, zip(*results))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys.real.astype(int), keys.imag.astype(int), np.bincount(inverse, crossings)


def _composite_sort_keys(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (group, value) keys as complex numbers, which NumPy sorts lexicographically."""
    return groups + 1j * values
