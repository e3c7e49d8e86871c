"""Topology validation for polygonal geometries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonetag.kernels.edges import Edges, find_candidate_pairs, count_ray_crossings
from zonetag.kernels.lists import list_offsets, list_parent_indices


def validate_areas(areas: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return each polygon array's first validation error (or null) and its area (meaningful only if valid)."""
    xs, ys = areas.flatten().flatten().flatten()
    polygon_ids = list_parent_indices(areas.flatten())
    area_ids = list_parent_indices(areas)[polygon_ids]
    is_shell = np.diff(polygon_ids, prepend=-1) > 0
    edges = Edges.of(xs, ys)
    edges = edges.take((edges.dx != 0) | (edges.dy != 0))

    # For rings that do not touch, testing the first vertex is enough to determine containment.
    first_vertices = [
        values.flatten().to_numpy()[list_offsets(xs)[:-1]] for values in (xs, ys)
    ]
    ring_ids = np.arange(len(xs))
    inner, outer, crossings = count_ray_crossings(
        (area_ids, *first_vertices), edges, area_ids, ring_ids
    )
    inner = inner[crossings % 2 == 1]
    outer = outer[crossings % 2 == 1]
    is_same_polygon = polygon_ids[inner] == polygon_ids[outer]
    is_in_shell = np.isin(ring_ids, inner[is_same_polygon & is_shell[outer]])
    is_in_hole = np.isin(ring_ids, inner[is_same_polygon & ~is_shell[outer]])
    shell_polygon_pairs = np.stack([inner, polygon_ids[outer]])[
        :, ~is_same_polygon & is_shell[inner]
    ]
    (shells, _), enclosing_counts = np.unique(
        shell_polygon_pairs, axis=1, return_counts=True
    )

    errors = np.full(len(areas), None)
    errors[area_ids[shells[enclosing_counts % 2 == 1]]] = "nested_polygons"
    errors[area_ids[~is_shell & (is_in_hole | ~is_in_shell)]] = "stray_hole"
    errors[area_ids[_has_invalid_edges(edges, area_ids)]] = "bad_edges"
    signed_areas = np.where(is_shell, 1, -1) * edges.ring_sizes(len(xs))
    return pa.array(errors, pa.string()), np.bincount(
        area_ids, signed_areas, len(areas)
    ).astype(float)


def _has_invalid_edges(edges: Edges, area_ids: np.ndarray) -> np.ndarray:
    """Flag rings with fewer than three edges or any intersection besides adjacent edges' shared vertex."""
    edge_counts = np.bincount(edges.path, minlength=len(area_ids))
    is_invalid = edge_counts < 3
    for first, second in find_candidate_pairs(edges, area_ids[edges.path]):
        a = edges.take(first)
        b = edges.take(second)
        index_gap = abs(first - second)
        is_adjacent = (a.path == b.path) & (
            (index_gap == 1) | (index_gap == edge_counts[a.path] - 1)
        )
        is_antiparallel = (a.dx * b.dy == a.dy * b.dx) & (a.dx * b.dx + a.dy * b.dy < 0)
        intersects = _straddles(a, b) & _straddles(b, a)
        is_invalid[a.path[np.where(is_adjacent, is_antiparallel, intersects)]] = True
    return is_invalid


def _straddles(edge: Edges, line: Edges) -> np.ndarray:
    return (
        np.sign(line.cross(edge.x1, edge.y1)) * np.sign(line.cross(edge.x2, edge.y2))
        <= 0
    )
