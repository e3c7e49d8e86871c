"""Containment tests: an area contains a shape that intersects its interior but not its exterior.

Testing the vertices is not enough: a line can cross a concavity and a polygon can cover a hole. The
edges of both geometries are therefore split into *segments* at their intersections. *Probe* points
are placed at the shape's vertices, at the midpoint of each shape segment, and just beside each area
segment that overlaps the shape's surface. This samples every region bounded by the edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonetag.kernels.edges import (
    Bounds,
    Edges,
    find_candidate_pairs,
    count_ray_crossings,
)
from zonetag.kernels.lists import list_parent_indices
from zonetag.kernels.wkt import parse_geometries, read_pieces

# The on-edge tolerance for computed probes, the length below which a segment is treated as a vertex,
# and the perpendicular offset of side probes. All are in metres and smaller than a micrometre.
_ON_EDGE = 1e-8
_SHORTEST_STRETCH = 1e-7
_BESIDE = 5e-7


def are_contained(shapes: pa.Array, nearby: pa.Array) -> pa.Array:
    """Test each WKT shape for containment in an area, given the area's pieces that intersect its envelope."""
    polygon_no, boxes, xs, ys = nearby.flatten().flatten()
    boundary, boxes, piece_rows = (
        Edges.of(xs, ys),
        Bounds.of(boxes),
        list_parent_indices(nearby),
    )
    original_edges = boundary.take(boundary.bounds.meets(boxes.take(boundary.path)))
    probe_rows, x, y = probes = _generate_probes(
        shapes, original_edges._replace(path=piece_rows[original_edges.path])
    )

    def is_in_piece_bounds(probe_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return Bounds(x, x, y, y).take(probe_ids).meets(boxes.take(piece_ids))

    polygon_ids = polygon_no.to_numpy()
    probe_ids, _, crossings = count_ray_crossings(
        probes, boundary, piece_rows, polygon_ids, is_in_piece_bounds, _ON_EDGE
    )
    is_contained = np.zeros(len(shapes), dtype=bool)
    is_contained[probe_rows[probe_ids[crossings % 2 == 1]]] = True
    is_contained[np.delete(probe_rows, probe_ids[crossings % 2 != 0])] = False
    return pa.array(is_contained)


def contain(areas: pa.Array, shapes: pa.Array) -> pa.Array:
    """Test pairs of WKT strings for containment. An area that is not a (multi)polygon contains nothing."""
    kind, _, pieces = read_pieces(areas).flatten()
    return pc.and_(
        pc.ends_with(kind, "POLYGON").fill_null(False), are_contained(shapes, pieces)
    )


def _generate_probes(shapes: pa.Array, boundary: Edges) -> tuple[np.ndarray, ...]:
    """Return the row index, x and y of each probe. ``boundary.path`` holds the row of each edge's shape."""
    _, envelopes, parts = parse_geometries(shapes).flatten()
    dimension, paths = parts.flatten().flatten()
    (xs, ys), part_ids = paths.flatten().flatten(), list_parent_indices(paths)
    path_rows = list_parent_indices(parts)[part_ids]
    dimension = dimension.to_numpy()[part_ids]
    shape_edges = Edges.of(xs, ys)
    lines = shape_edges._replace(path=path_rows[shape_edges.path]).take(
        dimension[shape_edges.path] > 0
    )
    boundary = boundary.take(
        boundary.bounds.meets(Bounds.of(envelopes).take(boundary.path))
    )

    edges = Edges(*map(np.concatenate, zip(lines, boundary)))
    edge_ids, fractions = _segment_midpoints(edges, len(lines.path))
    parents = edges.take(edge_ids)
    is_shape_edge = edge_ids < len(lines.path)
    midpoints = np.stack(
        [
            parents.path,
            parents.x1 + fractions * parents.dx,
            parents.y1 + fractions * parents.dy,
        ]
    )
    normals = (
        np.stack([np.zeros(len(edge_ids)), -parents.dy, parents.dx])
        * _BESIDE
        / parents.length
    )
    side_probes = np.hstack(
        [
            (midpoints + normals)[:, ~is_shape_edge],
            (midpoints - normals)[:, ~is_shape_edge],
        ]
    )
    polygon_edges = shape_edges.take(dimension[shape_edges.path] == 2)
    side_ids, _, crossings = count_ray_crossings(
        side_probes, polygon_edges, path_rows, part_ids, slack=_ON_EDGE
    )

    vertices = np.stack(
        [path_rows[list_parent_indices(xs)], xs.flatten(), ys.flatten()]
    )
    probe_rows, x, y = np.hstack(
        [
            vertices,
            midpoints[:, is_shape_edge],
            side_probes[:, side_ids[crossings % 2 == 1]],
        ]
    )
    return probe_rows.astype(int), x, y


def _segment_midpoints(
    edges: Edges, num_shape_edges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's edge index and its midpoint as a fraction along that edge.

    The first ``num_shape_edges`` edges need not split one another. Extra splits are harmless.
    """
    indices = np.arange(len(edges.path))
    splits = [(indices, np.zeros(len(indices))), (indices, np.ones(len(indices)))]
    for a, b in find_candidate_pairs(edges, edges.path):
        pairs = np.stack([a, b])[:, np.maximum(a, b) >= num_shape_edges]
        for target, splitter in (pairs, pairs[::-1]):
            splits += [
                (target, fractions)
                for fractions in _intersection_fractions(
                    edges.take(target), edges.take(splitter)
                )
            ]
    edge_ids, fractions = map(np.concatenate, zip(*splits))
    fractions = np.nan_to_num(fractions).clip(0, 1)
    order = np.lexsort((fractions, edge_ids))
    edge_ids, fractions = edge_ids[order], fractions[order]
    is_segment = np.diff(fractions) * edges.length[edge_ids[1:]] > _SHORTEST_STRETCH
    return edge_ids[1:][is_segment], (fractions[:-1] + fractions[1:])[is_segment] / 2


def _intersection_fractions(edge: Edges, other: Edges) -> list[np.ndarray]:
    """Return the fractions along ``edge`` where ``other``'s line crosses it or, if parallel, its endpoints project."""
    determinant = edge.dx * other.dy - edge.dy * other.dx
    projections = [edge.along(other.x1, other.y1), edge.along(other.x2, other.y2)]
    with np.errstate(divide="ignore", invalid="ignore"):
        fraction = other.cross(edge.x1, edge.y1) / determinant
        return [
            np.where(determinant == 0, projection / edge.length**2, fraction)
            for projection in projections
        ]
