"""Sutherland-Hodgman polygon clipping, vectorized over all rings and strips in a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from zonetag.kernels.edges import Edges
from zonetag.kernels.lists import (
    to_list_array,
    to_struct_array,
    expand_ranges,
    lengths_to_offsets,
    list_parent_indices,
    run_offsets,
)

_STRIPS_PER_BATCH = 2000


def clip_batches(
    batches: Iterator[pa.RecordBatch], side: float
) -> Iterator[pa.RecordBatch]:
    """Clip each row to square tiles, emitting ``tile_x``, ``tile_y``, ``polygons`` and ``size`` in a row per tile."""
    for batch in batches:
        strips = _clip_and_transpose(batch, "tile_x", side).drop_columns("size")
        for start in range(0, len(strips), _STRIPS_PER_BATCH):
            yield _clip_and_transpose(
                strips.slice(start, _STRIPS_PER_BATCH), "tile_y", side
            )


def _clip_and_transpose(
    batch: pa.RecordBatch, strip_column: str, side: float
) -> pa.RecordBatch:
    """Clip each row's ``polygons`` to vertical strips and swap x and y."""
    geometries = batch["polygons"]
    ring, strip, ys, xs = _clip_rings(
        Edges.of(*geometries.flatten().flatten().flatten()), side
    )
    ring_to_polygon = list_parent_indices(geometries.flatten())
    polygon = ring_to_polygon[ring]
    is_shell = (np.diff(ring_to_polygon, prepend=-1) > 0)[ring]
    row = list_parent_indices(geometries)[polygon]
    area = Edges.of(xs, ys).ring_sizes(len(xs))

    order = np.lexsort((ring, strip, row))
    order = order[area[order] > 0]
    polygon_offsets = run_offsets(polygon[order], strip[order])
    piece_offsets = run_offsets(row[order], strip[order])
    clipped_polygons = to_list_array(
        to_struct_array(xs=xs, ys=ys).take(order), polygon_offsets
    )
    first_ring = order[piece_offsets[:-1]]
    return (
        batch.drop_columns("polygons")
        .take(row[first_ring])
        .append_column(strip_column, pa.array(strip[first_ring]))
        .append_column(
            "polygons",
            to_list_array(
                clipped_polygons, np.searchsorted(polygon_offsets, piece_offsets)
            ),
        )
        .append_column(
            "size",
            np.add.reduceat(np.where(is_shell, area, -area)[order], piece_offsets[:-1]),
        )
    )


def _clip_rings(
    edges: Edges, side: float
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Clip rings to strips, returning the ring index, strip index and ordered coordinates of each clipped ring."""
    box = edges.bounds
    edge, strip = expand_ranges(
        np.floor(box.minx / side).astype(int), np.ceil(box.maxx / side).astype(int)
    )
    order = np.lexsort((edge, strip, edges.path[edge]))
    edges = edges.take(edge[order])
    strip = strip[order]
    strip_minx = strip * side
    strip_maxx = (strip + 1) * side
    endpoint_x = np.stack([edges.x1, edges.x2])
    x = endpoint_x.clip(strip_minx, strip_maxx)
    slope = np.divide(edges.dy, edges.dx, out=np.zeros(len(strip)), where=edges.dx != 0)
    y = np.stack([edges.y1, edges.y2]) + (x - endpoint_x) * slope

    # Inside the strip, each segment starts where the previous one ended, so emit only its end vertex.
    emit_mask = np.stack(
        [
            (edges.x1 <= strip_minx) | (edges.x1 >= strip_maxx),
            np.full(len(strip), True),
        ],
        1,
    )
    ring_offsets = run_offsets(edges.path, strip)
    vertex_offsets = lengths_to_offsets(emit_mask.sum(axis=1))[ring_offsets]

    def close_rings(coords: np.ndarray) -> pa.Array:
        closed_coords = np.insert(
            coords, vertex_offsets[1:], coords[vertex_offsets[:-1]]
        )
        return to_list_array(
            closed_coords, vertex_offsets + np.arange(len(vertex_offsets))
        )

    first_edge = ring_offsets[:-1]
    return (
        edges.path[first_edge],
        strip[first_edge],
        close_rings(x.T[emit_mask]),
        close_rings(y.T[emit_mask]),
    )
