"""Find contacts: points where the left or right side of an edge enters or leaves a polygon.

Coordinates are integers below 2^52, stored as doubles. All predicates are exact, and each intersection
is rounded once from its exact value, so all edges through a point get identical coordinates for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from zonetag.kernels.edges import Bounds, Edges
from zonetag.kernels.lists import expand_ranges_in_batches

CONTACT_SCHEMA = (
    "edge_no bigint, heading double, end_x double, end_y double,"
    " x double, y double, flips_left boolean, flips_right boolean"
)


def contacts(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of an edge ``run`` and a ring ``piece``, emit one row per contact in the piece's bounding box.

    Edges start at their smaller (x, y) endpoint, and ``heading`` increases counterclockwise from -1 to 1.
    Each contact records which sides of the edge cross the ring at that point. An edge that starts with
    the ring's interior on either side has a contact at its start. Passthrough columns come first.
    """
    for batch in pairs:
        runs, pieces = (
            _forward_edges(*batch[name].flatten()[:2]) for name in ("run", "piece")
        )
        boxes = Bounds.of(batch["piece"].field("box"))
        edge_numbers = np.arange(len(runs.path)) - np.searchsorted(runs.path, runs.path)
        nearby = np.flatnonzero(runs.bounds.meets(boxes.take(runs.path)))
        runs, edge_numbers, a_bounds, b_bounds = (
            runs.take(nearby),
            edge_numbers[nearby],
            runs.bounds.take(nearby),
            pieces.bounds,
        )
        ranges = (
            np.searchsorted(pieces.path, runs.path, side=side)
            for side in ("left", "right")
        )
        for i, j in expand_ranges_in_batches(*ranges):
            overlaps_y = (a_bounds.miny[i] <= b_bounds.maxy[j]) & (
                b_bounds.miny[j] <= a_bounds.maxy[i]
            )
            i, a, b = (
                i[overlaps_y],
                runs.take(i[overlaps_y]),
                pieces.take(j[overlaps_y]),
            )
            hits, x, y, left, right = map(
                np.concatenate,
                zip(_ray_crossings_at_start(a, b), _interior_intersections(a, b)),
            )
            in_box = boxes.take(a.path[hits]).meets(Bounds(x, x, y, y))
            edge = a.take(hits)
            rows = batch.drop_columns(["run", "piece"]).take(edge.path)
            yield pa.record_batch(
                {
                    **dict(zip(rows.column_names, rows.columns)),
                    "edge_no": edge_numbers[i[hits]],
                    "heading": edge.dy / (edge.dx + abs(edge.dy)),
                    "end_x": edge.x2,
                    "end_y": edge.y2,
                    "x": x,
                    "y": y,
                    "flips_left": left,
                    "flips_right": right,
                }
            ).filter(in_box)


def _forward_edges(xs: pa.Array, ys: pa.Array) -> Edges:
    x1, y1, x2, y2, path = Edges.of(xs, ys)
    is_forward = (x1 < x2) | ((x1 == x2) & (y1 < y2))
    edges = Edges(*np.where(is_forward, [x1, y1, x2, y2], [x2, y2, x1, y1]), path)
    return edges.take((x1 != x2) | (y1 != y2))


def _cross_product_sign(
    ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray
) -> np.ndarray:
    """Return the exact cross product sign. If both terms round to the same double, their difference fits in int64."""
    rounded = ax * by - ay * bx
    ax, ay, bx, by = (values.astype(np.int64) for values in (ax, ay, bx, by))
    return np.sign(np.where(rounded != 0, rounded, ax * by - ay * bx))


def _side(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return _cross_product_sign(edges.dx, edges.dy, x - edges.x1, y - edges.y1)


def _ray_crossings_at_start(a: Edges, b: Edges) -> tuple[np.ndarray, ...]:
    """Test ``b`` against rightward rays cast from just past the start of ``a``, perturbed to either side."""
    side = _side(b, a.x1, a.y1)
    side = np.where(side != 0, side, _cross_product_sign(b.dx, b.dy, a.dx, a.dy))
    flips = []
    for offset_sign in (1, -1):
        shifted_down = np.where(a.dy != 0, a.dy, offset_sign) < 0
        start_above, end_above = (
            (y > a.y1) | ((y == a.y1) & shifted_down) for y in (b.y1, b.y2)
        )
        flips.append(
            (start_above != end_above)
            & ((np.where(side != 0, side, offset_sign) > 0) == end_above)
        )
    hits = np.flatnonzero(flips[0] | flips[1])
    return hits, a.x1[hits], a.y1[hits], flips[0][hits], flips[1][hits]


def _interior_intersections(a: Edges, b: Edges) -> list[np.ndarray]:
    """Find where ``b`` crosses ``a`` or has an endpoint on it, excluding the endpoints of ``a``."""
    start_side = _side(a, b.x1, b.y1)
    end_side = _side(a, b.x2, b.y2)
    parts = []
    for x, y, side, other_side in (
        (b.x1, b.y1, start_side, end_side),
        (b.x2, b.y2, end_side, start_side),
    ):
        is_between = np.where(
            a.dx != 0, (a.x1 < x) & (x < a.x2), (a.y1 < y) & (y < a.y2)
        )
        hits = np.flatnonzero((side == 0) & is_between)
        parts.append(
            (hits, x[hits], y[hits], other_side[hits] > 0, other_side[hits] < 0)
        )

    hits = np.flatnonzero(
        (start_side * end_side < 0) & (_side(b, a.x1, a.y1) * _side(b, a.x2, a.y2) < 0)
    )
    a, b = (
        Edges(*(values[hits].astype(np.int64).astype(object) for values in edges))
        for edges in (a, b)
    )
    cross1 = b.cross(a.x1, a.y1)
    cross2 = b.cross(a.x2, a.y2)
    x, y = (
        ((end * cross1 - start * cross2) / (cross1 - cross2)).astype(float)
        for start, end in (a[0:3:2], a[1:4:2])
    )
    parts.append((hits, x, y, *np.ones((2, len(hits)), bool)))
    return [np.concatenate(columns) for columns in zip(*parts)]
