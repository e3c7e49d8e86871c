"""Distance computation and k-nearest-neighbour search from points to polygon pieces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonetag.kernels.edges import Bounds, Edges
from zonetag.kernels.lists import (
    to_struct_array,
    expand_ranges,
    list_offsets,
    run_ids,
    run_offsets,
)

# Ranking rounds distances to millimetres, so an area up to TIE_TOLERANCE farther may still win a tie-break.
RANK_STEPS_PER_UNIT = 1000
TIE_TOLERANCE = 2 / RANK_STEPS_PER_UNIT

_CELLS_PER_AXIS = (4, 12, 36)
_SAMPLES_PER_PIECE = 4
_POINTS_PER_BATCH = 4000


def measure_pairs(
    x: pa.Array,
    y: pa.Array,
    piece_id: pa.Array,
    boxes: pa.Array,
    xs: pa.Array,
    ys: pa.Array,
) -> pa.Array:
    """Compute the ``distance`` and ray ``crossings`` for each (point, piece) pair.

    The distance to a ring is the minimum over its pieces. It is exactly 0 for a point on an edge,
    and exact for a point that projects onto a horizontal or vertical edge.
    """
    _, unique_idx, piece = np.unique(piece_id, return_index=True, return_inverse=True)
    pieces = _PieceEdges(
        boxes.take(unique_idx), xs.take(unique_idx), ys.take(unique_idx)
    )
    distance, crossings = pieces.measure(np.asarray(x), np.asarray(y), piece)
    return to_struct_array(distance=distance, crossings=crossings)


def rank_nearest_areas(
    points: pa.Table, pieces: pa.Table, k: int, max_distance: float
) -> pa.Table:
    """Left join each row of ``points`` to its ``k`` nearest areas within ``max_distance``.

    Adds ``area``, ``distance`` and ``rank`` columns. The first field of the ``area`` struct is its key.
    An unmatched point gets one row with a null ``area``.
    """
    pieces = pieces.take(
        np.lexsort((pieces["polygon_no"], pieces["area"].flatten()[0]))
    )
    areas = pieces["area"].combine_chunks()
    candidates = _Candidates(pieces)
    nullable_areas = pa.StructArray.from_arrays(areas.flatten(), areas.type.names)
    ranked = []
    for start in range(0, max(len(points), 1), _POINTS_PER_BATCH):
        batch = points.slice(start, _POINTS_PER_BATCH)
        x = batch["x"].to_numpy()
        y = batch["y"].to_numpy()
        point, piece, distance = candidates.distances(x, y, k, max_distance)
        order = np.lexsort((np.floor(distance * RANK_STEPS_PER_UNIT + 0.5), point))
        rank = np.arange(len(point)) - np.searchsorted(point, point) + 1
        top_k = order[rank <= k]
        unmatched = np.delete(np.arange(len(batch)), point)
        top_k_or_null = pa.concat_arrays(
            [pa.array(top_k), pa.nulls(len(unmatched), pa.int64())]
        )
        ranked.append(
            batch.take(np.append(point[top_k], unmatched))
            .append_column(
                "area", nullable_areas.take(pa.array(piece).take(top_k_or_null))
            )
            .append_column("distance", pa.array(distance).take(top_k_or_null))
            .append_column(
                "rank",
                [np.append(rank[rank <= k], np.ones(len(unmatched))).astype("i4")],
            )
        )
    return pa.concat_tables(ranked)


class _PieceEdges:
    """Precomputed edges of a set of pieces, for distance queries from many points."""

    def __init__(self, boxes: pa.Array, xs: pa.Array, ys: pa.Array):
        self.boxes = Bounds.of(boxes)
        self.edges = Edges.of(xs, ys)
        true_edges = self.true_edges = self.edges.take(
            self.edges.bounds.meets(self.boxes.take(self.edges.path))
        )
        self.length = np.where(true_edges.length > 0, true_edges.length, 1)
        self.heading = true_edges.dx / self.length, true_edges.dy / self.length

    def measure(
        self, x: np.ndarray, y: np.ndarray, piece: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        crossings = self._crossings(x, y, piece)
        return np.where(np.isnan(crossings), 0, self._distance(x, y, piece)), crossings

    def _crossings(self, x: np.ndarray, y: np.ndarray, piece: np.ndarray) -> np.ndarray:
        in_box_idx = np.flatnonzero(Bounds(x, x, y, y).meets(self.boxes.take(piece)))
        pair, edge = self._edges_of(self.edges, piece[in_box_idx])
        pair, box = in_box_idx[pair], self.edges.bounds
        in_y_range = (box.miny[edge] <= y[pair]) & (y[pair] <= box.maxy[edge])
        pair = pair[in_y_range]
        candidate_edges = self.edges.take(edge[in_y_range])
        return np.bincount(
            pair, candidate_edges.ray_crossing(x[pair], y[pair]), len(x)
        ).astype(float)

    def _distance(self, x: np.ndarray, y: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return each point's distance to its piece. End vertices are skipped because each starts the next edge."""
        pair, edge = self._edges_of(self.true_edges, piece)
        dx = x[pair] - self.true_edges.x1[edge]
        dy = y[pair] - self.true_edges.y1[edge]
        unit_x, unit_y = (values[edge] for values in self.heading)
        projection = dx * unit_x + dy * unit_y
        projects_onto_edge = (projection > 0) & (projection < self.length[edge])
        sq_distance = np.full(len(x), np.inf)
        np.minimum.at(
            sq_distance,
            pair,
            np.where(
                projects_onto_edge, (dy * unit_x - dx * unit_y) ** 2, dx**2 + dy**2
            ),
        )
        return np.sqrt(sq_distance)

    def _edges_of(
        self, edges: Edges, piece: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.searchsorted(edges.path, np.arange(len(self.boxes.minx) + 1))
        return expand_ranges(offsets[piece], offsets[piece + 1])


class _Candidates(_PieceEdges):
    """Candidate pieces sorted by area and polygon, each with a few sampled vertices for pruning."""

    def __init__(self, pieces: pa.Table):
        boxes, xs, ys = (
            pieces[name].combine_chunks() for name in ("piece_box", "xs", "ys")
        )
        super().__init__(boxes, xs, ys)
        self.area = pieces["area"].flatten()[0].to_numpy()
        self.polygon = pieces["polygon_no"].to_numpy()
        offsets = list_offsets(xs)
        fractions = np.arange(_SAMPLES_PER_PIECE) / _SAMPLES_PER_PIECE
        sample_idx = offsets[:-1] + np.outer(fractions, np.diff(offsets)).astype(int)
        self.samples = [coords.flatten().to_numpy()[sample_idx] for coords in (xs, ys)]

    def distances(
        self, x: np.ndarray, y: np.ndarray, k: int, max_distance: float
    ) -> list[np.ndarray]:
        """Return (point, piece, distance) arrays for a superset of the nearest areas, sorted by point and area."""
        if not len(x) or not len(self.area):
            return [np.arange(0), np.arange(0), np.zeros(0)]
        point, piece = self._pairs(x, y, k, max_distance)
        distance, crossings = self.measure(x[point], y[point], piece)
        polygon = run_ids(point, self.area[piece], self.polygon[piece])
        is_inside = (np.bincount(polygon, crossings) % 2 == 1)[polygon]
        group_starts = run_offsets(point, self.area[piece])[:-1]
        distance = np.minimum.reduceat(np.where(is_inside, 0, distance), group_starts)
        return [
            values[distance <= max_distance]
            for values in (point[group_starts], piece[group_starts], distance)
        ]

    def _pairs(
        self, x: np.ndarray, y: np.ndarray, k: int, max_distance: float
    ) -> tuple[np.ndarray, ...]:
        """Find candidate (point, piece) pairs by pruning on progressively finer grids, then per point."""
        u, v = (
            (coords - coords.min()) / (np.ptp(coords) * 1.001 or 1) for coords in (x, y)
        )
        point_to_cell = np.zeros(len(x), dtype=int)
        cell, piece = np.zeros(len(self.area), dtype=int), np.arange(len(self.area))
        levels = [
            np.floor(u * n) * n + np.floor(v * n)
            for n in _CELLS_PER_AXIS
            if n**2 < len(x)
        ]
        for cell_keys in [*levels, np.arange(len(x))]:
            order = np.argsort(cell_keys)
            starts = run_offsets(cell_keys[order])[:-1]
            parent = point_to_cell[order[starts]]
            cell, pair = expand_ranges(
                *(np.searchsorted(cell, parent, side) for side in ("left", "right"))
            )
            point_to_cell[order], piece = run_ids(cell_keys[order]), piece[pair]
            ufuncs = (np.minimum, np.maximum)
            boxes = Bounds(
                *(
                    ufunc.reduceat(coords[order], starts)
                    for coords in (x, y)
                    for ufunc in ufuncs
                )
            )
            is_candidate = self._may_matter(
                boxes.take(cell), cell, piece, k, max_distance
            )
            cell, piece = cell[is_candidate], piece[is_candidate]
        return cell, piece

    def _may_matter(
        self,
        boxes: Bounds,
        cell: np.ndarray,
        piece: np.ndarray,
        k: int,
        max_distance: float,
    ) -> np.ndarray:
        """Return a mask that prunes pieces farther than a sampled vertex of their own area, or those of ``k`` areas."""
        x, y = (coords.take(piece, axis=1) for coords in self.samples)
        dx = np.maximum(x - boxes.minx, boxes.maxx - x)
        dy = np.maximum(y - boxes.miny, boxes.maxy - y)
        area_offsets = run_offsets(cell, self.area[piece])
        upper_bounds = np.sqrt(
            np.minimum.reduceat((dx**2 + dy**2).min(axis=0), area_offsets[:-1])
        )
        cell_offsets = run_offsets(cell[area_offsets[:-1]])
        remaining = upper_bounds
        for _ in range(k):
            kth_bound = np.repeat(
                np.minimum.reduceat(remaining, cell_offsets[:-1]), np.diff(cell_offsets)
            )
            remaining = np.where(remaining > kth_bound, remaining, np.inf)
        search_radius = np.repeat(
            np.minimum(upper_bounds, kth_bound), np.diff(area_offsets)
        ).clip(max=max_distance)
        return (
            boxes.gap(self.boxes.take(piece))
            <= search_radius * (1 + 1e-12) + TIE_TOLERANCE
        )
