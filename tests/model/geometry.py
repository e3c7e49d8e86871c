"""Brute-force reference geometry that checks every point-edge and edge-edge pair."""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

OUTSIDE, BORDER, INSIDE = range(3)
PLACEMENTS = ("outside", "border", "inside")

_BORDER_TOLERANCE = 1e-9
_NESTING_DEPTHS = {"POINT": 0, "LINESTRING": 1, "POLYGON": 2}
_GEOMETRY_TYPES = [
    *_NESTING_DEPTHS,
    *(f"MULTI{kind}" for kind in _NESTING_DEPTHS),
    "GEOMETRYCOLLECTION",
]


class Box(NamedTuple):
    minx: float
    maxx: float
    miny: float
    maxy: float

    @classmethod
    def around(cls, positions) -> Box:
        xs, ys = zip(*positions)
        return cls(min(xs), max(xs), min(ys), max(ys))

    def meets(self, other: Box):
        overlaps_x = (self.minx <= other.maxx) & (other.minx <= self.maxx)
        return overlaps_x & (self.miny <= other.maxy) & (other.miny <= self.maxy)

    def covers(self, other: Box):
        covers_x = (self.minx <= other.minx) & (other.maxx <= self.maxx)
        return covers_x & (self.miny <= other.miny) & (other.maxy <= self.maxy)

    def holds(self, x, y):
        return self.covers(Box(x, x, y, y))

    def grown(self, margin: float) -> Box:
        return Box(
            self.minx - margin,
            self.maxx + margin,
            self.miny - margin,
            self.maxy + margin,
        )

    @property
    def ring(self) -> list[tuple[float, float]]:
        left, right, bottom, top = self
        return [(left, top), (right, top), (right, bottom), (left, bottom), (left, top)]


@dataclass(eq=False)
class Geometry:
    kind: str
    points: list = field(default_factory=list)
    lines: list = field(default_factory=list)
    polygons: list = field(default_factory=list)

    @property
    def rings(self) -> list:
        return [ring for polygon in self.polygons for ring in polygon]

    @property
    def positions(self) -> list:
        return self.points + [p for path in self.lines + self.rings for p in path]

    @functools.cached_property
    def box(self) -> Box | None:
        return Box.around(self.positions) if self.positions else None

    @functools.cached_property
    def edges(self) -> np.ndarray:
        return extract_edges(self.lines + self.rings)

    @functools.cached_property
    def polygon_edges(self) -> list[np.ndarray]:
        return [extract_edges(polygon) for polygon in self.polygons]

    def placement(self, x, y) -> np.ndarray:
        x, y = np.atleast_1d(x, y)
        placements = np.full(len(x), OUTSIDE)
        for edges in self.polygon_edges:
            parity = _apply_in_batches(_crossing_parity, edges, x, y)
            on_ring = _apply_in_batches(_distance, edges, x, y) <= _BORDER_TOLERANCE
            placements = np.maximum(
                placements, np.where(on_ring, BORDER, parity * INSIDE)
            )
        return placements

    def ring_distance(self, x, y) -> np.ndarray:
        distance = _apply_in_batches(_distance, self.edges, x, y)
        return np.where(distance <= _BORDER_TOLERANCE, 0.0, distance)

    def distance(self, x, y) -> np.ndarray:
        distance = self.ring_distance(x, y)
        candidates = np.flatnonzero(self.box.holds(x, y))
        distance[candidates[self.placement(x[candidates], y[candidates]) == INSIDE]] = (
            0.0
        )
        return distance

    def touches(self, other: Geometry) -> bool:
        if not self.box.meets(other.box):
            return False
        return len(find_intersecting_edges(self.edges, other.edges)) > 0 or any(
            a.placement(*zip(*(ring[0] for ring in b.rings))).any()
            for a, b in [(self, other), (other, self)]
        )

    def contains(self, other: Geometry) -> bool:
        if not self.box.covers(other.box):
            return False
        sample_points = other.positions
        for edge in other.edges:
            start, direction = edge[:2], edge[2:] - edge[:2]
            if direction.any():
                intersecting = self.edges[
                    find_intersecting_edges(edge[None], self.edges)[:, 1]
                ]
                split_points = np.concatenate(
                    [
                        intersecting[:, :2],
                        intersecting[:, 2:],
                        _crossings(edge[None], intersecting),
                    ]
                )
                fractions = np.unique(
                    [
                        0,
                        1,
                        *(
                            (split_points - start) @ direction / (direction @ direction)
                        ).clip(0, 1),
                    ]
                )
                sample_points += [
                    start + direction * (a + b) / 2
                    for a, b in itertools.pairwise(fractions)
                ]
        placements = self.placement(*zip(*sample_points))
        if (
            placements.min() == OUTSIDE
            or overlay_area([other, self], lambda a, b: a & ~b, other.box) > 1e-6
        ):
            return False
        return placements.max() == INSIDE or overlay_area([other], lambda a: a) > 1e-6

    @functools.cached_property
    def flaw(self) -> str | None:
        rings = [[p for p, _ in itertools.groupby(ring)] for ring in self.rings]
        if any(len(ring) < 4 for ring in rings) or _has_invalid_edges(rings):
            return "bad_edges"
        for shell, *holes in self.polygons:
            has_hole_outside_shell = any(not _encloses(shell, hole) for hole in holes)
            if has_hole_outside_shell or any(
                _encloses(*pair) for pair in itertools.permutations(holes, 2)
            ):
                return "stray_hole"
        for a, b in itertools.combinations(map(polygon, self.polygons), 2):
            if a.box.meets(b.box) and overlay_area([a, b], np.logical_and) > 0:
                return "nested_polygons"
        return None


def polygon(rings: list) -> Geometry:
    return Geometry("POLYGON", polygons=[rings])


def extract_edges(paths: list) -> np.ndarray:
    endpoints = [(*p, *q) for path in paths for p, q in itertools.pairwise(path)]
    return np.array(endpoints, dtype=float).reshape(-1, 4)


def ring_size(ring: list) -> float:
    x1, y1, x2, y2 = (extract_edges([ring]) - np.tile(ring[0], 2)).T
    return abs(float((x1 * y2 - x2 * y1).sum())) / 2


def shoelace_area(geometry: Geometry) -> float:
    return sum(
        ring_size(shell) - sum(map(ring_size, holes))
        for shell, *holes in geometry.polygons
    )


def overlay_area(
    geometries: Sequence[Geometry], predicate: Callable, bounds: Box | None = None
) -> float:
    """Return the area of the region selected by ``predicate``, which takes one containment mask per geometry.

    No edges cross between the x coordinates of consecutive vertices or intersections, so each such
    vertical slab decomposes into trapezoids that can be measured along its midline.
    """
    indexed_polygons = [
        (i, edges)
        for i, geometry in enumerate(geometries)
        for edges in geometry.polygon_edges
    ]
    if not indexed_polygons:
        return 0.0
    edges = np.concatenate([edges for _, edges in indexed_polygons])
    polygon_ids = np.repeat(
        np.arange(len(indexed_polygons)), [len(edges) for _, edges in indexed_polygons]
    )
    geometry_ids = np.array([i for i, _ in indexed_polygons])
    min_x, max_x = bounds[:2] if bounds else (-math.inf, math.inf)
    in_range = (edges[:, ::2].max(axis=1) > min_x) & (edges[:, ::2].min(axis=1) < max_x)
    edges, polygon_ids = edges[in_range], polygon_ids[in_range]
    x1, y1, x2, y2 = edges.T
    slab_bounds = np.unique(
        np.concatenate([x1, x2, _crossings(edges, edges)[:, 0]]).clip(min_x, max_x)
    )
    total_area = 0.0
    for left, right in itertools.pairwise(slab_bounds):
        x = (left + right) / 2
        active = np.flatnonzero((x1 < x) != (x2 < x))
        heights = y1[active] + (x - x1[active]) * (y2[active] - y1[active]) / (
            x2[active] - x1[active]
        )
        order = np.argsort(heights)
        in_polygon = (
            np.cumsum(
                polygon_ids[active[order], None] == np.arange(len(indexed_polygons)),
                axis=0,
            )[:-1]
            % 2
            > 0
        )
        in_geometry = [
            in_polygon[:, geometry_ids == i].any(axis=1) for i in range(len(geometries))
        ]
        total_area += (right - left) * np.diff(heights[order])[
            predicate(*in_geometry)
        ].sum()
    return float(total_area)


def find_intersecting_edges(edges_a: np.ndarray, edges_b: np.ndarray) -> np.ndarray:
    """Return the index pairs of edges that share at least one point."""

    def compute_envelopes(edges: np.ndarray) -> Box:
        xs, ys = edges[..., ::2], edges[..., 1::2]
        return Box(xs.min(axis=-1), xs.max(axis=-1), ys.min(axis=-1), ys.max(axis=-1))

    pairs = np.argwhere(
        compute_envelopes(edges_a[:, None]).meets(compute_envelopes(edges_b))
    )
    a, b = edges_a[pairs[:, 0]], edges_b[pairs[:, 1]]
    return pairs[
        (np.prod(sides(a, b), axis=0) <= 0) & (np.prod(sides(b, a), axis=0) <= 0)
    ]


def sides(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the orientation of both endpoints of ``b`` relative to each edge ``a``.

    Each value is a cross product: the signed distance (positive to the left) times the length of ``a``.
    """
    x1, y1, x2, y2 = a.T
    return (x2 - x1) * (b.T[1::2] - y1) - (y2 - y1) * (b.T[::2] - x1)


def _crossings(edges_a: np.ndarray, edges_b: np.ndarray) -> np.ndarray:
    pairs = find_intersecting_edges(edges_a, edges_b)
    a, b = edges_a[pairs[:, 0]], edges_b[pairs[:, 1]]
    start_side, end_side = sides(a, b)
    b, start_side, end_side = (
        values[start_side != end_side] for values in (b, start_side, end_side)
    )
    return (
        b[:, :2]
        + (b[:, 2:] - b[:, :2]) * (start_side / (start_side - end_side))[:, None]
    )


def _has_invalid_edges(rings: list) -> bool:
    edges, next_edge = extract_edges(rings), []
    for ring in rings:
        next_edge += [
            len(next_edge) + (i + 1) % (len(ring) - 1) for i in range(len(ring) - 1)
        ]
    directions = (edges[:, 2:] - edges[:, :2]) @ [1, 1j]
    for a, b in find_intersecting_edges(edges, edges):
        turn = directions[a] * directions[b].conjugate()
        are_adjacent = next_edge[a] == b or next_edge[b] == a
        if a != b and (not are_adjacent or (turn.imag == 0 and turn.real < 0)):
            return True
    return False


def _encloses(outer: list, inner: list) -> bool:
    return polygon([outer]).placement(*inner[0])[0] == INSIDE


def _apply_in_batches(func: Callable, edges: np.ndarray, x, y) -> np.ndarray:
    batches = np.array_split(np.arange(len(x)), len(x) * len(edges) // 50_000 + 1)
    return np.concatenate(
        [func(*edges.T, x[batch, None], y[batch, None]) for batch in batches]
    )


def _crossing_parity(x1, y1, x2, y2, x, y):
    crossing_x = x1 + (y - y1) * (x2 - x1) / np.where(y1 == y2, 1, y2 - y1)
    return (((y1 > y) != (y2 > y)) & (crossing_x < x)).sum(axis=1) % 2


def _distance(x1, y1, x2, y2, x, y):
    dx, dy, x, y = x2 - x1, y2 - y1, x - x1, y - y1
    fraction = ((x * dx + y * dy) / np.maximum(dx * dx + dy * dy, 1e-300)).clip(0, 1)
    return np.sqrt(
        ((x - fraction * dx) ** 2 + (y - fraction * dy) ** 2).min(axis=1)
    ).round(10)


@functools.cache
def read(text: str | None) -> Geometry | None:
    """Parse WKT token by token, returning ``None`` if it is null or malformed."""
    if text is None or not text.isascii():
        return None
    tokens = re.findall(r"[(),]|[^(),\s]+", text.upper(), re.ASCII)
    if not tokens or tokens[0] not in _GEOMETRY_TYPES:
        return None
    geometry = Geometry(tokens[0])
    if tokens[1:] in (["EMPTY"], ["Z", "EMPTY"]):
        return geometry
    parser = _WktParser(tokens[::-1], geometry)
    try:
        if geometry.kind == "GEOMETRYCOLLECTION":
            parser.keyword()
            parser.listed(parser.member)
        else:
            parser.member()
    except (ValueError, LookupError):
        return None
    return None if parser.rest else geometry


@dataclass
class _WktParser:
    rest: list[str]
    into: Geometry

    def skip(self, token: str) -> bool:
        return self.rest[-1] == token and bool(self.rest.pop())

    def keyword(self) -> str:
        kind = self.rest.pop()
        self.skip("Z")
        return kind

    def member(self) -> None:
        kind = self.keyword()
        depth = _NESTING_DEPTHS[kind.removeprefix("MULTI")]
        parse_part = (self.point, self.line, self.polygon)[depth]
        if kind == "MULTIPOINT":
            parts = self.listed(
                lambda: self.point() if self.rest[-1] == "(" else self.position()
            )
        else:
            parts = (
                self.listed(parse_part) if kind.startswith("MULTI") else [parse_part()]
            )
        (self.into.points, self.into.lines, self.into.polygons)[depth].extend(parts)

    def listed(self, parse_item: Callable) -> list:
        _require(self.skip("("))
        items = [parse_item()]
        while self.skip(","):
            items.append(parse_item())
        _require(self.skip(")"))
        return items

    def position(self) -> tuple[float, float]:
        coords = []
        while set(self.rest[-1]) <= set("0123456789+-.E"):
            coords.append(float(self.rest.pop()))
        _require(len(coords) in (2, 3) and all(map(math.isfinite, coords[:2])))
        return coords[0], coords[1]

    def point(self) -> tuple[float, float]:
        (position,) = self.listed(self.position)
        return position

    def line(self) -> list:
        positions = self.listed(self.position)
        _require(len(positions) >= 2)
        return positions

    def polygon(self) -> list:
        rings = self.listed(self.line)
        _require(all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings))
        return rings


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("unreadable")
