"""SQL expressions for planar geometry.

Geometries are represented as follows:

* point: ``struct<x, y>``
* bounding box: ``struct<minx, maxx, miny, maxy>``, with inclusive bounds
* path: ``struct<xs, ys>``, the coordinates of its vertices; a ring is a closed path
* polygon: an array of rings, shell first
"""

from __future__ import annotations

import math
from typing import NamedTuple

from zonetag.kernels.edges import ROUNDING_TOLERANCE

# Point-in-polygon result codes. For a multipolygon, take the maximum across its polygons.
OUTSIDE, BORDER, INSIDE = 0, 1, 2


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


class XY(NamedTuple):
    """SQL expressions for a point's coordinates, defaulting to the ``x`` and ``y`` columns."""

    x: str = "x"
    y: str = "y"

    @classmethod
    def of(cls, point: str) -> XY:
        return cls(f"{point}.x", f"{point}.y")

    @property
    def box(self) -> Box:
        return Box(self.x, self.x, self.y, self.y)

    def struct(self) -> str:
        return f"named_struct('x', {self.x}, 'y', {self.y})"

    def squared_distance(self, other: XY) -> str:
        return _squared_length(f"({self.x} - {other.x})", f"({self.y} - {other.y})")

    def distance(self, other: XY) -> str:
        return f"sqrt({self.squared_distance(other)})"


class Box(NamedTuple):
    """SQL expressions for a bounding box, with each bound defaulting to the column of the same name."""

    minx: str = "minx"
    maxx: str = "maxx"
    miny: str = "miny"
    maxy: str = "maxy"

    @classmethod
    def of(cls, box: str) -> Box:
        return cls(*(f"{box}.{bound}" for bound in cls._fields))

    @property
    def size(self) -> str:
        return f"greatest({self.maxx} - {self.minx}, {self.maxy} - {self.miny})"

    @property
    def centre(self) -> XY:
        return XY(
            f"({self.minx} / 2 + {self.maxx} / 2)",
            f"({self.miny} / 2 + {self.maxy} / 2)",
        )

    def struct(self) -> str:
        fields = ", ".join(
            f"'{name}', {bound}" for name, bound in self._asdict().items()
        )
        return f"named_struct({fields})"

    def columns(self) -> list[str]:
        return [f"{bound} AS {name}" for name, bound in self._asdict().items()]

    def extent(self) -> Box:
        """Return aggregate expressions for the minimum bounding box of a group of boxes."""
        return Box(*(f"{name[:3]}({bound})" for name, bound in self._asdict().items()))

    def grown(self, margin: float) -> Box:
        if not margin:
            return self
        return Box(
            *(f"({bound} {sign} {double(margin)})" for bound, sign in zip(self, "-+-+"))
        )

    def meets(self, other: Box) -> str:
        return (
            f"({self.minx} <= {other.maxx} AND {self.maxx} >= {other.minx}"
            f" AND {self.miny} <= {other.maxy} AND {self.maxy} >= {other.miny})"
        )

    def covers(self, other: Box) -> str:
        return (
            f"({self.minx} <= {other.minx} AND {self.maxx} >= {other.maxx}"
            f" AND {self.miny} <= {other.miny} AND {self.maxy} >= {other.maxy})"
        )

    def overlap(self, other: Box) -> Box:
        """Return the intersection of two boxes, assuming they intersect."""
        funcs = ("greatest", "least") * 2
        return Box(
            *(
                f"{func}({bound}, {other_bound})"
                for func, bound, other_bound in zip(funcs, self, other)
            )
        )

    def squared_gap(self, other: Box) -> str:
        """Return a lower bound on squared distances between two boxes, valid even with rounding."""
        return _squared_length(
            f"greatest({self.minx} - {other.maxx}, {other.minx} - {self.maxx}, 0D)",
            f"greatest({self.miny} - {other.maxy}, {other.miny} - {self.maxy}, 0D)",
        )

    def squared_span(self, other: Box) -> str:
        """Return an upper bound on squared distances between two boxes, valid even with rounding."""
        return _squared_length(
            f"greatest({self.maxx} - {other.minx}, {other.maxx} - {self.minx})",
            f"greatest({self.maxy} - {other.miny}, {other.maxy} - {self.miny})",
        )


POINT, BOX = XY(), Box.of("box")


class Extent(NamedTuple):
    """A bounding box with numeric bounds. All bounds are ``None`` for an empty extent."""

    minx: float
    maxx: float
    miny: float
    maxy: float

    @property
    def box(self) -> Box:
        return Box(*map(double, self))

    def part(self, fractions: Extent) -> Extent:
        """Return the sub-extent with bounds at the given fractions of this extent's width and height."""
        width = self.maxx - self.minx
        height = self.maxy - self.miny
        return Extent(
            self.minx + width * fractions.minx,
            self.minx + width * fractions.maxx,
            self.miny + height * fractions.miny,
            self.miny + height * fractions.maxy,
        )


class Edge(NamedTuple):
    """SQL expressions for the endpoint coordinates of a line segment."""

    x1: str
    y1: str
    x2: str
    y2: str

    @property
    def start(self) -> XY:
        return XY(self.x1, self.y1)

    @property
    def end(self) -> XY:
        return XY(self.x2, self.y2)

    @property
    def dx(self) -> str:
        return f"({self.x2} - {self.x1})"

    @property
    def dy(self) -> str:
        return f"({self.y2} - {self.y1})"

    @property
    def length(self) -> str:
        return f"sqrt({_squared_length(self.dx, self.dy)})"

    @property
    def box(self) -> Box:
        xs = f"({self.x1}, {self.x2})"
        ys = f"({self.y1}, {self.y2})"
        return Box(f"least{xs}", f"greatest{xs}", f"least{ys}", f"greatest{ys}")

    def y_at(self, x: str) -> str:
        """Return the y coordinate of the edge's line at ``x``, or null for a vertical edge."""
        return f"({self.y1} + try_divide(({x} - {self.x1}) * {self.dy}, {self.dx}))"

    def cross(self, p: XY) -> str:
        """Return twice the signed area of the triangle (start, end, ``p``); positive if ``p`` is to the left."""
        return f"({self.dx} * ({p.y} - {self.y1}) - {self.dy} * ({p.x} - {self.x1}))"

    def in_line_with(self, p: XY) -> str:
        """Test whether ``p`` is collinear with the edge, within the rounding tolerance."""
        magnitude = " + ".join(f"abs({coordinate})" for coordinate in self)
        tolerance = f"{double(ROUNDING_TOLERANCE)} * ({magnitude})"
        return (
            f"(abs({self.cross(p)}) <= {tolerance} * (abs({self.dx}) + abs({self.dy})))"
        )

    def straddles(self, other: Edge) -> str:
        """Test whether this edge touches or crosses the line through ``other``.

        Two edges intersect if their bounding boxes intersect and each straddles the other.
        """
        return (
            f"signum({other.cross(self.start)}) * signum({other.cross(self.end)}) <= 0D"
        )

    def level_with(self, p: XY) -> str:
        """Test whether the edge's y range includes ``p.y``, a precondition for crossing a ray from ``p``."""
        y1, y2, y = self.y1, self.y2, p.y
        return f"IF({y2} > {y}, {y1} <= {y}, {y1} >= {y} OR {y2} = {y})"

    def ray_crossing(self, p: XY) -> str:
        """Return 1 if a rightward ray from ``p`` crosses the edge, 0 if not, or NaN if ``p`` is on the edge."""
        spans_y = f"double(({self.y1} > {p.y}) != ({self.y2} > {p.y}))"
        return f"""IF({self.level_with(p)}, CASE
            WHEN {self.x1} < {p.x} AND {self.x2} < {p.x} THEN 0D
            WHEN {self.x1} > {p.x} AND {self.x2} > {p.x} THEN {spans_y}
            WHEN {self.in_line_with(p)} THEN double('nan')
            WHEN ({self.cross(p)} > 0D) = ({self.y2} > {self.y1}) THEN {spans_y}
            ELSE 0D END, 0D)"""


class Path(NamedTuple):
    """SQL expressions for a path's x and y coordinate arrays."""

    xs: str
    ys: str

    @classmethod
    def of(cls, path: str) -> Path:
        return cls(f"{path}.xs", f"{path}.ys")

    @classmethod
    def through(cls, paths: str) -> Path:
        """Concatenate the vertices of an array of paths into a single path."""
        return cls(*(f"flatten({coords})" for coords in cls.of(paths)))

    @property
    def box(self) -> Box:
        return Box(
            *(f"array_{agg}({coords})" for coords in self for agg in ("min", "max"))
        )

    def position(self, index: str | int) -> XY:
        return XY(f"get({self.xs}, {index})", f"get({self.ys}, {index})")


def _squared_length(dx: str, dy: str) -> str:
    return f"({dx} * {dx} + {dy} * {dy})"


def placement(crossings: str) -> str:
    """Convert a polygon's ray crossing count to ``OUTSIDE``, ``BORDER`` or ``INSIDE``."""
    return f"int(nanvl(({crossings}) % 2D * {INSIDE}D, {BORDER}D))"


def placement_name(code: str) -> str:
    return f"CASE {code} WHEN {INSIDE} THEN 'inside' WHEN {BORDER} THEN 'border' ELSE 'outside' END"
