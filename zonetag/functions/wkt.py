"""Well-known text (WKT) point parsing and polygon serialization using Spark's built-in string functions.

Points make up most of the input, so they are parsed with expressions that support codegen.
``kernels.wkt`` parses all other geometry types and defines which WKT is accepted.
"""

from __future__ import annotations

from zonetag.functions.planar import XY

POLYGON_TYPES = ("POLYGON", "MULTIPOLYGON")

# Possessive quantifiers prevent regex backtracking on any input.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:E[+-]?+\d++)?+"
_POSITION = rf"({_NUMBER}\s++{_NUMBER})(?:\s++{_NUMBER})?+"
_POINT = rf"(?i)\A\s*+POINT\s*+Z?+\s*+\(\s*+{_POSITION}\s*+\)\s*+\z"
# Fast path for the most common format, which matches several times faster.
_PLAIN_POINT = r"\APOINT \(-?[0-9]++\.?[0-9]*+ -?[0-9]++\.?[0-9]*+\)\z"


def extract_point_coordinates(wkt: str) -> str:
    """Extract the ``x y`` substring from a non-empty WKT point; return ``''`` for any other string."""
    return f"""IF({wkt} RLIKE r'{_PLAIN_POINT}', substring({wkt}, 8, octet_length({wkt}) - 8),
        regexp_extract({wkt}, r'{_POINT}', 1))"""


def parse_coordinates(coords: str) -> XY:
    """Parse the output of ``extract_point_coordinates`` into doubles; values that overflow become infinite."""
    normalized = (
        rf"IF(contains({coords}, ' '), {coords}, regexp_replace({coords}, r'\s', ' '))"
    )
    x, y = (f"double(substring_index({normalized}, ' ', {index}))" for index in (1, -1))
    return XY(f"IF({coords} != '', {x}, NULL)", f"IF({coords} != '', {y}, NULL)")


def polygons_to_wkt(polygons: str) -> str:
    """Write an array of polygons as a POLYGON or MULTIPOLYGON that reads back exactly."""

    def format_list(items: str) -> str:
        return f"concat('(', array_join({items}, ', '), ')')"

    def format_polygon(rings: str) -> str:
        ring = format_list(
            "zip_with(_ring.xs, _ring.ys, (_x, _y) -> concat(_x, ' ', _y))"
        )
        return format_list(f"transform({rings}, _ring -> {ring})")

    multipolygon = format_list(
        f"transform({polygons}, _rings -> {format_polygon('_rings')})"
    )
    return f"""CASE size({polygons}) WHEN 0 THEN 'POLYGON EMPTY'
        WHEN 1 THEN concat('POLYGON ', {format_polygon(f"{polygons}[0]")})
        ELSE concat('MULTIPOLYGON ', {multipolygon}) END"""
