"""Parse a column of well-known text (WKT) with Arrow's string functions.

A string is *valid* if it is one point, line or polygon, one multi-geometry, or one flat collection
of those, with finite coordinates and closed rings. Case, whitespace, a ``Z`` tag and third
coordinates are ignored. A top-level empty geometry such as ``POINT EMPTY`` is valid and has no parts.

A single regex validates the syntax. Matching strings are split on commas into tokens that each hold
one position. The parentheses and keyword before a position identify which element starts there.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonetag.kernels.flaws import validate_areas
from zonetag.kernels.lists import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    list_offsets,
)
from zonetag.kernels.subdivision import subdivide


def _list_pattern(item: str, min_items: int = 1) -> str:
    return rf"\s*\({item}(?:,{item}){{{min_items - 1},}}\)\s*"


_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:E[+-]?\d+)?"
_POSITION = rf"\s*{_NUMBER}(?:\s+{_NUMBER}){{1,2}}\s*"
_POINT = rf"\s*\({_POSITION}\)\s*"
_LINE = _list_pattern(_POSITION, 2)
_POLYGON = _list_pattern(_list_pattern(_POSITION, 4))
_BODY_PATTERNS = {
    "POINT": _POINT,
    "LINESTRING": _LINE,
    "POLYGON": _POLYGON,
    "MULTIPOINT": _list_pattern(f"(?:{_POINT}|{_POSITION})"),
    "MULTILINESTRING": _list_pattern(_LINE),
    "MULTIPOLYGON": _list_pattern(_POLYGON),
}
_GEOMETRY_TYPES = [*_BODY_PATTERNS, "GEOMETRYCOLLECTION"]
_MEMBER = (
    r"\s*(?:"
    + "|".join(rf"{kind}\s*Z?{body}" for kind, body in _BODY_PATTERNS.items())
    + ")"
)
_COLLECTION = rf"GEOMETRYCOLLECTION\s*Z?{_list_pattern(_MEMBER)}"
_EMPTY = rf"(?:{'|'.join(_GEOMETRY_TYPES)})\s*Z?\s+EMPTY"
_GEOMETRY = rf"\A(?:{_MEMBER}|{_COLLECTION}|{_EMPTY})\z".replace(r"\s", "[[:space:]]")

_POSITION_TRIM_CHARS = string.ascii_uppercase + string.whitespace + "()"


def parse_geometries(texts: pa.Array) -> pa.Array:
    """Parse each WKT string into a struct of ``kind``, ``box`` and ``parts``, or null if it is invalid.

    A part has a ``dimension`` and ``paths``. For dimension 2 the part is a polygon, shell first. For
    dimension 1 every path is a line, and for dimension 0 every position is a point.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_upper(texts.fill_null("")))
    is_valid = _to_numpy_mask(pc.match_substring_regex(texts, _GEOMETRY))
    is_nonempty = is_valid & ~_to_numpy_mask(pc.ends_with(texts, "EMPTY"))
    parsed, has_valid_coords = _parse_positions(
        pc.split_pattern(texts.filter(is_nonempty), ",")
    )
    is_valid[is_nonempty] = has_valid_coords
    box, parts = parsed.take(
        pa.array(np.cumsum(is_nonempty) - 1, mask=~is_nonempty)
    ).flatten()
    kind_indices = sum(
        i * _to_numpy_mask(pc.starts_with(texts, kind))
        for i, kind in enumerate(_GEOMETRY_TYPES)
    )
    return pa.StructArray.from_arrays(
        [pa.array(_GEOMETRY_TYPES).take(kind_indices), box, parts],
        names=["kind", "box", "parts"],
        mask=pa.array(~is_valid),
    )


def read_envelopes(texts: pa.Array) -> pa.Array:
    """Parse WKT like ``parse_geometries``, returning only ``kind`` and ``box``."""
    kind, box, _ = parse_geometries(texts).flatten()
    return to_struct_array(kind=kind, box=box)


def read_pieces(texts: pa.Array) -> pa.Array:
    """Return the ``read_envelopes`` fields plus the subdivided ``pieces`` of all rings."""
    kind, box, parts = parse_geometries(texts).flatten()
    return to_struct_array(
        kind=kind, box=box, pieces=subdivide(_extract_polygons(parts))
    )


def read_polygons(texts: pa.Array) -> pa.Array:
    """Return the ``read_envelopes`` fields plus all ``polygons``."""
    kind, box, parts = parse_geometries(texts).flatten()
    return to_struct_array(kind=kind, box=box, polygons=_extract_polygons(parts))


def read_and_inspect(texts: pa.Array) -> pa.Array:
    """Return the ``read_polygons`` fields plus the validation error (``flaw``) and area (``size``)."""
    kind, box, polygons = read_polygons(texts).flatten()
    errors, total_areas = validate_areas(polygons)
    return to_struct_array(
        kind=kind, box=box, polygons=polygons, flaw=errors, size=total_areas
    )


def _extract_polygons(parts: pa.ListArray) -> pa.ListArray:
    dimension, paths = parts.flatten().flatten()
    is_polygon = dimension.to_numpy() == 2
    return to_list_array(
        paths.filter(is_polygon), lengths_to_offsets(is_polygon)[list_offsets(parts)]
    )


def _parse_positions(token_lists: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return each well-formed geometry's box and parts, and whether it has finite coordinates and closed rings."""
    tokens = token_lists.flatten()
    geometry_offsets = list_offsets(token_lists)
    coords = pc.ascii_split_whitespace(pc.ascii_trim(tokens, _POSITION_TRIM_CHARS))
    x, y = (
        pc.list_element(coords, axis).cast(pa.float64()).to_numpy() for axis in (0, 1)
    )

    paren_counts = pc.count_substring(tokens, "(").to_numpy()
    path_offsets = np.append(np.flatnonzero(paren_counts), len(tokens))
    first = path_offsets[:-1]
    last = path_offsets[1:] - 1
    first_tokens = tokens.take(first)
    has_keyword = np.stack(
        [
            _to_numpy_mask(pc.match_substring(first_tokens, kind))
            for kind in _GEOMETRY_TYPES[:3]
        ]
    )
    starts_member = has_keyword.any(axis=0)
    dimension = has_keyword[:, starts_member].argmax(axis=0)[
        np.cumsum(starts_member) - 1
    ]
    starts_part = starts_member | (paren_counts[first] > 1)
    part_offsets = np.append(np.flatnonzero(starts_part), len(first))

    is_valid = np.isfinite(x) & np.isfinite(y)
    is_valid[first] &= (dimension < 2) | ((x[first] == x[last]) & (y[first] == y[last]))
    box = {
        prefix + axis: ufunc.reduceat(values, geometry_offsets[:-1])
        for axis, values in [("x", x), ("y", y)]
        for prefix, ufunc in [("min", np.minimum), ("max", np.maximum)]
    }
    all_parts = to_struct_array(
        dimension=dimension[starts_part].astype(np.int32),
        paths=to_list_array(
            to_struct_array(
                xs=to_list_array(x, path_offsets), ys=to_list_array(y, path_offsets)
            ),
            part_offsets,
        ),
    )
    geometry_parts = to_list_array(
        all_parts, np.searchsorted(path_offsets[part_offsets], geometry_offsets)
    )
    return to_struct_array(
        box=to_struct_array(**box), parts=geometry_parts
    ), np.minimum.reduceat(is_valid, geometry_offsets[:-1])


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False, writable=True)
