"""Assertion helpers for the polygon outlines that jobs write."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pytest

from tests.model.geometry import (
    Geometry,
    overlay_area,
    find_intersecting_edges,
    read,
    shoelace_area,
    sides,
)


def to_multipolygon(shapes: Sequence[Geometry]) -> Geometry:
    return Geometry(
        "MULTIPOLYGON", polygons=[p for shape in shapes for p in shape.polygons]
    )


def assert_valid_outline(
    wkt: str, area_m2: float, members: list[Geometry], excluded: Sequence[Geometry] = ()
) -> None:
    """Assert that ``wkt`` covers exactly ``members`` minus ``excluded``, with no crossing or overlapping edges."""
    outline = read(wkt)
    layers = [to_multipolygon(members), to_multipolygon(excluded)]
    assert outline.kind in ("POLYGON", "MULTIPOLYGON")
    assert area_m2 == pytest.approx(
        overlay_area(layers, lambda subject, clip: subject & ~clip, layers[0].box),
        abs=1e-3,
    )
    assert shoelace_area(outline) == pytest.approx(area_m2, abs=1e-3)
    extent = to_multipolygon([outline, *members]).box
    assert (
        overlay_area(
            [outline, *layers],
            lambda actual, subject, clip: actual != (subject & ~clip),
            extent,
        )
        < 1e-3
    )
    assert (outline.box is None) == (area_m2 == 0)

    edges = outline.edges[(outline.edges[:, :2] != outline.edges[:, 2:]).any(axis=1)]
    pairs = find_intersecting_edges(edges, edges)
    a, b = (edges[indices] for indices in pairs[pairs[:, 0] < pairs[:, 1]].T)
    direction = a[:, 2:] - a[:, :2]
    crossing = (np.prod(sides(a, b), axis=0) < -1e-6) & (
        np.prod(sides(b, a), axis=0) < -1e-6
    )
    projections = np.sort(
        [((b[:, k : k + 2] - a[:, :2]) * direction).sum(axis=1) for k in (0, 2)], axis=0
    )
    collinear = (sides(a, b) == 0).all(axis=0)
    overlapping = (
        collinear
        & (projections[1] > 0)
        & (projections[0] < (direction * direction).sum(axis=1))
    )
    assert not crossing.any() and not overlapping.any()
