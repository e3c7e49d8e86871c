import itertools
import math

import numpy as np

from tests.compare import assert_rows_equal, collect_rows
from tests.model.book import group_by
from tests.model.geometry import Geometry, read, shoelace_area
from tests.outlines import assert_valid_outline
from zonetag.plans import map_quality


def test_boundary_vertices(spark, book):
    assert_rows_equal(
        map_quality.boundary_vertices(spark, book.folder),
        [
            (area.boundary_id, polygon_no, ring_no, vertex_no, *vertex)
            for area in book.areas
            for polygon_no, rings in enumerate(area.shape.polygons)
            for ring_no, ring in enumerate(rings)
            for vertex_no, vertex in enumerate(ring)
        ],
    )


def test_boundary_measures(spark, book):
    expected = []
    for area in book.areas:
        shape = area.shape
        counts = (
            len(shape.polygons),
            len(shape.rings) - len(shape.polygons),
            len(shape.positions),
        )
        perimeter = sum(math.dist(edge[:2], edge[2:]) for edge in shape.edges)
        expected.append((area.boundary_id, *counts, perimeter, shoelace_area(shape)))
    assert_rows_equal(
        map_quality.boundary_measures(spark, book.folder), expected, near=1e-6
    )


def test_boundary_validity(spark, book):
    def classify_validity(row):
        if row.is_area:
            return row.shape.flaw or "simple"
        return "not_area" if row.box else "empty" if row.shape else "unreadable"

    expected = [(row.boundary_id, classify_validity(row)) for row in book.boundaries]
    assert_rows_equal(map_quality.boundary_validity(spark, book.folder), expected)


def test_repair_boundaries(spark, book):
    invalid_shapes = {
        area.boundary_id: area.shape for area in book.areas if area.shape.flaw
    }
    repaired = collect_rows(map_quality.repair_boundaries(spark, book.folder))
    assert sorted(boundary_id for boundary_id, _, _ in repaired) == list(invalid_shapes)
    for boundary_id, size, wkt in repaired:
        assert_valid_outline(wkt, size, [invalid_shapes[boundary_id]])


def test_duplicate_boundaries(spark, book):
    def get_dedup_key(area):
        return area.kind, *(tuple(map(tuple, rings)) for rings in area.shape.polygons)

    assert_rows_equal(
        map_quality.duplicate_boundaries(spark, book.folder),
        [
            (
                area.boundary_id,
                duplicates[0].boundary_id,
                len(duplicates),
                len({row.label for row in duplicates}) > 1,
            )
            for duplicates in group_by(book.areas, get_dedup_key).values()
            if len(duplicates) > 1
            for area in duplicates
        ],
    )


def chord_distances(path):
    """Return the distance from each interior vertex of a path to the segment joining its endpoints."""
    chord = Geometry("LINESTRING", lines=[[path[0], path[-1]]])
    return chord.ring_distance(*np.array(path).T)[1:-1]


def count_simplified_edges(path):
    if len(path) < 3 or chord_distances(path).max() <= 10:
        return 1
    farthest = chord_distances(path).argmax() + 1
    return count_simplified_edges(path[: farthest + 1]) + count_simplified_edges(
        path[farthest:]
    )


def test_simplify_boundaries(spark, book):
    shapes = {area.boundary_id: area.shape for area in book.areas}
    result = collect_rows(map_quality.simplify_boundaries(spark, book.folder))
    assert sorted(row[0] for row in result) == list(shapes)
    for boundary_id, vertices_before, vertices_after, wkt in result:
        original = shapes[boundary_id]
        simplified = read(wkt)
        assert (vertices_before, vertices_after) == (
            len(original.positions),
            len(simplified.positions),
        )
        assert list(map(len, simplified.polygons)) == list(map(len, original.polygons))
        for ring, simplified_ring in zip(original.rings, simplified.rings):
            assert simplified_ring[0] == ring[0]
            retained_indices = [0]
            for vertex in simplified_ring[1:-1]:
                retained_indices.append(
                    ring.index(vertex, retained_indices[-1] + 1, -1)
                )
            for start, end in itertools.pairwise([*retained_indices, len(ring) - 1]):
                assert (chord_distances(ring[start : end + 1]) <= 10).all()
    rings = [ring for shape in shapes.values() for ring in shape.rings]
    assert sum(row[2] for row in result) <= 1.02 * sum(
        max(count_simplified_edges(r) + 1, 4) for r in rings
    )
