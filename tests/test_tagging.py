import numpy as np

from tests.compare import assert_rows_equal
from tests.model.book import find_containing_areas, boxes, coordinates, first
from tests.model.geometry import INSIDE, PLACEMENTS
from zonetag.plans import tagging


def test_tag_points(spark, book):
    areas_by_poi = find_containing_areas(book.poi_rows, book.areas)
    assert_rows_equal(
        tagging.tag_points(spark, book.folder),
        [
            (
                poi.poi_id,
                poi.is_point,
                first(areas_by_poi[poi]).boundary_id,
                first(areas_by_poi[poi]).label,
            )
            for poi in book.poi_rows
        ],
    )


def test_tag_points_all_matches(spark, book):
    assert_rows_equal(
        tagging.tag_points_all_matches(spark, book.folder),
        [
            (poi.poi_id, area.boundary_id, area.label, len(book.around[poi]))
            for poi in book.points
            for area in book.around[poi]
        ],
    )


def test_tag_worst_risk(spark, book):
    expected = []
    for poi in book.points:
        most_severe = first(
            sorted(book.around[poi], key=lambda area: -(book.severity(area) or 0))
        )
        expected.append(
            (
                poi.poi_id,
                most_severe.boundary_id,
                most_severe.label,
                book.severity(most_severe),
            )
        )
    assert_rows_equal(tagging.tag_worst_risk(spark, book.folder), expected)


def test_tag_two_layers(spark, book):
    districts_by_poi = find_containing_areas(book.points, book.districts)
    expected = []
    for poi in book.points:
        area = first(book.around[poi])
        district = first(districts_by_poi[poi])
        district_name = district.district_name or ""
        expected.append(
            (
                poi.poi_id,
                area.boundary_id,
                area.label,
                district.district_id,
                district_name,
            )
        )
    assert_rows_equal(tagging.tag_two_layers(spark, book.folder), expected)


def test_tag_shapes(spark, book):
    envelopes, expected = boxes(book.areas), []
    for poi in book.pois:
        if poi.box and not poi.is_point:
            candidates = (
                book.areas[i] for i in np.flatnonzero(envelopes.covers(poi.box))
            )
            area = first(area for area in candidates if area.shape.contains(poi.shape))
            expected.append((poi.poi_id, poi.kind, area.boundary_id, area.label))
    assert_rows_equal(tagging.tag_shapes(spark, book.folder), expected)


def test_conflicting_tags(spark, book):
    labels_by_poi = {
        poi: sorted({area.label for area in book.around[poi]}) for poi in book.points
    }
    assert_rows_equal(
        tagging.conflicting_tags(spark, book.folder),
        [
            (poi.poi_id, len(book.around[poi]), len(labels), "|".join(labels))
            for poi, labels in labels_by_poi.items()
            if len(labels) > 1
        ],
    )


def test_point_boundary_relation(spark, book):
    (x, y), expected = coordinates(book.points), []
    for area in book.areas:
        candidates = np.flatnonzero(area.box.holds(x, y))
        expected += [
            (
                book.points[i].poi_id,
                area.boundary_id,
                PLACEMENTS[placement],
                placement == INSIDE,
            )
            for i, placement in zip(
                candidates, area.shape.placement(x[candidates], y[candidates])
            )
        ]
    assert_rows_equal(tagging.point_boundary_relation(spark, book.folder), expected)


def test_envelope_candidate_pairs(spark, book):
    pois = [poi for poi in book.pois if poi.box]
    envelopes = boxes(pois)
    assert_rows_equal(
        tagging.envelope_candidate_pairs(spark, book.folder),
        [
            (pois[i].poi_id, boundary.boundary_id, boundary.box.covers(pois[i].box))
            for boundary in book.boundaries
            if boundary.box
            for i in np.flatnonzero(envelopes.meets(boundary.box))
        ],
    )


def test_tag_points_uses_broadcast_join_without_sort_aggregate_for_small_map(
    spark, tables
):
    plan = (
        tagging.tag_points(spark, tables.folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "SortAggregate" not in plan
