"""Tests for polygon dissolve and repair on synthetic geometries that cross, touch and coincide."""

import random

import pytest

from tests.compare import collect_rows
from tests.model import made_up
from tests.model.geometry import read
from tests.model.made_up import square
from tests.outlines import assert_valid_outline
from zonetag.functions.wkt import polygons_to_wkt
from zonetag.operators import outlines
from zonetag.operators.geometry import parse_areas, parse_valid_areas
from zonetag.operators.outlines import dissolve_groups, repair_polygons


def repair_wkt(spark, wkts):
    areas_df = parse_areas(
        spark.createDataFrame(list(enumerate(wkts)), "no bigint, wkt string")
    )
    rows = sorted(
        collect_rows(
            repair_polygons(areas_df, "no").selectExpr(
                "no", polygons_to_wkt("polygons"), "size"
            )
        )
    )
    assert [area_id for area_id, _, _ in rows] == list(range(len(wkts)))
    return [row[1:] for row in rows]


def dissolve_wkt(spark, wkts):
    areas_df = parse_valid_areas(
        spark.createDataFrame([(1, wkt) for wkt in wkts], "group_id bigint, wkt string")
    )
    ((wkt, size),) = collect_rows(
        dissolve_groups(areas_df).selectExpr(polygons_to_wkt("polygons"), "size")
    )
    assert_valid_outline(wkt, size, [read(input_wkt) for input_wkt in wkts])
    return read(wkt)


@pytest.mark.parametrize(("origin", "step"), [(0, 1), (-250_000.37, 10.01)])
def test_repair_handles_degenerate_polygons_on_small_grid(spark, origin, step):
    rng = random.Random(0)
    wkts = [made_up.random_degenerate_area(rng, origin, step) for _ in range(300)]
    for input_wkt, (wkt, size) in zip(wkts, repair_wkt(spark, wkts)):
        assert_valid_outline(wkt, size, [read(input_wkt)])
        assert all(
            len(set(ring)) == len(ring) - 1
            for rings in read(wkt).polygons
            for ring in rings
        )


def test_repair_handles_long_self_intersecting_ring(spark, no_broadcast):
    rng, vertices = random.Random(1), [(0, 0)]
    for _ in range(400):
        vertices.append(
            (vertices[-1][0] + rng.randint(-2, 2), vertices[-1][1] + rng.randint(-2, 2))
        )
    ((wkt, size),) = repair_wkt(spark, [made_up.polygon(*vertices)])
    assert_valid_outline(wkt, size, [read(made_up.polygon(*vertices))])


def test_repair_is_independent_of_edge_linking_tile_size(spark, monkeypatch):
    rng = random.Random(2)
    wkts = [
        made_up.polygon(*((rng.randrange(9), rng.randrange(9)) for _ in range(12)))
        for _ in range(40)
    ]
    single_tile_result = repair_wkt(spark, wkts)
    monkeypatch.setattr(outlines, "_RUNS_PER_TILE", 0.1)
    assert repair_wkt(spark, wkts) == single_tile_result


def test_repair_handles_very_large_coordinates(spark):
    ((_, size),) = repair_wkt(
        spark, [made_up.polygon((0, 0), (2e20, 2e20), (2e20, 0), (0, 2e20))]
    )
    assert size == pytest.approx(2e40)


def test_dissolve_removes_shared_edges_and_assigns_holes_to_shells(spark, no_broadcast):
    def make_border_squares(low, high):
        indices = range(low, high + 1)
        return [
            square(10 * x, 10 * y, 10)
            for x in indices
            for y in indices
            if {x, y} & {low, high}
        ]

    dissolved = dissolve_wkt(
        spark,
        [*make_border_squares(0, 6), *make_border_squares(2, 4), square(70, 70, 10)],
    )
    assert [[min(ring) for ring in rings] for rings in dissolved.polygons] == [
        [(0, 0), (10, 10)],
        [(20, 20), (30, 30)],
        [(70, 70)],
    ]


def test_dissolve_handles_chain_of_overlapping_triangles(spark):
    dissolve_wkt(
        spark,
        [
            f"POLYGON (({x} 0, {x + 7} {x % 3}, {x + 1} 7, {x} 0))"
            for x in range(0, 28, 4)
        ],
    )
