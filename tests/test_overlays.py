import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows_equal, collect_rows
from tests.model import made_up
from tests.model.book import boxes, group_by
from tests.model.geometry import Box, overlay_area, polygon, read, shoelace_area
from tests.model.graph import find_adjacent_groups, find_adjacent_pairs
from tests.outlines import assert_valid_outline
from zonetag.operators.lookup import BROADCAST_SETTING
from zonetag.plans import overlays


def filter_valid_areas(rows):
    return [row for row in rows if row.is_area and not row.shape.flaw]


def make_tile(x, y):
    return polygon([Box(1000 * x, 1000 * (x + 1), 1000 * y, 1000 * (y + 1)).ring])


def test_boundary_overlap_pairs(spark, book):
    assert_rows_equal(
        overlays.boundary_overlap_pairs(spark, book.folder),
        [
            (a.boundary_id, b.boundary_id, a.label == b.label)
            for a, b in find_adjacent_pairs(book.areas)
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "100000000"])
def test_duplicate_complex_polygons_are_paired_once_without_skew(
    spark, tmp_path, settings, broadcast_bytes
):
    settings({BROADCAST_SETTING: broadcast_bytes})
    wkt = made_up.polygon(
        *(
            (900 * math.cos(angle), 900 * math.sin(angle))
            for angle in np.arange(1000) / 160
        )
    )
    rows = [
        {"boundary_id": i, "risk_label": f"{i % 2}", "wkt": wkt} for i in range(800)
    ]
    pairs_df = overlays.boundary_overlap_pairs(
        spark, made_up.write_tables(tmp_path, {"boundaries": rows})
    )
    assert_rows_equal(
        pairs_df,
        [(a, b, a % 2 == b % 2) for a, b in itertools.combinations(range(800), 2)],
    )
    partition_counts = pairs_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 319_600 / 3


def test_clip_boundaries_to_tiles(spark, book):
    shapes = {area.boundary_id: area.shape for area in filter_valid_areas(book.areas)}
    expected = []
    for boundary_id, shape in shapes.items():
        left, right, bottom, top = (math.floor(bound / 1000) for bound in shape.box)
        for x, y in itertools.product(range(left, right + 1), range(bottom, top + 1)):
            if (
                size := overlay_area(
                    [shape, make_tile(x, y)], np.logical_and, make_tile(x, y).box
                )
            ) > 0.1:
                expected.append((boundary_id, x, y, size))
    pieces = collect_rows(overlays.clip_boundaries_to_tiles(spark, book.folder))
    assert_rows_equal([piece[:4] for piece in pieces], expected, near=1e-4)
    for boundary_id, x, y, _, wkt in pieces:
        areas = [read(wkt), shapes[boundary_id], make_tile(x, y)]
        assert make_tile(x, y).box.grown(1e-6).covers(read(wkt).box)
        assert (
            overlay_area(
                areas, lambda piece, a, b: piece != (a & b), make_tile(x, y).box
            )
            < 1e-4
        )


def test_district_risk_overlay(spark, book):
    areas = filter_valid_areas(book.areas)
    expected = []
    envelopes = boxes(areas)
    for district in filter_valid_areas(book.districts):
        for area in (areas[i] for i in np.flatnonzero(envelopes.meets(district.box))):
            size = overlay_area(
                [district.shape, area.shape], np.logical_and, district.box
            )
            if size > 0.1:
                share = size / shoelace_area(district.shape)
                expected.append(
                    (district.district_id, area.boundary_id, area.label, size, share)
                )
    assert_rows_equal(
        overlays.district_risk_overlay(spark, book.folder), expected, near=1e-5
    )


def test_dissolve_by_label(spark, book):
    label_groups = group_by(
        filter_valid_areas(book.areas), lambda area: area.label
    ).values()
    groups = {
        group[0].boundary_id: group
        for areas in label_groups
        for group in find_adjacent_groups(areas)
    }
    dissolved = collect_rows(overlays.dissolve_by_label(spark, book.folder))
    assert_rows_equal(
        [row[:3] for row in dissolved],
        [(k, g[0].label, len(g)) for k, g in groups.items()],
    )
    for group_id, _, _, size, wkt in dissolved:
        assert_valid_outline(wkt, size, [area.shape for area in groups[group_id]])
