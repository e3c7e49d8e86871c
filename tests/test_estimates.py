import bisect
import statistics

import numpy as np
import pytest

from tests.compare import assert_approx_quantile, assert_rows_equal, collect_rows
from tests.model import made_up
from tests.model.book import Row, find_containing_areas, coordinates, first, group_by
from tests.model.made_up import square
from zonetag.plans import estimates


def test_approx_tag_points(spark, book):
    result = collect_rows(estimates.approx_tag_points(spark, book.folder))
    labels = dict(result)
    assert sorted(poi_id for poi_id, _ in result) == [poi.poi_id for poi in book.points]
    for pois in group_by(book.points, lambda poi: poi.xy).values():
        assert len({labels[poi.poi_id] for poi in pois}) == 1

    # A pixel takes the tag of its centre, or of a slightly offset point if the centre lies on a ring.
    offsets = [(0, 0), (1e-2, 1e-6), (1e-2, -1e-6), (-1e-2, 1e-6), (-1e-2, -1e-6)]
    probes_by_poi = {}
    for poi in book.points:
        if labels[poi.poi_id] != book.tag(poi):
            probe_coords = (
                np.floor(np.array(poi.xy) / estimates.PIXEL_SIZE) + 0.5
            ) * estimates.PIXEL_SIZE + offsets
            assert np.hypot(*(probe_coords - poi.xy).T).max() <= 30
            probes_by_poi[poi] = [Row(wkt=made_up.point(x, y)) for x, y in probe_coords]
    containing_areas = find_containing_areas(
        [row for rows in probes_by_poi.values() for row in rows], book.areas
    )
    for poi, rows in probes_by_poi.items():
        assert labels[poi.poi_id] in {
            first(containing_areas[row]).label for row in rows
        }


def test_approx_accounts_per_cell(spark, book):
    pois_by_cell = group_by(book.point_rows, book.home_cell) | {-1: book.point_rows}
    result = collect_rows(estimates.approx_accounts_per_cell(spark, book.folder))
    assert_rows_equal(
        [row[:2] for row in result],
        [(cell, len(pois)) for cell, pois in pois_by_cell.items()],
    )
    for cell, _, estimate in result:
        accounts = {poi.account_id for poi in pois_by_cell[cell]} - {None}
        assert estimate == pytest.approx(
            len(accounts), rel=0.05, abs=2 if accounts else 0
        )


def test_approx_value_quantiles(spark, book):
    pois_by_tag = group_by(
        [poi for poi in book.points if poi.insured_value is not None], book.tag
    )
    result = collect_rows(estimates.approx_value_quantiles(spark, book.folder))
    assert_rows_equal(
        [row[:2] for row in result],
        [(tag, len(pois)) for tag, pois in pois_by_tag.items()],
    )
    for tag, _, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(
                value, sorted(poi.value for poi in pois_by_tag[tag]), probability, 0.005
            )


def test_estimate_join_size(spark, book):
    areas, (x, y) = [row for row in book.boundary_rows if row.is_area], coordinates(
        book.point_rows
    )
    candidate_count = sum(area.box.holds(x, y).sum() for area in areas)
    match_count = sum(map(len, find_containing_areas(book.point_rows, areas).values()))
    (estimate,) = collect_rows(estimates.estimate_join_size(spark, book.folder))
    assert estimate[:2] == (len(book.point_rows), len(areas))
    assert estimate[2:] == pytest.approx(
        (candidate_count, match_count), rel=0.1, abs=100
    )
    assert 0 <= estimate[3] <= estimate[2]


def test_sample_per_cell(spark, book):
    pois_by_cell = group_by(book.points, book.home_cell)
    sample = estimates.sample_per_cell(spark, book.folder).collect()
    assert_rows_equal(
        [
            (row.cell_id, row.pick_no, row.cell_pois, row.sample_weight)
            for row in sample
        ],
        [
            (cell, i + 1, len(pois), len(pois) / min(len(pois), 20))
            for cell, pois in pois_by_cell.items()
            for i in range(min(len(pois), 20))
        ],
    )
    ids_by_cell = {
        cell: [poi.poi_id for poi in pois] for cell, pois in pois_by_cell.items()
    }
    assert len(
        {row.poi_id for row in sample if row.poi_id in ids_by_cell[row.cell_id]}
    ) == len(sample)
    assert_rows_equal(estimates.sample_per_cell(spark, book.folder), sample)


def test_sample_is_not_biased_by_poi_id(spark, large_book):
    pois_by_cell = group_by(large_book.points, large_book.home_cell)
    ids_by_cell = {
        cell: [poi.poi_id for poi in pois] for cell, pois in pois_by_cell.items()
    }
    sample = estimates.sample_per_cell(spark, large_book.folder).collect()
    assert len(sample) >= 500
    relative_ranks = [
        (bisect.bisect(ids_by_cell[row.cell_id], row.poi_id) - 0.5) / row.cell_pois
        for row in sample
    ]
    assert statistics.mean(relative_ranks) == pytest.approx(0.5, abs=0.06)


@pytest.mark.parametrize("width", [160_000, 170_000])
@pytest.mark.parametrize("start", [15, 20])
def test_lookup_tag_is_independent_of_boundary_size(spark, tmp_path, start, width):
    rows = [
        (
            boundary_id,
            label,
            made_up.polygon((left, -500), (right, -500), (right, 500), (left, 500)),
        )
        for boundary_id, label, left, right in [
            (1, "High", start, width),
            (2, "Low", -500, 18),
        ]
    ]
    estimates.write_tag_lookup(
        spark.createDataFrame(rows, ["boundary_id", "risk_label", "wkt"]), str(tmp_path)
    )
    tagged_df = estimates.tag_from_lookup(
        spark.sql("SELECT 1L AS poi_id, 5D AS x, 20D AS y"), str(tmp_path)
    )
    assert_rows_equal(tagged_df, [(1, 5, 20, "High")])


def test_lookup_preserves_priority_of_oversized_boundaries(spark, tmp_path):
    wkts = [square(0, 0, 500), square(-1e6, -1e6, 2e6), square(900, 0, 500)]
    rows = list(zip([1, 2, 3], ["near", "vast", "late"], wkts))
    boundaries_df = spark.createDataFrame(
        rows, ["boundary_id", "risk_label", "wkt"]
    ).coalesce(1)
    estimates.write_tag_lookup(boundaries_df, str(tmp_path))
    points_df = spark.sql(
        "VALUES (1L, 99D, 99D), (2L, 999D, 99D), (3L, 3e6, 0D) AS points(poi_id, x, y)"
    )
    tagged_df = estimates.tag_from_lookup(points_df, str(tmp_path)).select(
        "poi_id", "risk_label"
    )
    assert_rows_equal(tagged_df, [(1, "near"), (2, "vast"), (3, "")])
