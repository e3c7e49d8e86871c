"""Tests for the tag quality reports, against hand-computed results on a small dataset and a brute-force model."""

import itertools
import math
import statistics

import pytest

from tests.compare import assert_rows_equal
from tests.model import made_up
from tests.model.book import group_by
from tests.model.made_up import point, square
from zonetag.plans import tag_quality

# Columns: poi_id, account_id, insured_value, wkt, had_loss. Location 1 is duplicated.
LOCATIONS = [
    (1, 10, 100, point(5, 5), True),
    (1, 10, 100, point(5, 5), True),
    (2, 20, None, point(5, 5), False),
    (3, 30, 7, point(5, 5), None),
    (4, 10, 1, point(15, 5), False),
    (5, 10, 2, point(15, 5), False),
    (6, None, 4, point(15, 5), True),
    (7, 20, 8, point(15, 5), False),
    (8, 20, 50, point(99, 99), None),
    (9, 20, 60, square(1, 1, 2), True),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    columns = ("poi_id", "account_id", "insured_value", "wkt")
    return made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        {
            "pois": [dict(zip(columns, row)) for row in LOCATIONS],
            "poi_losses": [
                {"poi_id": row[0], "had_loss": row[4]} for row in LOCATIONS[1:]
            ],
            "boundaries": [
                {"boundary_id": 1, "risk_label": "High", "wkt": square(0, 0, 10)}
            ],
            "districts": [
                {"district_id": 1, "district_name": "Town", "wkt": square(0, 0, 20)}
            ],
            "risk_classes": [{"risk_label": "High", "severity": 4}],
        },
    )


def test_stacked_positions_require_three_non_null_accounts(spark, folder):
    assert_rows_equal(
        tag_quality.stacked_positions(spark, folder), [(5, 5, 3, 3, 107, 1, "High")]
    )


def test_map_coverage_by_district(spark, folder):
    expected = [(1, "Town", 7, 4, 122, 15), (None, "", 1, 1, 50, 50)]
    assert_rows_equal(tag_quality.map_coverage_by_district(spark, folder), expected)


def test_loss_share_by_label(spark, folder):
    assert_rows_equal(
        tag_quality.loss_share_by_label(spark, folder),
        [("High", 2, 1, 4, 0.5), ("", 4, 1, None, 0.25)],
    )


def test_hot_spots_aggregate_only_adjacent_tiles(spark, folder):
    assert_rows_equal(
        tag_quality.loss_hot_spots(spark, folder, side=5),
        [(1, 1, 2, 1, 1.0, 0.0), (3, 1, 4, 1, 1.0, 0.0)],
    )
    assert_rows_equal(
        tag_quality.loss_hot_spots(spark, folder, side=10),
        [(0, 0, 6, 2, 2.0, 0.0), (1, 0, 6, 2, 2.0, 0.0)],
    )


def test_hot_spot_z_score_is_null_for_zero_variance(spark, tmp_path):
    tables = {
        "pois": [{"poi_id": 1, "wkt": point(-1, 0)}],
        "poi_losses": [{"poi_id": 1, "had_loss": True}],
    }
    assert_rows_equal(
        tag_quality.loss_hot_spots(spark, made_up.write_tables(tmp_path, tables)),
        [(-1, 0, 1, 1, 1.0, None)],
    )


def test_loss_hot_spots(spark, book):
    had_loss = {
        row.poi_id: row.had_loss
        for row in book.rows("poi_losses")
        if row.had_loss is not None
    }
    observed = [poi for poi in book.points if poi.poi_id in had_loss]
    loss_rates = {
        tag: statistics.fmean(had_loss[p.poi_id] for p in pois)
        for tag, pois in group_by(observed, book.tag).items()
    }
    tiles = group_by(
        observed, lambda poi: tuple(math.floor(value / 1000) for value in poi.xy)
    )
    expected = []
    for x, y in tiles:
        neighbours = [
            poi
            for tile in itertools.product((x - 1, x, x + 1), (y - 1, y, y + 1))
            for poi in tiles.get(tile, [])
        ]
        losses, probs = sum(had_loss[poi.poi_id] for poi in neighbours), [
            loss_rates[book.tag(poi)] for poi in neighbours
        ]
        stddev = math.sqrt(sum(p * (1 - p) for p in probs))
        z_score = (losses - sum(probs)) / stddev if stddev else None
        expected.append((x, y, len(neighbours), losses, sum(probs), z_score))
    assert_rows_equal(
        tag_quality.loss_hot_spots(spark, book.folder), expected, near=1e-7
    )
