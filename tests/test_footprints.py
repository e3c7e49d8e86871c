"""Tests for the share of each footprint's area covered by each label, on the input tables and synthetic shapes."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.model import made_up
from tests.model.book import ReferenceDataset, boxes, group_by
from tests.model.geometry import overlay_area
from tests.model.made_up import point, square
from tests.outlines import to_multipolygon
from zonetag.plans.overlays import footprint_share_by_label


def write_footprint_tables(folder, footprints, boundaries):
    return made_up.write_tables(
        folder,
        {
            "pois": [{"poi_id": poi_id, "wkt": wkt} for poi_id, wkt in footprints],
            "boundaries": [
                {"boundary_id": i, "risk_label": label, "wkt": wkt}
                for i, (label, wkt) in enumerate(boundaries)
            ],
        },
    )


def expected_overlap_shares(dataset):
    envelopes = boxes(dataset.areas)
    for poi in (poi for poi in dataset.pois if poi.is_area):
        candidates = [
            dataset.areas[i] for i in np.flatnonzero(envelopes.meets(poi.box))
        ]
        layers = [
            (label, areas, np.logical_and)
            for label, areas in group_by(candidates, lambda a: a.label).items()
        ]
        total_area = overlay_area([poi.shape], lambda subject: subject)
        is_contained = any(a.shape.contains(poi.shape) for a in candidates)
        for label, areas, predicate in [
            *layers,
            (None, candidates, lambda subject, clip: subject & ~clip),
        ]:
            if (
                area_m2 := overlay_area(
                    [poi.shape, to_multipolygon([a.shape for a in areas])],
                    predicate,
                    poi.box,
                )
            ) > 0.1:
                yield poi.poi_id, label, area_m2, area_m2 / total_area, bool(
                    is_contained
                )


def test_footprint_share_by_label(spark, book):
    assert_rows_equal(
        footprint_share_by_label(spark, book.folder),
        expected_overlap_shares(book),
        near=1e-5,
    )


@pytest.mark.parametrize(("origin", "step"), [(0, 7), (-250_000.37, 10.01)])
def test_shares_with_degenerate_footprints_and_boundaries(
    spark, tmp_path, origin, step
):
    rng = random.Random(4)
    wkts = [
        made_up.random_degenerate_area(rng, origin + 5 * step * rng.randrange(30), step)
        for _ in range(180)
    ]
    boundaries = [(rng.choice(["High", "Low", "", None]), wkt) for wkt in wkts[55:]]
    dataset = ReferenceDataset(
        write_footprint_tables(tmp_path, enumerate(wkts[:60]), boundaries)
    )
    assert_rows_equal(
        footprint_share_by_label(spark, dataset.folder),
        expected_overlap_shares(dataset),
        near=1e-5,
    )


def test_shares_match_known_values(spark, tmp_path):
    square_with_hole = "POLYGON ((100 0, 130 0, 130 30, 100 30, 100 0), (110 10, 120 10, 120 20, 110 20, 110 10))"
    boundaries = [
        ("High", square(0, 0, 10)),
        ("High", square(0, 0, 10)),
        ("High", square(5, 0, 10)),
    ]
    boundaries += [
        ("Low", square(12, 0, 10)),
        (None, square_with_hole),
        ("Low", square(1e20, 0, 1e20)),
    ]
    footprints = [
        (1, square(4, 0, 10)),
        (1, square(4, 0, 10)),
        (2, square(4, 0, 10)),
        (3, square(0, 0, 2)),
    ]
    footprints += [
        (4, square(105, 5, 20)),
        (5, square(500, 0, 3)),
        (6, point(1, 1)),
        (7, square(1, 1, 0.2)),
    ]
    assert_rows_equal(
        footprint_share_by_label(
            spark, write_footprint_tables(tmp_path, footprints, boundaries)
        ),
        [
            *(
                (poi_id, *share, False)
                for poi_id in (1, 2)
                for share in [("High", 100.0, 1.0), ("Low", 20.0, 0.2)]
            ),
            (3, "High", 4.0, 1.0, True),
            (4, "", 300.0, 0.75, False),
            (4, None, 100.0, 0.25, False),
            (5, None, 9.0, 1.0, False),
        ],
        near=1e-9,
    )
