"""Tests for risk map overlap removal, on the input tables and on synthetic shapes that cross, touch and coincide."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows, max_partition_fraction
from tests.model import made_up
from tests.model.book import ReferenceDataset, Row, find_containing_areas, boxes, first
from tests.model.geometry import overlay_area
from tests.model.made_up import square
from tests.outlines import assert_valid_outline, to_multipolygon
from zonetag.operators import lookup, outlines, stretches
from zonetag.operators.geometry import parse_areas
from zonetag.plans.overlays import flatten_risk_map


def write_boundaries(folder, wkts):
    rows = [
        {"boundary_id": i, "risk_label": "High", "wkt": wkt}
        for i, wkt in enumerate(wkts)
    ]
    return made_up.write_tables(folder, {"boundaries": rows})


def find_chain_pairs(spark, count, spacing):
    rows = [(1.0, square(i * spacing, i * spacing, 10)) for i in range(count)]
    areas_df = parse_areas(spark.createDataFrame(rows, "steps double, wkt string"))
    return stretches.join_runs_to_pieces(
        *stretches.build_runs_and_pieces(areas_df, ["steps"], ["steps"])
    )


def assert_flattened(rows, dataset):
    rows_by_id = {boundary_id: rest for boundary_id, *rest in rows}
    envelopes = boxes(dataset.areas)
    assert len(rows_by_id) == len(rows) and set(rows_by_id) <= {
        area.boundary_id for area in dataset.areas
    }
    for rank, area in enumerate(dataset.areas):
        lower_id_shapes = [
            dataset.areas[i].shape
            for i in np.flatnonzero(envelopes.meets(area.box)[:rank])
        ]
        if area.boundary_id in rows_by_id:
            label, area_m2, wkt = rows_by_id[area.boundary_id]
            assert label == area.label and area_m2 > 0.1
            assert_valid_outline(wkt, area_m2, [area.shape], lower_id_shapes)
        else:
            assert (
                overlay_area(
                    [area.shape, to_multipolygon(lower_id_shapes)],
                    lambda subject, clip: subject & ~clip,
                    area.box,
                )
                <= 0.1 + 1e-6
            )


def test_flatten_assigns_overlaps_to_lowest_id_and_preserves_poi_tags(spark, book):
    rows = collect_rows(flatten_risk_map(spark, book.folder))
    assert_flattened(rows, book)
    areas_by_poi = find_containing_areas(
        book.points, [Row(boundary_id=key, wkt=wkt) for key, _, _, wkt in rows]
    )
    for poi in book.points:
        if (
            len(areas_by_poi[poi]) > 1
            or first(areas_by_poi[poi]).boundary_id
            != first(book.around[poi]).boundary_id
        ):
            assert (
                min(
                    area.shape.ring_distance(*np.atleast_1d(*poi.xy))[0]
                    for area in book.areas
                )
                < 1e-3
            )


@pytest.mark.parametrize(("origin", "step"), [(0, 7), (-250_000.37, 10.01)])
def test_flatten_overlapping_degenerate_polygons(spark, tmp_path, origin, step):
    rng = random.Random(3)
    wkts = [
        made_up.random_degenerate_area(rng, origin + 5 * step * rng.randrange(40), step)
        for _ in range(160)
    ]
    dataset = ReferenceDataset(write_boundaries(tmp_path, wkts))
    assert_flattened(collect_rows(flatten_risk_map(spark, dataset.folder)), dataset)


def test_flatten_matches_known_areas_and_overwrites_output(spark, tmp_path):
    wkts = [
        square(2, 2, 2),
        square(0, 0, 10),
        square(0, 0, 10),
        square(5, 0, 10),
        square(5.005, 0, 10),
    ]
    # An outlier with very large coordinates must not reduce the precision of the other shapes.
    wkts += [square(1e20, 0, 2e20), square(2e20, 0, 2e20), square(14.5, 0, 1)]
    output_dir = str(tmp_path / "flat")
    spark.range(3).write.parquet(output_dir)
    flatten_risk_map(spark, write_boundaries(tmp_path, wkts), output_dir)
    expected = [(0, 4.0), (1, 96.0), (3, 50.0), (5, 4e40), (6, 2e40), (7, 0.495)]
    assert_rows_equal(
        spark.read.parquet(output_dir).select("boundary_id", "area_m2"),
        expected,
        near=1e-9,
    )


@pytest.mark.parametrize(
    ("count", "apart"), [(2000, 7), (300, 1)], ids=["long", "crowded"]
)
def test_split_edges_scales_partitions_with_pair_count(
    spark, monkeypatch, count, apart
):
    """Each chain of squares produces about 6,000 pairs, enough for 30 tasks."""
    monkeypatch.setattr(stretches, "_PAIRS_PER_TASK", 200)
    assert (
        max_partition_fraction(
            stretches.split_edges(find_chain_pairs(spark, count, apart), ground="true")
        )
        < 0.1
    )


def test_join_runs_to_pieces_scales_partitions_with_row_count(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(lookup, "_PAIRED_ROWS_PER_TASK", 200)
    pairs_df = find_chain_pairs(spark, 2000, 7)
    assert pairs_df.count() == 3 * 2000 - 2
    assert max_partition_fraction(pairs_df) < 0.1


def test_flatten_is_correct_across_many_small_partitions(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(stretches, "_PAIRS_PER_TASK", 10)
    monkeypatch.setattr(outlines, "_RUNS_PER_TASK", 3)
    dataset = ReferenceDataset(
        write_boundaries(tmp_path, [square(7 * i, 3 * i, 10) for i in range(90)])
    )
    flattened_df = flatten_risk_map(spark, dataset.folder)
    assert_flattened(collect_rows(flattened_df), dataset)
    assert len(flattened_df.inputFiles()) > 20
