"""Tests for the Arrow kernels against the brute-force reference model, on generated geometries. No Spark required."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.model import made_up
from tests.model.geometry import overlay_area, read, shoelace_area
from zonetag.kernels import subdivision
from zonetag.kernels.clipping import clip_batches
from zonetag.kernels.discs import disc_sums
from zonetag.kernels.distances import measure_pairs, rank_nearest_areas
from zonetag.kernels.lists import to_struct_array, list_parent_indices
from zonetag.kernels.probes import are_contained
from zonetag.kernels.wkt import (
    read_and_inspect,
    read_envelopes,
    read_pieces,
    read_polygons,
)

property_settings = settings(
    max_examples=60,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)


def listed(elements, min_size=1, max_size=2):
    lists = st.lists(elements, min_size=min_size, max_size=max_size)
    return lists.map(lambda parts: f"({', '.join(parts)})")


# Keep the coordinate range small so that most geometries cross, touch or overlap.
positions = st.tuples(st.integers(0, 6), st.integers(0, 6)).map(
    lambda xy: f"{xy[0]} {xy[1]}"
)
rings = st.lists(positions, min_size=3, max_size=6).map(
    lambda coords: f"({', '.join(coords + coords[:1])})"
)
areas = listed(listed(rings)).map("MULTIPOLYGON ".__add__)
shapes = st.one_of(
    listed(positions, 2, 4).map("LINESTRING ".__add__),
    listed(positions).map("MULTIPOINT ".__add__),
    listed(rings, 1, 1).map("POLYGON ".__add__),
)


def texts(values):
    return pa.array(values, pa.string())


def make_jagged_polygon(num_vertices, seed=0, x=0, y=0, roughness=0.1):
    rng = random.Random(seed)
    polar_coords = [
        (rng.uniform(1 - roughness, 1) * 100, i * math.tau / num_vertices)
        for i in range(num_vertices)
    ]
    return made_up.polygon(
        *(
            (x + round(r * math.cos(angle)), y + round(r * math.sin(angle)))
            for r, angle in polar_coords
        )
    )


def lattice(start, stop, step):
    return [
        values.ravel()
        for values in np.meshgrid(*[np.arange(start, stop, step, dtype=float)] * 2)
    ]


@pytest.mark.parametrize(
    "reader", [read_envelopes, read_pieces, read_polygons, read_and_inspect]
)
@pytest.mark.parametrize(
    "batch",
    [
        [],
        made_up.INVALID_WKT,
        made_up.EMPTY + made_up.EDGE_CASE_POINTS,
        made_up.OTHER_GEOMETRY_WKT,
    ],
    ids=["nothing", "unreadable", "points", "other kinds"],
)
def test_wkt_readers_match_reference_parser(reader, batch):
    for wkt, actual in zip(batch, reader(texts(batch)).to_pylist(), strict=True):
        shape = read(wkt)
        assert actual["kind"] == (shape and shape.kind)
        assert actual["box"] == (shape and shape.box and shape.box._asdict())


@property_settings
@given(st.one_of(areas, shapes), st.data())
def test_corrupted_wkt_envelopes_match_reference_parser(wkt, data):
    # Deliberately corrupt the WKT with single-character edits.
    edits = st.tuples(st.integers(0, len(wkt)), st.sampled_from(["", " ", *"(),.-eZ7"]))
    batch = [
        wkt[:i] + char + wkt[i + 1 :]
        for i, char in data.draw(st.lists(edits, min_size=9))
    ]
    expected = [shape and shape.box._asdict() for shape in map(read, batch)]
    assert read_envelopes(texts(batch)).field("box").to_pylist() == expected


@pytest.mark.parametrize("roughness", [0.02, 0.9])
def test_subdivision_preserves_containment_and_distance(roughness):
    wkt = make_jagged_polygon(700, roughness=roughness)
    _, boxes, xs, ys = read_pieces(texts([wkt])).field("pieces").flatten().flatten()
    assert len(xs) > 1 and len(xs.flatten()) < 7 * 700
    if roughness < 0.1:
        assert max(xs.value_lengths().to_pylist()) <= subdivision.EDGES_PER_PIECE + 1

    x, y = lattice(-104, 105, 4)
    point_idx, piece_idx = np.divmod(np.arange(len(x) * len(xs)), len(xs))
    measured = measure_pairs(
        x[point_idx],
        y[point_idx],
        piece_idx,
        *(col.take(piece_idx) for col in (boxes, xs, ys)),
    )
    distance, crossings = (
        np.reshape(values, (len(x), -1)) for values in measured.flatten()
    )
    placement = np.nan_to_num(crossings.sum(axis=1) % 2 * 2, nan=1)
    assert placement.tolist() == read(wkt).placement(x, y).tolist()
    assert distance.min(axis=1) == pytest.approx(read(wkt).ring_distance(x, y))


@property_settings
@given(st.lists(areas, max_size=12))
def test_validity_and_area_match_reference_model(batch):
    batch = batch + made_up.EDGE_CASE_AREAS[len(batch) :: 7]
    for wkt, actual in zip(batch, read_and_inspect(texts(batch)).to_pylist()):
        assert actual["flaw"] == read(wkt).flaw, wkt
        assert actual["flaw"] or actual["size"] == pytest.approx(
            shoelace_area(read(wkt))
        )


@property_settings
@given(st.lists(st.tuples(shapes, areas), min_size=8, max_size=16))
def test_containment_matches_reference_model(pairs):
    notched = "POLYGON ((0 0, 6 0, 6 6, 3 4, 0 6, 0 0), (1 1, 2 1, 2 2, 1 1))"
    pairs = pairs + [(shape, notched) for shape, _ in pairs] + [(notched, notched)]
    inner, outer = map(texts, zip(*pairs))
    results = are_contained(inner, read_pieces(outer).field("pieces")).to_pylist()
    for (shape, area), is_contained in zip(pairs, results):
        assert is_contained == read(area).contains(read(shape)), (shape, area)


def test_complex_polygon_contains_itself_but_not_shifted_copy():
    area = make_jagged_polygon(300)
    shifted = make_jagged_polygon(300, x=1)
    pieces = read_pieces(texts([area, area, None])).field("pieces")
    assert are_contained(texts([area, shifted, area]), pieces).to_pylist() == [
        True,
        False,
        False,
    ]


def test_clipped_piece_area_matches_tile_intersection():
    batch = [
        make_jagged_polygon(60, seed, roughness=0.7) for seed in range(4)
    ] + made_up.EDGE_CASE_AREAS[1:3]
    polygons = read_polygons(texts(batch)).field("polygons")
    record_batch = pa.record_batch({"no": range(len(batch)), "polygons": polygons})
    pieces = pa.Table.from_batches(
        clip_batches(iter([record_batch]), side=50.0)
    ).to_pylist()
    for piece in pieces:
        tile = made_up.square(50 * piece["tile_x"], 50 * piece["tile_y"], 50)
        expected_area = overlay_area(
            [read(batch[piece["no"]]), read(tile)], np.logical_and
        )
        assert piece["size"] == pytest.approx(expected_area)
    total_area = sum(shoelace_area(read(wkt)) for wkt in batch)
    assert sum(piece["size"] for piece in pieces) == pytest.approx(total_area)


@pytest.mark.parametrize(
    ("k", "within", "count"), [(1, 90, 9), (3, math.inf, 9), (3, 500, 2), (1, 9, 0)]
)
def test_rank_nearest_areas(k, within, count):
    batch = [
        make_jagged_polygon(30 * i + 5, i, i % 3 * 170, i // 3 * 300)
        for i in range(count)
    ]
    piece_lists = read_pieces(texts(batch)).field("pieces")
    pieces = pa.table(
        piece_lists.flatten().flatten(), ["polygon_no", "piece_box", "xs", "ys"]
    )
    pieces = pieces.append_column(
        "area", to_struct_array(no=list_parent_indices(piece_lists))
    )
    x, y = lattice(-400, 900, 25)
    points = pa.table({"point": range(len(x)), "x": x, "y": y})

    distances = np.reshape(
        [read(wkt).distance(x, y) for wkt in batch], (count, len(x))
    ).T
    expected = []
    for point_idx, area_distances in enumerate(distances):
        order = np.argsort(area_distances.round(3), kind="stable")
        nearest = [{"no": i} for i in order if area_distances[i] <= within][:k] or [
            None
        ]
        expected += [(point_idx, rank, area) for rank, area in enumerate(nearest, 1)]
    ranked = rank_nearest_areas(points, pieces, k, within).to_pylist()
    assert (
        sorted((row["point"], row["rank"], row["area"]) for row in ranked) == expected
    )
    assert len(rank_nearest_areas(points[:0], pieces, k, within)) == 0


@pytest.mark.parametrize("origin", [0, 1e7])
def test_disc_sums_include_points_at_exact_radius(origin):
    x, y = (origin + values for values in lattice(0, 40, 1))
    weight = np.arange(len(x)) * (2**43 + 1)
    points = pa.table({"x": x, "y": y, "weight": weight})
    actual = disc_sums(points, points, 13.0, ["weight"])
    in_range = (np.c_[actual["x"]] - x) ** 2 + (np.c_[actual["y"]] - y) ** 2 <= 13**2
    assert (
        len(actual) == len(x)
        and actual["weight"].to_pylist() == (in_range @ weight).tolist()
    )
    assert len(disc_sums(points[:0], points, 13.0, ["weight"])) == 0
