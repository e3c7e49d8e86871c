"""Operator tests on synthetic data that exercises the code paths for large, skewed or degenerate input."""

import itertools
import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.model.geometry import Box, read
from tests.model.made_up import point, square
from zonetag.functions import planar
from zonetag.functions.planar import Extent
from zonetag.operators import nearest, neighbours
from zonetag.operators.box_join import Boxes
from zonetag.operators.components import connected_components
from zonetag.operators.containment import AreaIndex
from zonetag.operators.grid import (
    Grid,
    collect_multipolygon,
    decimal_text,
    build_square_cells,
)
from zonetag.operators.lookup import BROADCAST_SETTING, Lookup
from zonetag.operators.shapes import contains
from zonetag.operators.tiling import Tiling
from zonetag.operators.timeline import with_window_columns

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def create_areas_df(spark, wkts):
    return spark.createDataFrame(
        list(enumerate(wkts)), "area_id bigint, wkt string"
    ).coalesce(2)


def skewed_points(spark):
    """Return a DataFrame of points, a third of which share the same coordinates inside ``square(0, 0, 10)``."""
    coord_exprs = [
        f"IF(id % 3 = 0, 5D, id * {step}D) AS {axis}"
        for axis, step in [("x", 50), ("y", 20)]
    ]
    return spark.range(60_000).selectExpr("id + 1 AS key", *coord_exprs)


@pytest.mark.parametrize(
    ("partitions", "n"), [(1, 1), (3, 2), (8, 3), (15, 4), (49, 7), (50, 7)]
)
def test_grid_size(partitions, n):
    assert Grid.over(Extent(0, 1, 0, 1), partitions).n == n


def test_wkt_number_formatting():
    values = [12.0, -0.0, 0.001, 0.00025, 1e7, -12345678.5]
    assert list(map(decimal_text, values)) == [
        "12.0",
        "0.0",
        "0.001",
        "2.5E-4",
        "1.0E7",
        "-1.23456785E7",
    ]


@pytest.mark.parametrize(
    ("extent", "partitions", "xy", "closed", "home"),
    [
        (Extent(0.0, 10.0, 0.0, 10.0), 3, (5.0, 5.0), [0, 1, 2, 3], 3),
        (Extent(5.0, 5.0, 5.0, 5.0), 8, (5.0, 5.0), range(9), 0),
        (Extent(1.902175, 31.356398, 0.0, 1.0), 50, (31.356398, 1.0), [48], 48),
    ],
    ids=["inner corner", "no width or height", "rim that steps fall short of"],
)
def test_point_cell_assignment(spark, extent, partitions, xy, closed, home):
    grid = Grid.over(extent, partitions)
    coords = planar.XY(*map(planar.double, xy))
    replicas_df = grid.copy_to_cells(spark.sql(f"SELECT {coords.box.struct()} AS box"))
    assert_rows_equal(
        replicas_df.selectExpr("cell_id", grid.home_cell(coords)),
        [(cell, home) for cell in closed],
    )


def test_empty_grids_raise_errors(spark):
    unit_extent = Extent(0.0, 1.0, 0.0, 1.0)
    null_extent = Extent(None, None, None, None)
    for extent, partitions in [(unit_extent, 0), (null_extent, 50)]:
        with pytest.raises(ValueError):
            Grid.over(extent, partitions)
        with pytest.raises(ValueError):
            build_square_cells(spark, extent, partitions)
    grid = Grid.over(unit_extent, 3)
    with pytest.raises(Exception, match="no cells"):
        collect_multipolygon(grid.with_outline(grid.cells(spark).limit(0))).collect()


def test_contains_row_by_row(spark):
    area = "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
    cases = [
        (area, point(1, 1), True),
        (area, "LINESTRING (0 0, 4 4)", True),
        *(
            (area, other, False)
            for other in [point(0, 0), point(4, 5), point(5, 5), square(3, 3, 4), None]
        ),
        *(
            (other, point(1, 1), False)
            for other in [f"GEOMETRYCOLLECTION ({area})", "POLYGON EMPTY", None]
        ),
    ]
    df = spark.createDataFrame(
        cases, "area string, other string, expected boolean"
    ).coalesce(2)
    assert_rows_equal(df.select("area", "other", contains("area", "other")), cases)


def test_tiling_adds_levels_only_for_huge_or_frequent_sizes():
    assert Tiling.fit({10: 10**6, 16: 5}).sides == (2**11,)
    assert Tiling.fit({10: 10**6, 16: 10**5, 40: 1}).sides == (2**11, 2**17, 2**41)
    assert Tiling.fit({2: 4 * 10**5, 10: 10**6}).sides == (2**3, 2**11)
    assert Tiling.fit({2: 10**9}, {10: 10**6}).sides == (2**11,)
    assert Tiling.fit({}, {}) == Tiling()


@pytest.mark.parametrize("limit", ["-1", "100000000"], ids=["shuffled", "broadcast"])
def test_box_join_emits_each_pair_once_across_scales(spark, settings, limit):
    settings({BROADCAST_SETTING: limit})
    rng = random.Random(1)

    def make_random_boxes(side):
        centres = [
            (rng.randrange(-9, 9) / 2, rng.randrange(-9, 9) / 2) for _ in range(80)
        ]
        boxes = [
            Box(x, x, y, y).grown(rng.choice([0, 0, 1e-4, 1, 1, 1e5, 1e12]))
            for x, y in centres
        ]
        schema = f"{side}_id bigint, {side} struct<minx: double, maxx: double, miny: double, maxy: double>"
        return boxes, Boxes.of(
            spark.createDataFrame(list(enumerate(boxes)), schema), planar.Box.of(side)
        )

    (left_boxes, a), (right_boxes, b) = make_random_boxes("a"), make_random_boxes("b")
    assert len(Tiling.fit(a.sizes, b.sizes).sides) > 2
    pairs = itertools.product(enumerate(left_boxes), enumerate(right_boxes))
    assert_rows_equal(
        a.meeting(b).select("a_id", "b_id"),
        [(i, j) for (i, p), (j, q) in pairs if p.meets(q)],
    )


def test_lookup_is_small_only_within_broadcast_threshold(spark, settings):
    settings({BROADCAST_SETTING: "10000"})
    assert Lookup.measured(
        spark.range(10).selectExpr("id", "repeat('x', 10) AS text")
    ).is_small
    assert not Lookup.measured(
        spark.range(10).selectExpr("id", "repeat('x', 2000) AS text")
    ).is_small


def test_skewed_points_are_spread_across_partitions(
    spark, settings, no_broadcast, capsys
):
    settings(NO_COALESCE_CONF)
    tagged_df = AreaIndex.build(create_areas_df(spark, [square(0, 0, 10)])).tag(
        skewed_points(spark), unique=True
    )
    plan = get_query_plan(tagged_df, capsys)
    assert plan.count("Exchange hashpartitioning") == 2, "each side is shuffled once"
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "Python")
    )
    by_partition = tagged_df.selectExpr(
        "spark_partition_id() AS task", "area_id"
    ).groupBy("task", "area_id")
    hot_key_counts = [
        count
        for _, area_id, count in collect_rows(by_partition.count())
        if area_id == 0
    ]
    assert sum(hot_key_counts) == 20_000 and max(hot_key_counts) < 8000


def test_small_point_set_prunes_large_index_with_semi_join(spark, settings, capsys):
    settings({BROADCAST_SETTING: "100000"})
    index = AreaIndex.build(
        create_areas_df(spark, [square(100 * i, 0, 10) for i in range(2000)])
    )
    tagged_df = index.tag(skewed_points(spark).where("key <= 2"))
    assert not index.pieces.is_broadcast and "LeftSemi, BuildRight" in get_query_plan(
        tagged_df, capsys
    )
    assert_rows_equal(tagged_df.select("key", "area_id"), [(1, 0), (2, None)])


def test_small_index_uses_broadcast_join_and_one_shuffle(spark, capsys):
    tagged_df = AreaIndex.build(create_areas_df(spark, [square(0, 0, 10)])).tag(
        skewed_points(spark).distinct()
    )
    plan = get_query_plan(tagged_df, capsys)
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("limit", ["-1", "100000000"], ids=["shuffled", "broadcast"])
def test_joins_deduplicate_points_and_areas(spark, settings, limit):
    settings({BROADCAST_SETTING: limit})
    areas_df = create_areas_df(spark, [square(0, 0, 10)])
    points_df = skewed_points(spark).where("key = 1")
    index = AreaIndex.build(areas_df.union(areas_df), reach=1)
    points_df = points_df.union(points_df)
    for join in (index.tag, index.matches, index.near):
        assert_rows_equal(join(points_df).select("key", "area_id"), [(1, 0)])


def test_multilevel_index_tags_each_point_once(spark, no_broadcast):
    index = AreaIndex.build(
        create_areas_df(
            spark, [square(0, 0, 1), square(-1e9, -1e9, 2e9), square(5, 5, 1)]
        )
    )
    assert index.pieces.tiling.limits
    points_df = spark.sql(
        "VALUES (1L, .5D, .5D), (2L, 5.5D, 5.5D), (3L, 2e9, 0D), (4L, NULL, NULL)"
    )
    tagged_df = index.tag(points_df.toDF("id", "x", "y")).select("id", "area_id")
    assert_rows_equal(tagged_df, [(1, 0), (2, 1), (3, None), (4, None)])


def test_nearest_areas_with_distant_points_and_split_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "MOST_POINTS_PER_GROUP", 20)
    monkeypatch.setattr(nearest, "MOST_PIECES_PER_GROUP", 8)
    rng = random.Random(2)
    wkts = [
        square(rng.randrange(0, 400, 10), rng.randrange(0, 400, 10), 20)
        for _ in range(30)
    ]
    coords = [(rng.randrange(400) * 1.0, rng.randrange(400) * 1.0) for _ in range(60)]
    coords += [(-3e5, 40.0), (9e4, 9e4)]
    expected = []
    for point_id, (x, y) in enumerate(coords):
        distances = [
            round(float(read(wkt).distance(*np.array([[x], [y]]))[0]), 3)
            for wkt in wkts
        ]
        order = sorted(range(len(wkts)), key=distances.__getitem__)
        expected += [
            (point_id, rank, area_id) for rank, area_id in enumerate(order[:2], 1)
        ]
    points_df = spark.createDataFrame(
        [(point_id, *xy) for point_id, xy in enumerate(coords)], ["id", "x", "y"]
    )
    nearest_df = nearest.find_nearest_areas(
        points_df, AreaIndex.build(create_areas_df(spark, wkts)), k=2
    )
    assert_rows_equal(nearest_df.select("id", "rank", "area_id"), expected)


def test_neighbour_totals_over_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_PER_BLOCK", 30)
    xy = np.random.default_rng(3).normal(0, 8, (700, 2)).round()
    counts = (((xy[:, None] - xy) ** 2).sum(axis=2) <= 100).sum(axis=1)
    points_df = spark.createDataFrame(xy.tolist(), ["x", "y"]).coalesce(2)
    assert_rows_equal(
        neighbours.with_neighbour_totals(points_df, 10.0, near="1L"), zip(*xy.T, counts)
    )


def test_window_columns_across_partitions_match_native_window(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, id % 50, 7) AS key", "id", "nullif(id % 4, 0) AS v"
    )
    window = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = df.selectExpr(
        "*", f"lag(v) {window}", f"lead(v) {window}", f"coalesce(sum(v) {window}, 0)"
    )
    actual_df = with_window_columns(
        df, "key", ["id"], {"before": "v"}, {"after": "v"}, {"total": "v"}
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_connected_components_on_long_chain_and_star_graph(spark, settings):
    settings(NO_COALESCE_CONF)
    chain_df = spark.range(300).selectExpr(
        "id * 7 % 307 AS a", "(id + 1) * 7 % 307 AS b"
    )
    star_df = spark.range(1000, 1500).selectExpr("1499L AS a", "id AS b")
    expected = [(i * 7 % 307, 0) for i in range(301)] + [
        (node, 1000) for node in range(1000, 1500)
    ]
    assert_rows_equal(connected_components(chain_df.union(star_df)), expected)
