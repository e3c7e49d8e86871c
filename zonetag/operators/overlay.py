"""Polygon overlay: find intersecting areas and compute the size of their intersections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonetag.functions.planar import Box, Path
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns, columns_except
from zonetag.operators.components import connected_components
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import WKT_DIGEST_SQL, count_duplicate_shapes
from zonetag.operators.edges import (
    RING_BOX,
    RUN_BOX,
    explode_edge_runs,
    find_intersecting_edges,
    explode_edges,
)
from zonetag.operators.lookup import Lookup
from zonetag.session import materialize, get_shuffle_partitions

_RING_COLUMNS = ("polygon_no", "ring_no")


def find_intersecting_pairs(index: AreaIndex, same: Sequence[str] = ()) -> DataFrame:
    """Return pairs of areas that intersect and have equal values in the ``same`` columns.

    ``left`` and ``right`` are structs of the areas' columns. The first column is their key, and the
    lower key is on the left. Two areas intersect if their edges do, or if an entire ring of one
    lies inside the other, which can be detected from any vertex of that ring.
    """
    key = index.columns[0]
    area_struct = f"struct({', '.join(index.columns)})"
    left, right = (
        index.pieces.select(
            *same,
            f"{area_struct} AS {side}",
            f"struct(xs, ys, piece_box AS box) AS _{side}",
            box=Box.of(f"_{side}.box"),
        )
        for side in ("left", "right")
    )
    candidates = left.meeting(right, f"left.{key} < right.{key}", same, by_pairs=True)
    edge_intersections, _, _ = find_intersecting_edges(candidates, "_left", "_right")

    vertices = index.pieces.rows.selectExpr(
        f"{area_struct} AS _own", "xs[0] AS x", "ys[0] AS y"
    )
    vertices = vertices.repartition(
        get_shuffle_partitions(vertices.sparkSession), *vertices.columns
    )
    condition = " AND ".join(
        [f"_own.{key} != {key}", *(f"_own.{c} = {c}" for c in same)]
    )
    contained = index.hits(vertices, condition)
    containment_pairs = contained.selectExpr(
        f"least(_own, {area_struct})", f"greatest(_own, {area_struct})"
    )
    return (
        edge_intersections.select("left", "right").union(containment_pairs).distinct()
    )


def find_intersecting_rows(df: DataFrame) -> DataFrame:
    """Run ``find_intersecting_pairs`` on deduplicated ``wkt`` values, then expand the result to row pairs."""
    columns = columns_except(df, "wkt")
    members = materialize(
        df.selectExpr(
            WKT_DIGEST_SQL, f"struct({', '.join(columns)}) AS member"
        ).distinct()
    )
    index = AreaIndex.build(
        count_duplicate_shapes(df, columns[0]).selectExpr(
            "shape_id", WKT_DIGEST_SQL, "wkt"
        ),
        unique=True,
    )
    shape_pairs = materialize(
        find_intersecting_pairs(index)
        .selectExpr("left.digest AS digest", "right.digest AS other_digest")
        .union(index.areas.select("digest", "digest"))
    )
    member_lookup = Lookup.of_stored(members)
    first_members = member_lookup.join(
        shape_pairs, ["digest"], by_pairs=True
    ).selectExpr(
        "other_digest AS digest",
        "member AS first",
        "digest = other_digest AS is_same_shape",
    )
    member_pairs = member_lookup.join(
        first_members, ["digest"], "NOT is_same_shape OR first < member", by_pairs=True
    )
    return member_pairs.selectExpr(
        "least(first, member) AS left", "greatest(first, member) AS right"
    )


def find_connected_groups(index: AreaIndex, same: Sequence[str] = ()) -> DataFrame:
    """Return each area's columns and ``group_id``, the lowest key in its connected component.

    Areas are connected if they intersect and have equal values in the ``same`` columns, which must not be null.
    """
    key = index.columns[0]
    pairs = find_intersecting_pairs(index.select(key, *same), same)
    graph_edges = pairs.selectExpr(f"left.{key} AS a", f"right.{key} AS b")
    components = connected_components(graph_edges).withColumnRenamed("node", key)
    labelled_areas = index.areas.join(components, key, "left")
    return labelled_areas.selectExpr(
        *index.columns, f"coalesce(component, {key}) AS group_id"
    )


def compute_intersection_sizes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``shared_size`` and the non-geometry columns for pairs of valid areas whose bounding boxes intersect.

    A ring's interior is the region under its upper edges minus the region under its lower edges. Expanding
    the product for two rings gives a signed sum of the area between edges that overlap in x. The sum is
    continuous in the coordinates, so shared boundaries and vertices need no special handling.
    """
    columns = columns_except(left, "polygons", "box") + columns_except(
        right, "polygons", "box"
    )

    def x_overlap_sql(first: Box, second: Box) -> str:
        return f"greatest({first.minx}, {second.minx}) < least({first.maxx}, {second.maxx})"

    run_pairs = _build_vertical_strips(left, "_left").meeting(
        _build_vertical_strips(right, "_right")
    )
    left_edges, a = explode_edges(run_pairs, Path.of("_left"), "a")
    left_edges = left_edges.where(x_overlap_sql(a.box, Box.of("_right.box")))
    edge_pairs, b = explode_edges(left_edges, Path.of("_right"), "b")
    strips = edge_pairs.where(x_overlap_sql(a.box, b.box)).selectExpr(
        "*",
        f"greatest({a.box.minx}, {b.box.minx}) AS _from",
        f"least({a.box.maxx}, {b.box.maxx}) AS _to",
    )
    gaps = strips.selectExpr(
        *columns,
        *(
            f"{side}.{column} AS {side}_{column}"
            for side in ("_left", "_right")
            for column in _RING_COLUMNS
        ),
        f"(_to - _from) * signum({a.dx} * {b.dx}) AS _width",
        f"{a.y_at('_from')} - {b.y_at('_from')} AS _near",
        f"{a.y_at('_to')} - {b.y_at('_to')} AS _far",
    )
    mean_gap = """IF(_near * _far >= 0D, abs(_near + _far),
        (_near * _near + _far * _far) / abs(_near - _far)) / 2D"""
    sign = "IF((_left_ring_no = 0) = (_right_ring_no = 0), 1D, -1D)"
    return (
        gaps.groupBy(*columns_except(gaps, "_width", "_near", "_far"))
        .agg(*to_named_columns(_size=f"abs(sum(_width * {mean_gap})) / 2D"))
        .groupBy(*columns)
        .agg(*to_named_columns(shared_size=f"sum({sign} * _size)"))
    )


def _build_vertical_strips(areas: DataFrame, alias: str) -> Boxes:
    """Return each edge run as a struct whose box spans the run's x range and its ring's y range."""
    strip = RUN_BOX._replace(miny=RING_BOX.miny, maxy=RING_BOX.maxy)
    run_struct = f"struct({', '.join(_RING_COLUMNS)}, xs, ys, {strip.struct()} AS box) AS {alias}"
    runs = explode_edge_runs(areas).selectExpr(
        *columns_except(areas, "polygons", "box"), run_struct
    )
    return Boxes.of(runs, Box.of(f"{alias}.box"))
