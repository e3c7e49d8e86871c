"""Coverage of each area by each label of another layer, counting overlaps once.

The intersection boundary consists of segments of the area's edges and of the layer's edges within the
area's bounding box. The shoelace formula is a plain sum over those segments, so the intersection polygon
is never constructed, and the cost for a small area is independent of the covering polygon's complexity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions.planar import BOX, Box, Path
from zonetag.operators import stretches
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns
from zonetag.operators.edges import explode_edges

# Heights are relative to the area's minimum y (``base``) to avoid precision loss on large coordinates.
_AREA_COLUMNS = ("area_id", "steps", "base")


def compute_coverage(areas: DataFrame, covers: DataFrame) -> DataFrame:
    """Return the ``size`` and ``share`` of each area covered by each ``label``; a null label means uncovered.

    Both inputs need a unique bigint ``area_id``, ``polygons`` (not necessarily simple) and their ``box``.
    ``covers`` also needs a non-null ``label``. Sizes may be zero; areas with no interior produce no rows.
    """
    area_boxes = Boxes.of(areas.select("area_id", "polygons", "box"))
    cover_boxes = Boxes.of(covers.select("area_id", "label", "polygons", "box"))
    lattices = Boxes.of(
        stretches.choose_lattices(area_boxes, cover_boxes).selectExpr(
            "*", "rint(box.miny * steps) AS base"
        )
    )
    area_runs, area_pieces = stretches.build_runs_and_pieces(
        lattices.rows, _AREA_COLUMNS, ["area_id"]
    )
    cover_runs, cover_pieces = stretches.build_runs_and_pieces(
        stretches.assign_covers_to_lattices(lattices, cover_boxes),
        ["steps"],
        ["steps", "label"],
    )
    boundary_runs = area_runs.rows.drop("run_id").unionByName(
        _join_edges_to_boxes(lattices.rows, cover_runs)
    )
    runs = Boxes.of(
        boundary_runs.selectExpr("*", "monotonically_increasing_id() AS run_id"),
        stretches.RUN,
    )
    pairs = stretches.join_runs_to_pieces(runs, cover_pieces).unionByName(
        runs.meeting(area_pieces, keys=["area_id"], by_pairs=True),
        allowMissingColumns=True,
    )
    # Polygon IDs are only unique within a layer, so hash in the layer to disambiguate them.
    pairs = pairs.selectExpr(
        "* EXCEPT (polygon_id)", "xxhash64(polygon_id, label IS NULL) AS polygon_id"
    )
    segments = stretches.split_edges(pairs, own="label IS NULL")
    return _aggregate_covered_sizes(
        stretches.find_adjacent_polygons(
            segments, "own_left OR own_right", "own_left", "own_right"
        )
    )


def _join_edges_to_boxes(areas: DataFrame, runs: Boxes) -> DataFrame:
    """Return a single-edge run for each edge and area whose bounding boxes intersect."""
    snapped_box = Box(*(f"rint({bound} * steps)" for bound in BOX))
    boxes = Boxes.of(
        areas.where("cover_count > 0").selectExpr(
            *_AREA_COLUMNS, f"{snapped_box.struct()} AS box"
        )
    )
    edges, edge = explode_edges(boxes.meeting(runs, keys=["steps"]), Path.of("run"))
    endpoints_sql = (
        f"array({edge.x1}, {edge.x2}) AS xs, array({edge.y1}, {edge.y2}) AS ys"
    )
    return edges.where(edge.box.meets(BOX)).selectExpr(
        *_AREA_COLUMNS, f"struct({endpoints_sql}, {edge.box.struct()} AS box) AS run"
    )


def _aggregate_covered_sizes(adjacency_df: DataFrame) -> DataFrame:
    """Sum the covered size per area and label. The null label gets the total size minus the covered size."""
    trapezoid_area_sql = (
        "(x - next_x) / steps * ((y - base) + (next_y - base)) / steps / 2D"
    )
    overlap_aggs = {
        side: f"max(int(inside_{side} AND stretch.own_{side}))"
        for side in stretches.SIDES
    }
    return (
        adjacency_df.selectExpr(
            "*",
            "label IS NULL AS is_own",
            "explode(array_distinct(array(label, NULL))) AS under",
        )
        # Coincident edges produce identical segments, which this grouping deduplicates.
        .groupBy(*_AREA_COLUMNS, "stretch", "is_own", "under")
        .agg(*to_named_columns(**overlap_aggs))
        .selectExpr("*", "stretch.*")
        .selectExpr(
            "area_id",
            "is_own",
            "under AS label",
            f"(left - right) * {trapezoid_area_sql} AS part",
        )
        .groupBy("area_id", "label")
        .agg(
            *to_named_columns(
                size="sum(IF(label IS NULL AND NOT is_own, -part, part))",
                whole="sum(IF(is_own, part, 0D))",
            )
        )
        .selectExpr(
            "* EXCEPT (whole)",
            "try_divide(size, sum(whole) OVER (PARTITION BY area_id)) AS share",
        )
    )
