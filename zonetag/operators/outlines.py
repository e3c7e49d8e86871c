"""Build valid outlines of regions defined by multiple rings, for dissolving, repair and overlap removal.

An edge segment is part of an outline if the interior lies on exactly one side of it; see ``stretches``.
Internal boundaries have the interior on both sides and are dropped. The remaining segments are linked
into paths per tile, so the final assembly step only has to order each outline's paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from zonetag.functions.planar import double
from zonetag.kernels.rings import assemble, link_edges
from zonetag.operators import stretches
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns, with_kernel
from zonetag.operators.geometry import POLYGONS_TYPE
from zonetag.operators.lookup import join_lookup
from zonetag.session import materialize, get_shuffle_partitions, compute_task_count

_STEPS_PER_UNIT = f"min({stretches.steps_per_unit_sql()})"

# Side length of the tiles used for edge linking, as a multiple of the runs' tile side.
_RUNS_PER_TILE = 32
_RUNS_PER_TASK = 50_000
_PATHS_TYPE = "array<struct<xs: array<double>, ys: array<double>, heading: double, last_heading: double>>"


def repair_polygons(areas: DataFrame, key: str) -> DataFrame:
    """Return valid ``polygons`` with the same interior, and their ``size``, for each distinct bigint ``key``."""
    keyed_areas = materialize(areas.selectExpr(f"{key} AS group_id", "polygons", "box"))
    groups = keyed_areas.groupBy("group_id").agg(
        *to_named_columns(steps=_STEPS_PER_UNIT)
    )
    return _union_by_group(keyed_areas, groups).withColumnRenamed("group_id", key)


def dissolve_groups(areas: DataFrame) -> DataFrame:
    """Dissolve rows from ``parse_valid_areas`` by ``group_id``, returning ``polygons`` and ``size`` per group."""
    areas = materialize(areas).select("group_id", "polygons", "box", "size")
    groups = materialize(
        areas.groupBy("group_id").agg(
            *to_named_columns(steps=_STEPS_PER_UNIT, members="count(*)")
        )
    )
    singletons = join_lookup(
        areas, groups.where("members = 1"), ["group_id"], "left_semi"
    ).drop("box")
    return singletons.union(
        _union_by_group(areas.drop("size"), groups.where("members > 1").drop("members"))
    )


def flatten(areas: DataFrame, key: str) -> DataFrame:
    """Return each area's ``polygons`` and ``size`` after subtracting all areas with a lower ``key``.

    Expects areas from ``with_validity_check``, valid or not, with distinct bigint keys. A fully covered area
    has no polygons. A valid area whose bounding box intersects none with a lower key is returned unchanged.
    All others share a single overlay, which splits each edge once regardless of how many areas overlap it.
    """
    layer = Boxes.of(
        areas.selectExpr(f"{key} AS area_id", "polygons", "box", "size", "flaw")
    )
    lattices = stretches.choose_lattices(layer, layer, "cover_id < area_id")
    affected = Boxes.of(
        lattices.where("flaw IS NOT NULL OR cover_count > 0").select(
            "area_id", "box", "steps"
        )
    )

    members = stretches.assign_covers_to_lattices(
        affected, layer, "cover_id <= area_id"
    )
    runs, pieces = stretches.build_runs_and_pieces(
        members, ["steps", "area_id"], ["steps", "area_id AS cover_id"]
    )
    edges = _find_ownership_boundaries(stretches.join_runs_to_pieces(runs, pieces))
    groups = affected.rows.selectExpr("area_id AS group_id", "steps")
    changed = _assemble_polygons(
        join_lookup(edges, groups, ["group_id", "steps"], "left_semi").drop("steps"),
        groups,
        runs,
    )
    unchanged = layer.rows.join(affected.rows, "area_id", "left_anti").drop(
        "box", "flaw"
    )
    return unchanged.union(changed).withColumnRenamed("area_id", key)


def _union_by_group(areas: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one geometric union per row of ``groups``, whose ``steps`` column gives the lattice steps per unit."""
    runs, pieces = stretches.build_runs_and_pieces(
        join_lookup(areas, groups, ["group_id"]), ["group_id"], ["group_id"]
    )
    segments = stretches.split_edges(
        runs.meeting(pieces, keys=["group_id"], by_pairs=True), ground="true"
    )
    return _assemble_polygons(
        _orient_interior_left(
            segments.where("has_length AND ground_left != ground_right")
        ),
        groups,
        runs,
    )


def _find_ownership_boundaries(pairs: DataFrame) -> DataFrame:
    """Return segments whose two sides have different owners, once per owner as ``group_id``.

    A side's owner is the area with the lowest key. Each such segment lies on the lower owner's boundary,
    so only boundary segments with no lower-keyed area on either side are checked.
    """
    segments = stretches.split_edges(
        pairs, own="cover_id = area_id", lower="cover_id < area_id"
    )
    owners = (
        stretches.find_adjacent_polygons(
            segments, "own_left != own_right AND NOT (lower_left OR lower_right)"
        )
        .groupBy("run_id", "steps", "heading", "stretch")
        .agg(
            *to_named_columns(
                **{
                    side: f"min(IF(inside_{side}, cover_id, NULL))"
                    for side in stretches.SIDES
                }
            )
        )
        .selectExpr(
            "*",
            "stretch.*",
            "stack(2, left, true, right, false) AS (group_id, ground_left)",
        )
    )
    return _orient_interior_left(owners.where("group_id IS NOT NULL"), "steps")


def _orient_interior_left(segments: DataFrame, *passthrough_columns: str) -> DataFrame:
    return segments.selectExpr(
        "group_id",
        *passthrough_columns,
        *(f"IF(ground_left, {axis}, next_{axis}) AS {axis}1" for axis in "xy"),
        *(f"IF(ground_left, next_{axis}, {axis}) AS {axis}2" for axis in "xy"),
        "IF(ground_left, heading, heading + 2) AS heading",
    )


def _assemble_polygons(edges: DataFrame, groups: DataFrame, runs: Boxes) -> DataFrame:
    """Build each group's ``polygons`` and ``size`` from the boundary edges extracted from ``runs``."""
    spark = edges.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark),
        compute_task_count(spark, runs.count, _RUNS_PER_TASK),
    )
    paths = _link_edges_into_paths(
        edges, _RUNS_PER_TILE * runs.typical_tile_side, num_partitions
    )
    group_paths = (
        paths.repartition(num_partitions, "group_id")
        .groupBy("group_id")
        .agg(*to_named_columns(paths="collect_list(path)"))
    )
    outlines = groups.repartition(num_partitions, "group_id").join(
        group_paths.hint("merge"), "group_id", "left"
    )
    assembled = with_kernel(
        outlines, assemble, ["paths", "steps"], f"polygons {POLYGONS_TYPE}, size double"
    )
    return assembled.drop("paths", "steps")


def _link_edges_into_paths(
    edges: DataFrame, tile_side: float, num_partitions: int
) -> DataFrame:
    tile_keys = ["group_id", "tile_x", "tile_y"]
    tiled = edges.selectExpr(
        "*", *(f"floor({axis}1 / {double(tile_side)}) AS tile_{axis}" for axis in "xy")
    )
    # Group members with coincident edges on the outline produce duplicate segments.
    deduplicated = tiled.repartition(num_partitions, *tile_keys).distinct()
    tile_edges = deduplicated.groupBy(*tile_keys).agg(
        *to_named_columns(edges="collect_list(struct(x1, y1, x2, y2, heading))")
    )
    return tile_edges.select(
        "group_id", explode(arrow_udf(link_edges, _PATHS_TYPE)("edges")).alias("path")
    )
