"""Density-based clustering (DBSCAN) without materializing every pair of neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions.planar import BOX, POINT, XY, Box, double
from zonetag.operators.blocks import with_blocks
from zonetag.operators.columns import to_named_columns
from zonetag.operators.components import connected_components
from zonetag.operators.lookup import Lookup, join_lookup
from zonetag.operators.tiling import explode_boxes_to_tiles, assign_points_to_tiles
from zonetag.session import materialize

# The diagonal of a tile is just under the radius.
_TILE_SIDE_PER_RADIUS = 0.7
_REPRESENTATIVES_PER_AXIS = 3
_MAX_POSITIONS_PER_BLOCK = 2048

_TILE_COLUMNS = ["tile_x", "tile_y"]
_OTHER_BOX = Box.of("other_box")


def find_dbscan_clusters(
    points: DataFrame, key: str, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN on points with unique keys, returning ``key``, ``member_kind`` and ``cluster_id``.

    A point with at least ``min_points`` points within ``radius``, itself included, is a ``core`` point.
    Connected core points form a cluster, identified by their lowest key. Other neighbours of a core point
    are border points (``edge``) of the adjacent cluster with the lowest ID, and the rest are ``noise``.

    Tiles are small enough that all points in one are neighbours. A dense tile (at least ``min_points``
    points) therefore contains only core points and becomes a single graph node, whatever its size. Every
    other point is its own node, and any neighbourhood contains only a bounded number of those.
    """
    if radius <= 0:
        raise ValueError(f"radius must be positive, got {radius}")
    tile_side = double(_TILE_SIDE_PER_RADIUS * radius)
    tiled = assign_points_to_tiles(materialize(points.select(key, "x", "y")), tile_side)
    tile_counts = tiled.groupBy(*_TILE_COLUMNS).agg(
        *to_named_columns(node=f"min({key})", held="count(*)")
    )
    point_nodes = materialize(
        Lookup.measured(tile_counts.where(f"held >= {min_points}").drop("held"))
        .join(tiled, _TILE_COLUMNS, how="left")
        .selectExpr(
            *tiled.columns,
            "node IS NOT NULL AS is_full",
            f"coalesce(node, {key}) AS node",
        )
    )
    neighbours = materialize(
        _find_sparse_point_neighbours(point_nodes, radius, min_points)
    )
    core_nodes = (
        point_nodes.where("is_full")
        .select("node")
        .union(neighbours.where("is_core").select("node"))
    )
    core_nodes = core_nodes.distinct()
    core_edges = (
        neighbours.where("is_core AND node != other")
        .join(core_nodes.withColumnRenamed("node", "other"), "other", "left_semi")
        .selectExpr("node AS a", "other AS b")
        .union(_link_dense_tiles(point_nodes.where("is_full"), radius))
    )
    clusters = materialize(
        core_nodes.join(connected_components(core_edges), "node", "left").selectExpr(
            "node", "'core' AS member_kind", "coalesce(component, node) AS cluster_id"
        )
    )
    border_points = (
        neighbours.where("NOT is_core")
        .join(clusters.withColumnRenamed("node", "other"), "other")
        .groupBy("node")
        .agg(*to_named_columns(member_kind="'edge'", cluster_id="min(cluster_id)"))
    )
    members = Lookup(clusters.union(border_points), is_small=False)
    return members.join(
        point_nodes.select(key, "node"), ["node"], how="left"
    ).selectExpr(key, "coalesce(member_kind, 'noise') AS member_kind", "cluster_id")


def _find_sparse_point_neighbours(
    point_nodes: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Pair each ``node`` outside the dense tiles with every ``other`` node in range, and flag ``is_core``."""
    tile_side = double(3 * radius)
    sparse_point = XY("lone_x", "lone_y")
    sparse_points = point_nodes.where("NOT is_full").selectExpr(
        "node", "x AS lone_x", "y AS lone_y"
    )
    search_tiles = explode_boxes_to_tiles(
        sparse_points, sparse_point.box.grown(radius * (1 + 1e-6)), tile_side
    )
    pairs = Lookup(search_tiles, is_small=False).join(
        assign_points_to_tiles(
            point_nodes.selectExpr("node AS other", "x", "y"), tile_side
        ),
        _TILE_COLUMNS,
        f"{POINT.squared_distance(sparse_point)} <= {double(radius * radius)}",
    )
    neighbour_counts = pairs.groupBy("node", "other").agg(
        *to_named_columns(near="count(*)")
    )
    return neighbour_counts.selectExpr(
        "node",
        "other",
        f"sum(near) OVER (PARTITION BY node) >= {min_points} AS is_core",
    )


def _link_dense_tiles(points: DataFrame, radius: float) -> DataFrame:
    """Return edges between the nodes of dense tiles that have points within ``radius`` of each other.

    A few representative points spread over each tile confirm most edges. Positions are compared
    exhaustively only for the remaining candidate tile pairs, and only where they are close enough to match.
    """
    squared_radius = double(radius * radius)
    subtile_side = double(_TILE_SIDE_PER_RADIUS * radius / _REPRESENTATIVES_PER_AXIS)
    are_neighbours = (
        f"{XY.of('me').squared_distance(XY.of('other'))} <= {squared_radius}"
    )
    boxes_in_range = f"{BOX.squared_gap(_OTHER_BOX)} <= {squared_radius}"
    extent = POINT.box.extent().struct()

    subtiles = points.groupBy(
        *_TILE_COLUMNS,
        "node",
        *to_named_columns(
            i=f"floor(x / {subtile_side})", j=f"floor(y / {subtile_side})"
        ),
    )
    representatives = subtiles.agg(
        *to_named_columns(box=extent, me=XY("min(x)", "min_by(y, x)").struct())
    )
    nearby_representatives = representatives.selectExpr(
        *(
            f"explode(sequence({tile_col} - 2, {tile_col} + 2)) AS {tile_col}"
            for tile_col in _TILE_COLUMNS
        ),
        "node AS b",
        "box AS other_box",
        "me AS other",
    )
    tile_pairs = materialize(
        representatives.join(nearby_representatives.hint("merge"), _TILE_COLUMNS)
        .where(f"node < b AND {boxes_in_range}")
        .groupBy("node", "b")
        .agg(
            *to_named_columns(
                is_proven=f"max({are_neighbours})", box=BOX.extent().struct()
            )
        )
    )

    positions = with_blocks(
        points.select(*_TILE_COLUMNS, "node", "x", "y").distinct(),
        _MAX_POSITIONS_PER_BLOCK,
    )
    candidate_blocks = (
        join_lookup(
            positions.withColumnRenamed("node", "b"),
            tile_pairs.where("NOT is_proven"),
            ["b"],
        )
        .where(f"{BOX.squared_gap(POINT.box)} <= {squared_radius}")
        .groupBy("node", "b", "block")
        .agg(*to_named_columns(other_box=extent, others="collect_list(struct(x, y))"))
    )
    matched_pairs = (
        Lookup(candidate_blocks, is_small=False)
        .join(
            positions.drop("block"),
            ["node"],
            f"{_OTHER_BOX.squared_gap(POINT.box)} <= {squared_radius}",
        )
        .selectExpr("node", "b", "struct(x, y) AS me", "explode(others) AS other")
        .where(are_neighbours)
    )
    confirmed_edges = tile_pairs.where("is_proven").selectExpr("node AS a", "b")
    return confirmed_edges.union(matched_pairs.select("node", "b").distinct())
