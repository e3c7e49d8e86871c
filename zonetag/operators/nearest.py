"""Exact k-nearest-neighbour (kNN) join from points to areas, at any distance.

An expanding-radius search would compare every point in an unmapped region with most of the map.
Instead, both inputs are aggregated into a tile pyramid of square *nodes*, traversed top-down. Each
point node keeps only the area nodes that could contain a nearest neighbour, and its children inherit
those candidates. The candidate pieces of each leaf node are then ranked for each of its points, in
groups of bounded size.

Every level uses the same pruning rule: if ``k`` areas are within ``kth_distance`` of a node's centre,
a point in that node only needs to search up to ``kth_distance`` plus its own distance to the centre.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from zonetag.functions.planar import POINT, XY, Box, Extent, double
from zonetag.kernels.distances import (
    RANK_STEPS_PER_UNIT,
    TIE_TOLERANCE,
    rank_nearest_areas,
)
from zonetag.operators.columns import to_named_columns, columns_except
from zonetag.operators.containment import PIECE_BOX, AreaIndex
from zonetag.operators.edges import PATH
from zonetag.operators.lookup import Lookup, cogroup
from zonetag.operators.salting import SALT_COLUMN
from zonetag.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MOST_POINTS_PER_GROUP = MOST_PIECES_PER_GROUP = 100_000
_FEWEST_POINTS_WORTH_A_SPLIT = 5000

# A leaf covers 8x8 tiles, an internal node has 8x8 children, and the top level has at most 16x16 nodes.
_TILES_PER_NODE = 8
_BITS_PER_LEVEL = 3
_BITS_AT_TOP = 4
_MOST_BITS = 48
_LEVELS_PER_CHECKPOINT = 3
_NODE_ROW_BYTES = 48

_NODE = XY("node_x", "node_y")
_ITEM = XY("item_x", "item_y")
_NODE_BOX = Box.of("node_box")
_GROUP = [*_NODE, "point_share", "piece_share"]
_IS_WITHIN_LIMIT = f"sqrt({_NODE_BOX.squared_gap(PIECE_BOX)}) <= limit"


def find_nearest_areas(
    points: DataFrame, index: AreaIndex, k: int = 1, within: float = math.inf
) -> DataFrame:
    """Return up to ``k`` rows per distinct point, with point and area columns, ``distance`` and ``rank``.

    The distance is 0 inside an area or on its boundary. Areas are ranked from 1 by distance in whole
    millimetres, with ties broken by their first column, a numeric key. Areas farther than ``within``
    are excluded. An unmatched point gets one row with null result columns.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    columns, schema = points.columns, points.schema
    points, (point_count, *bounds) = materialize_with_metrics(
        points, "count(*)", *POINT.box.extent()
    )
    leaf_side = _TILES_PER_NODE * index.pieces.typical_tile_side
    pyramid = _TilePyramid([Extent(*bounds), index.pieces.extent], leaf_side)
    points = points.selectExpr("*", *pyramid.node_of(POINT, _NODE))
    pieces = index.pieces.rows.selectExpr(
        f"struct({', '.join(index.columns)}) AS area",
        "polygon_no",
        "piece_box",
        *PATH,
        *pyramid.node_of(PIECE_BOX.centre, _ITEM),
    )
    nodes = materialize(
        points.groupBy(*_NODE).agg(
            *to_named_columns(node_box=POINT.box.extent().struct(), held="count(*)")
        )
    )
    pairs = _find_candidate_leaf_pairs(
        nodes, pieces, pyramid, f"area.{index.columns[0]}", k, within
    )
    candidates = pairs.join(pieces, list(_ITEM)).where(_IS_WITHIN_LIMIT)

    target_size = max(
        point_count // (4 * get_shuffle_partitions(points.sparkSession)),
        _FEWEST_POINTS_WORTH_A_SPLIT,
    )
    salt_counts, has_salted_pieces = _plan_node_salts(
        nodes, pairs, min(target_size, MOST_POINTS_PER_GROUP)
    )
    ranked = cogroup(
        _salt_and_replicate(points, salt_counts, "point", ", ".join(columns)).select(
            *_GROUP, *columns
        ),
        _salt_and_replicate(candidates, salt_counts, "piece", "area").select(
            *_GROUP, *columns_except(pieces, *_ITEM)
        ),
        _GROUP,
        lambda point_group, piece_group: rank_nearest_areas(
            point_group.select(columns), piece_group, k, within
        ),
        StructType([*schema, pieces.schema["area"]])
        .add("distance", "double")
        .add("rank", "integer"),
    )
    if has_salted_pieces:
        rank_sql = f"""row_number() OVER (PARTITION BY {", ".join(columns)}
            ORDER BY floor(distance * {RANK_STEPS_PER_UNIT} + 0.5D) NULLS LAST, area)"""
        ranked = ranked.selectExpr("* EXCEPT (rank)", f"{rank_sql} AS rank")
        ranked = ranked.where(f"rank <= IF(area IS NULL, 1, {k})")
    return ranked.select(*columns, "area.*", "distance", "rank")


class _TilePyramid:
    """A hierarchy of square nodes covering the extents. Leaves have the given side and are indexed from 0."""

    def __init__(self, extents: list[Extent], side: float):
        non_empty_extents = [
            extent for extent in extents if extent.minx is not None
        ] or [Extent(0, 0, 0, 0)]
        minxs, maxxs, minys, maxys = zip(*non_empty_extents)
        self.origin = (min(minxs), min(minys))
        half_span = max(
            max(maxxs) / 2 - min(minxs) / 2, max(maxys) / 2 - min(minys) / 2
        )
        self.side = max(side, half_span / 2 ** (_MOST_BITS - 1))
        self.bits = int(half_span / self.side * 2 + 1).bit_length()

    def node_of(self, point: XY, names: XY) -> list[str]:
        return [
            f"floor(({value} - {double(origin)}) / {double(self.side)}) AS {name}"
            for value, origin, name in zip(point, self.origin, names)
        ]

    @property
    def shifts(self) -> list[int]:
        """The right shifts that map a leaf index to its node index at each level, top level first."""
        bits_below_top = max(self.bits - _BITS_AT_TOP, 0)
        return list(
            reversed(range(0, bits_below_top + _BITS_PER_LEVEL, _BITS_PER_LEVEL))
        )


def _find_candidate_leaf_pairs(
    nodes: DataFrame,
    pieces: DataFrame,
    pyramid: _TilePyramid,
    key: str,
    k: int,
    within: float,
) -> DataFrame:
    """Pair each point leaf with the piece leaves within its search radius, ``limit``."""
    anchor_sql = (
        f"min(struct({key} AS area, {PATH.position('size(xs) DIV 2').struct()} AS at))"
    )
    aggregations = {
        "piece_box": PIECE_BOX.extent().struct(),
        "anchor": anchor_sql,
        "pieces": "count(*)",
    }
    root_exprs = [f"0L AS {name}" for name in (*_NODE, *_ITEM)]
    pairs = nodes.sparkSession.sql(
        f"SELECT {', '.join(root_exprs)}, {double(within + TIE_TOLERANCE)} AS limit"
    )
    parent_shift = pyramid.bits
    for shift in pyramid.shifts:
        point_nodes = _level(nodes, _NODE, shift, node_box=_NODE_BOX.extent().struct())
        piece_nodes = _level(pieces, _ITEM, shift, **aggregations)
        parents = pairs.select(*_NODE, *_ITEM, "limit")
        children = _expand_to_children(
            _expand_to_children(parents, piece_nodes, _ITEM, parent_shift - shift),
            point_nodes,
            _NODE,
            parent_shift - shift,
        )
        pairs = _prune_pairs(children.where(_IS_WITHIN_LIMIT), k, within)
        parent_shift = shift
        if shift % (_LEVELS_PER_CHECKPOINT * _BITS_PER_LEVEL) == 0:
            pairs = materialize(pairs)
    return pairs


def _level(rows: DataFrame, node: XY, shift: int, **aggregations: str) -> DataFrame:
    ancestor_keys = {name: f"{name} >> {shift}" for name in node}
    return rows.groupBy(*to_named_columns(**ancestor_keys)).agg(
        *to_named_columns(**aggregations)
    )


def _expand_to_children(
    pairs: DataFrame, children: DataFrame, node: XY, bits: int
) -> DataFrame:
    """Expand the ``node`` side of each pair into one row per child node."""
    parent_keys = {"_x": f"{node.x} >> {bits}", "_y": f"{node.y} >> {bits}"}
    parents = pairs.withColumnsRenamed(dict(zip(node, parent_keys)))
    return parents.join(
        children.select("*", *to_named_columns(**parent_keys)), list(parent_keys)
    ).drop(*parent_keys)


def _prune_pairs(pairs: DataFrame, k: int, within: float) -> DataFrame:
    """Compute each node's ``limit`` from the anchors (representative area vertices) and drop pairs beyond it."""
    node_window = f"PARTITION BY {', '.join(_NODE)}"
    anchor_distance = _NODE_BOX.centre.distance(XY.of("anchor.at"))
    kth_distance = f"min(IF(rank = {k}, to_area, NULL)) OVER ({node_window})"
    radius = f"sqrt({_NODE_BOX.squared_span(_NODE_BOX.centre.box)})"
    limit = f"least(({kth_distance} + {radius}) * {double(1 + 1e-12)}, {double(within)}) + {double(TIE_TOLERANCE)}"
    return (
        pairs.repartition(*_NODE)
        .selectExpr(
            "*", f"min({anchor_distance}) OVER ({node_window}, anchor.area) AS to_area"
        )
        .selectExpr(
            "*",
            f"dense_rank() OVER ({node_window} ORDER BY to_area, anchor.area) AS rank",
        )
        .selectExpr("* EXCEPT (limit)", f"{limit} AS limit")
        .where(_IS_WITHIN_LIMIT)
        .select(*_NODE, *_ITEM, "node_box", "pieces", "limit")
    )


def _plan_node_salts(
    nodes: DataFrame, pairs: DataFrame, max_points: int
) -> tuple[Lookup, bool]:
    """Return salt counts for nodes that exceed the group size limits, and whether any pieces need salting."""
    row_counts = nodes.select(*_NODE, "held").unionByName(
        pairs.select(*_NODE, "pieces"), allowMissingColumns=True
    )
    salt_counts = row_counts.groupBy(*_NODE).agg(
        *to_named_columns(
            point_shares=f"ceil(sum(held) / {max_points})",
            piece_shares=f"ceil(sum(pieces) / {MOST_PIECES_PER_GROUP})",
        )
    )
    skewed_nodes, (node_count, piece_skew_count) = materialize_with_metrics(
        salt_counts.where("point_shares > 1 OR piece_shares > 1"),
        "count(*)",
        "count_if(piece_shares > 1)",
    )
    return (
        Lookup.bounded(skewed_nodes, node_count * _NODE_ROW_BYTES),
        piece_skew_count > 0,
    )


def _salt_and_replicate(
    rows: DataFrame, salt_counts: Lookup, side: str, key: str
) -> DataFrame:
    """Salt one side's rows in skewed nodes and replicate them across the other side's salts."""
    other_side = "piece" if side == "point" else "point"
    return (
        salt_counts.join(rows, _NODE, how="left")
        .drop(SALT_COLUMN)
        .selectExpr(
            "*",
            f"pmod(hash({key}), coalesce({side}_shares, 1)) AS {side}_share",
            f"explode(sequence(0, coalesce({other_side}_shares, 1) - 1)) AS {other_side}_share",
        )
    )
