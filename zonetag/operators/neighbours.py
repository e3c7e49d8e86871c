"""Fixed-radius neighbour aggregation that avoids producing a row for every pair of points.

In a dense city the number of neighbour pairs grows quadratically with the number of points. Points
with identical coordinates are therefore pre-aggregated, then grouped into blocks. A block entirely
within the radius contributes one row; only partially covered blocks are scanned point by point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions.planar import BOX, POINT, double
from zonetag.kernels.discs import disc_sums
from zonetag.operators.blocks import with_blocks
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns
from zonetag.operators.lookup import Lookup, cogroup
from zonetag.operators.salting import SALT_COLUMN, KeySkewStats
from zonetag.operators.tiling import assign_points_to_tiles
from zonetag.session import materialize

MOST_PER_BLOCK = 200_000

_RADII_PER_TILE = 64


def with_neighbour_totals(
    points: DataFrame, radius: float, **weights: str
) -> DataFrame:
    """Add to each point the sum of each weight over all points within ``radius``, including itself.

    Weights are SQL expressions that must evaluate to non-null integers.
    """
    if radius <= 0:
        raise ValueError(f"radius must be positive, got {radius}")
    squared_radius = double(radius * radius)
    sums = to_named_columns(**{name: f"sum({name})" for name in weights})
    points = materialize(points)
    positions = (
        points.select("x", "y", *to_named_columns(**weights))
        .groupBy("x", "y")
        .agg(*sums)
    )
    tiled = assign_points_to_tiles(positions, double(_RADII_PER_TILE * radius))
    block_points = materialize(with_blocks(tiled, MOST_PER_BLOCK))
    blocks = block_points.groupBy("block").agg(
        *to_named_columns(box=POINT.box.extent().struct()), *sums
    )

    pairs = Boxes.of(blocks, BOX.grown(radius * (1 + 1e-6))).holding(
        block_points.select("x", "y"),
        f"{BOX.squared_gap(POINT.box)} <= {squared_radius}",
    )
    is_fully_covered = f"{BOX.squared_span(POINT.box)} <= {squared_radius}"
    boundary_pairs = pairs.where(f"NOT {is_fully_covered}").select("block", "x", "y")
    boundary_sums = cogroup(
        *KeySkewStats.of(boundary_pairs, ["block"], identity=["x", "y"]).salted(
            block_points
        ),
        lambda centres, candidates: disc_sums(
            centres, candidates, radius, list(weights)
        ),
        positions.schema,
    )
    totals = (
        pairs.where(is_fully_covered)
        .select(*positions.columns)
        .union(boundary_sums)
        .groupBy("x", "y")
        .agg(*sums)
    )
    return Lookup(totals, is_small=False).join(points, ["x", "y"]).drop(SALT_COLUMN)
