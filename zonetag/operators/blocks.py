"""Group positions into spatially compact blocks of bounded size, regardless of point density."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions.planar import BOX, POINT
from zonetag.operators.columns import to_named_columns
from zonetag.operators.lookup import Lookup
from zonetag.session import materialize, materialize_with_metrics

_DENSE_TILE_ROW_BYTES = 128


def with_blocks(positions: DataFrame, max_block_size: int) -> DataFrame:
    """Assign a ``block`` to distinct, tiled positions, with at most ``max_block_size`` positions per block.

    Each tile starts as one block. Oversized blocks are recursively split on a grid over the bounding
    box of their positions.
    """
    columns = positions.columns
    positions = materialize(
        positions.selectExpr("*", "xxhash64(tile_x, tile_y) AS block")
    )
    cells_per_axis = f"(ceil(sqrt(2 * held / {max_block_size})) - 1E-6D)"
    cell_indices = ", ".join(
        f"coalesce(floor(try_divide({axis} - {low}, {high} - {low}) * {cells_per_axis}), 0)"
        for axis, low, high in [("x", BOX.minx, BOX.maxx), ("y", BOX.miny, BOX.maxy)]
    )
    while True:
        block_stats = positions.groupBy("block").agg(
            *to_named_columns(held="count(*)", box=POINT.box.extent().struct())
        )
        oversized_blocks, (num_oversized,) = materialize_with_metrics(
            block_stats.where(f"held > {max_block_size}"), "count(*)"
        )
        if not num_oversized:
            return positions
        joined = Lookup.bounded(
            oversized_blocks, num_oversized * _DENSE_TILE_ROW_BYTES
        ).join(positions, ["block"], how="left")
        positions = joined.selectExpr(
            *columns, f"xxhash64(block, {cell_indices}) AS block"
        )
