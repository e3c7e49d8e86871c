"""Per-area geometry transformations: clipping and simplification."""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from zonetag.kernels.clipping import clip_batches
from zonetag.kernels.thinning import simplify_polygons
from zonetag.operators.geometry import POLYGONS_TYPE


def clip_to_tiles(areas: DataFrame, side: float) -> DataFrame:
    """Clip each row's simple ``polygons`` to a grid of square tiles.

    Returns one row per piece, with ``tile_x``, ``tile_y``, ``polygons`` and ``size``. Disconnected
    parts of a ring within the same tile remain a single ring, joined along the tile boundary.
    """
    if side <= 0:
        raise ValueError(f"side must be positive, got {side}")
    piece_schema = (
        f"tile_x bigint, tile_y bigint, polygons {POLYGONS_TYPE}, size double"
    )
    schema = f"{areas.drop('polygons').schema.toDDL()}, {piece_schema}"
    return areas.mapInArrow(functools.partial(clip_batches, side=side), schema)


def simplified(tolerance: float) -> Column:
    """Simplify ``polygons`` by removing vertices within ``tolerance`` of the edge that replaces them.

    Every ring keeps its first and closing vertices, and at least four vertices in total.
    """

    @arrow_udf(POLYGONS_TYPE)
    def simplify_udf(polygons: pa.Array) -> pa.Array:
        return simplify_polygons(polygons, tolerance)

    return simplify_udf("polygons")
