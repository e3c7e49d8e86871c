"""Rasterize areas so points can be tagged with a single equi-join and no geometry tests.

A *word* covers 64 pixels of one row. For each word and area, the raster stores a bitmask of the pixels
whose centres are assigned to that area. The masks are disjoint, so a point matches at most one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions.planar import double
from zonetag.operators.columns import to_named_columns, columns_except
from zonetag.operators.edges import explode_rings, explode_edges
from zonetag.operators.lookup import Lookup
from zonetag.operators.salting import SALT_COLUMN, get_bigint_columns
from zonetag.session import get_shuffle_partitions

_WORD_COLUMNS = ["pixel_row", "word"]


def rasterize(areas: DataFrame, key: str, pixel_size: float) -> DataFrame:
    """Return ``pixel_row``, ``word``, ``bits`` and the area columns, assigning overlaps to the lowest ``key``.

    Uses an even-odd scanline fill: each edge toggles the pixels to its left in the rows it crosses,
    so only the pixels inside its polygon remain set.
    """
    columns = columns_except(areas, "polygons", "box")
    size_sql = double(pixel_size)

    def pixel_index_sql(coordinate: str) -> str:
        return f"ceil({coordinate} / {size_sql} - 0.5D)"

    rings = explode_rings(
        areas.repartition(get_shuffle_partitions(areas.sparkSession), key)
    )
    rings = rings.selectExpr("*", f"{pixel_index_sql('array_min(xs)')} AS _leftmost")
    edges, edge = explode_edges(rings)
    start_row = pixel_index_sql(edge.box.miny)
    stop_row = pixel_index_sql(edge.box.maxy)
    crossing_x = f"({edge.x1} + ((pixel_row + 0.5D) * {size_sql} - {edge.y1}) * {edge.dx} / {edge.dy})"
    word_range = "sequence(shiftright(_leftmost, 6), shiftright(_flipped, 6))"
    toggle_mask = (
        "IF(word < shiftright(_flipped, 6), -1L, ~shiftleft(-1L, int(_flipped & 63)))"
    )
    filled = (
        edges.where(f"{start_row} < {stop_row}")
        .selectExpr("*", f"explode(sequence({start_row}, {stop_row} - 1)) AS pixel_row")
        .selectExpr(
            "*", f"greatest({pixel_index_sql(crossing_x)}, _leftmost) AS _flipped"
        )
        .selectExpr("*", f"explode({word_range}) AS word")
        .selectExpr(*_WORD_COLUMNS, *columns, "polygon_no", f"{toggle_mask} AS bits")
        .groupBy(*_WORD_COLUMNS, *columns, "polygon_no")
        .agg(*to_named_columns(bits="bit_xor(bits)"))
    )
    preceding_mask = f"""bit_or(bits) OVER (PARTITION BY pixel_row, word ORDER BY {key}, polygon_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    exclusive_mask = f"bits & ~coalesce({preceding_mask}, 0L) AS bits"
    return (
        filled.where("bits != 0")
        .selectExpr(*_WORD_COLUMNS, *columns, exclusive_mask)
        .where("bits != 0")
    )


def pixel_centre_sql(pixel_size: float) -> list[str]:
    """Return SQL for the ``x`` and ``y`` at which ``rasterize`` samples a point's pixel.

    A centre that lies on a ring is treated as lying just to the right of it, or failing that, just above it.
    """
    offsets = {"x": 1e-5, "y": 1e-8}
    return [
        f"(floor({axis} / {double(pixel_size)}) + 0.5D) * {double(pixel_size)} + {double(offset)} AS {axis}"
        for axis, offset in offsets.items()
    ]


def tag_from_raster(points: DataFrame, raster: Lookup, pixel_size: float) -> DataFrame:
    """Add the columns of the area assigned to each point's pixel, or nulls if there is none."""
    pixel_column = f"floor(x / {double(pixel_size)})"
    probes = points.selectExpr(
        "*",
        f"floor(y / {double(pixel_size)}) AS pixel_row",
        f"shiftright({pixel_column}, 6) AS word",
    )
    is_bit_set = f"getbit(bits, int({pixel_column} & 63)) = 1"
    tagged = raster.join(
        probes, _WORD_COLUMNS, is_bit_set, "left", identity=get_bigint_columns(points)
    )
    return tagged.drop(*_WORD_COLUMNS, "bits", SALT_COLUMN)
