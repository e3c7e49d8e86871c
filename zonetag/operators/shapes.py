"""Spatial join of lines, footprints and other shapes to the areas that fully contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from zonetag.functions.planar import BOX
from zonetag.kernels.probes import are_contained, contain
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns, columns_except
from zonetag.operators.containment import AREA_BOX, AreaIndex
from zonetag.operators.geometry import with_envelope


def contains(area: Column | str, geometry: Column | str) -> Column:
    """Test whether ``area`` contains ``geometry`` in each row. Both are WKT columns."""
    return arrow_udf(contain, "boolean")(area, geometry)


def tag_shapes(df: DataFrame, key: str, index: AreaIndex) -> DataFrame:
    """Tag each row that has a parseable, non-empty ``wkt`` with the first area that contains it.

    Keys must be unique. ``wkt`` is replaced by ``kind``, ``box`` and the area columns (null if unmatched).
    Each shape is tested only against the area pieces that intersect its envelope.
    """
    shapes = Boxes.of(with_envelope(df).where("box IS NOT NULL"))
    candidates = (
        shapes.select(key, "box", box=BOX)
        .meeting(index.pieces, AREA_BOX.covers(BOX))
        .repartition(key)
        .groupBy(key, *index.columns)
        .agg(
            *to_named_columns(
                _pieces="collect_list(struct(polygon_no, piece_box, xs, ys))"
            )
        )
    )
    first_match_sql = (
        f"min(IF(_is_contained, struct({', '.join(index.columns)}), NULL))"
    )
    return (
        shapes.rows.join(candidates.hint("merge"), key, "left")
        .withColumn(
            "_is_contained", arrow_udf(are_contained, "boolean")("wkt", "_pieces")
        )
        .groupBy(*columns_except(shapes.rows, "wkt"))
        .agg(*to_named_columns(_first=first_match_sql))
        .selectExpr("* EXCEPT (_first)", "_first.*")
    )
