"""Geometry measures for areas: surface area, perimeter and component counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.operators.columns import to_named_columns, columns_except
from zonetag.operators.edges import explode_rings, explode_edges


def compute_area_measures(areas: DataFrame) -> DataFrame:
    """Replace the geometry of distinct rows from ``parse_areas`` with counts, ``length`` and ``size``.

    ``size`` is the total shell area minus the total hole area, computed with the shoelace formula.
    """
    columns = columns_except(areas, "polygons", "box")
    # Measure y relative to the ring's first vertex to avoid precision loss with large coordinates.
    edges, edge = explode_edges(explode_rings(areas).selectExpr("*", "ys[0] AS _base"))
    shoelace_term = f"{edge.dx} * (({edge.y1} - _base) + ({edge.y2} - _base))"
    ring_measures = edges.groupBy(*columns, "polygon_no", "ring_no").agg(
        *to_named_columns(
            edges="count(*)",
            length=f"sum({edge.length})",
            size=f"abs(sum({shoelace_term})) / 2D",
        )
    )
    return ring_measures.groupBy(*columns).agg(
        *to_named_columns(
            polygon_count="int(count_if(ring_no = 0))",
            hole_count="int(count_if(ring_no > 0))",
            position_count="int(sum(edges + 1))",
            length="sum(length)",
            size="sum(IF(ring_no = 0, size, -size))",
        )
    )
