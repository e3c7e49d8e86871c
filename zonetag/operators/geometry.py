"""Parse a ``wkt`` column into geometry columns. Malformed WKT yields nulls instead of raising an error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions import wkt
from zonetag.kernels.wkt import (
    read_and_inspect,
    read_envelopes,
    read_pieces,
    read_polygons,
)
from zonetag.operators.columns import with_columns_evaluated_once, with_kernel

IS_POINT = "(kind = 'POINT' AND box IS NOT NULL)"
IS_AREA = f"(kind IN {wkt.POLYGON_TYPES} AND box IS NOT NULL)"
IS_EMPTY = "(kind IS NOT NULL AND box IS NULL)"

BOX_TYPE = "struct<minx: double, maxx: double, miny: double, maxy: double>"
POLYGONS_TYPE = "array<array<struct<xs: array<double>, ys: array<double>>>>"
PIECES_TYPE = f"array<struct<polygon_no: int, box: {BOX_TYPE}, xs: array<double>, ys: array<double>>>"
_ENVELOPE_SCHEMA = f"kind string, box {BOX_TYPE}"


def with_point(df: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, which are null unless the WKT is a point."""
    extracted_df = df.selectExpr(
        "*", f"{wkt.extract_point_coordinates('wkt')} AS _numbers"
    )
    is_finite = "greatest(abs(x), abs(y)) < double('inf')"
    return with_columns_evaluated_once(
        extracted_df, **wkt.parse_coordinates("_numbers")._asdict()
    ).selectExpr(
        "* EXCEPT (_numbers, x, y)",
        f"IF({is_finite}, x, NULL) AS x",
        f"IF({is_finite}, y, NULL) AS y",
    )


def with_envelope(df: DataFrame) -> DataFrame:
    """Add the geometry type ``kind`` and the envelope ``box``. Empty geometries have a type but a null box."""
    return with_kernel(df, read_envelopes, ["wkt"], _ENVELOPE_SCHEMA)


def with_polygons(df: DataFrame) -> DataFrame:
    """Add the ``with_envelope`` columns and ``polygons``."""
    return with_kernel(
        df, read_polygons, ["wkt"], f"{_ENVELOPE_SCHEMA}, polygons {POLYGONS_TYPE}"
    )


def with_validity_check(df: DataFrame) -> DataFrame:
    """Add the ``with_polygons`` columns, plus each area's validation error ``flaw`` and its ``size``.

    ``size`` is only correct when ``flaw`` is null. ``flaw`` is the first of these that applies:

    - ``bad_edges``: a ring has fewer than three edges, or two edges intersect anywhere other than
      the shared endpoint of adjacent edges.
    - ``stray_hole``: a hole lies outside its shell or inside another hole of the same polygon.
    - ``nested_polygons``: the interiors of two polygons overlap.
    """
    schema = f"{_ENVELOPE_SCHEMA}, polygons {POLYGONS_TYPE}, flaw string, size double"
    return with_kernel(df, read_and_inspect, ["wkt"], schema)


def with_pieces(df: DataFrame) -> DataFrame:
    """Add the ``with_envelope`` columns and the ``pieces`` of all rings; see ``kernels.subdivision``."""
    return with_kernel(
        df, read_pieces, ["wkt"], f"{_ENVELOPE_SCHEMA}, pieces {PIECES_TYPE}"
    )


def parse_points(df: DataFrame) -> DataFrame:
    """Filter to points, replacing ``wkt`` with ``x`` and ``y``."""
    return with_point(df).where("x IS NOT NULL").drop("wkt")


def parse_envelopes(df: DataFrame) -> DataFrame:
    """Filter to rows that have an envelope, replacing ``wkt`` with ``box``."""
    return with_envelope(df).where("box IS NOT NULL").drop("wkt", "kind")


def parse_areas(df: DataFrame) -> DataFrame:
    """Filter to areas, replacing ``wkt`` with ``polygons`` and ``box``."""
    return with_polygons(df).where(IS_AREA).drop("wkt", "kind")


def parse_valid_areas(df: DataFrame) -> DataFrame:
    """Filter to valid areas and add ``box``, ``polygons`` and ``size``."""
    return (
        with_validity_check(df)
        .where(f"{IS_AREA} AND flaw IS NULL")
        .drop("kind", "flaw")
    )


def select_points(geometries: DataFrame, *columns: str) -> DataFrame:
    """Filter ``with_envelope`` output to points and select the given columns, ``x`` and ``y``."""
    return geometries.where(IS_POINT).selectExpr(
        *columns, "box.minx AS x", "box.miny AS y"
    )
