"""Validation and cleanup of the risk map before it is used for tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import Path
from zonetag.functions.wkt import polygons_to_wkt
from zonetag.operators import outlines, reshape
from zonetag.operators.columns import to_named_columns
from zonetag.operators.geometry import (
    IS_AREA,
    IS_EMPTY,
    with_validity_check,
    with_polygons,
)
from zonetag.operators.lookup import join_lookup
from zonetag.operators.measures import compute_area_measures
from zonetag.plans.book import LABEL_SQL, Book
from zonetag.session import materialize, new_work_path
from zonetag.sources.folders import overwrite_table


def _vertex_count_sql(polygons_col: str) -> str:
    return f"size({Path.through(f'flatten({polygons_col})').xs})"


def boundary_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per boundary vertex, in WKT order, so downstream jobs do not need to parse WKT."""
    vertices = (
        Book(spark, data_dir)
        .areas()
        .selectExpr("boundary_id", "posexplode(polygons) AS (polygon_no, rings)")
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring.xs) AS (vertex_no, x)")
        .selectExpr("* EXCEPT (ring)", "ring.ys[vertex_no] AS y")
    )
    return overwrite_table(vertices, output or new_work_path(spark, "vertices"))


def boundary_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each boundary's size and complexity to identify slivers and geometries that are costly to test."""
    measures = compute_area_measures(Book(spark, data_dir).areas().drop("risk_label"))
    return measures.withColumnsRenamed({"length": "perimeter_m", "size": "area_m2"})


def boundary_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each boundary as ``unreadable``, ``empty``, ``not_area``, a validity error, or ``simple``."""
    return with_validity_check(
        Book(spark, data_dir).once("boundaries", "boundary_id", "wkt")
    ).selectExpr(
        "boundary_id",
        f"""CASE WHEN kind IS NULL THEN 'unreadable' WHEN {IS_EMPTY} THEN 'empty'
            WHEN NOT {IS_AREA} THEN 'not_area' ELSE coalesce(flaw, 'simple') END AS verdict""",
    )


def repair_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert self-intersecting or incorrectly nested boundaries to valid geometries covering the same area."""
    validated = with_validity_check(
        Book(spark, data_dir).once("boundaries", "boundary_id", "wkt")
    )
    invalid_areas = validated.where(f"{IS_AREA} AND flaw IS NOT NULL")
    return outlines.repair_polygons(invalid_areas, "boundary_id").select(
        "boundary_id",
        *to_named_columns(area_m2="size", repaired_wkt=polygons_to_wkt("polygons")),
    )


def duplicate_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boundaries with the same geometry under different ids, and flag conflicting labels.

    Geometries are compared by a digest of their coordinates, so WKT formatting does not matter and
    only the digests are shuffled.
    """
    parsed = with_polygons(
        Book(spark, data_dir).once("boundaries", "boundary_id", LABEL_SQL, "wkt")
    )
    coordinates_sql = r"regexp_replace(string(polygons), r'-0\.0\b', '0.0')"
    digests = materialize(
        parsed.where(IS_AREA).selectExpr(
            "boundary_id",
            "risk_label",
            f"unhex(sha2(concat(kind, {coordinates_sql}), 256)) AS digest",
        )
    )
    groups = digests.groupBy("digest").agg(
        *to_named_columns(
            kept_id="min(boundary_id)",
            group_size="count(*)",
            labels_differ="min(risk_label) != max(risk_label)",
        )
    )
    return join_lookup(digests, groups.where("group_size > 1"), ["digest"]).drop(
        "digest", "risk_label"
    )


def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance: float = 10.0
) -> DataFrame:
    """Simplify boundaries within a tolerance in metres to reduce the cost of tagging."""
    simplified = (
        Book(spark, data_dir)
        .areas()
        .withColumn("thinned", reshape.simplified(tolerance))
    )
    return simplified.select(
        "boundary_id",
        *to_named_columns(
            positions_before=_vertex_count_sql("polygons"),
            positions_after=_vertex_count_sql("thinned"),
            simplified_wkt=polygons_to_wkt("thinned"),
        ),
    )
