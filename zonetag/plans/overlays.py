"""Spatial overlays of boundaries with each other, districts, footprints and tiles. Areas are in square metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import double
from zonetag.functions.wkt import polygons_to_wkt
from zonetag.operators import overlay
from zonetag.operators.columns import to_named_columns
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import (
    WKT_DIGEST_SQL,
    count_duplicate_shapes,
    keep_top_n_per_shape,
)
from zonetag.operators.coverage import compute_coverage
from zonetag.operators.geometry import (
    IS_AREA,
    parse_areas,
    parse_valid_areas,
    with_validity_check,
)
from zonetag.operators.lookup import join_lookup
from zonetag.operators.outlines import flatten, dissolve_groups
from zonetag.operators.reshape import clip_to_tiles
from zonetag.operators.shapes import tag_shapes
from zonetag.plans.book import Book
from zonetag.session import materialize, new_work_path
from zonetag.sources.folders import overwrite_table

# Intersections with an area up to this threshold are treated as slivers and are not reported.
SLIVER_THRESHOLD = 0.1


def boundary_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of boundaries that overlap or touch, and whether their labels match."""
    pairs = overlay.find_intersecting_rows(Book(spark, data_dir).boundaries())
    return pairs.selectExpr(
        "left.boundary_id AS left_id",
        "right.boundary_id AS right_id",
        "left.risk_label = right.risk_label AS same_label",
    )


def clip_boundaries_to_tiles(
    spark: SparkSession, data_dir: str, side: float = 1000.0
) -> DataFrame:
    """Clip valid boundaries to tiles to avoid replicating the full geometry to each tile."""
    areas = parse_valid_areas(
        Book(spark, data_dir).once("boundaries", "boundary_id", "wkt")
    )
    clipped = clip_to_tiles(areas.select("boundary_id", "polygons"), side)
    return clipped.where(f"size > {double(SLIVER_THRESHOLD)}").select(
        "boundary_id",
        "tile_x",
        "tile_y",
        *to_named_columns(area_m2="size", piece_wkt=polygons_to_wkt("polygons")),
    )


def district_risk_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and share of each valid district covered by each valid risk boundary."""
    portfolio = Book(spark, data_dir)
    boundaries = parse_valid_areas(portfolio.boundaries().distinct()).drop(
        "wkt", "size"
    )
    districts = parse_valid_areas(
        portfolio.read("districts", "district_id", "wkt")
    ).drop("wkt")
    intersections = overlay.compute_intersection_sizes(boundaries, districts)
    return intersections.where(f"shared_size > {double(SLIVER_THRESHOLD)}").selectExpr(
        "district_id",
        "boundary_id",
        "risk_label",
        "shared_size AS area_m2",
        "shared_size / size AS district_share",
    )


def dissolve_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve valid boundaries that share a label and overlap or touch into single geometries."""
    shapes = count_duplicate_shapes(
        Book(spark, data_dir).boundaries().distinct(), "boundary_id", "risk_label"
    )
    valid_areas = materialize(parse_valid_areas(shapes))
    index = AreaIndex.build(
        valid_areas.select("shape_id", "risk_label", "wkt"), unique=True
    )
    groups = overlay.find_connected_groups(index, same=["risk_label"]).drop(
        "risk_label"
    )
    grouped = materialize(valid_areas.drop("wkt").join(groups, "shape_id"))
    member_counts = grouped.groupBy("group_id", "risk_label").agg(
        *to_named_columns(member_count="sum(copies)")
    )
    return member_counts.join(dissolve_groups(grouped), "group_id").select(
        *member_counts.columns,
        *to_named_columns(area_m2="size", merged_wkt=polygons_to_wkt("polygons")),
    )


def flatten_risk_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the risk map without overlaps, so tags do not depend on the order in which boundaries are tested.

    Overlaps are assigned to the lowest id, as in ``tag_points``, so locations keep their tags. A boundary
    reduced to a sliver or less, such as a duplicate, is dropped. Any existing table in ``output`` is overwritten.
    """
    shapes = materialize(
        keep_top_n_per_shape(Book(spark, data_dir).boundaries(), ["boundary_id"])
    )
    flattened = flatten(
        with_validity_check(shapes).where(IS_AREA), "boundary_id"
    ).where(f"size > {double(SLIVER_THRESHOLD)}")
    risk_map = flattened.join(shapes.drop("wkt"), "boundary_id").select(
        "boundary_id",
        "risk_label",
        *to_named_columns(area_m2="size", flat_wkt=polygons_to_wkt("polygons")),
    )
    return overwrite_table(risk_map, output or new_work_path(spark, "flat-map"))


def footprint_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each footprint's area under each risk label, including footprints that cross a border.

    Labels are measured independently, so shares sum to more than 1 where they overlap. Area outside all
    boundaries has a null label. ``contained_whole`` indicates whether a single boundary contains the footprint.
    """
    portfolio = Book(spark, data_dir)
    pois = materialize(
        portfolio.read("pois", "poi_id", "wkt").where("wkt ILIKE '%polygon%'")
    )
    footprints = materialize(
        count_duplicate_shapes(pois, "poi_id").selectExpr(
            "shape_id AS area_id", WKT_DIGEST_SQL, "wkt"
        )
    )
    boundaries = materialize(
        count_duplicate_shapes(
            portfolio.boundaries(), "boundary_id", "risk_label"
        ).selectExpr("shape_id AS area_id", "risk_label AS label", "wkt")
    )
    index = AreaIndex.build(
        boundaries.selectExpr("area_id AS boundary_id", "wkt"), unique=True
    )
    coverage = compute_coverage(parse_areas(footprints), parse_areas(boundaries)).where(
        f"size > {double(SLIVER_THRESHOLD)}"
    )
    shares = coverage.join(
        tag_shapes(footprints, "area_id", index), "area_id"
    ).selectExpr(
        "digest",
        "label AS risk_label",
        "size AS area_m2",
        "least(share, 1D) AS ground_share",
        "boundary_id IS NOT NULL AS contained_whole",
    )
    return join_lookup(
        pois.selectExpr("poi_id", WKT_DIGEST_SQL).distinct(), shares, ["digest"]
    ).drop("digest")
