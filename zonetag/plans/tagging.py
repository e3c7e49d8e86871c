"""Tagging locations with the boundaries that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import BOX, INSIDE, Box, placement_name
from zonetag.operators import shapes
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import count_duplicate_shapes
from zonetag.operators.geometry import IS_POINT, with_envelope, with_point
from zonetag.operators.grid import Grid, materialize_with_extent
from zonetag.operators.lines import tag_by_cell
from zonetag.plans.book import LABEL_SQL, PARTITIONS, Book
from zonetag.session import new_work_path
from zonetag.sources.folders import overwrite_table
from zonetag.sources.tables import ROW_ID_EXPRS


def tag_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every location row with the lowest-id boundary that contains its point.

    Returns one row per input row, including duplicates. Rows without a point or a match get the label ''.
    """
    portfolio = Book(spark, data_dir)
    pois = with_point(portfolio.read("pois", "poi_id", *ROW_ID_EXPRS, "wkt")).drop(
        "wkt"
    )
    tagged = portfolio.tag_index().tag(pois, unique=True)
    return tagged.selectExpr(
        "poi_id", "x IS NOT NULL AS has_point", "boundary_id", LABEL_SQL
    )


def tag_points_by_cell(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Tag each location row once per grid cell that it shares with a boundary, as the file job does.

    Duplicates are preserved and all geometry types are tagged. A point on a cell edge appears twice,
    and a point whose cells have no boundary is dropped.
    """
    portfolio = Book(spark, data_dir)
    pois, extent = materialize_with_extent(
        with_envelope(portfolio.read("pois", "poi_id", "wkt")).selectExpr(
            "poi_id",
            "kind",
            "box",
            f"IF({IS_POINT}, NULL, wkt) AS wkt",
            "monotonically_increasing_id() AS line_id",
        )
    )
    tagged = tag_by_cell(
        pois,
        portfolio.tag_index(),
        Grid.over(extent, partitions),
        portfolio.envelopes("boundaries"),
    )
    return tagged.selectExpr("poi_id", "cell_id", "boundary_id", LABEL_SQL)


def tag_points_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each location to every boundary that contains it."""
    portfolio = Book(spark, data_dir)
    return (
        portfolio.area_index()
        .matches(portfolio.points())
        .selectExpr(
            "poi_id",
            "boundary_id",
            "risk_label",
            "count(*) OVER (PARTITION BY poi_id, x, y) AS match_count",
        )
    )


def tag_worst_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each location with the most severe boundary that contains it, breaking ties by lowest id.

    Labels missing from ``risk_classes`` rank last.
    """
    portfolio = Book(spark, data_dir)
    ranked = portfolio.rated_boundaries().selectExpr(
        "severity IS NULL AS unrated", "-bigint(severity) AS mildness", "*"
    )
    tagged = AreaIndex.for_tagging(ranked).tag(portfolio.points())
    return tagged.selectExpr("poi_id", "boundary_id", LABEL_SQL, "severity")


def tag_two_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag each location against both the risk and district layers, and write the result."""
    enriched = Book(spark, data_dir).points_in_both_layers().drop("x", "y")
    return overwrite_table(enriched, output or new_work_path(spark, "two-layer-tags"))


def tag_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag footprints, lines and other shapes with the lowest-id boundary that fully contains them."""
    portfolio = Book(spark, data_dir)
    non_points = (
        with_point(portfolio.read("pois", "poi_id", "wkt"))
        .where("x IS NULL")
        .drop("x", "y")
    )
    tagged = shapes.tag_shapes(non_points.distinct(), "poi_id", portfolio.tag_index())
    return tagged.selectExpr(
        "poi_id", "kind AS geometry_kind", "boundary_id", LABEL_SQL
    )


def conflicting_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations contained in overlapping boundaries with different labels."""
    portfolio = Book(spark, data_dir)
    shape_counts = count_duplicate_shapes(
        portfolio.boundaries().distinct(), "boundary_id", "risk_label"
    )
    return (
        AreaIndex.build(shape_counts, unique=True)
        .matches(portfolio.points())
        .groupBy("poi_id", "x", "y")
        .agg(
            *to_named_columns(
                match_count="sum(copies)", labels="sort_array(collect_set(risk_label))"
            )
        )
        .where("size(labels) > 1")
        .selectExpr(
            "poi_id",
            "match_count",
            "bigint(size(labels)) AS label_count",
            "array_join(labels, '|') AS label_list",
        )
    )


def point_boundary_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point within a boundary's envelope as inside, on the border or outside."""
    portfolio = Book(spark, data_dir)
    return (
        portfolio.area_index()
        .select("boundary_id")
        .relations(portfolio.points())
        .selectExpr(
            "poi_id",
            "boundary_id",
            f"{placement_name('placement')} AS placement",
            f"placement = {INSIDE} AS is_contained",
        )
    )


def envelope_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join locations and boundaries of any type on envelope intersection, as candidates for an exact test."""
    portfolio = Book(spark, data_dir)
    boundary_box = Box.of("outer_box")
    pois = portfolio.envelopes("pois", "poi_id")
    boundaries = portfolio.envelopes("boundaries", "boundary_id").withColumnRenamed(
        "box", "outer_box"
    )
    pairs = Boxes.of(pois.distinct()).meeting(
        Boxes.of(boundaries.distinct(), boundary_box)
    )
    return pairs.selectExpr(
        "poi_id", "boundary_id", f"{boundary_box.covers(BOX)} AS box_within"
    )
