"""Proximity jobs based on distances to boundaries and between locations. Distances are in metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import placement_name
from zonetag.operators import clusters, neighbours
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import keep_top_n_per_shape
from zonetag.operators.nearest import find_nearest_areas
from zonetag.plans.book import LABEL_SQL, Book


def nearest_boundary_within(
    spark: SparkSession, data_dir: str, within: float = 2000.0
) -> DataFrame:
    """Return each location with its nearest boundary, or with nulls if none is within the given distance."""
    portfolio = Book(spark, data_dir)
    nearest = find_nearest_areas(
        portfolio.points(), portfolio.tag_index(), within=within
    )
    return nearest.selectExpr(
        "poi_id", "boundary_id", LABEL_SQL, "distance AS distance_m"
    )


def k_nearest_boundaries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest high-risk boundaries for each location, with no distance limit."""
    portfolio = Book(spark, data_dir)
    candidates = keep_top_n_per_shape(
        portfolio.high_risk_boundaries().distinct(), ["boundary_id"], keep=k
    )
    nearest = find_nearest_areas(
        portfolio.points(), AreaIndex.build(candidates, unique=True), k
    )
    return nearest.where("boundary_id IS NOT NULL").selectExpr(
        "poi_id", "rank AS nearness_rank", "boundary_id", "distance AS distance_m"
    )


def near_border_pois(
    spark: SparkSession, data_dir: str, within: float = 25.0
) -> DataFrame:
    """Return locations near a boundary edge, on either side, where a small position error could change the tag."""
    portfolio = Book(spark, data_dir)
    candidates = (
        portfolio.area_index(reach=within)
        .select("boundary_id")
        .near(portfolio.points())
    )
    return candidates.where("ring_distance IS NOT NULL").selectExpr(
        "poi_id",
        "boundary_id",
        f"{placement_name('placement')} AS placement",
        "ring_distance AS ring_distance_m",
    )


def value_concentration(
    spark: SparkSession, data_dir: str, radius: float = 200.0
) -> DataFrame:
    """Return the location count and insured value within ``radius`` of each location, as single-fire exposure."""
    points = Book(spark, data_dir).points("insured_value")
    totals = neighbours.with_neighbour_totals(
        points, radius, near_count="1L", near_value="coalesce(insured_value, 0)"
    )
    return totals.select("poi_id", "near_count", "near_value")


def density_clusters(
    spark: SparkSession, data_dir: str, radius: float = 100.0, least_neighbours: int = 5
) -> DataFrame:
    """Cluster locations with DBSCAN to find built-up areas through which a fire could spread."""
    points = Book(spark, data_dir).points()
    return clusters.find_dbscan_clusters(points, "poi_id", radius, least_neighbours)
