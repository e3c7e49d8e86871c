"""Spatial partitioning of the portfolio: partitioned storage and load-balanced partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import Box, Extent
from zonetag.operators import balancing
from zonetag.operators.centres import assign_to_centres, create_centres_df, fit_centres
from zonetag.operators.geometry import with_envelope
from zonetag.operators.grid import (
    Grid,
    materialize_with_extent,
    assign_partition_numbers,
)
from zonetag.plans.book import PARTITIONS, Book
from zonetag.session import materialize, new_work_path
from zonetag.sources.folders import overwrite_table
from zonetag.sources.place_store import SpatialStore

MAX_POINTS_PER_CELL = 20
MAX_SPLITS = 20

# The part of the extent that window_read queries, as fractions of its width and height.
QUERY_WINDOW = Extent(minx=0.25, maxx=0.5, miny=0.5, maxy=0.75)


def copartition_by_cell(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Write locations and boundaries co-partitioned by cell, so each partition can be joined independently.

    Each occupied cell has one directory, and a row is replicated in full to every cell it intersects.
    Skewed cells are written by multiple tasks. Returns the partition number of each stored replica.
    """
    portfolio, output = Book(spark, data_dir), output or new_work_path(spark, "by-cell")
    grid, envelopes = portfolio.gridded_envelopes(partitions)
    occupied_cells = materialize(assign_partition_numbers(grid.occupied(envelopes)))

    def write_partitioned(table: str, side: str) -> DataFrame:
        df = _keep_rows_with_envelope(portfolio.read(table))
        replicas = grid.join_cells(grid.copy_to_cells(df), occupied_cells).drop(
            "box", "cell_id"
        )
        rebalanced = replicas.hint("rebalance", "partition_no")
        written = overwrite_table(rebalanced, f"{output}/{table}", "partition_no")
        return written.selectExpr(
            f"'{side}' AS side", "partition_no", f"{side}_id AS record_id"
        )

    return write_partitioned("pois", "poi").union(
        write_partitioned("boundaries", "boundary")
    )


def window_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fractions: Extent = QUERY_WINDOW,
) -> DataFrame:
    """Write the locations to a spatial store, then run a window query that scans only part of it."""
    portfolio = Book(spark, data_dir)
    pois, extent = materialize_with_extent(
        _keep_rows_with_envelope(portfolio.once("pois", "poi_id", "wkt"))
    )
    store = SpatialStore(spark, output or new_work_path(spark, "by-place"))
    store.write(pois, Grid.over(extent, PARTITIONS), "poi_id")
    window = extent.part(Extent(*fractions))
    is_within = window.box.covers(Box())
    return store.read(window).selectExpr("poi_id", "wkt", f"{is_within} AS box_within")


def split_hot_cells(
    spark: SparkSession,
    data_dir: str,
    partitions: int = PARTITIONS,
    most_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Recursively split overloaded cells into quadrants until each holds at most ``most_points`` rows."""
    grid, points = Book(spark, data_dir).gridded_points(partitions)
    return balancing.split_cells(points, grid, most_points, MAX_SPLITS)


def median_split_partitions(
    spark: SparkSession, data_dir: str, halvings: int = 6
) -> DataFrame:
    """Build approximately balanced partitions by splitting at exact medians, alternating between x and y."""
    return balancing.build_median_partitions(
        Book(spark, data_dir).point_rows(), halvings
    )


def approx_balanced_grid(
    spark: SparkSession, data_dir: str, per_axis: int = 7
) -> DataFrame:
    """Build a grid with lines at approximate quantiles, so its cells have nearly equal load."""
    return balancing.build_quantile_grid(Book(spark, data_dir).point_rows(), per_axis)


def learned_partition_centres(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Fit cluster centres for compact partitions, save them, and assign each location to one."""
    output = output or new_work_path(spark, "centres")
    grid, point_rows = Book(spark, data_dir).gridded_points(partitions, "poi_id")
    points = materialize(point_rows.distinct())
    overwrite_table(
        create_centres_df(spark, fit_centres(points, grid, partitions)), output
    )
    return assign_to_stored_centres(points, output)


def assign_to_stored_centres(points: DataFrame, folder: str) -> DataFrame:
    """Assign rows with ``x`` and ``y`` to the centres saved by ``learned_partition_centres``."""
    centres = sorted(points.sparkSession.read.parquet(folder).collect())
    return assign_to_centres(points, [(x, y) for _, x, y in centres]).drop("cost")


def _keep_rows_with_envelope(df: DataFrame) -> DataFrame:
    return with_envelope(df).where("box IS NOT NULL").drop("kind")
