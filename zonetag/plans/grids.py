"""Grid construction over the locations, and diagnostics on how the grid partitions both inputs.

A row is assigned to every cell its envelope intersects, so a point on a cell edge is in two cells. The
extent is computed from the locations only; boundaries never extend it.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import BOX, Box
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns
from zonetag.operators.geometry import with_envelope
from zonetag.operators.grid import (
    SPAN,
    Grid,
    collect_multipolygon,
    explode_span_to_cells,
    compute_extent,
    assign_partition_numbers,
    build_square_cells,
)
from zonetag.operators.lookup import join_lookup
from zonetag.plans.book import PARTITIONS, Book
from zonetag.session import materialize

SWEEP_PARTITION_COUNTS = (3, 8, 50, 200, 1000, 10000)


def geometry_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry type and envelope of every location and boundary, or nulls where the WKT has none."""
    portfolio = Book(spark, data_dir)
    pois = portfolio.read("pois", "'poi' AS side", "poi_id AS record_id", "wkt")
    boundaries = portfolio.read("boundaries", "'boundary'", "boundary_id", "wkt")
    parsed = with_envelope(pois.union(boundaries))
    return parsed.selectExpr(
        "side", "record_id", "kind AS geometry_kind", "box.*"
    ).distinct()


def poi_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of all locations, with counts of all rows and of rows with an envelope."""
    parsed = with_envelope(Book(spark, data_dir).read("pois", "wkt"))
    return parsed.selectExpr(
        *BOX.extent().columns(), "count(*) AS poi_rows", "count(box) AS envelope_rows"
    )


def uniform_grid(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Return every grid cell, including empty ones, with its bounds and outline."""
    grid = Grid.over(
        compute_extent(Book(spark, data_dir).envelopes("pois")), partitions
    )
    return grid.with_outline(grid.cells(spark))


def square_grid(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Return square cells covering the extent; the last row and column may extend beyond it."""
    return build_square_cells(
        spark, compute_extent(Book(spark, data_dir).envelopes("pois")), partitions
    )


def poi_cells_closed(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Map each location row to every cell its envelope intersects."""
    grid, pois = Book(spark, data_dir).gridded_envelopes(partitions, "poi_id")
    return grid.copy_to_cells(pois).select("poi_id", "cell_id")


def point_home_cell(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Assign each point to exactly one cell, so none is duplicated on a cell edge or dropped at the grid border."""
    grid, points = Book(spark, data_dir).gridded_points(partitions, "poi_id")
    return points.distinct().selectExpr("*", f"{grid.home_cell()} AS cell_id")


def cell_histogram(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Count the location rows intersecting each cell to identify empty cells and skew."""
    grid, pois = Book(spark, data_dir).gridded_envelopes(partitions, "poi_id")
    counts = grid.histogram(
        pois, poi_rows="count(*)", min_poi_id="min(poi_id)", max_poi_id="max(poi_id)"
    )
    return grid.join_cells(grid.cells(spark), counts, "left").fillna(0, "poi_rows")


def occupied_cells_numbered(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Return the cells that intersect at least one location, with consecutive partition numbers."""
    grid, pois = Book(spark, data_dir).gridded_envelopes(partitions)
    occupied_cells = grid.with_outline(assign_partition_numbers(grid.occupied(pois)))
    return occupied_cells.select("cell_id", "partition_no", *Box())


def boundary_cells(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Map each boundary row to every occupied cell its envelope intersects, or to null if there is none."""
    portfolio = Book(spark, data_dir)
    grid, pois = portfolio.gridded_envelopes(partitions)
    boundaries = materialize(
        grid.with_span(portfolio.envelopes("boundaries", "boundary_id"))
    )
    span_cells = explode_span_to_cells(
        boundaries.select("span").distinct(), str(grid.n)
    )
    matched_cells = grid.join_cells(span_cells, grid.occupied(pois), "left_semi")
    return join_lookup(boundaries, matched_cells, ["span"], "left").select(
        "boundary_id", "cell_id"
    )


def grid_multipolygon(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Return the grid before and after dropping empty cells, as one WKT string each, for a map viewer."""
    return render_grid_wkt(*Book(spark, data_dir).gridded_envelopes(partitions))


def render_grid_wkt(grid: Grid, pois: DataFrame) -> DataFrame:
    """Return ``cell_count`` and ``grid_wkt`` for the ``all`` and ``occupied`` stages."""
    cells_by_stage = {
        "all": grid.cells(pois.sparkSession),
        "occupied": grid.occupied(pois),
    }
    full_grid, occupied_grid = (
        collect_multipolygon(grid.with_outline(cells)).selectExpr(
            f"'{stage}' AS stage", "*"
        )
        for stage, cells in cells_by_stage.items()
    )
    return full_grid.union(occupied_grid)


def grid_summary(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Return a one-row summary of grid partitioning: occupied cells, replicated rows and dropped boundaries."""
    portfolio = Book(spark, data_dir)
    grid, pois = portfolio.gridded_envelopes(partitions)
    span_counts = materialize(
        _count_rows_per_span([grid], pois, portfolio.envelopes("boundaries"))
    )
    occupied = _count_rows_per_cell(span_counts).where("poi_rows > 0")
    matched_cells = grid.join_cells(
        explode_span_to_cells(span_counts, "n"), occupied.select("cell_id"), "left_semi"
    )
    matched_spans = matched_cells.drop("cell_id").distinct()
    counts = (
        occupied.selectExpr("'cell' AS fact", "poi_rows", "boundary_rows")
        .union(span_counts.selectExpr("'input'", "poi_rows", "boundary_rows"))
        .union(matched_spans.selectExpr("'kept'", "poi_rows", "boundary_rows"))
    )

    def sum_if_sql(fact: str, column: str) -> str:
        return f"sum(IF(fact = '{fact}', {column}, 0))"

    return counts.agg(
        *to_named_columns(
            cell_count=str(grid.n**2),
            occupied_cells="int(count_if(fact = 'cell'))",
            joined_cells="int(count_if(fact = 'cell' AND boundary_rows > 0))",
            poi_rows=sum_if_sql("input", "poi_rows"),
            poi_copies=sum_if_sql("cell", "poi_rows"),
            boundary_rows=sum_if_sql("input", "boundary_rows"),
            boundary_copies=sum_if_sql("cell", "boundary_rows"),
            dropped_boundary_rows=" - ".join(
                sum_if_sql(fact, "boundary_rows") for fact in ("input", "kept")
            ),
        )
    )


def grid_size_sweep(
    spark: SparkSession, data_dir: str, settings: Sequence[int] = SWEEP_PARTITION_COUNTS
) -> DataFrame:
    """Compare ``partitions`` settings by row replication and maximum cell load in a single pass."""
    portfolio = Book(spark, data_dir)
    base_grid, pois = portfolio.gridded_envelopes(settings[0])
    grids = [Grid.over(base_grid.extent, partitions) for partitions in settings]
    cell_counts = _count_rows_per_cell(
        _count_rows_per_span(
            grids, pois, materialize(portfolio.envelopes("boundaries"))
        )
    )
    requested_partitions_sql = f"array({', '.join(map(str, settings))})[grid_no]"
    return (
        cell_counts.where("poi_rows > 0")
        .groupBy(
            *to_named_columns(
                partitions_asked=requested_partitions_sql, cells_per_axis="n"
            )
        )
        .agg(
            *to_named_columns(
                occupied_cells="int(count(*))",
                poi_copies="sum(poi_rows)",
                boundary_copies="sum(boundary_rows)",
                max_cell_pois="max(poi_rows)",
                all_pairs="sum(poi_rows * boundary_rows)",
            )
        )
    )


def cell_join_load(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Return the join workload per cell: row counts, candidate pairs and pairs with intersecting envelopes.

    The per-cell cross join is never computed. Intersecting envelopes are found on fine-grained tiles, with
    identical envelopes deduplicated, and each pair is counted in every cell the two share.
    """
    portfolio = Book(spark, data_dir)
    outer_box = Box.of("outer_box")
    outer_span = Box.of("outer_span")
    pois = Boxes.of(portfolio.envelopes("pois"))
    grid = Grid.over(pois.extent, partitions)
    boundaries = materialize(portfolio.envelopes("boundaries"))
    box_counts = grid.with_span(boundaries.groupBy("box").count())
    pairs = replace(pois, rows=grid.with_span(pois.rows)).meeting(
        Boxes.of(box_counts.toDF("outer_box", "copies", "outer_span"), outer_box),
        SPAN.meets(outer_span),
    )
    pairs_by_span = pairs.groupBy(
        *to_named_columns(span=SPAN.overlap(outer_span).struct())
    )
    intersection_counts = (
        explode_span_to_cells(
            pairs_by_span.agg(*to_named_columns(pairs="sum(copies)")), str(grid.n)
        )
        .groupBy("cell_id")
        .agg(*to_named_columns(envelope_pairs="sum(pairs)"))
    )
    cell_counts = _count_rows_per_cell(
        _count_rows_per_span([grid], pois.rows, boundaries)
    )
    joined = grid.join_cells(
        cell_counts.where("poi_rows > 0 AND boundary_rows > 0"),
        intersection_counts,
        "left",
    )
    return joined.selectExpr(
        "cell_id",
        "poi_rows",
        "boundary_rows",
        "poi_rows * boundary_rows AS all_pairs",
        "coalesce(envelope_pairs, 0) AS envelope_pairs",
    )


def cell_mode_audit(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Return the locations that per-cell tagging would silently drop or duplicate."""
    portfolio = Book(spark, data_dir)
    grid, pois = portfolio.gridded_envelopes(partitions, "poi_id", "insured_value")
    pois = grid.with_span(pois)
    mapped_cells = grid.occupied(portfolio.envelopes("boundaries")).selectExpr(
        "cell_id", "true AS is_mapped"
    )
    span_counts = (
        grid.join_cells(
            explode_span_to_cells(pois.select("span").distinct(), str(grid.n)),
            mapped_cells,
            "left",
        )
        .groupBy("span")
        .agg(
            *to_named_columns(
                touched_cells="int(count(*))", copies="int(count(is_mapped))"
            )
        )
    )
    return (
        join_lookup(pois, span_counts.where("copies != 1"), ["span"])
        .selectExpr(
            "poi_id",
            "touched_cells",
            "copies",
            "IF(copies = 0, 'dropped', 'repeated') AS effect",
            "insured_value",
        )
        .distinct()
    )


def _count_rows_per_span(
    grids: Sequence[Grid], pois: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Count the rows of both inputs per grid and cell span, before they are replicated to cells."""
    envelopes = pois.selectExpr("box", "true AS is_poi").union(
        boundaries.selectExpr("box", "false")
    )
    span_dfs = [
        grid.with_span(envelopes).selectExpr(
            "is_poi", f"{grid_no} AS grid_no", f"{grid.n} AS n", "span"
        )
        for grid_no, grid in enumerate(grids)
    ]
    return (
        functools.reduce(DataFrame.union, span_dfs)
        .groupBy("grid_no", "n", "span")
        .agg(
            *to_named_columns(
                poi_rows="count_if(is_poi)", boundary_rows="count_if(NOT is_poi)"
            )
        )
    )


def _count_rows_per_cell(span_counts: DataFrame) -> DataFrame:
    return (
        explode_span_to_cells(span_counts, "n")
        .groupBy("grid_no", "n", "cell_id")
        .agg(
            *to_named_columns(
                poi_rows="sum(poi_rows)", boundary_rows="sum(boundary_rows)"
            )
        )
    )
