"""Approximate queries and sampling jobs, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import BOX
from zonetag.operators import raster, sampling
from zonetag.operators.columns import to_named_columns
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import count_duplicate_shapes, keep_top_n_per_shape
from zonetag.operators.geometry import IS_AREA, with_polygons
from zonetag.operators.lookup import Lookup
from zonetag.plans.book import LABEL_SQL, PARTITIONS, Book
from zonetag.session import materialize, new_work_path
from zonetag.sources.folders import overwrite_table

# Every point is within 28.3 m of its pixel centre.
PIXEL_SIZE = 40.0
_MAX_PIXELS_PER_AXIS = 4096

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000


def approx_tag_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag locations from a stored raster lookup. Tags can be wrong only within 30 m of a boundary edge."""
    portfolio = Book(spark, data_dir)
    output = output or new_work_path(spark, "tag-lookup")
    write_tag_lookup(portfolio.boundaries(), output)
    return tag_from_lookup(portfolio.points(), output).select("poi_id", "risk_label")


def write_tag_lookup(boundaries: DataFrame, folder: str) -> None:
    """Write the boundaries as a raster. Those too large to rasterize are written as WKT."""
    shapes = keep_top_n_per_shape(boundaries, ["boundary_id"])
    areas = materialize(with_polygons(shapes).where(IS_AREA).drop("kind"))
    is_oversized = f"{BOX.size} > {PIXEL_SIZE * _MAX_PIXELS_PER_AXIS}"
    raster_words = raster.rasterize(
        areas.where(f"NOT {is_oversized}").drop("wkt"), "boundary_id", PIXEL_SIZE
    )
    overwrite_table(raster_words, f"{folder}/raster")
    overwrite_table(areas.where(is_oversized).select(*shapes.columns), f"{folder}/vast")


def tag_from_lookup(points: DataFrame, folder: str) -> DataFrame:
    """Add ``risk_label`` to distinct rows with ``x`` and ``y``, using the output of ``write_tag_lookup``."""
    reader = points.sparkSession.read
    raster_words = reader.parquet(f"{folder}/raster")
    oversized = reader.parquet(f"{folder}/vast")
    tagged = raster.tag_from_raster(points, Lookup.of_stored(raster_words), PIXEL_SIZE)
    if not oversized.isEmpty():
        index = AreaIndex.build(oversized.toDF("vast_id", "vast_label", "wkt"))
        label_expr = (
            "IF(vast_id IS NULL OR boundary_id < vast_id, risk_label, vast_label)"
        )
        # Test oversized boundaries at the pixel centre too. Mixing two positions could give a tag valid at neither.
        centred = index.tag(
            tagged.selectExpr(
                "* EXCEPT (x, y)",
                "struct(x, y) AS _own",
                *raster.pixel_centre_sql(PIXEL_SIZE),
            )
        )
        tagged = centred.selectExpr(
            "* EXCEPT (x, y, risk_label)", "_own.*", f"{label_expr} AS risk_label"
        )
    return tagged.selectExpr(*points.columns, LABEL_SQL)


def approx_accounts_per_cell(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Estimate the distinct account count per home cell, with the overall count as cell -1.

    Stores one HyperLogLog sketch per cell, so any set of cells can be estimated by merging their sketches.
    """
    grid, points = Book(spark, data_dir).gridded_points(partitions, "account_id")
    sketches = points.groupBy(*to_named_columns(cell_id=grid.home_cell())).agg(
        *to_named_columns(
            poi_rows="count(*)", accounts=f"hll_sketch_agg(account_id, {_SKETCH_BITS})"
        )
    )
    stored = overwrite_table(
        sketches, output or new_work_path(spark, "account-sketches")
    )
    overall = stored.selectExpr(
        "-1", "coalesce(sum(poi_rows), 0)", "hll_union_agg(accounts)"
    )
    return stored.union(overall).selectExpr(
        "cell_id", "poi_rows", "hll_sketch_estimate(accounts) AS approx_accounts"
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of insured value per risk label, with at most 0.05% rank error."""
    tagged = (
        Book(spark, data_dir)
        .tagged_points("insured_value")
        .where("insured_value IS NOT NULL")
    )
    quantiles = (
        f"percentile_approx(insured_value, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return tagged.groupBy("risk_label").agg(
        *to_named_columns(
            value_count="count(*)",
            p50=f"{quantiles}[0]",
            p90=f"{quantiles}[1]",
            p99=f"{quantiles}[2]",
        )
    )


def estimate_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spatial join's candidate and matching pair counts without running it in full."""
    portfolio = Book(spark, data_dir)
    shapes = count_duplicate_shapes(portfolio.read("boundaries"), "boundary_id")
    estimate = sampling.estimate_join(portfolio.point_rows(), shapes)
    return (
        spark.range(1)
        .selectExpr(*(f"{count}L" for count in estimate))
        .toDF(*estimate._fields)
    )


def sample_per_cell(
    spark: SparkSession,
    data_dir: str,
    picks: int = 20,
    partitions: int = PARTITIONS,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``picks`` locations per home cell, with sampling weights, for manual tag review."""
    grid, point_rows = Book(spark, data_dir).gridded_points(partitions, "poi_id")
    points = point_rows.selectExpr(
        f"{grid.home_cell()} AS cell_id", "poi_id"
    ).distinct()
    cell_counts = points.groupBy("cell_id").agg(*to_named_columns(cell_pois="count(*)"))
    sampled = sampling.sample_per_group(points, "cell_id", "poi_id", picks, seed)
    weight_expr = f"cell_pois / least(cell_pois, {picks}) AS sample_weight"
    with_counts = grid.join_cells(sampled, cell_counts)
    return with_counts.selectExpr(
        "cell_id", "pick_no", "poi_id", "cell_pois", weight_expr
    )
