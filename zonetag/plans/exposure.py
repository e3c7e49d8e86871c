"""Aggregate exposure reports for the tagged portfolio. Null insured values count as 0 in sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import double
from zonetag.operators.columns import to_named_columns
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import (
    WKT_DIGEST_SQL,
    count_duplicate_shapes,
    keep_top_n_per_shape,
)
from zonetag.operators.lookup import Lookup, join_lookup
from zonetag.operators.overlay import find_connected_groups
from zonetag.operators.tiling import assign_points_to_tiles
from zonetag.operators.timeline import with_window_columns
from zonetag.plans.book import HIGH_SEVERITY, VALUE_SQL, Book
from zonetag.session import materialize


def exposure_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exposure by risk label and occupancy (``group_level`` 2), by risk label (1) and overall (0)."""
    group_totals = (
        Book(spark, data_dir)
        .tagged_points("occupancy", VALUE_SQL)
        .groupBy("risk_label", "occupancy")
        .agg(*to_named_columns(poi_count="count(*)", total_value="sum(value)"))
    )
    # A rollup over empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row = spark.sql("SELECT '', '', 0L, 0L")
    return (
        group_totals.union(zero_row)
        .rollup("risk_label", "occupancy")
        .agg(
            *to_named_columns(
                group_level="2 - bit_count(grouping_id())",
                poi_count="sum(poi_count)",
                total_value="sum(total_value)",
            )
        )
        .where("poi_count > 0 OR group_level = 0")
        .select("group_level", "risk_label", "occupancy", "poi_count", "total_value")
    )


def exposure_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate location count, account count and insured value per boundary, including empty boundaries."""
    portfolio = Book(spark, data_dir)
    shape_index, boundary_digests = _index_distinct_shapes(portfolio.boundaries())
    matches = shape_index.select("shape_id").matches(
        portfolio.points("account_id", "insured_value")
    )
    measures = {
        "poi_count": "count(*)",
        "account_count": "count(DISTINCT account_id)",
        "total_value": "sum(insured_value)",
    }
    totals = matches.groupBy("shape_id").agg(
        *to_named_columns(**measures, max_value="max(insured_value)")
    )
    shape_totals = (
        shape_index.areas.drop("box")
        .join(totals, "shape_id", "left")
        .fillna(0, list(measures))
    )
    boundary_totals = join_lookup(boundary_digests, shape_totals, ["digest"])
    return boundary_totals.select("boundary_id", "risk_label", *measures, "max_value")


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's high-risk insured value and expected annual loss from its locations' tags."""
    portfolio = Book(spark, data_dir)
    return (
        portfolio.tagged_points("account_id", VALUE_SQL)
        .join(portfolio.read("risk_classes"), "risk_label", "left")
        .groupBy("account_id")
        .agg(
            *to_named_columns(
                poi_count="count(*)",
                rated_count="count(severity)",
                total_value="sum(value)",
                high_risk_value=f"sum(IF(severity >= {HIGH_SEVERITY}, value, 0))",
                expected_loss="sum(value * coalesce(annual_rate, 0D))",
            )
        )
    )


def top_exposed_per_district(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each district's ``top`` high-risk locations by insured value, for inspection."""
    portfolio = Book(spark, data_dir)
    high_risk = portfolio.rated_boundaries().where(f"severity >= {HIGH_SEVERITY}")
    prioritized_boundaries = high_risk.selectExpr(
        "-severity AS mildness", "boundary_id", "wkt"
    )
    points_with_value = portfolio.points("insured_value").where(
        "insured_value IS NOT NULL"
    )
    high_risk_points = materialize(
        AreaIndex.for_tagging(prioritized_boundaries)
        .hits(points_with_value)
        .groupBy(*points_with_value.columns)
        .agg(*to_named_columns(severity="-min(mildness)"))
    )
    district_index = AreaIndex.build(portfolio.read("districts", "district_id", "wkt"))
    rank_expr = "row_number() OVER (PARTITION BY district_id ORDER BY insured_value DESC, poi_id)"
    return (
        district_index.matches(high_risk_points)
        .selectExpr(
            "district_id",
            f"{rank_expr} AS value_rank",
            "poi_id",
            "insured_value",
            "severity",
        )
        .where(f"value_rank <= {top}")
    )


def exposure_tile_pyramid(
    spark: SparkSession, data_dir: str, finest_side: float = 500.0, zooms: int = 7
) -> DataFrame:
    """Aggregate location count and value per map tile and zoom level, both overall and within boundaries.

    Locations are aggregated once at the finest level, then rolled up to the coarser levels.
    """
    tagged = assign_points_to_tiles(
        Book(spark, data_dir).tagged_points(VALUE_SQL), double(finest_side)
    )
    measures = {
        "poi_count": "count(*)",
        "covered_count": "count(boundary_id)",
        "total_value": "sum(value)",
        "covered_value": "sum(IF(boundary_id IS NULL, 0, value))",
    }
    return (
        tagged.groupBy("tile_x", "tile_y")
        .agg(*to_named_columns(**measures))
        .selectExpr("*", f"explode(sequence(0, {zooms - 1})) AS zoom")
        .groupBy(
            "zoom", *to_named_columns(tile_x="tile_x >> zoom", tile_y="tile_y >> zoom")
        )
        .agg(*to_named_columns(**{name: f"sum({name})" for name in measures}))
    )


def fire_exposure_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contained, newly reached and cumulatively reached locations for each fire perimeter."""
    portfolio = Book(spark, data_dir)
    order_by = ["observed_at", "perimeter_id"]
    observed = portfolio.read("fire_perimeters", "fire_id", *order_by, "wkt").where(
        "observed_at IS NOT NULL"
    )
    earliest_per_shape = keep_top_n_per_shape(
        observed, order_by, same=["fire_id"]
    ).selectExpr("*", WKT_DIGEST_SQL)
    counts = _count_points_per_outline(
        AreaIndex.build(earliest_per_shape, unique=True), portfolio.points(VALUE_SQL)
    )
    perimeters = observed.selectExpr("* EXCEPT (wkt)", WKT_DIGEST_SQL).distinct()
    # A perimeter that duplicates an earlier one contains the same locations, so none of them count as new.
    with_counts = join_lookup(perimeters, counts, ["fire_id", "digest"]).selectExpr(
        "* EXCEPT (new_count, new_value)",
        *(
            f"IF(perimeter_id = first_id, {name}, 0) AS {name}"
            for name in ("new_count", "new_value")
        ),
    )
    running_sums = {
        "seen": "1",
        "reached_count": "new_count",
        "reached_value": "new_value",
    }
    return with_window_columns(
        with_counts, "fire_id", order_by, running=running_sums
    ).selectExpr(
        "perimeter_id",
        "fire_id",
        "int(seen) AS sequence_no",
        "inside_count",
        "new_count",
        "reached_count",
        "reached_value",
    )


def _count_points_per_outline(
    perimeter_index: AreaIndex, points: DataFrame
) -> DataFrame:
    """Return each perimeter's point count, plus the count and value of the points it is first to reach."""
    matches = materialize(
        perimeter_index.select("fire_id", "observed_at", "perimeter_id").matches(points)
    )
    first_matches = matches.groupBy("fire_id", "poi_id", "value").agg(
        *to_named_columns(
            perimeter_id="min(struct(observed_at, perimeter_id)).perimeter_id"
        )
    )
    measures = {"inside_count": "count_if(NOT is_new)", "new_count": "count_if(is_new)"}
    counts = (
        matches.selectExpr("perimeter_id AS first_id", "false AS is_new", "0L AS value")
        .union(first_matches.selectExpr("perimeter_id", "true", "value"))
        .groupBy("first_id")
        .agg(*to_named_columns(**measures, new_value="sum(value)"))
    )
    all_perimeters = perimeter_index.areas.selectExpr(
        "perimeter_id AS first_id", "fire_id", "digest"
    )
    return all_perimeters.join(counts, "first_id", "left").fillna(0, list(measures))


def high_risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching high-risk boundaries into connected regions and aggregate each region's fire exposure."""
    portfolio = Book(spark, data_dir)
    shape_index, boundaries = _index_distinct_shapes(portfolio.high_risk_boundaries())
    group_lookup = Lookup.measured(find_connected_groups(shape_index))
    boundaries = materialize(
        group_lookup.join(boundaries, ["digest"]).select("boundary_id", "group_id")
    )
    hits = shape_index.select("shape_id").hits(portfolio.points(VALUE_SQL))
    exposed_points = group_lookup.join(hits, ["shape_id"], identity=["poi_id"])
    region_totals = (
        exposed_points.select("group_id", "poi_id", "value")
        .distinct()
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            *to_named_columns(
                region_size="count(boundary_id)",
                region_pois="count(poi_id)",
                region_value="coalesce(sum(value), 0)",
            )
        )
    )
    return join_lookup(boundaries, region_totals, ["group_id"]).withColumnRenamed(
        "group_id", "region_id"
    )


def _index_distinct_shapes(boundaries: DataFrame) -> tuple[AreaIndex, DataFrame]:
    """Return an index of the distinct WKT shapes, and the boundaries with their WKT ``digest``."""
    shapes = count_duplicate_shapes(boundaries, "boundary_id").selectExpr(
        "shape_id", WKT_DIGEST_SQL, "wkt"
    )
    boundary_digests = boundaries.selectExpr(
        "* EXCEPT (wkt)", WKT_DIGEST_SQL
    ).distinct()
    return AreaIndex.build(shapes, unique=True), boundary_digests
