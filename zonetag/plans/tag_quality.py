"""Tag quality checks: suspect geocodes, map coverage gaps and validation against historical losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import double
from zonetag.operators.columns import to_named_columns
from zonetag.operators.lookup import join_lookup
from zonetag.operators.smoothing import compute_neighbourhood_sums
from zonetag.operators.tiling import assign_points_to_tiles
from zonetag.plans.book import LABEL_SQL, VALUE_SQL, Book
from zonetag.session import materialize

# Differences between reported and expected losses within this tolerance are treated as rounding error.
_TOLERANCE = 1e-6


def stacked_positions(
    spark: SparkSession, data_dir: str, least_accounts: int = 3
) -> DataFrame:
    """Return coordinates shared by at least ``least_accounts`` accounts, with their tag and total value.

    A geocoder that cannot resolve an address falls back to a town centre or the origin. All
    locations at that position get the same tag, so it is unreliable for any of them.
    """
    portfolio = Book(spark, data_dir)
    shared_positions = (
        portfolio.points("account_id", VALUE_SQL)
        .groupBy("x", "y")
        .agg(
            *to_named_columns(
                poi_count="count(*)",
                account_count="count(DISTINCT account_id)",
                total_value="sum(value)",
                first_poi_id="min(poi_id)",
            )
        )
        .where(f"account_count >= {least_accounts}")
    )
    return (
        portfolio.tag_index()
        .tag(shared_positions)
        .selectExpr(*shared_positions.columns, LABEL_SQL)
    )


def map_coverage_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and value of locations outside all boundaries by district, to prioritise mapping.

    Each location is assigned to the lowest-id district that contains it, or to a null id if none does.
    """
    tagged = Book(spark, data_dir).points_in_both_layers(VALUE_SQL)
    return tagged.groupBy("district_id", "district_name").agg(
        *to_named_columns(
            poi_count="count(*)",
            unmapped_count="count_if(boundary_id IS NULL)",
            total_value="sum(value)",
            unmapped_value="sum(IF(boundary_id IS NULL, value, 0))",
        )
    )


def loss_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of locations with a reported loss per risk label, to validate the map's ratings.

    Only locations with a known outcome are counted. ``severity`` is null for labels missing from
    ``risk_classes``.
    """
    portfolio = Book(spark, data_dir)
    return (
        _get_tagged_outcomes(portfolio)
        .groupBy("risk_label")
        .agg(*to_named_columns(poi_count="count(*)", loss_count="count_if(had_loss)"))
        .join(
            portfolio.read("risk_classes", "risk_label", "severity"),
            "risk_label",
            "left",
        )
        .selectExpr("*", "loss_count / poi_count AS loss_share")
    )


def loss_hot_spots(
    spark: SparkSession, data_dir: str, side: float = 1000.0
) -> DataFrame:
    """Score each neighbourhood's reported losses against its expected losses, to find errors in the map.

    A neighbourhood is the 3x3 block centred on a tile containing a location with a known outcome. A
    location's loss probability is the loss rate of its risk label. ``z_score`` is reported minus
    expected losses in standard deviations; it is null when the variance is zero.
    """
    if side <= 0:
        raise ValueError(f"side must be positive, got {side}")
    counts = materialize(
        assign_points_to_tiles(
            _get_tagged_outcomes(Book(spark, data_dir)), double(side)
        )
        .groupBy("tile_x", "tile_y", "risk_label")
        .agg(*to_named_columns(pois="count(*)", losses="count_if(had_loss)"))
    )
    loss_rates = counts.groupBy("risk_label").agg(
        *to_named_columns(chance="sum(losses) / sum(pois)")
    )
    neighbourhood_sums = compute_neighbourhood_sums(
        join_lookup(counts, loss_rates, ["risk_label"]),
        poi_count="pois",
        loss_count="losses",
        expected_losses="pois * chance",
        variance="pois * chance * (1D - chance)",
    )
    excess = "(loss_count - expected_losses)"
    z_score = f"try_divide(IF(abs({excess}) <= {double(_TOLERANCE)}, 0D, {excess}), sqrt(variance))"
    return neighbourhood_sums.selectExpr("* EXCEPT (variance)", f"{z_score} AS z_score")


def _get_tagged_outcomes(portfolio: Book) -> DataFrame:
    """Return ``x``, ``y``, ``risk_label`` and ``had_loss`` for each point with a known outcome."""
    outcomes = portfolio.read("poi_losses").where("had_loss IS NOT NULL")
    return (
        portfolio.tag_index()
        .tag(portfolio.points().join(outcomes, "poi_id"))
        .selectExpr("x", "y", LABEL_SQL, "had_loss")
    )
