"""Point sampling and sample-based cardinality estimation for spatial joins."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from zonetag.functions.planar import BOX, POINT, double
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns
from zonetag.operators.containment import AreaIndex
from zonetag.operators.geometry import IS_AREA, with_envelope
from zonetag.session import materialize_with_metrics

# With this many expected pairs at the base sampling rate, the standard error is at most 2%.
_MIN_SAMPLED_PAIRS = 2500
_MAX_BROADCAST_TILES = 100_000


def sample_per_group(
    df: DataFrame, group_column: str, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` of each group's distinct keys, numbered from 1 in ``pick_no``.

    The sample depends only on the keys and the seed. Each task keeps only its top-ranked rows per
    group before the shuffle, so a large group costs no more to shuffle than a small one.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {group_column} ORDER BY xxhash64({seed}L, {key}), {key})"
    return df.selectExpr("*", f"{rank_sql} AS pick_no").where(
        f"pick_no <= {sample_size}"
    )


class JoinSizeEstimate(NamedTuple):
    point_rows: int
    area_rows: int
    approx_envelope_pairs: int
    approx_inside_pairs: int


def estimate_join(
    points: DataFrame, shapes: DataFrame, seed: int = 0
) -> JoinSizeEstimate:
    """Estimate the number of point-in-envelope and point-in-polygon pairs by importance sampling.

    ``shapes`` comes from ``count_duplicate_shapes``. Each point is sampled with probability proportional
    to the number of areas on its tile. This caps its contribution at the inverse of the base rate, even
    when a few points match most areas, so the error can be derived from the estimate itself. The rate
    is increased until that error is small, up to an exact join if necessary.
    """
    points, (point_count,) = materialize_with_metrics(
        points.select("x", "y"), "count(*)"
    )
    areas = Boxes.of(with_envelope(shapes).where(IS_AREA))
    area_count = areas.rows.selectExpr("coalesce(sum(copies), 0)").first()[0]
    if not point_count or not area_count:
        return JoinSizeEstimate(point_count, area_count, 0, 0)
    weighted_points = _with_area_count_bound(points, areas)
    rate = 4 * _MIN_SAMPLED_PAIRS / point_count
    while True:
        sample = (
            weighted_points.selectExpr(
                "x", "y", f"least(load * {double(rate)}, 1D) AS chance"
            )
            .where(f"rand({seed}) < chance")
            .selectExpr("*", "monotonically_increasing_id() AS draw")
        )
        envelope_pairs, inside_pairs = _estimate_pair_counts(
            Boxes.of(sample, POINT.box), areas
        )
        if rate >= 1 or rate * inside_pairs >= _MIN_SAMPLED_PAIRS:
            return JoinSizeEstimate(
                point_count, area_count, max(envelope_pairs, inside_pairs), inside_pairs
            )
        rate = 2 * _MIN_SAMPLED_PAIRS / max(inside_pairs, 1 / rate)


def _estimate_pair_counts(sample: Boxes, areas: Boxes) -> tuple[int, int]:
    """Estimate both pair counts from one sample, indexing only areas whose envelope contains a sampled point."""
    estimate_sql = "coalesce(sum(copies / chance), 0D)"
    envelope_matches, (envelope_pairs,) = materialize_with_metrics(
        areas.meeting(sample).select("shape_id", "copies", "chance"), estimate_sql
    )
    candidate_areas = areas.rows.join(envelope_matches, "shape_id", "left_semi").select(
        "shape_id", "copies", "wkt"
    )
    inside_matches = AreaIndex.build(candidate_areas, unique=True).matches(sample.rows)
    return round(envelope_pairs), round(
        inside_matches.selectExpr(estimate_sql).first()[0]
    )


def _with_area_count_bound(points: DataFrame, envelopes: Boxes) -> DataFrame:
    """Add ``load``, an upper bound on the number of envelopes containing each point, without shuffling the points.

    Only a fixed number of the densest tiles is broadcast; their minimum count bounds all other tiles.
    """
    tiling = envelopes.tiling
    tiled = tiling.copy_to_tiles(envelopes.rows, BOX, tiling.level_of(BOX))
    areas_per_tile = tiled.groupBy("tile").agg(*to_named_columns(held="sum(copies)"))
    densest_tiles, (tile_count, min_area_count) = materialize_with_metrics(
        areas_per_tile.orderBy(desc("held")).limit(_MAX_BROADCAST_TILES),
        "count(*)",
        "min(held)",
    )
    default_bound = min_area_count if tile_count == _MAX_BROADCAST_TILES else 0
    weighted_points = points.selectExpr("*", "0L AS load")
    for level in range(len(tiling.sides)):
        weighted_points = (
            weighted_points.selectExpr(
                "*", f"{tiling.tile_of(POINT, str(level))} AS tile"
            )
            .join(broadcast(densest_tiles), "tile", "left")
            .selectExpr("x", "y", f"load + coalesce(held, {default_bound}) AS load")
        )
    return weighted_points
