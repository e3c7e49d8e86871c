"""Neighbourhood aggregation over tiles, and spatial interpolation by kernel smoothing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from zonetag.functions.planar import double
from zonetag.operators.columns import to_named_columns
from zonetag.operators.lookup import Lookup
from zonetag.operators.tiling import assign_points_to_tiles
from zonetag.session import materialize_with_metrics

# 3x3 kernel centred on the sample's tile. The weight halves with each horizontal or vertical step.
_KERNEL_WEIGHTS_SQL = ", ".join(
    f"({dx}, {dy}, {(2 - abs(dx)) * (2 - abs(dy))})"
    for dx in (-1, 0, 1)
    for dy in (-1, 0, 1)
)
_CENTRE_WEIGHT = 4
_FALLBACK_WEIGHT = 0.25
_FALLBACK_SCALE = 4


def compute_neighbourhood_sums(df: DataFrame, **exprs: str) -> DataFrame:
    """Sum SQL expressions over the 3x3 neighbourhood of each non-empty tile (``tile_x``, ``tile_y``)."""
    tiles = df.groupBy("tile_x", "tile_y").agg(
        *to_named_columns(**{name: f"sum({sql})" for name, sql in exprs.items()})
    )
    return (
        tiles.selectExpr(
            "*", f"inline(array({_KERNEL_WEIGHTS_SQL})) AS (_dx, _dy, _weight)"
        )
        .groupBy(
            *to_named_columns(
                tile_x="try_add(tile_x, _dx)", tile_y="try_add(tile_y, _dy)"
            )
        )
        .agg(
            *to_named_columns(
                **{name: f"sum({name})" for name in exprs},
                _has_row="bool_or(_dx = 0 AND _dy = 0)",
            )
        )
        .where("_has_row")
        .drop("_has_row")
    )


@dataclass(frozen=True)
class KernelSmoother:
    """A kernel-weighted average over tiles. Sparse regions shrink towards coarser tiles, then the global mean."""

    tiles: Lookup
    sides: Sequence[float]
    mean: float | None

    @classmethod
    def fit(
        cls, samples: DataFrame, candidate_sides: Sequence[float]
    ) -> KernelSmoother:
        """Fit on ``x``, ``y`` and ``value``, choosing the tile side by leave-one-out cross-validation."""
        samples, (mean,) = materialize_with_metrics(samples, "avg(value)")
        sides_sql = ", ".join(map(double, candidate_sides))
        tiled = assign_points_to_tiles(
            samples.selectExpr("*", f"explode(array({sides_sql})) AS side"), "side"
        )
        tiles = Lookup.measured(
            tiled.selectExpr(
                "*", f"inline(array({_KERNEL_WEIGHTS_SQL})) AS (dx, dy, weight)"
            )
            .groupBy(
                "side", *to_named_columns(tile_x="tile_x + dx", tile_y="tile_y + dy")
            )
            .agg(
                *to_named_columns(weight="sum(weight)", weighted="sum(weight * value)")
            )
        )
        if mean is None:
            return cls(tiles, [], None)
        leave_one_out_sums = (
            f"weighted - {_CENTRE_WEIGHT} * value",
            f"weight - {_CENTRE_WEIGHT}",
        )
        errors = (
            tiles.join(tiled, ["tile_x", "tile_y", "side"])
            .groupBy("side")
            .agg(
                *to_named_columns(
                    error=f"round(avg(abs({_shrinkage_sql(*leave_one_out_sums, double(mean))} - value)), 9)"
                )
            )
        )
        _, best_side = min((row.error, row.side) for row in errors.collect())
        return cls(
            tiles,
            [min(_FALLBACK_SCALE * best_side, max(candidate_sides)), best_side],
            mean,
        )

    def estimate(self, points: DataFrame) -> DataFrame:
        """Add an ``estimate`` to rows with ``x`` and ``y``; null if there were no samples."""
        initial_sql = "double(NULL)" if self.mean is None else double(self.mean)
        estimated = points.selectExpr("*", f"{initial_sql} AS estimate")
        refined_sql = f"coalesce({_shrinkage_sql('weighted', 'weight', 'estimate')}, estimate) AS estimate"
        for side in self.sides:
            tiles = replace(
                self.tiles, rows=self.tiles.rows.where(f"side = {double(side)}")
            )
            tiled = assign_points_to_tiles(estimated, double(side))
            joined = tiles.join(tiled, ["tile_x", "tile_y"], how="left")
            estimated = joined.selectExpr(*points.columns, refined_sql)
        return estimated


def _shrinkage_sql(weighted_sum: str, total_weight: str, prior: str) -> str:
    prior_weight = double(_FALLBACK_WEIGHT)
    return f"({weighted_sum} + {prior_weight} * {prior}) / ({total_weight} + {prior_weight})"
