"""Square tiles that turn spatial proximity joins into equi-joins.

Tile sides are powers of two, so a coordinate's tile is computed without rounding error. Tile size
depends on shape size rather than data extent, so a larger extent adds tiles, not rows per tile.
Shapes much larger or smaller than the rest are assigned to a separate tile *level*, which bounds
row replication.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonetag.functions.planar import POINT, XY, Box, double

# Each extra level replicates the other join input once more. Shapes under 1/32 of the median size
# therefore get a level only if they are a significant fraction of all rows. Large shapes get one only
# if replication would more than double the row count, or replicate a single shape a million times.
_CLASSES_BELOW, _CLASSES_ABOVE = 5, 10
_MIN_LEVEL_FRACTION = 0.1
_REPLICATION_ALLOWANCE = 10_000

_AXIS_BITS = 26


def size_class_sql(box: Box) -> str:
    """Return SQL for the exponent of the smallest power of two that a box fits in, or null for a point."""
    return f"IF({box.size} > 0D, int(least(greatest(ceil(log2({box.size})), -20), 1020)), NULL)"


def max_tiles_per_box(size_class: int, side: float) -> int:
    """Return the maximum number of tiles that a box of the given size class can intersect."""
    return (math.ceil(2.0**size_class / side) + 1) ** 2


@dataclass(frozen=True)
class Tiling:
    """A multi-level tiling: the tile side of each level, ascending, and the levels' upper size class limits."""

    sides: tuple[float, ...] = (1.0,)
    limits: tuple[int, ...] = ()

    @classmethod
    def fit(cls, *histograms: Mapping[int, int]) -> Tiling:
        """Choose a tiling for a join from each input's row counts by size class.

        Tiles smaller than the shapes of the coarser input would not prune any more candidate pairs.
        """
        *finer, coarsest = sorted(filter(None, histograms), key=_weighted_median) or [
            {}
        ]
        if not coarsest:
            return cls()
        counts = Counter(coarsest)
        median = _weighted_median(coarsest)
        for histogram in finer:
            counts.update(
                {size: count for size, count in histogram.items() if size > median}
            )
        sides, limits = zip(*_levels(counts, counts.total()))
        return cls(sides, limits[:-1])

    def level(self, size_class: int) -> int:
        return bisect.bisect_left(self.limits, size_class)

    def level_of(self, box: Box) -> str:
        """Return SQL for a box's tile level."""
        return (
            " + ".join(
                f"IF({size_class_sql(box)} > {limit}, 1, 0)" for limit in self.limits
            )
            or "0"
        )

    def tile_of(self, point: XY, level: str) -> str:
        """Return SQL for a point's tile key."""
        side = self._side(level)
        return _tile_key_sql(
            f"floor({point.x} / {side})", f"floor({point.y} / {side})", level
        )

    def copy_to_tiles(self, df: DataFrame, box: Box, level: str) -> DataFrame:
        """Replicate each row to every tile its box intersects at ``level``, adding the key as ``tile``."""
        tiled = explode_boxes_to_tiles(
            df.selectExpr("*", f"{level} AS _on"), box, self._side("_on")
        )
        tile_key = _tile_key_sql("tile_x", "tile_y", "_on")
        return tiled.selectExpr(*df.columns, f"{tile_key} AS tile")

    def _side(self, level: str) -> str:
        if len(self.sides) == 1:
            return double(self.sides[0])
        return f"array({', '.join(map(double, self.sides))})[{level}]"


def _tile_key_sql(x: str, y: str, level: str) -> str:
    """Return SQL for a bit-packed tile key. Tiles with colliding keys are too far apart for a box to span both."""
    mask = 2**_AXIS_BITS - 1
    high_bits = f"shiftleft(bigint({level}), {_AXIS_BITS}) | ({x} & {mask})"
    return f"(shiftleft({high_bits}, {_AXIS_BITS}) | ({y} & {mask}))"


def _weighted_median(counts: Mapping[int, int]) -> int:
    sizes = sorted(counts)
    cumulative_counts = list(itertools.accumulate(counts[size] for size in sizes))
    return sizes[bisect.bisect_left(cumulative_counts, cumulative_counts[-1] / 2)]


def _levels(counts: Mapping[int, int], total_rows: int) -> list[tuple[float, int]]:
    """Create a level for the median size class, then recurse on the size classes outside its range."""
    if not counts:
        return []
    median = _weighted_median(counts)
    side = 2.0 ** (median + 1)

    def is_within_replication_limit(size: int) -> bool:
        if size > median + _CLASSES_ABOVE:
            return False
        return (
            counts[size] * (2.0**size / side) ** 2
            <= total_rows + _REPLICATION_ALLOWANCE
        )

    *_, max_size = itertools.takewhile(is_within_replication_limit, sorted(counts))
    counts_below = {
        size: count for size, count in counts.items() if size < median - _CLASSES_BELOW
    }
    counts_above = {size: count for size, count in counts.items() if size > max_size}
    finer = (
        _levels(counts_below, total_rows)
        if sum(counts_below.values()) > _MIN_LEVEL_FRACTION * total_rows
        else []
    )
    return [*finer, (side, max_size), *_levels(counts_above, total_rows)]


def tile_range_sql(low: str, high: str, side: str) -> str:
    """Return SQL that generates one row per tile index covering ``low`` to ``high``, inclusive."""
    return f"explode(sequence(floor({low} / {side}), floor({high} / {side})))"


def explode_boxes_to_tiles(df: DataFrame, box: Box, side: str) -> DataFrame:
    """Replicate each row to every tile its box intersects, adding ``tile_x`` and ``tile_y``."""
    with_tile_x = df.selectExpr(
        "*", f"{tile_range_sql(box.minx, box.maxx, side)} AS tile_x"
    )
    return with_tile_x.selectExpr(
        "*", f"{tile_range_sql(box.miny, box.maxy, side)} AS tile_y"
    )


def assign_points_to_tiles(df: DataFrame, side: str, point: XY = POINT) -> DataFrame:
    """Add ``tile_x`` and ``tile_y`` for the tile that contains each row's point."""
    return df.selectExpr(
        "*",
        f"floor({point.x} / {side}) AS tile_x",
        f"floor({point.y} / {side}) AS tile_y",
    )
