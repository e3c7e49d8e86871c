"""Spatial joins on bounding boxes, implemented as equi-joins on tiles."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from zonetag.functions.planar import BOX, POINT, XY, Box, Extent
from zonetag.operators.lookup import Lookup, row_bytes_sql
from zonetag.operators.salting import SALT_COLUMN, get_bigint_columns
from zonetag.operators.tiling import Tiling, max_tiles_per_box, size_class_sql
from zonetag.session import materialize_with_metrics

# More bins than there are size classes, which makes the histogram exact.
_SIZE_BINS = 2048
_TILE_KEY_BYTES = 24

# Each point uses about 1 KB in the join and the downstream aggregations in the same task.
_POINTS_PER_TASK = 150_000


@dataclass(frozen=True)
class Boxes:
    """Materialized rows with bounding boxes, plus the size statistics needed to plan a join."""

    rows: DataFrame
    box: Box
    count: int
    extent: Extent
    sizes: Mapping[int, int]
    total_bytes: int
    widest_row: int

    @classmethod
    def of(cls, rows: DataFrame, box: Box = BOX) -> Boxes:
        """Materialize the rows and collect their statistics in the same pass."""
        row_bytes = f"{row_bytes_sql(rows)} + {_TILE_KEY_BYTES}"
        rows, (count, extent, histogram, total_bytes, max_row_bytes) = (
            materialize_with_metrics(
                rows,
                "count(*)",
                box.extent().struct(),
                f"histogram_numeric(double({size_class_sql(box)}), {_SIZE_BINS})",
                f"sum({row_bytes})",
                f"max({row_bytes})",
            )
        )
        size_counts: Counter[int] = Counter()
        for size_class, row_count in histogram or ():
            size_counts[round(size_class)] += round(row_count)
        return cls(
            rows,
            box,
            count,
            Extent(*extent),
            size_counts,
            total_bytes or 0,
            max_row_bytes or 0,
        )

    def select(self, *columns: str, box: Box) -> Boxes:
        """Select or rename columns, keeping the same rows and statistics."""
        return replace(self, rows=self.rows.selectExpr(*columns), box=box)

    @functools.cached_property
    def tiling(self) -> Tiling:
        return Tiling.fit(self.sizes)

    @property
    def typical_tile_side(self) -> float:
        most_common_size = max(sorted(self.sizes), key=self.sizes.get, default=0)
        return self.tiling.sides[self.tiling.level(most_common_size)]

    @property
    def is_broadcast(self) -> bool:
        """Whether the data is known to be small enough for ``holding`` to broadcast it."""
        return self._tiled.is_small

    def holding(
        self, points: DataFrame, condition: str = "true", how: str = "inner"
    ) -> DataFrame:
        """Join distinct rows with ``x`` and ``y`` to the boxes that contain them, boundary included.

        Each pair appears once. A left or semi join may return a point once per tile level. The result
        also includes the join keys; see ``partitioning``.
        """
        tiling = self.tiling
        tiles = [
            tiling.tile_of(POINT, str(level)) for level in range(len(tiling.sides))
        ]
        tile = f"explode(array({', '.join(tiles)}))" if tiling.limits else tiles[0]
        return self._tiled.join(
            points.selectExpr("*", f"{tile} AS tile"),
            ["tile"],
            f"{self.box.covers(POINT.box)} AND ({condition})",
            how,
            identity=get_bigint_columns(points),
            probes_per_task=_POINTS_PER_TASK,
        )

    def partitioning(self, pairs: DataFrame) -> list[str]:
        """Return the join keys to add when grouping the result of ``holding`` by point, to avoid a shuffle.

        The list is empty if the points were not shuffled or were replicated to several levels.
        """
        if self.is_broadcast or self.tiling.limits:
            return []
        return [name for name in ("tile", SALT_COLUMN) if name in pairs.columns]

    def meeting(
        self,
        other: Boxes,
        condition: str = "true",
        keys: Sequence[str] = (),
        by_pairs: bool = False,
    ) -> DataFrame:
        """Join rows whose boxes intersect and whose ``keys`` are equal, returning each pair exactly once.

        Two boxes are compared at the tile level of the larger one (the host). Of the tiles they share,
        only the one containing the minimum corner of their intersection emits the pair, so no deduplication
        is needed. ``other`` should be the smaller input. For ``by_pairs``, see ``Lookup.join``.
        """
        tiling = Tiling.fit(self.sizes, other.sizes)
        left_levels = self._levels(tiling)
        right_levels = other._levels(tiling)
        join_levels = [
            (level, True) for level in left_levels if level > right_levels[0]
        ]
        join_levels += [
            (level, False) for level in right_levels if level >= left_levels[0]
        ]

        def explode_to_tiles(side: Boxes, level_filter: str) -> DataFrame:
            with_levels = side.rows.selectExpr(
                "*",
                f"{tiling.level_of(side.box)} AS _own",
                f"inline(array({', '.join(map(str, join_levels))})) AS (_level, _left_hosts)",
            )
            return tiling.copy_to_tiles(
                with_levels.where(level_filter).drop("_own"), side.box, "_level"
            )

        probe_side = explode_to_tiles(
            self, "IF(_left_hosts, _own = _level, _own <= _level)"
        )
        lookup_side = explode_to_tiles(
            other, "IF(_left_hosts, _own < _level, _own = _level)"
        ).drop("_level")
        overlap = self.box.overlap(other.box)
        reference_tile = tiling.tile_of(XY(overlap.minx, overlap.miny), "_level")
        pairs = Lookup.bounded(
            lookup_side, len(join_levels) * other._tiled_bytes(tiling)
        ).join(
            probe_side,
            ["tile", "_left_hosts", *keys],
            f"{self.box.meets(other.box)} AND tile = {reference_tile} AND ({condition})",
            identity=[*get_bigint_columns(self.rows), *self.box],
            by_pairs=by_pairs,
        )
        return pairs.drop("tile", SALT_COLUMN, "_level", "_left_hosts")

    @functools.cached_property
    def _tiled(self) -> Lookup:
        tiled_rows = self.tiling.copy_to_tiles(
            self.rows, self.box, self.tiling.level_of(self.box)
        )
        return Lookup.bounded(tiled_rows, self._tiled_bytes(self.tiling), self.count)

    def _levels(self, tiling: Tiling) -> list[int]:
        has_points = self.count > sum(self.sizes.values())
        return sorted(
            {*map(tiling.level, self.sizes), *([0] if has_points else [])}
        ) or [0]

    def _tiled_bytes(self, tiling: Tiling) -> int:
        """Return an upper bound on the size in bytes after replicating each row to the tiles at its level."""
        extra_copies = sum(
            row_count
            * (
                max_tiles_per_box(size_class, tiling.sides[tiling.level(size_class)])
                - 4
            )
            for size_class, row_count in self.sizes.items()
        )
        return 4 * self.total_bytes + extra_copies * self.widest_row
