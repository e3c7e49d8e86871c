"""A streaming histogram of locations per map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions.planar import double
from zonetag.operators.changes import VERSION, last_changes, newer_changes
from zonetag.operators.columns import to_named_columns
from zonetag.operators.geometry import with_point
from zonetag.operators.tiling import assign_points_to_tiles
from zonetag.plans.book import VALUE_SQL, Book
from zonetag.session import materialize
from zonetag.sources.key_ranges import among
from zonetag.streaming.job import StreamJob

_TILE_COLUMNS = ["tile_x", "tile_y"]


class TileOccupancy(StreamJob):
    """Track each location's latest change and incrementally update the count and value per tile."""

    FEEDS = ("poi_changes",)

    def __init__(self, book: Book, inbox: str, folder: str, side: float = 2000.0):
        super().__init__(book, inbox, folder)
        self._side = side
        tile_schema = "tile_x bigint, tile_y bigint"
        self._locations = self.table(
            "locations",
            f"poi_id bigint, changed_at timestamp, change_id bigint, {tile_schema}, value bigint",
            key=["poi_id"],
            order=["poi_id"],
        )
        self._tiles = self.table(
            "tiles",
            f"{tile_schema}, poi_count bigint, total_value bigint",
            _TILE_COLUMNS,
            _TILE_COLUMNS,
        )

    def source(self) -> DataFrame:
        changes = self.feed("poi_changes").selectExpr(
            "poi_id", *VERSION, VALUE_SQL, "IF(is_delete, NULL, wkt) AS wkt"
        )
        return assign_points_to_tiles(with_point(changes), double(self._side)).drop(
            "wkt", "x", "y"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(last_changes(batch_df, "poi_id"))
        stored = materialize(
            self._locations.read(batch_id, among(batch_df, "poi_id")).join(
                batch_df, "poi_id", "left_semi"
            )
        )
        updates = materialize(newer_changes(batch_df, stored, "poi_id"))
        superseded = stored.join(updates, "poi_id", "left_semi")
        deltas = materialize(
            _sum_by_tile(
                updates.selectExpr(
                    *_TILE_COLUMNS, "1L AS poi_count", "value AS total_value"
                )
                .union(superseded.selectExpr(*_TILE_COLUMNS, "-1L", "-value"))
                .dropna()
            )
        )
        affected_tiles = self._tiles.read(batch_id, among(deltas, "tile_x")).join(
            deltas, _TILE_COLUMNS, "left_semi"
        )
        self._locations.write(batch_id, updates)
        self._tiles.write(batch_id, _sum_by_tile(affected_tiles.union(deltas)))

    def result(self) -> DataFrame:
        return self._tiles.read().where("poi_count > 0")


def _sum_by_tile(counts: DataFrame) -> DataFrame:
    sums = to_named_columns(poi_count="sum(poi_count)", total_value="sum(total_value)")
    return counts.groupBy(*_TILE_COLUMNS).agg(*sums)
