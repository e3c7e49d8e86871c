"""Point-in-polygon spatial join.

Uses ray casting: a point is inside a polygon if a ray from it crosses the polygon's rings an odd
number of times. Rings are subdivided into *pieces* of a few dozen edges, each covering one bounding
box. Points are joined to the pieces whose box contains them, and the crossings are summed per point
and polygon. Whole areas are never replicated, and the cost per point is independent of polygon
complexity.

Pieces are broadcast when they are known to be small enough. Otherwise both sides are shuffled by
tile, skewed tiles are salted, and each point is aggregated within its partition, avoiding another
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from zonetag.functions.planar import INSIDE, POINT, Box, double, placement
from zonetag.kernels.distances import measure_pairs
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns, columns_except, with_kernel
from zonetag.operators.copies import keep_top_n_per_shape
from zonetag.operators.edges import PATH, explode_edges
from zonetag.operators.geometry import IS_AREA, with_pieces

PIECE_BOX = Box.of("piece_box")
AREA_BOX = Box.of("area_box")

# Pad the search radius so that floating-point rounding does not drop matches at its boundary.
_PADDING_FACTOR = 1 + 1e-6


@dataclass(frozen=True)
class AreaIndex:
    """A spatial index over a layer of areas, parsed once and reusable across point joins.

    Points are rows with ``x`` and ``y``. Identical rows are deduplicated, so add a key column to
    preserve duplicates. Pass ``unique=True`` if the rows are already distinct to skip a shuffle.
    """

    pieces: Boxes
    columns: Sequence[str]
    reach: float

    @classmethod
    def build(
        cls, df: DataFrame, reach: float = 0.0, *, unique: bool = False
    ) -> AreaIndex:
        """Index the areas in the ``wkt`` column. ``reach`` is the search radius used by ``near``.

        The remaining columns are included in every match and must uniquely identify each area.
        """
        if reach < 0:
            raise ValueError(f"reach must not be negative, got {reach}")
        columns = columns_except(df, "wkt")
        pieces = (
            with_pieces(df if unique else df.distinct())
            .where(IS_AREA)
            .selectExpr(
                *columns, "box AS area_box", "posexplode(pieces) AS (piece_no, _piece)"
            )
            .selectExpr(
                "* EXCEPT (_piece)",
                "_piece.*",
                "monotonically_increasing_id() AS piece_id",
            )
            .withColumnRenamed("box", "piece_box")
        )
        return cls(
            Boxes.of(pieces, PIECE_BOX.grown(reach * _PADDING_FACTOR)), columns, reach
        )

    @classmethod
    def for_tagging(cls, df: DataFrame) -> AreaIndex:
        """Like ``build``, but drop duplicate shapes that ``tag`` would never select."""
        return cls.build(
            keep_top_n_per_shape(df, columns_except(df, "wkt")), unique=True
        )

    @property
    def areas(self) -> DataFrame:
        """The indexed areas, with their envelope ``box`` in place of ``wkt``."""
        return self.pieces.rows.where("piece_no = 0").selectExpr(
            *self.columns, "area_box AS box"
        )

    def select(self, *columns: str) -> AreaIndex:
        """Return a copy of the index whose matches include only the given area columns."""
        return replace(self, columns=columns)

    def tag(
        self, points: DataFrame, condition: str = "true", *, unique: bool = False
    ) -> DataFrame:
        """Return one row per point with the columns of the first containing area, or nulls.

        Areas are ordered by their columns from left to right. ``condition`` is an extra join predicate.
        """
        if self.pieces.is_broadcast:
            return self._tag_by_rank(points, condition)
        # Without a broadcast, a rank lookup would shuffle the points again, which costs more than a sort.
        placements, point_cols = self._place(points, condition, "left", unique)
        first_match_sql = (
            f"min(IF(placement = {INSIDE}, struct({', '.join(self.columns)}), NULL))"
        )
        return (
            placements.groupBy(*point_cols)
            .agg(*to_named_columns(_first=first_match_sql))
            .select(*points.columns, "_first.*")
        )

    def matches(
        self, points: DataFrame, condition: str = "true", *, unique: bool = False
    ) -> DataFrame:
        """Return one row per point and containing area."""
        placements, point_cols = self._place(points, condition, unique=unique)
        inside_df = placements.where(f"placement = {INSIDE}").select(
            *point_cols, *self.columns
        )
        return inside_df.distinct().select(*points.columns, *self.columns)

    def hits(self, points: DataFrame, condition: str = "true") -> DataFrame:
        """Like ``matches``, but without deduplicating pairs. Cheaper when followed by a min or max."""
        placements, _ = self._place(points, condition)
        return placements.where(f"placement = {INSIDE}").select(
            *points.columns, *self.columns
        )

    def relations(self, points: DataFrame) -> DataFrame:
        """Return one row per point and area whose envelope contains it, with the point's ``placement``."""
        # Treat each envelope as an extra piece. It has no edges, so it classifies every point as outside.
        envelopes = self.areas.withColumnRenamed("box", "piece_box")
        pieces = self.pieces.rows.unionByName(envelopes, allowMissingColumns=True)
        placements, point_cols = replace(
            self, pieces=Boxes.of(pieces, PIECE_BOX)
        )._place(points)
        area_placements = placements.groupBy(*point_cols, *self.columns).agg(
            *to_named_columns(placement="max(placement)")
        )
        return area_placements.select(*points.columns, *self.columns, "placement")

    def near(self, points: DataFrame, *, unique: bool = False) -> DataFrame:
        """Return one row per point and area at most ``reach`` apart, with the point's ``placement``.

        ``ring_distance`` is the distance to the nearest ring. It is null for interior points that
        are farther than ``reach`` from every ring.
        """
        pair_cols = [*points.columns, *self.columns]
        within_radius = f"distance <= {double(self.reach)}"
        pairs = self.pieces.holding(points if unique else points.distinct())
        input_cols = [*POINT, "piece_id", "piece_box", *PATH]
        return (
            with_kernel(
                pairs, measure_pairs, input_cols, "distance double, crossings double"
            )
            .where(f"crossings % 2D != 0D OR {within_radius}")
            .repartition(*pair_cols)
            .groupBy(*pair_cols, "polygon_no")
            .agg(
                *to_named_columns(
                    placement=placement("sum(crossings)"), distance="min(distance)"
                )
            )
            .where(f"placement = {INSIDE} OR {within_radius}")
            .groupBy(*pair_cols)
            .agg(
                *to_named_columns(
                    placement="max(placement)",
                    ring_distance=f"min(IF({within_radius}, distance, NULL))",
                )
            )
        )

    def _tag_by_rank(self, points: DataFrame, condition: str) -> DataFrame:
        """Rank the broadcast areas so that a hash aggregate can select the first match by minimum rank."""
        pieces = self.pieces.select(
            "*", "piece_id - piece_no AS _area", box=self.pieces.box
        )
        sorted_areas = (
            pieces.rows.where("piece_no = 0")
            .coalesce(1)
            .sortWithinPartitions(*self.columns, "_area")
        )
        ranks = sorted_areas.selectExpr(
            "_area", "monotonically_increasing_id() AS _rank", *self.columns
        )
        # Deduplication is the only shuffle; both aggregations reuse its partitioning.
        placements, point_cols = replace(self, pieces=pieces, columns=["_area"])._place(
            points, condition, "left"
        )
        return (
            placements.join(
                ranks.select("_area", "_rank").hint("broadcast"), "_area", "left"
            )
            .groupBy(*point_cols)
            .agg(*to_named_columns(_rank=f"min(IF(placement = {INSIDE}, _rank, NULL))"))
            .join(ranks.drop("_area").hint("broadcast"), "_rank", "left")
            .select(*points.columns, *self.columns)
        )

    def _place(
        self,
        points: DataFrame,
        condition: str = "true",
        how: str = "inner",
        unique: bool = False,
    ) -> tuple[DataFrame, list[str]]:
        """Return the ``placement`` per point and polygon, and the grouping columns that identify a point."""
        pairs = self.pieces.holding(
            points if unique else points.distinct(), condition, how
        )
        point_cols = [*points.columns, *self.pieces.partitioning(pairs)]
        edges, edge = explode_edges(pairs)
        placements = (
            edges.where(f"edge_no IS NULL OR {edge.level_with(POINT)}")
            .groupBy(*point_cols, *self.columns, "polygon_no")
            .agg(
                *to_named_columns(
                    placement=placement(f"sum({edge.ray_crossing(POINT)})")
                )
            )
        )
        return placements, point_cols
