"""Shared views of the input tables, used by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.operators.containment import AreaIndex
from zonetag.operators.geometry import (
    select_points,
    parse_areas,
    parse_envelopes,
    parse_points,
    with_envelope,
)
from zonetag.operators.grid import Grid, materialize_with_extent
from zonetag.session import materialize
from zonetag.sources.tables import Tables

# Default target partition count for grids, which gives 7 x 7 cells.
PARTITIONS = 50

# Minimum severity of a high-risk boundary.
HIGH_SEVERITY = 4

LABEL_SQL = "coalesce(risk_label, '') AS risk_label"
VALUE_SQL = "coalesce(insured_value, 0) AS value"


class Book(Tables):
    """An insurer's locations, with the risk map and other layers used to tag them."""

    def once(self, table_name: str, *columns: str) -> DataFrame:
        """Read the given columns and deduplicate the rows. The columns must include the table's key."""
        return self.read(table_name, *columns).distinct()

    def point_rows(self, *columns: str) -> DataFrame:
        """Return ``poi_id``, the given columns, ``x`` and ``y`` for each point row, including duplicates."""
        return parse_points(self.read("pois", "poi_id", *columns, "wkt"))

    def points(self, *columns: str) -> DataFrame:
        """Return ``point_rows`` deduplicated to one row per location."""
        return self.point_rows(*columns).distinct()

    def envelopes(self, table_name: str, *columns: str) -> DataFrame:
        """Return the given columns and ``box`` for each row with an envelope, including duplicates."""
        return parse_envelopes(self.read(table_name, *columns, "wkt"))

    def gridded_envelopes(
        self, partitions: int, *columns: str
    ) -> tuple[Grid, DataFrame]:
        """Return the grid over all locations and their ``envelopes``, parsing the geometries only once."""
        envelopes, extent = materialize_with_extent(self.envelopes("pois", *columns))
        return Grid.over(extent, partitions), envelopes

    def gridded_points(self, partitions: int, *columns: str) -> tuple[Grid, DataFrame]:
        """Return the grid over all locations and the rows that are points, including duplicates."""
        parsed = with_envelope(self.read("pois", *columns, "wkt"))
        locations, extent = materialize_with_extent(parsed.drop("wkt"))
        return Grid.over(extent, partitions), select_points(locations, *columns)

    def boundaries(self) -> DataFrame:
        """Return ``boundary_id``, ``risk_label`` ('' for null) and ``wkt`` for every boundary row."""
        return self.read("boundaries", "boundary_id", LABEL_SQL, "wkt")

    def rated_boundaries(self) -> DataFrame:
        """Return ``boundaries`` with ``severity``, which is null for labels not in ``risk_classes``."""
        risk_classes = self.read("risk_classes", "risk_label", "severity")
        rated = self.read("boundaries").join(risk_classes, "risk_label", "left")
        return rated.selectExpr("boundary_id", LABEL_SQL, "severity", "wkt")

    def high_risk_boundaries(self) -> DataFrame:
        """Return ``boundary_id`` and ``wkt`` for boundaries with a high-severity label."""
        high_risk_classes = self.read("risk_classes").where(
            f"severity >= {HIGH_SEVERITY}"
        )
        return (
            self.read("boundaries")
            .join(high_risk_classes, "risk_label", "left_semi")
            .drop("risk_label")
        )

    def areas(self) -> DataFrame:
        """Deduplicate and parse ``boundaries``, keeping only area geometries."""
        return parse_areas(self.boundaries().distinct())

    def area_index(self, reach: float = 0.0) -> AreaIndex:
        """Build a spatial index of all area ``boundaries``, for jobs that need every match."""
        return AreaIndex.build(self.boundaries(), reach)

    def tag_index(self) -> AreaIndex:
        """Build a spatial index that tags each point with the lowest-id boundary containing it."""
        return AreaIndex.for_tagging(self.boundaries())

    def tagged_points(self, *columns: str) -> DataFrame:
        """Return ``points`` tagged with ``boundary_id`` and ``risk_label`` (null and '' if unmatched)."""
        return fill_missing_label(self.tag_index().tag(self.points(*columns)))

    def points_in_both_layers(self, *columns: str) -> DataFrame:
        """Return ``tagged_points`` with the lowest matching ``district_id`` and its name (null and '' if unmatched)."""
        district_index = AreaIndex.for_tagging(self.read("districts"))
        tagged = materialize(self.tagged_points(*columns))
        return district_index.tag(tagged, unique=True).fillna("", "district_name")


def fill_missing_label(df: DataFrame) -> DataFrame:
    """Replace a null ``risk_label`` with ''."""
    return df.fillna("", "risk_label")
