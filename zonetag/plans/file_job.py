"""File-based tagging job: read locations and boundaries from tab-delimited text and write labelled lines.

Each output line contains all fields of the input location followed by its label, tab-separated and unquoted.
Where boundaries overlap, the minimum label is used, so the result is deterministic.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import Extent
from zonetag.operators.grid import (
    Grid,
    check_partitions,
    materialize_with_extent,
    extent_to_wkt,
)
from zonetag.operators.lines import (
    BOUNDARY_LAYOUT,
    POI_LAYOUT,
    LineLayout,
    build_label_index,
    get_rejected_lines,
    classify_lines,
    tag_by_cell,
    tag_point_lines,
)
from zonetag.plans.grids import render_grid_wkt
from zonetag.session import materialize
from zonetag.sources.folders import (
    check_no_path_overlap,
    check_safe_to_overwrite,
    mark_outdated,
    overwrite_table,
)
from zonetag.sources.text import read_lines, with_line_numbers, write_lines

log = logging.getLogger(__name__)

_OUTPUT_LINE_SQL = r"concat(payload, '\t', coalesce(risk_label, ''))"


class BadLineError(ValueError):
    """Raised in strict mode when an input line cannot be parsed."""


@dataclass(frozen=True)
class FileJob:
    """Configuration for a tagging run. Rejected lines are written to a Parquet table at ``quarantine``."""

    input: str
    reference_data: str
    output: str
    partitions: int
    quarantine: str | None = None
    poi_layout: LineLayout = POI_LAYOUT
    boundary_layout: LineLayout = BOUNDARY_LAYOUT

    def __post_init__(self) -> None:
        for option in ("input", "reference_data", "output", "partitions"):
            if getattr(self, option) in (None, ""):
                raise ValueError(f"the option {option} is missing")
        check_partitions(self.partitions)

    def tag_by_cell(self, spark: SparkSession) -> DataFrame:
        """Write one line per location for each grid cell it shares with at least one boundary.

        A point on a cell edge is therefore duplicated, and one far from all boundaries is dropped.
        All geometry types are tagged. If ``quarantine`` is unset, a malformed line fails the run before
        anything is written, and any previous output is no longer marked as complete.
        """
        pois, extent, boundaries = self._read(spark, "fault", "fault", self.quarantine)
        grid = Grid.over(extent, self.partitions)
        if log.isEnabledFor(logging.INFO):
            log.info("Extent of the locations: %s", extent_to_wkt(extent))
            for stage, cell_count, grid_wkt in render_grid_wkt(grid, pois).collect():
                log.info("Grid, %s cells (%d): %s", stage, cell_count, grid_wkt)

        tagged = tag_by_cell(
            pois.where("reason IS NULL"),
            build_label_index(boundaries),
            grid,
            boundaries,
        )
        return write_lines(tagged, _OUTPUT_LINE_SQL, self.output)

    def tag_keeping_all(self, spark: SparkSession) -> DataFrame:
        """Write every line with a point or an empty geometry exactly once, regardless of the grid.

        All other lines are quarantined, by default next to the output in ``OUTPUT_quarantine``.
        """
        quarantine_path = self.quarantine or f"{self.output.rstrip('/')}_quarantine"
        reason_exprs = (self.poi_layout.refusal, self.boundary_layout.refusal)
        pois, _, boundaries = self._read(spark, *reason_exprs, quarantine_path)
        tagged = tag_point_lines(
            pois.where("reason IS NULL"), build_label_index(boundaries)
        )
        return write_lines(tagged, _OUTPUT_LINE_SQL, self.output)

    def _read(
        self,
        spark: SparkSession,
        poi_reason_expr: str,
        boundary_reason_expr: str,
        quarantine_path: str | None,
    ) -> tuple[DataFrame, Extent, DataFrame]:
        """Parse both inputs once and quarantine rejected lines, or raise on them if no quarantine path is set."""
        output_paths = [self.output, *filter(None, [quarantine_path])]
        check_no_path_overlap(spark, output_paths, [self.input, self.reference_data])
        for path in output_paths:
            check_safe_to_overwrite(spark, path)
        for path in output_paths:
            mark_outdated(spark, path)
        pois, extent = materialize_with_extent(
            classify_lines(
                read_lines(spark, self.input), self.poi_layout, poi_reason_expr
            )
        )
        boundaries = materialize(
            classify_lines(
                read_lines(spark, self.reference_data),
                self.boundary_layout,
                boundary_reason_expr,
            )
        )
        rejected = get_rejected_lines(with_line_numbers(pois)).union(
            get_rejected_lines(with_line_numbers(boundaries))
        )
        if quarantine_path:
            overwrite_table(rejected.hint("rebalance"), quarantine_path)
        elif bad_row := rejected.orderBy("side", "file_name", "line_no").first():
            source = f"{bad_row.side} file {bad_row.file_name}, line {bad_row.line_no}"
            raise BadLineError(
                f"{bad_row.reason} in {source}: {bad_row.line_text!r:.200}"
            )
        return pois, extent, boundaries
