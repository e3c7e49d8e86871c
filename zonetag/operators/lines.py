"""Parse, validate and tag delimited input lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonetag.functions import delimited
from zonetag.operators.columns import (
    with_columns_evaluated_once,
    to_named_columns,
    columns_except,
)
from zonetag.operators.containment import AreaIndex
from zonetag.operators.geometry import (
    IS_AREA,
    IS_EMPTY,
    IS_POINT,
    select_points,
    with_envelope,
)
from zonetag.operators.grid import Grid
from zonetag.operators.shapes import tag_shapes


@dataclass(frozen=True)
class LineLayout:
    """The record layout of one input. Field indexes are zero-based, and extra fields are allowed."""

    side: str
    expected_geometry: str
    geometry_field: int
    label_field: int = 0

    @property
    def refusal(self) -> str:
        """SQL for the reason a parsed line is rejected from point tagging, or null if it is valid."""
        return f"coalesce(fault, IF({self.expected_geometry} OR {IS_EMPTY}, NULL, 'wrong_kind'))"


POI_LAYOUT = LineLayout("poi", IS_POINT, geometry_field=11)
BOUNDARY_LAYOUT = LineLayout("boundary", IS_AREA, geometry_field=2, label_field=0)


def parse_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Parse ``line_text``, adding ``fields``, ``wkt``, ``kind``, ``box`` and the error code ``fault``.

    ``fault`` is ``bad_quotes``, ``too_few_fields`` or ``bad_geometry``, or null for a valid line.
    """
    fields_df = with_columns_evaluated_once(
        lines, fields=delimited.parse_fields("line_text")
    )
    parsed_df = with_envelope(
        fields_df.selectExpr("*", f"get(fields, {layout.geometry_field}) AS wkt")
    )
    return parsed_df.selectExpr(
        "*",
        """CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN wkt IS NULL THEN 'too_few_fields'
            WHEN kind IS NULL THEN 'bad_geometry' END AS fault""",
    )


def classify_lines(lines: DataFrame, layout: LineLayout, reason_sql: str) -> DataFrame:
    """Parse lines, mark them as accepted or rejected, and keep only the columns needed for tagging.

    Rejected lines have a ``reason`` and keep their ``line_text``. Accepted lines have ``kind``, ``box``,
    ``wkt`` (except for points) and ``payload``: a location's tab-separated values, or a boundary's
    label. ``line_id`` distinguishes duplicate lines and is only stable once materialized.
    """
    is_poi = layout.side == POI_LAYOUT.side
    payload_sql = (
        delimited.join_fields("fields")
        if is_poi
        else f"get(fields, {layout.label_field})"
    )
    classified_df = parse_lines(lines, layout).selectExpr(
        "*", f"{reason_sql} AS reason"
    )
    return classified_df.selectExpr(
        f"'{layout.side}' AS side",
        *(name for name in lines.columns if name != "line_text"),
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
        f"IF(reason IS NULL, {payload_sql}, NULL) AS payload",
        "kind",
        f"IF(reason IS NULL AND NOT {IS_POINT}, wkt, NULL) AS wkt",
        "box",
        "monotonically_increasing_id() AS line_id",
    )


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``classify_lines``: ``side``, source columns, ``reason`` and ``line_text``."""
    return classified_df.where("reason IS NOT NULL").drop(
        "payload", "kind", "wkt", "box", "line_id"
    )


def build_label_index(boundaries: DataFrame) -> AreaIndex:
    """Index the areas in materialized ``classify_lines`` output. The lowest label takes precedence."""
    areas = boundaries.where(IS_AREA)
    return AreaIndex.for_tagging(
        areas.selectExpr("payload AS risk_label", "line_id AS area", "wkt")
    )


def tag_point_lines(lines: DataFrame, index: AreaIndex, *columns: str) -> DataFrame:
    """Tag materialized ``classify_lines`` output whose geometries are points or empty.

    Return the given columns, ``payload`` and ``risk_label``, which is '' for unmatched rows.
    """
    tagged_df = _join_tags(lines, _compute_point_tags(lines, index))
    return tagged_df.select(*columns, "payload", "risk_label").fillna("", "risk_label")


def tag_by_cell(
    df: DataFrame, index: AreaIndex, grid: Grid, boundaries: DataFrame
) -> DataFrame:
    """Tag geometries of any type, returning one row per ``cell_id`` shared with any boundary's ``box``.

    ``df`` must be materialized and have ``line_id``, ``kind``, ``box`` and ``wkt`` as in ``classify_lines``.
    """
    shape_tags = tag_shapes(
        df.where(f"NOT {IS_POINT}").select("line_id", "wkt"), "line_id", index
    )
    tagged_df = _join_tags(
        df.drop("kind", "wkt"),
        _compute_point_tags(df, index).unionByName(shape_tags.drop("kind", "box")),
    )
    return grid.join_cells(
        grid.copy_to_cells(tagged_df), grid.occupied(boundaries), "left_semi"
    )


def _compute_point_tags(df: DataFrame, index: AreaIndex) -> DataFrame:
    return index.tag(select_points(df, "line_id"), unique=True).drop("x", "y")


def _join_tags(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Join tags back to the full rows once, so that the spatial join only carries numeric columns."""
    matched_tags = tags.dropna(how="all", subset=columns_except(tags, "line_id"))
    return df.join(matched_tags.hint("merge"), "line_id", "left")


def build_file_report(parsed_df: DataFrame) -> DataFrame:
    """Summarize parsed, numbered lines per ``file_name``, with the invalid line count and first error."""
    first_error_sql = "min(IF(fault IS NULL, NULL, struct(line_no, fault)))"
    return parsed_df.groupBy("file_name").agg(
        *to_named_columns(
            line_count="count(*)",
            bad_lines="count(fault)",
            first_bad_line=f"{first_error_sql}.line_no",
            first_fault=f"{first_error_sql}.fault",
            accepted="count(fault) = 0",
        )
    )
