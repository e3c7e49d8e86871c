"""Jobs that process the archive of delivered text files, stored as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions import delimited
from zonetag.operators.lines import (
    BOUNDARY_LAYOUT,
    POI_LAYOUT,
    LineLayout,
    build_file_report,
    parse_lines,
)
from zonetag.plans.book import PARTITIONS
from zonetag.plans.file_job import FileJob
from zonetag.session import materialize, new_work_path
from zonetag.sources.folders import overwrite_table
from zonetag.sources.tables import Tables
from zonetag.sources.text import deliver_files

_LAYOUTS = (POI_LAYOUT, BOUNDARY_LAYOUT)


def tag_files_by_cell(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Restore the archived files and tag them by grid cell, writing invalid lines to ``OUTPUT_quarantine``."""
    return _split_off_label(
        _prepare_archive_job(spark, data_dir, output, partitions).tag_by_cell(spark)
    )


def tag_files_keep_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Restore the archived files and tag them, writing each accepted line exactly once."""
    job = _prepare_archive_job(spark, data_dir, output, partitions)
    return _split_off_label(job.tag_keeping_all(spark))


def check_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict tagging run would accept each file, with the reason for any rejection."""
    tables = Tables(spark, data_dir)
    return validate_lines(tables.read("poi_lines"), tables.read("boundary_lines"))


def validate_lines(
    poi_lines: DataFrame,
    boundary_lines: DataFrame,
    layouts: tuple[LineLayout, LineLayout] = _LAYOUTS,
) -> DataFrame:
    """Run ``build_file_report`` on the numbered location and boundary lines and union the results."""
    poi_report, boundary_report = (
        build_file_report(parse_lines(lines, layout)).selectExpr(
            f"'{layout.side}' AS side", "*"
        )
        for lines, layout in zip((poi_lines, boundary_lines), layouts)
    )
    return poi_report.union(boundary_report)


def scan_poi_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid location lines into named fields and the geometry's envelope."""
    num_named_fields = POI_LAYOUT.geometry_field + 1
    extra_text_expr = delimited.join_fields(
        f"slice(fields, {num_named_fields + 1}, size(fields))"
    )
    return (
        _read_parsed_lines(spark, data_dir, POI_LAYOUT)
        .where("fault IS NULL")
        .selectExpr(
            "file_name",
            "line_no",
            *(f"fields[{i}] AS c{i}" for i in range(POI_LAYOUT.geometry_field)),
            "wkt",
            "size(fields) AS field_count",
            f"IF(size(fields) > {num_named_fields}, {extra_text_expr}, NULL) AS extra_text",
            "box.*",
        )
    )


def scan_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid boundary lines of any length into label, map sheet, geometry and envelope."""
    return (
        _read_parsed_lines(spark, data_dir, BOUNDARY_LAYOUT)
        .where("fault IS NULL")
        .selectExpr(
            "file_name",
            "line_no",
            "fields[0] AS risk_label",
            "fields[1] AS c1",
            "wkt",
            "size(fields) AS field_count",
            "box.*",
        )
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write lines valid for point tagging, partitioned by ``side``, then quarantine and return the rest."""
    output = output or new_work_path(spark, "sorted-lines")
    pois, boundaries = (
        _read_parsed_lines(spark, data_dir, layout).selectExpr(
            f"'{layout.side}' AS side",
            "file_name",
            "line_no",
            f"{layout.refusal} AS reason",
            "line_text",
        )
        for layout in _LAYOUTS
    )
    classified = materialize(pois.union(boundaries))
    overwrite_table(
        classified.where("reason IS NULL").drop("reason"), f"{output}/accepted", "side"
    )
    return overwrite_table(
        classified.where("reason IS NOT NULL").hint("rebalance"), f"{output}/quarantine"
    )


def _read_parsed_lines(
    spark: SparkSession, data_dir: str, layout: LineLayout
) -> DataFrame:
    return parse_lines(Tables(spark, data_dir).read(f"{layout.side}_lines"), layout)


def _prepare_archive_job(
    spark: SparkSession, data_dir: str, output: str | None, partitions: int
) -> FileJob:
    work_dir = new_work_path(spark, "file-job")
    output = (output or f"{work_dir}/tagged").rstrip("/")
    job = FileJob(
        input=f"{work_dir}/poi_files",
        reference_data=f"{work_dir}/boundary_files",
        output=output,
        partitions=partitions,
        quarantine=f"{output}_quarantine",
    )
    tables = Tables(spark, data_dir)
    deliver_files(tables.read("poi_lines"), job.input)
    deliver_files(tables.read("boundary_lines"), job.reference_data)
    return job


def _split_off_label(lines: DataFrame) -> DataFrame:
    label_expr = r"substring_index(line_text, '\t', -1)"
    return lines.selectExpr(
        f"left(line_text, length(line_text) - length({label_expr}) - 1) AS poi_text",
        f"{label_expr} AS risk_label",
    )
