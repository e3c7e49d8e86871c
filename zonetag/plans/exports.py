"""Export the locations table as tab-delimited text.

Each job writes one line per row, overwrites any existing output, and returns the lines read back from
it. Line breaks within values are replaced with spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions import delimited
from zonetag.session import new_work_path
from zonetag.sources.tables import Tables
from zonetag.sources.text import write_lines


def export_poi_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all columns as unquoted, tab-delimited text, writing nulls as the literal ``null``."""
    pois = Tables(spark, data_dir).read("pois")
    line_expr = delimited.format_plain_line(pois.columns)
    return write_lines(pois, line_expr, output or new_work_path(spark, "poi-lines"))


def export_lines_without_geometry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``export_poi_lines``, but leave the geometry field empty, so each line ends with a tab."""
    pois = Tables(spark, data_dir).read("pois")
    line_expr = delimited.format_plain_line([*pois.columns[:-1], "''"])
    return write_lines(pois, line_expr, output or new_work_path(spark, "poi-lines"))


def export_quoted_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export lines with quoting where needed, so every field round-trips through the tagging job's parser."""
    pois = Tables(spark, data_dir).read("pois")
    output = output or new_work_path(spark, "quoted-poi-lines")
    lines = write_lines(pois, delimited.format_quoted_line(pois.columns), output)
    field_count_expr = f"array_size({delimited.parse_fields('line_text')})"
    if malformed_count := lines.where(
        f"{field_count_expr} IS DISTINCT FROM {len(pois.columns)}"
    ).count():
        raise RuntimeError(
            f"{malformed_count} lines in {output} do not read back as {len(pois.columns)} fields"
        )
    return lines
