"""Input table schemas and reader. Each table is a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_CHANGE_METADATA_SCHEMA = (
    "is_delete boolean, changed_at timestamp, received_at timestamp"
)
_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "pois": (
        "poi_id bigint, account_id bigint, site_name string, street string, town string,"
        " postcode string, occupancy string, construction string, year_built int,"
        " insured_value bigint, geocode_level string, wkt string"
    ),
    "boundaries": "boundary_id bigint, risk_label string, wkt string",
    "districts": "district_id bigint, district_name string, wkt string",
    "risk_classes": "risk_label string, severity int, annual_rate double",
    "poi_losses": "poi_id bigint, had_loss boolean",
    "poi_lines": _LINES_SCHEMA,
    "boundary_lines": _LINES_SCHEMA,
    "poi_changes": (
        f"change_id bigint, poi_id bigint, {_CHANGE_METADATA_SCHEMA}, account_id bigint, insured_value bigint,"
        " wkt string"
    ),
    "boundary_changes": (
        f"change_id bigint, boundary_id bigint, {_CHANGE_METADATA_SCHEMA}, risk_label string, wkt string"
    ),
    "fire_perimeters": (
        "perimeter_id bigint, fire_id bigint, observed_at timestamp, received_at timestamp,"
        " wkt string"
    ),
}

# Identify a row by its file and row index. Unlike a generated id, this is stable across task retries.
ROW_ID_EXPRS = (
    "_metadata.row_index AS row_no",
    "xxhash64(_metadata.file_path) AS file_no",
)


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def read(self, table_name: str, *columns: str) -> DataFrame:
        """Read a table without deduplicating it, optionally selecting the given SQL expressions."""
        path = f"{self.folder.rstrip('/')}/{table_name}.parquet"
        df = self.spark.read.schema(SCHEMAS[table_name]).parquet(path)
        return df.selectExpr(*columns) if columns else df
