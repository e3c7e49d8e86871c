"""A spatially partitioned Parquet table that supports partition pruning for bounding box queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonetag.functions.planar import BOX, Box, Extent
from zonetag.operators.columns import to_named_columns
from zonetag.operators.grid import Grid, z_order_sql
from zonetag.sources.folders import overwrite_table


@dataclass(frozen=True)
class SpatialStore:
    """Store each row once, partitioned by the grid cell containing its centre.

    An index of each partition's actual extent is used to prune partitions on read. Rows are
    Z-ordered within a partition, so Parquet statistics can skip most of the remaining data.
    """

    spark: SparkSession
    folder: str

    def write(self, df: DataFrame, grid: Grid, key: str) -> None:
        """Overwrite the store with ``df``, which needs a ``box`` column and is evaluated more than once."""
        indexed = df.selectExpr(
            "* EXCEPT (box)",
            "box.*",
            f"{grid.home_cell(BOX.centre)} AS cell_id",
            f"{z_order_sql(BOX.centre, grid.extent)} AS _z",
        )
        sort_columns = ["cell_id", "_z", key]
        sorted_df = (
            indexed.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .drop("_z")
        )
        overwrite_table(sorted_df, f"{self.folder}/rows", "cell_id")
        extents = indexed.groupBy("cell_id").agg(
            *to_named_columns(**Box().extent()._asdict())
        )
        overwrite_table(extents, f"{self.folder}/cells")

    def read(self, query_extent: Extent) -> DataFrame:
        """Return rows whose envelope intersects the extent, with ``minx``, ``maxx``, ``miny`` and ``maxy``."""
        intersects = Box().meets(query_extent.box)
        cells = self.spark.read.parquet(f"{self.folder}/cells").where(intersects)
        df = self.spark.read.parquet(f"{self.folder}/rows")
        return df.where(
            col("cell_id").isin([c.cell_id for c in cells.collect()])
        ).where(intersects)
