"""Shape deduplication. A layer may repeat one geometry under many IDs, so it should be joined only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, xxhash64

from zonetag.operators.columns import to_named_columns

# Used as the join key in place of the WKT, to avoid shuffling the full text again.
WKT_DIGEST_SQL = "unhex(sha2(wkt, 256)) AS digest"


def count_duplicate_shapes(df: DataFrame, key: str, *same: str) -> DataFrame:
    """Group by ``wkt`` and ``same``, returning the minimum key as ``shape_id`` and the count as ``copies``."""
    shapes = df.groupBy(*same, "wkt").agg(
        *to_named_columns(shape_id=f"min({key})", copies="count(*)")
    )
    return shapes.select("shape_id", *same, "copies", "wkt")


def keep_top_n_per_shape(
    df: DataFrame, order_by: Sequence[str], keep: int = 1, same: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``keep`` rows, ranked by ``order_by``, per ``wkt`` and ``same`` columns.

    When only the best match is needed, lower-ranked duplicates are never selected. They are dropped
    before the shuffle, so even a heavily duplicated shape is parsed and joined once.
    """
    shape_window = Window.partitionBy(xxhash64("wkt"), "wkt", *same).orderBy(*order_by)
    ranked_df = df.withColumn("_copy", row_number().over(shape_window))
    return ranked_df.where(f"_copy <= {keep}").drop("_copy")
