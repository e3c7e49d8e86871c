"""An equi-join that checks the table size before broadcasting and salts hot keys when shuffling.

Catalyst's size estimates ignore the fan-out of ``explode``, and it detects skew by bytes, whereas
spatial joins are skewed by compute cost. The spatial operators therefore make both decisions here.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from zonetag.operators.salting import SALT_COLUMN, KeySkewStats
from zonetag.session import (
    materialize_with_metrics,
    get_shuffle_partitions,
    compute_task_count,
)

BROADCAST_SETTING = "spark.zonetag.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_KEY_ROW_BYTES = 16
_PAIRED_ROWS_PER_TASK = 50_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def row_bytes_sql(rows: DataFrame) -> str:
    """Return SQL that estimates the in-memory size of a row in bytes."""
    return "8L + " + " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return "16 + " + " + ".join(
            _value_bytes_sql(f"{value}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes_sql = _value_bytes_sql("_item", data_type.elementType)
        if "_item" in element_bytes_sql:
            return f"coalesce(aggregate({value}, 24L, (_sum, _item) -> _sum + {element_bytes_sql}), 8)"
        return f"24 + coalesce(array_size({value}), 0) * bigint({element_bytes_sql})"
    return "8"


@dataclass(frozen=True)
class Lookup:
    """The lookup side of a join, and whether it is known to be small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    at_least_rows: int = 0

    @classmethod
    def bounded(cls, rows: DataFrame, max_bytes: float, min_rows: int = 0) -> Lookup:
        """Create a lookup from caller-supplied size bounds, without evaluating the rows."""
        return cls(
            rows, max_bytes <= get_broadcast_threshold(rows.sparkSession), min_rows
        )

    @classmethod
    def of_stored(cls, rows: DataFrame) -> Lookup:
        """Create a lookup sized by an extra scan. Use this for rows that are cheap to re-read."""
        return cls.bounded(
            rows, rows.selectExpr(f"sum({row_bytes_sql(rows)})").first()[0] or 0
        )

    @classmethod
    def measured(cls, rows: DataFrame) -> Lookup:
        """Create a lookup by materializing the rows and measuring their size in the same pass."""
        rows, (size_bytes,) = materialize_with_metrics(
            rows, f"sum({row_bytes_sql(rows)})"
        )
        return cls.bounded(rows, size_bytes or 0)

    def join(
        self,
        probes: DataFrame,
        keys: Sequence[str],
        condition: str = "true",
        how: str = "inner",
        identity: Sequence[str] = (),
        by_pairs: bool = False,
        probes_per_task: float = math.inf,
    ) -> DataFrame:
        """Join ``probes`` (the left side) to this lookup on ``keys`` and an SQL condition.

        The two sides must share no column names except the join keys, which appear once in the result.
        If the keys were salted, the result includes ``SALT_COLUMN``; grouping by it and the keys needs
        no further shuffle.

        For ``identity``, see ``KeySkewStats.of``. ``by_pairs`` distributes the joined pairs evenly across
        all tasks regardless of input size; use it when pairs are numerous or expensive to process.
        Set ``probes_per_task`` when probe rows fan out after a shuffle join: once the probe rows per core
        exceed it, the task count scales with the probe count.
        """
        rows, num_partitions = self.rows, get_shuffle_partitions(probes.sparkSession)
        if by_pairs and self.is_small:
            probes = probes.repartition(num_partitions, xxhash64(*probes.columns))
        elif by_pairs:
            skew_stats = KeySkewStats.of_pairs(probes, rows, keys)
            num_partitions = max(
                num_partitions,
                compute_task_count(
                    probes.sparkSession,
                    skew_stats.count + skew_stats.others,
                    _PAIRED_ROWS_PER_TASK,
                ),
            )
            probes, rows, keys = skew_stats.salted(rows)
            probes, rows = probes.repartition(num_partitions, *keys), rows.repartition(
                num_partitions, *keys
            )
        elif not self.is_small:
            skew_stats = KeySkewStats.of(probes, keys, identity, probes_per_task)
            probes, rows, keys = skew_stats.salted(self._needed_by(skew_stats))
            required_tasks = compute_task_count(
                probes.sparkSession, skew_stats.count, probes_per_task
            )
            if required_tasks > probes.sparkSession.sparkContext.defaultParallelism:
                probes, rows = (
                    side.repartition(max(num_partitions, required_tasks), *keys)
                    for side in (probes, rows)
                )
        key_aliases = {key: f"_their_{key}" for key in keys}
        rows = rows.withColumnsRenamed(key_aliases).hint(
            "broadcast" if self.is_small else "merge"
        )
        key_condition = " AND ".join(
            f"{key} = {alias}" for key, alias in key_aliases.items()
        )
        joined_df = probes.join(rows, expr(f"{key_condition} AND ({condition})"), how)
        return joined_df.drop(*key_aliases.values())

    def _needed_by(self, skew_stats: KeySkewStats) -> DataFrame:
        """Prune unmatched lookup rows before the shuffle if the probe side is small, such as a micro-batch."""
        max_broadcast_keys = (
            get_broadcast_threshold(self.rows.sparkSession) / _KEY_ROW_BYTES
        )
        if skew_stats.count < min(self.at_least_rows, max_broadcast_keys):
            probe_keys = Lookup.measured(
                skew_stats.probes.select(*skew_stats.keys).distinct()
            )
            if probe_keys.is_small:
                return probe_keys.join(self.rows, skew_stats.keys, how="left_semi")
        return self.rows


def join_lookup(
    probes: DataFrame, rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys, broadcasting ``rows`` if small enough and salting otherwise."""
    return Lookup.measured(rows).join(probes, keys, how=how).drop(SALT_COLUMN)


def cogroup(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each key's pair of Arrow tables, using all shuffle partitions even for small inputs."""
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    sides = (probes, rows.toDF(*rows.columns))
    left, right = (
        side.repartition(num_partitions, *keys).groupBy(*keys) for side in sides
    )
    return left.cogroup(right).applyInArrow(func, schema.toNullable())
