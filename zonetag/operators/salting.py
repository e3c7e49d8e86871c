"""Detect skewed join keys and salt them to spread their rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from zonetag.operators.columns import to_named_columns
from zonetag.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

_SAMPLE_ONE_IN = 100
_MIN_ROWS_PER_SALT = 1000
_SALTS_PER_TASK = 8


def get_bigint_columns(df: DataFrame) -> list[str]:
    """Return the bigint column names. They include the keys, so they make an ``identity`` that is cheap to scan."""
    return [name for name, dtype in df.dtypes if dtype == "bigint"]


@dataclass(frozen=True)
class KeySkewStats:
    """Sampled skew statistics for a join's probe side: its row ``count`` and the number of ``salts`` per hot key.

    There are at most a few hot keys per task, regardless of input size. ``others`` is the row count of the
    other side of the join, if it was computed.
    """

    probes: DataFrame
    keys: Sequence[str]
    identity: Sequence[str]
    count: int
    salts: Mapping[int, int]
    others: int = 0

    @classmethod
    def of(
        cls,
        probes: DataFrame,
        keys: Sequence[str],
        identity: Sequence[str] = (),
        max_rows_per_task: float = math.inf,
    ) -> KeySkewStats:
        """Estimate key skew from a sample of ``probes``.

        Passing ``identity``, the columns that identify a probe row, lets Spark sample directly at the scan.
        If ``max_rows_per_task`` is set, salt buckets are made small enough to fit that limit.
        """
        sample_filter = f"rand(0) * {_SAMPLE_ONE_IN} < 1"
        if identity:
            sample_filter = (
                f"pmod(xxhash64({', '.join(identity)}), {_SAMPLE_ONE_IN}) = 0"
            )
        num_buckets = _SALTS_PER_TASK * get_shuffle_partitions(probes.sparkSession)
        key_counts = dict(
            probes.where(sample_filter)
            .select(xxhash64(*keys).alias("key"))
            .rollup("key")
            .agg(expr(f"count(*) * {_SAMPLE_ONE_IN} AS load"))
            .orderBy(desc("load"))
            .take(num_buckets + 1)
        )
        probe_count = key_counts.pop(None, 0)
        target_size = max(
            min(probe_count / num_buckets, max_rows_per_task / _SALTS_PER_TASK),
            _MIN_ROWS_PER_SALT,
        )
        salt_counts = {
            key: math.ceil(count / target_size)
            for key, count in key_counts.items()
            if count > target_size
        }
        return cls(probes, keys, identity, probe_count, salt_counts)

    @classmethod
    def of_pairs(
        cls, probes: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> KeySkewStats:
        """Measure skew from exact join pair counts per key, since even a few probe rows can have a large fan-out."""
        num_buckets = _SALTS_PER_TASK * get_shuffle_partitions(probes.sparkSession)
        key_hash = xxhash64(*keys).alias("key")
        all_keys = probes.select(key_hash, lit(True).alias("is_probe")).union(
            lookup_df.select(key_hash, lit(False))
        )
        top_counts = (
            all_keys.groupBy("key")
            .agg(
                *to_named_columns(
                    probes="count_if(is_probe)", others="count_if(NOT is_probe)"
                )
            )
            .rollup("key")
            .agg(
                *to_named_columns(
                    probes="sum(probes)",
                    others="sum(others)",
                    pairs="sum(double(probes) * others)",
                )
            )
            .orderBy(desc("pairs"), "key")
            .take(num_buckets + 1)
        )
        (_, probe_count, lookup_count, pair_count), *key_counts = top_counts or [
            (None, 0, 0, 0)
        ]
        target_size = max(pair_count / num_buckets, _MIN_ROWS_PER_SALT)
        salt_counts = {
            row.key: min(math.ceil(row.pairs / target_size), row.probes)
            for row in key_counts
            if row.pairs > target_size
        }
        return cls(probes, keys, (), probe_count, salt_counts, lookup_count)

    def salted(
        self, lookup_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, Sequence[str]]:
        """Salt the probe rows of each hot key and replicate its ``lookup_df`` rows across all of its salts.

        Returns both sides and the join keys, which include ``SALT_COLUMN`` if any key is hot.
        """
        if not self.salts:
            return self.probes, lookup_df, self.keys
        salt_counts = pa.table(
            {
                "_hot_key": list(self.salts),
                "_salts": pa.array(self.salts.values(), "int32"),
            }
        )
        hot_keys = broadcast(lookup_df.sparkSession.createDataFrame(salt_counts))

        def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            joined = df.join(hot_keys, xxhash64(*self.keys) == col("_hot_key"), "left")
            return joined.selectExpr(
                "* EXCEPT (_hot_key, _salts)", f"{salt_sql} AS {SALT_COLUMN}"
            )

        # The partition ID distinguishes duplicate rows across partitions and is stable on task retry.
        hash_inputs = ", ".join(self.identity or ["*", "spark_partition_id()"])
        probes = self.probes.selectExpr("*", f"hash({hash_inputs}) AS _draw")
        return (
            with_salt(probes, "coalesce(pmod(_draw, _salts), 0)").drop("_draw"),
            with_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
            [*self.keys, SALT_COLUMN],
        )
