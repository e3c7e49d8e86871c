"""Shared helpers for applying Python functions to DataFrames through Arrow batches."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonetag.llm.batches import group_batches_by_key
from zonetag.session import get_shuffle_partitions

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Above this many shuffle tasks, the overhead outweighs the improved load balancing.
MAX_TASKS = 100_000

Batches = Iterator[pa.RecordBatch]
CogroupFunction = Callable[[pa.Table, Batches], Batches]


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size from 64 MiB to 4 MiB, unless it is explicitly configured."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    return df


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, to avoid name collisions with other columns."""
    return (
        with_small_arrow_batches(documents)
        .select(col("doc_id").cast("bigint"), sanitize_text())
        .toDF("doc_id", "text")
    )


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions needed for about ``partition_bytes`` per partition."""
    total_bytes = texts.selectExpr("sum(octet_length(text) + 16L)").first()[0] or 0
    return max(1, math.ceil(total_bytes / partition_bytes))


def unused_column_name(df: DataFrame) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name for i in itertools.count() if (name := f"_work_{i}") not in existing
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run a memory-intensive function with ``mapInArrow``, then release memory an idle worker would retain."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return with_small_arrow_batches(df).mapInArrow(apply_and_release_memory, schema)


def with_text_metrics(
    documents: DataFrame, compute_metrics: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Apply ``compute_metrics`` to ``text`` and add or replace a column for each struct field it returns."""
    # Mark as nondeterministic so that Catalyst does not re-evaluate the UDF for a filter on its result.
    metrics_udf = arrow_udf(
        lambda texts: compute_metrics(texts), schema
    ).asNondeterministic()
    temp_column = unused_column_name(documents)
    with_metrics = with_small_arrow_batches(documents).withColumn(
        temp_column, metrics_udf(sanitize_text())
    )
    fields = with_metrics.schema[temp_column].dataType.names
    return with_metrics.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def filter_documents(
    documents: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter by a SQL ``condition`` on columns ``annotate`` derives from ``text``, returning rows unchanged."""
    other_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    annotated = annotate(
        documents.select(
            "text", struct(lit(0).alias("text"), *other_columns).alias("others")
        )
    )
    return annotated.where(condition).select(
        [
            col("text") if name == "text" else col("others")[name].alias(name)
            for name in documents.columns
        ]
    )


def streaming_cogroup(
    buffered: DataFrame,
    streamed: DataFrame,
    key: str,
    meet: CogroupFunction,
    schema: str,
) -> DataFrame:
    """For each value of an integer ``key``, call ``meet`` with its buffered rows and streamed batches.

    Unlike a standard cogroup, only a key's buffered side must fit in memory. Keys without streamed rows are skipped.
    """
    combined = buffered.withColumn("passes", lit(0)).unionByName(
        streamed.withColumn("passes", lit(1)), allowMissingColumns=True
    )
    sorted_df = combined.repartition(
        get_shuffle_partitions(buffered.sparkSession), key
    ).sortWithinPartitions(key, "passes")
    cogroup_partition = functools.partial(
        _cogroup_batches,
        key=key,
        meet=meet,
        nothing=to_arrow_schema(buffered.schema).empty_table(),
    )
    return map_batches(sorted_df, cogroup_partition, schema)


def _cogroup_batches(
    batches: Batches, key: str, meet: CogroupFunction, nothing: pa.Table
) -> Batches:
    buffered_key, buffered = None, None
    for (key_value, is_streamed), group_batches in group_batches_by_key(
        batches, key, "passes"
    ):
        if is_streamed:
            yield from meet(
                buffered if key_value == buffered_key else nothing, group_batches
            )
        else:
            buffered_key = key_value
            buffered = pa.Table.from_batches(group_batches)
