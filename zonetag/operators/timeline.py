"""Skew-resistant ordered window functions that can split a key across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from zonetag.operators.columns import to_named_columns
from zonetag.session import materialize


def with_window_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``lag``, ``lead`` and running ``sum`` columns, partitioned by ``key`` and sorted by ``order_by``.

    ``previous``, ``following`` and ``running`` map output column names to SQL expressions. The key must
    not be null, and the ordering must have no ties within a key.

    A standard window would sort a hot key in a single task. Instead, the rows are range-partitioned
    evenly and the window is evaluated within each partition. Values needed from other partitions are
    broadcast in a carry-over table with at most two rows per partition.
    """
    previous = previous or {}
    following = following or {}
    running = running or {}
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    boundary_keys = (
        partitioned.groupBy("_range")
        .agg(*to_named_columns(_keys=f"array(min({key}), max({key}))"))
        .selectExpr("_range", f"explode(_keys) AS {key}")
    )
    sort_key = f"struct({', '.join(order_by)})"
    carry_window = f"PARTITION BY {key} ORDER BY _range"
    local_window = f"PARTITION BY _range, {key} ORDER BY {', '.join(order_by)}"
    summary_exprs = {}
    carry_exprs = {}
    output_exprs = {}
    for offset_fn, agg_fn, exprs in [
        ("lag", "max_by", previous),
        ("lead", "min_by", following),
    ]:
        for name, expr in exprs.items():
            value_struct = f"named_struct('value', {expr})"
            summary_exprs[name] = f"{agg_fn}({value_struct}, {sort_key})"
            carry_exprs[f"_{name}"] = f"{offset_fn}({name}) OVER ({carry_window})"
            output_exprs[name] = (
                f"coalesce({offset_fn}({value_struct}) OVER ({local_window}), _{name}).value"
            )
    for name, expr in running.items():
        frame_prefix = "ROWS BETWEEN UNBOUNDED PRECEDING AND"
        summary_exprs[name] = f"sum({expr})"
        carry_exprs[f"_{name}"] = (
            f"sum({name}) OVER ({carry_window} {frame_prefix} 1 PRECEDING)"
        )
        local_sum = f"sum({expr}) OVER ({local_window} {frame_prefix} CURRENT ROW)"
        output_exprs[name] = f"coalesce({local_sum}, 0) + coalesce(_{name}, 0)"

    carry_over = (
        partitioned.join(broadcast(boundary_keys), ["_range", key], "left_semi")
        .groupBy("_range", key)
        .agg(*to_named_columns(**summary_exprs))
        .select("_range", key, *to_named_columns(**carry_exprs))
    )
    joined = partitioned.join(broadcast(carry_over), ["_range", key], "left")
    return joined.select(*df.columns, *to_named_columns(**output_exprs))
