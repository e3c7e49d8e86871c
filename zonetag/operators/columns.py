"""Helpers for adding and selecting DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns whose SQL expressions must be evaluated only once per row.

    Catalyst inlines a projected expression into every filter and lambda that uses it, which would, for
    example, split a line again for each of its fields. It never inlines the output of a generator.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def with_kernel(
    rows: DataFrame, kernel: Callable, input_cols: Sequence[str], schema: str
) -> DataFrame:
    """Apply ``kernel`` to ``input_cols`` as an Arrow UDF and add the resulting struct's fields as columns."""
    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for each filter on its result.
    kernel_udf = arrow_udf(kernel, schema).asNondeterministic()
    return rows.withColumn("_result", kernel_udf(*input_cols)).selectExpr(
        "* EXCEPT (_result)", "_result.*"
    )


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in excluded]
