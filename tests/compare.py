"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable[Sequence], near: float = 0
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    A nonzero ``near`` sets the absolute tolerance for floats and also allows for rounding error.
    """
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(map(tuple, expected))
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if near and len(extra) == len(missing):
        mismatches = [
            (a, b) for a, b in zip(extra, missing) if not _rows_close(a, b, near)
        ]
        extra, missing = [a for a, _ in mismatches], [b for _, b in mismatches]
    assert not extra and not missing, (
        f"of {expected_counts.total()} rows, {len(missing)} are missing: {missing[:3]!r:.600}"
        f" and {len(extra)} are unexpected: {extra[:3]!r:.600}"
    )


def assert_approx_quantile(
    value: float, sorted_values: Sequence[float], quantile: float, relative_error: float
) -> None:
    """Assert that ``value`` is in ``sorted_values`` and its rank is within tolerance of the quantile."""
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def _sort_key(row: tuple) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]


def _rows_close(left: tuple, right: tuple, near: float) -> bool:
    return all(
        (
            math.isclose(a, b, abs_tol=near)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def max_partition_fraction(df):
    """Return the fraction of the DataFrame's rows that are in its largest partition."""
    counts = Counter(
        partition_id
        for partition_id, *_ in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(counts.values()) / counts.total()
