"""Load-balanced spatial partitioning for point datasets too skewed for a uniform grid.

Points are rows with ``x`` and ``y``. No step sorts them or collects a partition: each pass is an
aggregation that returns only the split boundaries.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonetag.functions.planar import POINT, Box, double
from zonetag.operators.columns import to_named_columns
from zonetag.operators.grid import Grid, materialize_with_extent
from zonetag.operators.lookup import Lookup
from zonetag.operators.salting import SALT_COLUMN
from zonetag.session import materialize, materialize_with_metrics

_DEPTHS_PER_PASS = 7
_CELL_ROW_BYTES = 32
_HISTOGRAM_BINS = 4096
_QUANTILE_ACCURACY = 2000


def split_cells(
    points: DataFrame, grid: Grid, max_points: int, most_splits: int
) -> DataFrame:
    """Split overfull cells as a quadtree, returning each leaf's ``cell_id``, ``split_path`` and ``poi_rows``.

    A cell is not split if all its points coincide or it is at depth ``most_splits``. Each pass counts
    several depths at once, and only the points in cells that are still overfull go on to the next.
    ``points`` is read twice.
    """
    if not 0 <= most_splits <= 30:
        raise ValueError(f"most_splits must be from 0 to 30, got {most_splits}")
    i, j = grid.x.home("x"), grid.y.home("y")
    cell_box = Box(
        *map(grid.x.bound, (i, f"{i} + 1")), *map(grid.y.bound, (j, f"{j} + 1"))
    )
    # A path encodes its quadrants as base-4 digits after a leading 1.
    remaining = points.select(
        "x",
        "y",
        *to_named_columns(cell_id=grid.home_cell(), path="1L", **cell_box._asdict()),
    )
    leaves = []
    for first_depth in range(0, most_splits + 1, _DEPTHS_PER_PASS):
        last_depth = min(first_depth + _DEPTHS_PER_PASS - 1, most_splits)
        for _ in range(max(first_depth, 1), last_depth + 1):
            remaining = _assign_quadrants(remaining)
        is_overfull = f"splits AND depth = {last_depth}"
        cells, (num_overfull,) = materialize_with_metrics(
            _count_cells_by_depth(
                remaining, first_depth, last_depth, max_points, most_splits
            ),
            f"count_if({is_overfull})",
        )
        leaves.append(cells.where("NOT splits"))
        if not num_overfull:
            break
        overfull_cells = cells.where(is_overfull).select("cell_id", "path")
        lookup = Lookup.bounded(overfull_cells, num_overfull * _CELL_ROW_BYTES)
        remaining = materialize(
            lookup.join(remaining, ["cell_id", "path"], how="left_semi").drop(
                SALT_COLUMN
            )
        )
    return functools.reduce(DataFrame.union, leaves).selectExpr(
        "cell_id", "substring(conv(path, 10, 4), 2) AS split_path", "poi_rows"
    )


def _assign_quadrants(points: DataFrame) -> DataFrame:
    mid_x = "(minx + maxx) / 2D"
    mid_y = "(miny + maxy) / 2D"
    is_right = f"x >= {mid_x}"
    is_upper = f"y >= {mid_y}"
    quadrant = Box(
        f"IF({is_right}, {mid_x}, minx)",
        f"IF({is_right}, maxx, {mid_x})",
        f"IF({is_upper}, {mid_y}, miny)",
        f"IF({is_upper}, maxy, {mid_y})",
    )
    path = f"path * 4L + IF({is_right}, 2L, 0L) + IF({is_upper}, 1L, 0L) AS path"
    return points.selectExpr("x", "y", "cell_id", path, *quadrant.columns())


def _count_cells_by_depth(
    points: DataFrame,
    first_depth: int,
    last_depth: int,
    max_points: int,
    max_depth: int,
) -> DataFrame:
    """Count points per cell from ``first_depth`` to ``last_depth`` where the parent splits, adding a ``splits`` flag."""

    def should_split_sql(count: str, box: Box) -> str:
        return f"({count} > {max_points} AND ({box.minx} < {box.maxx} OR {box.miny} < {box.maxy}))"

    sibling_window = " OVER (PARTITION BY cell_id, shiftright(path, 2))"
    parent_splits = should_split_sql(
        "sum(poi_rows)" + sibling_window,
        Box(*(bound + sibling_window for bound in Box().extent())),
    )
    return (
        points.groupBy("cell_id", "path")
        .agg(*to_named_columns(poi_rows="count(*)", **POINT.box.extent()._asdict()))
        .selectExpr("*", f"explode(sequence({first_depth}, {last_depth})) AS depth")
        .groupBy(
            "cell_id",
            "depth",
            *to_named_columns(path=f"shiftright(path, 2 * ({last_depth} - depth))"),
        )
        .agg(*to_named_columns(poi_rows="sum(poi_rows)", **Box().extent()._asdict()))
        .selectExpr(
            "* EXCEPT (minx, maxx, miny, maxy)",
            f"depth < {max_depth} AND {should_split_sql('poi_rows', Box())} AS splits",
            f"depth = {first_depth} OR {parent_splits} AS exists",
        )
        .where("exists")
    )


def build_median_partitions(points: DataFrame, num_levels: int) -> DataFrame:
    """Split at exact medians, alternating x and y, and return each partition's ``split_path``, count and bounds.

    Points at a median go to the lower half, so equal coordinates stay together.
    """
    points, extent = materialize_with_extent(points.select("x", "y"), POINT.box)
    regions = {0: extent} if extent.minx is not None else {}
    points = points.selectExpr("x", "y", "0 AS part")
    for level in range(num_levels):
        axis = "xy"[level % 2]
        min_field, max_field = f"min{axis}", f"max{axis}"
        ranges = {
            partition: (getattr(box, min_field), getattr(box, max_field))
            for partition, box in regions.items()
        }
        medians = _compute_exact_medians(
            points.selectExpr("part", f"{axis} AS value"), ranges
        )
        points = points.selectExpr(
            "x",
            "y",
            f"part * 2 + int({axis} > {_partition_lookup_sql(medians)}) AS part",
        )
        regions = {
            2 * partition + half: regions[partition]._replace(**{bound: median})
            for partition, median in medians.items()
            for half, bound in enumerate((max_field, min_field))
        }
    partitions = points.groupBy("part").agg(
        *to_named_columns(poi_rows="count(*)", **POINT.box.extent()._asdict())
    )
    return partitions.selectExpr(
        f"lpad(bin(part), {num_levels}, '0') AS split_path", "* EXCEPT (part)"
    )


def _partition_lookup_sql(values: dict[int, float]) -> str:
    literals = [
        double(values.get(partition, 0.0))
        for partition in range(max(values, default=0) + 1)
    ]
    return f"get(array({', '.join(literals)}), part)"


def _compute_exact_medians(
    values: DataFrame, ranges: dict[int, tuple[float, float]]
) -> dict[int, float]:
    """Compute each partition's lower median by repeatedly narrowing a histogram to the bin containing it."""
    bin_no = f"""CASE WHEN value < low THEN -1 WHEN value > high THEN {_HISTOGRAM_BINS + 1}
        WHEN value = high THEN {_HISTOGRAM_BINS}
        ELSE least(floor((value - low) / (high - low) * {_HISTOGRAM_BINS}), {_HISTOGRAM_BINS - 1}) END"""
    while any(min_value < max_value for min_value, max_value in ranges.values()):
        low, high = (
            _partition_lookup_sql(dict(zip(ranges, bounds)))
            for bounds in zip(*ranges.values())
        )
        median_bins = (
            values.select("*", *to_named_columns(low=low, high=high))
            .groupBy("part", *to_named_columns(bin_no=bin_no))
            .agg(
                *to_named_columns(
                    held="count(*)", least="min(value)", greatest="max(value)"
                )
            )
            .selectExpr(
                "*",
                "sum(held) OVER (PARTITION BY part ORDER BY bin_no) AS up_to",
                "(sum(held) OVER (PARTITION BY part) + 1) DIV 2 AS wanted",
            )
            .where("wanted > up_to - held AND wanted <= up_to")
        )
        ranges = {row.part: (row.least, row.greatest) for row in median_bins.collect()}
    return {partition: median for partition, (median, _) in ranges.items()}


def build_quantile_grid(points: DataFrame, n: int) -> DataFrame:
    """Split into ``n`` strips at approximate x quantiles, then each strip into ``n`` cells at its y quantiles.

    Return one row per cell: ``i``, ``j``, its upper bounds ``x_cut`` and ``y_cut``, and exact ``poi_rows``.
    """
    if n < 2:
        raise ValueError(f"a quantile grid needs at least two cells per axis, got {n}")
    points = materialize(points.select("x", "y"))
    probabilities = ", ".join(double(k / n) for k in range(1, n))

    def quantiles_sql(axis: str) -> str:
        return (
            f"percentile_approx({axis}, array({probabilities}), {_QUANTILE_ACCURACY})"
        )

    def to_array_literal(cuts: Sequence[float] | None) -> str:
        return f"cast(array({', '.join(map(double, cuts or ()))}) AS array<double>)"

    def bucket_index_sql(axis: str, cuts: str) -> str:
        return " + ".join(f"int({axis} > get({cuts}, {k}))" for k in range(n - 1))

    x_cuts = to_array_literal(points.selectExpr(quantiles_sql("x")).first()[0])
    strips = points.selectExpr("y", f"{bucket_index_sql('x', x_cuts)} AS i")
    cuts_by_strip = dict(strips.groupBy("i").agg(expr(quantiles_sql("y"))).collect())
    y_cuts = f"get(array({', '.join(to_array_literal(cuts_by_strip.get(i)) for i in range(n))}), i)"
    all_cells = points.sparkSession.range(n * n, numPartitions=1).selectExpr(
        f"int(id DIV {n}) AS i", f"int(id % {n}) AS j", "0 AS held"
    )
    return (
        all_cells.union(strips.selectExpr("i", bucket_index_sql("y", y_cuts), "1"))
        .groupBy("i", "j")
        .agg(
            *to_named_columns(
                x_cut=f"get({x_cuts}, i)",
                y_cut=f"get({y_cuts}, j)",
                poi_rows="sum(held)",
            )
        )
    )
