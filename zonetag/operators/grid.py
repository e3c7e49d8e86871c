"""Uniform grid partitioning over the extent of the locations.

A grid is defined by five numbers, so cells are assigned arithmetically, with no index to build or
broadcast. The size of per-cell tables is bounded by the ``partitions`` option.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import BOX, POINT, XY, Box, Extent, double
from zonetag.operators.columns import with_columns_evaluated_once, to_named_columns
from zonetag.operators.lookup import Lookup
from zonetag.operators.salting import SALT_COLUMN
from zonetag.session import materialize_with_metrics

SPAN = Box.of("span")

_CELL_ROW_BYTES = 128

# Cell vertices are listed clockwise from the upper-left corner.
_OUTLINE_WKT_TEMPLATE = (
    "POLYGON(({minx} {maxy},{maxx} {maxy},{maxx} {miny},{minx} {miny},{minx} {maxy}))"
)


def compute_extent(df: DataFrame) -> Extent:
    """Return the minimum bounding box of all non-null ``box`` values."""
    return Extent(*df.selectExpr(*BOX.extent()).first())


def materialize_with_extent(df: DataFrame, box: Box = BOX) -> tuple[DataFrame, Extent]:
    """Materialize a DataFrame and compute its extent in the same pass."""
    df, bounds = materialize_with_metrics(df, *box.extent())
    return df, Extent(*bounds)


def extent_to_wkt(extent: Extent) -> str:
    return _OUTLINE_WKT_TEMPLATE.format_map(
        {k: decimal_text(v) for k, v in extent._asdict().items()}
    )


def decimal_text(value: float) -> str:
    """Format ``value`` as its shortest round-trip string: ``12.0``, or ``1.0E7`` for extreme magnitudes."""
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value + 0.0)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def check_partitions(partitions: int) -> None:
    if partitions < 1:
        raise ValueError(f"partitions must be at least 1, got {partitions}")


def _check_extent(extent: Extent) -> None:
    if extent.minx is None:
        raise ValueError(
            "no row has an envelope, so there is no extent to lay a grid over"
        )


@dataclass(frozen=True)
class Axis:
    """One axis of a grid: ``cells`` equal-width, closed intervals from ``low`` to ``high``."""

    low: float
    high: float
    cells: int

    @property
    def step(self) -> float:
        return (self.high - self.low) / self.cells

    @property
    def bounds(self) -> list[float]:
        """The cell boundaries. The last is exactly ``high``, so rounding cannot exclude the maximum."""
        return [self.low + self.step * k for k in range(self.cells)] + [self.high]

    def bound(self, k: str) -> str:
        interior_bound = f"{double(self.low)} + {double(self.step)} * ({k})"
        return f"IF({k} = {self.cells}, {double(self.high)}, {interior_bound})"

    def bound_text(self, k: str) -> str:
        literals = ", ".join(f"'{decimal_text(bound)}'" for bound in self.bounds)
        return f"array({literals})[{k}]"

    def home(self, value: str) -> str:
        """Return SQL for a coordinate's cell index. Interior boundaries belong to the higher cell."""
        if self.step == 0:
            return "0"
        quotient = f"floor(({value} - {double(self.low)}) / {double(self.step)})"
        return f"int(least(greatest({quotient}, 0L), {self.cells - 1}L))"

    def last_line(self, operator: str, value: str, estimate: str) -> str:
        """Return SQL for the index of the last cell where ``lower_bound <operator> value`` holds.

        Rounding can leave the ``estimate`` from ``home`` off by one, so both of its boundaries are checked.
        """
        bounds_sql = f"array({', '.join(map(double, self.bounds))})"
        if self.step <= 16 * math.ulp(max(abs(self.low), abs(self.high))):
            # Boundaries this close may coincide, making the division-based estimate unreliable.
            index_sql = (
                f"size(filter({bounds_sql}, _line -> _line {operator} {value})) - 1"
            )
        else:
            index_sql = f"""CASE WHEN get({bounds_sql}, {estimate} + 1) {operator} {value} THEN {estimate} + 1
                WHEN get({bounds_sql}, {estimate}) {operator} {value} THEN {estimate} ELSE {estimate} - 1 END"""
        return f"least(greatest({index_sql}, 0), {self.cells - 1})"


@dataclass(frozen=True)
class Grid:
    """An ``n`` by ``n`` grid of closed cells. Cell ``i * n + j`` has x index ``i`` and y index ``j``."""

    x: Axis
    y: Axis

    @classmethod
    def over(cls, extent: Extent, partitions: int) -> Grid:
        """Split an extent into roughly ``partitions`` cells; for example, both 48 and 50 give 7 by 7."""
        check_partitions(partitions)
        _check_extent(extent)
        n = math.isqrt(partitions + 1)
        return cls(Axis(extent.minx, extent.maxx, n), Axis(extent.miny, extent.maxy, n))

    @property
    def n(self) -> int:
        return self.x.cells

    @property
    def extent(self) -> Extent:
        return Extent(self.x.low, self.x.high, self.y.low, self.y.high)

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return the ``cell_id`` of every cell."""
        return spark.range(self.n**2, numPartitions=1).selectExpr("int(id) AS cell_id")

    def with_outline(self, cells: DataFrame) -> DataFrame:
        """Add ``i``, ``j``, the four bounds and ``cell_wkt`` to rows that have a ``cell_id``."""
        bounds = Box((self.x, "i"), (self.x, "i + 1"), (self.y, "j"), (self.y, "j + 1"))
        wkt_format = _OUTLINE_WKT_TEMPLATE.format_map(
            {k: f"%{position}$s" for position, k in enumerate(Box._fields, 1)}
        )
        format_args = ", ".join(axis.bound_text(k) for axis, k in bounds)
        return cells.selectExpr(
            "*", f"int(cell_id DIV {self.n}) AS i", f"cell_id % {self.n} AS j"
        ).selectExpr(
            "*",
            *Box(*(axis.bound(k) for axis, k in bounds)).columns(),
            f"format_string('{wkt_format}', {format_args}) AS cell_wkt",
        )

    def home_cell(self, point: XY = POINT) -> str:
        """Return SQL for the ID of the single cell that a point is assigned to."""
        return f"{self.x.home(point.x)} * {self.n} + {self.y.home(point.y)}"

    def with_span(self, df: DataFrame) -> DataFrame:
        """Add ``span``, the range of cell indexes that a row's ``box`` intersects, or null if there are none."""
        axes = (self.x, self.x, self.y, self.y)
        operators = ("<", "<=", "<", "<=")
        estimate_cols = Box(*(f"_home_{bound}" for bound in Box._fields))
        estimated_df = df.select(
            "*",
            *to_named_columns(**dict(zip(estimate_cols, map(Axis.home, axes, BOX)))),
        )
        span = Box(*map(Axis.last_line, axes, operators, BOX, estimate_cols))
        intersects_grid = BOX.meets(self.extent.box)
        return with_columns_evaluated_once(
            estimated_df, span=f"IF({intersects_grid}, {span.struct()}, NULL)"
        ).drop(*estimate_cols)

    def copy_to_cells(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``cell_id`` that its ``box`` intersects or touches."""
        return explode_span_to_cells(self.with_span(df), str(self.n)).drop("span")

    def histogram(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate rows per intersecting cell. Empty cells are omitted."""
        return (
            self.copy_to_cells(df)
            .groupBy("cell_id")
            .agg(*to_named_columns(**aggregates))
        )

    def occupied(self, df: DataFrame) -> DataFrame:
        """Return the ``cell_id`` of every cell that intersects at least one row."""
        return self.copy_to_cells(df).select("cell_id").distinct()

    def join_cells(
        self, df: DataFrame, cells: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on ``cell_id`` to a narrow lookup table with at most one row per cell."""
        lookup = Lookup.bounded(cells, self.n**2 * _CELL_ROW_BYTES)
        return lookup.join(df, ["cell_id"], how=how).drop(SALT_COLUMN)


def explode_span_to_cells(df: DataFrame, n: str) -> DataFrame:
    """Explode ``span`` into one row per ``cell_id``, for a grid with ``n`` cells per axis."""
    bounds_df = df.selectExpr("*", f"{SPAN.miny} AS _first", f"{SPAN.maxy} AS _last")
    exploded_df = bounds_df.selectExpr(
        "*", f"explode(sequence({SPAN.minx}, {SPAN.maxx})) AS _i"
    )
    cell_ids_sql = f"sequence(_i * {n} + _first, _i * {n} + _last)"
    return exploded_df.selectExpr(
        "* EXCEPT (_first, _last, _i)", f"explode({cell_ids_sql}) AS cell_id"
    )


def assign_partition_numbers(cells: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``partition_no`` in ``cell_id`` order."""
    return cells.selectExpr(
        "*", "row_number() OVER (ORDER BY cell_id) - 1 AS partition_no"
    )


def collect_multipolygon(outlined_cells: DataFrame) -> DataFrame:
    """Aggregate cell outlines into one row of ``cell_count`` and ``grid_wkt``. The query fails on empty input."""
    rings_sql = (
        "listagg(replace(cell_wkt, 'POLYGON'), ', ') WITHIN GROUP (ORDER BY cell_id)"
    )
    return outlined_cells.selectExpr(
        "int(count(*)) AS cell_count",
        f"""IF(count(*) = 0, raise_error('there are no cells to draw'),
               concat('MULTIPOLYGON (', {rings_sql}, ')')) AS grid_wkt""",
    )


def build_square_cells(
    spark: SparkSession, extent: Extent, partitions: int
) -> DataFrame:
    """Tile an extent with square cells, using ``isqrt(partitions)`` cells along its longer side."""
    check_partitions(partitions)
    _check_extent(extent)
    max_cells_per_axis = math.isqrt(partitions)
    lengths = (extent.maxx - extent.minx, extent.maxy - extent.miny)
    cell_size = max(lengths) / max_cells_per_axis
    num_cols, num_rows = (
        min(max(math.ceil(d / cell_size), 1), max_cells_per_axis) if cell_size else 1
        for d in lengths
    )
    left = double(extent.minx)
    bottom = double(extent.miny)
    step = double(cell_size)
    cell_box = Box(
        *(
            f"{origin} + {step} * ({k})"
            for origin, k in [
                (left, "i"),
                (left, "i + 1"),
                (bottom, "j"),
                (bottom, "j + 1"),
            ]
        )
    )
    return (
        spark.range(num_cols * num_rows, numPartitions=1)
        .selectExpr(
            "int(id) AS cell_id",
            f"int(id DIV {num_rows}) AS i",
            f"int(id % {num_rows}) AS j",
        )
        .selectExpr("*", f"{step} AS side_m", *cell_box.columns())
    )


def z_order_sql(point: XY, extent: Extent) -> str:
    """Return SQL for a Z-order (Morton) sort key, which approximately preserves spatial locality."""
    cells_per_axis = 2**30
    x = Axis(extent.minx, extent.maxx, cells_per_axis).home(point.x)
    y = Axis(extent.miny, extent.maxy, cells_per_axis).home(point.y)
    # Parsing binary digits as base 4 inserts a zero before each bit, so x and y can be interleaved.
    return f"(bigint(conv(bin({x}), 4, 10)) * 2 + bigint(conv(bin({y}), 4, 10)))"
