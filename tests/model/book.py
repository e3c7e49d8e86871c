"""Load a directory of input tables as plain Python rows and precompute results shared by many tests."""

from __future__ import annotations

import copy
import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.model.geometry import INSIDE, Box, read

NULL_BOX = (None,) * 4


class Row(SimpleNamespace):
    """A table row with accessors for the geometry parsed from its ``wkt`` column."""

    __hash__, __eq__ = object.__hash__, object.__eq__
    is_delete = False
    changed_at = change_id = None

    @property
    def shape(self):
        return read(self.wkt)

    @property
    def kind(self):
        return self.shape and self.shape.kind

    @property
    def box(self):
        return self.shape and self.shape.box

    @property
    def is_point(self):
        return self.kind == "POINT" and self.box is not None

    @property
    def is_area(self):
        return self.kind in ("POLYGON", "MULTIPOLYGON") and self.box is not None

    @property
    def xy(self):
        return self.shape.points[0]

    @property
    def label(self):
        return self.risk_label or ""

    @property
    def value(self):
        return self.insured_value or 0


NULL_AREA = Row(boundary_id=None, risk_label=None, district_id=None, district_name=None)


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def total_value(rows: Iterable[Row]) -> int:
    return sum(row.value for row in rows)


def coordinates(points: Sequence[Row]) -> np.ndarray:
    return np.array([point.xy for point in points], dtype=float).reshape(-1, 2).T.copy()


def boxes(rows: Sequence[Row]) -> Box:
    """Return the rows' envelopes as a single ``Box`` of coordinate arrays."""
    return Box(
        *np.array([row.box for row in rows], dtype=float).reshape(-1, 4).T.copy()
    )


def find_containing_areas(
    rows: Iterable[Row], layer: Iterable[Row]
) -> dict[Row, list[Row]]:
    """Map each point row to the areas in ``layer`` that strictly contain it, in layer order."""
    points = [row for row in rows if row.is_point]
    x, y = coordinates(points)
    containing_areas = defaultdict(list)
    for area in layer:
        if area.is_area:
            candidates = np.flatnonzero(area.box.holds(x, y))
            for i in candidates[
                area.shape.placement(x[candidates], y[candidates]) == INSIDE
            ]:
                containing_areas[points[i]].append(area)
    return containing_areas


def first(areas: Iterable[Row]) -> Row:
    return next(iter(areas), NULL_AREA)


def sort_changes(changes: Iterable[Row]) -> list[Row]:
    return sorted(changes, key=lambda change: (change.changed_at, change.change_id))


def apply_changes(rows: Iterable[Row], changes: Iterable[Row], key: str) -> list[Row]:
    """Apply upserts and deletes in chronological order and return the remaining rows sorted by key."""
    latest_by_key = {getattr(row, key): row for row in [*rows, *sort_changes(changes)]}
    return [
        latest_by_key[row_key]
        for row_key in sorted(latest_by_key)
        if not latest_by_key[row_key].is_delete
    ]


def split_fields(line: str) -> list[str] | None:
    """Split a TSV line into unquoted field values, or return ``None`` if its quoting is malformed."""
    fields = []
    for part in line.split("\t"):
        if fields and fields[-1].count('"') % 2:
            fields[-1] += "\t" + part
        else:
            fields.append(part)
    values = [text[1:-1].replace('""', '"') if '"' in text else text for text in fields]
    is_valid = all(
        '"' not in text or text == quote_field(value)
        for text, value in zip(fields, values)
    )
    return values if is_valid else None


def quote_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


class ReferenceDataset:
    def __init__(self, folder: str):
        self.folder = folder
        self.poi_rows, self.boundary_rows = self.rows("pois"), self.rows("boundaries")
        self.pois = _deduplicate(self.poi_rows, "poi_id")
        self.boundaries = _deduplicate(self.boundary_rows, "boundary_id")
        self.districts = _deduplicate(self.rows("districts"), "district_id")
        self.poi_changes = _deduplicate(self.rows("poi_changes"), "change_id")
        self.boundary_changes = _deduplicate(self.rows("boundary_changes"), "change_id")
        perimeters = _deduplicate(self.rows("fire_perimeters"), "perimeter_id")
        self.outlines = [row for row in perimeters if row.is_area and row.observed_at]
        self.classes = {row.risk_label: row for row in self.rows("risk_classes")}
        self.points = [row for row in self.pois if row.is_point]
        self.point_rows = [row for row in self.poi_rows if row.is_point]
        self.areas = [row for row in self.boundaries if row.is_area]
        self.high_risk_areas = [
            area for area in self.areas if (self.severity(area) or 0) >= 4
        ]
        self.around = find_containing_areas(self.pois + self.poi_changes, self.areas)
        self.poi_lines = self._lines("poi", 11, lambda line: line.is_point)
        self.boundary_lines = self._lines("boundary", 2, lambda line: line.is_area)

    def rows(self, table: str) -> list[Row]:
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]

    def severity(self, area: Row) -> int | None:
        return (
            self.classes[area.risk_label].severity
            if area.risk_label in self.classes
            else None
        )

    def tag(self, row: Row) -> str:
        return first(self.around[row]).label

    @functools.cached_property
    def extent(self) -> Box:
        return _extent(self.pois)

    def with_grid_over(self, rows: Iterable[Row]) -> ReferenceDataset:
        dataset = copy.copy(self)
        dataset.extent = _extent(rows)
        return dataset

    def cell_lines(self, grid_size: int = 7) -> list[list[float]]:
        return [
            [low + (high - low) / grid_size * k for k in range(grid_size)] + [high]
            for low, high in (self.extent[:2], self.extent[2:])
        ]

    def cells(self, grid_size: int = 7) -> list[Box]:
        columns, rows = (
            list(itertools.pairwise(grid_lines))
            for grid_lines in self.cell_lines(grid_size)
        )
        return [Box(*column, *row) for column in columns for row in rows]

    def cells_met(
        self, rows: Iterable[Row], grid_size: int = 7
    ) -> list[tuple[Row, int]]:
        """Return a ``(row, cell ID)`` pair for every grid cell that a row's envelope intersects."""
        cells = Box(*np.array(self.cells(grid_size)).T.copy())
        rows_with_envelope = (row for row in rows if row.box)
        return [
            (row, int(cell))
            for row in rows_with_envelope
            for cell in np.flatnonzero(cells.meets(row.box))
        ]

    def by_cell(self, rows: Iterable[Row], grid_size: int = 7) -> dict[int, list[Row]]:
        pairs_by_cell = group_by(self.cells_met(rows, grid_size), lambda pair: pair[1])
        return {
            cell: [row for row, _ in pairs_by_cell[cell]]
            for cell in sorted(pairs_by_cell)
        }

    def home_cell(self, point: Row) -> int:
        i, j = (
            min(math.floor((value - low) / ((high - low) / 7)), 6) if high > low else 0
            for value, (low, high) in zip(point.xy, (self.extent[:2], self.extent[2:]))
        )
        return 7 * i + j

    @functools.cached_property
    def tagged_lines(self) -> list[tuple[Row, str]]:
        """The accepted POI lines, each paired with the minimum label of the boundaries that contain it."""
        accepted_lines = [line for line in self.poi_lines if not line.refusal]
        containing_areas = find_containing_areas(accepted_lines, self.boundary_lines)
        return [
            (line, min((area.fields[0] for area in containing_areas[line]), default=""))
            for line in accepted_lines
        ]

    def _lines(
        self, side: str, geometry_index: int, has_expected_type: Callable
    ) -> list[Row]:
        lines = self.rows(f"{side}_lines")
        for line in lines:
            line.side, line.fields, line.wkt = side, split_fields(line.line_text), None
            if line.fields is None:
                line.fault = "bad_quotes"
            elif len(line.fields) <= geometry_index:
                line.fault = "too_few_fields"
            else:
                line.wkt = line.fields[geometry_index]
                line.fault = None if line.shape else "bad_geometry"
            has_wrong_type = line.box and not has_expected_type(line)
            line.refusal = "wrong_kind" if has_wrong_type else line.fault
        return lines


def _extent(rows: Iterable[Row]) -> Box:
    return Box.around(corner for row in rows if row.box for corner in row.box.ring)


def _deduplicate(rows: list[Row], key: str) -> list[Row]:
    rows_by_key = {getattr(row, key): row for row in rows}
    return [rows_by_key[row_key] for row_key in sorted(rows_by_key)]
