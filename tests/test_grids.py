import math
from collections import Counter

from tests.compare import assert_rows_equal
from tests.model.book import NULL_BOX, boxes
from zonetag.plans import grids


def outline(cell):
    return "((" + ",".join(f"{x!r} {y!r}" for x, y in cell.ring) + "))"


def test_geometry_envelopes(spark, book):
    geometries = [("poi", row.poi_id, row) for row in book.pois]
    geometries += [("boundary", row.boundary_id, row) for row in book.boundaries]
    assert_rows_equal(
        grids.geometry_envelopes(spark, book.folder),
        [
            (side, key, row.kind, *(row.box or NULL_BOX))
            for side, key, row in geometries
        ],
    )


def test_poi_extent(spark, book):
    located_count = sum(row.box is not None for row in book.poi_rows)
    assert_rows_equal(
        grids.poi_extent(spark, book.folder),
        [(*book.extent, len(book.poi_rows), located_count)],
    )


def test_uniform_grid(spark, book):
    assert_rows_equal(
        grids.uniform_grid(spark, book.folder),
        [
            (cell_id, *divmod(cell_id, 7), *box, f"POLYGON{outline(box)}")
            for cell_id, box in enumerate(book.cells())
        ],
    )


def test_square_grid(spark, book):
    left, right, bottom, top = book.extent
    side = max(right - left, top - bottom) / 7
    num_cols, num_rows = (
        min(max(math.ceil(d / side), 1), 7) if side else 1
        for d in (right - left, top - bottom)
    )
    xs, ys = ([origin + side * k for k in range(8)] for origin in (left, bottom))
    assert_rows_equal(
        grids.square_grid(spark, book.folder),
        [
            (i * num_rows + j, i, j, side, xs[i], xs[i + 1], ys[j], ys[j + 1])
            for i in range(num_cols)
            for j in range(num_rows)
        ],
    )


def test_poi_cells_closed(spark, book):
    expected = [(poi.poi_id, cell) for poi, cell in book.cells_met(book.poi_rows)]
    assert_rows_equal(grids.poi_cells_closed(spark, book.folder), expected)


def test_point_home_cell(spark, book):
    expected = [(poi.poi_id, *poi.xy, book.home_cell(poi)) for poi in book.points]
    assert_rows_equal(grids.point_home_cell(spark, book.folder), expected)


def test_cell_histogram(spark, book):
    pois_by_cell = book.by_cell(book.poi_rows)
    poi_ids = [[poi.poi_id for poi in pois_by_cell.get(cell, [])] for cell in range(49)]
    assert_rows_equal(
        grids.cell_histogram(spark, book.folder),
        [
            (cell, len(ids), min(ids, default=None), max(ids, default=None))
            for cell, ids in enumerate(poi_ids)
        ],
    )


def test_occupied_cells_numbered(spark, book):
    assert_rows_equal(
        grids.occupied_cells_numbered(spark, book.folder),
        [
            (cell, i, *book.cells()[cell])
            for i, cell in enumerate(book.by_cell(book.pois))
        ],
    )


def expected_boundary_replicas(book):
    """Return the (boundary row, occupied cell) pairs that intersect, and the rows whose envelope intersects none."""
    occupied = book.by_cell(book.pois)
    replicas = [
        (row, cell)
        for row, cell in book.cells_met(book.boundary_rows)
        if cell in occupied
    ]
    matched = {row for row, _ in replicas}
    return replicas, [
        row for row in book.boundary_rows if row.box and row not in matched
    ]


def test_boundary_cells(spark, book):
    replicas, dropped = expected_boundary_replicas(book)
    assert_rows_equal(
        grids.boundary_cells(spark, book.folder),
        [
            (row.boundary_id, cell)
            for row, cell in replicas + [(row, None) for row in dropped]
        ],
    )


def test_grid_multipolygon(spark, book):
    cells = book.cells()
    stages = {
        "all": cells,
        "occupied": [cells[cell_id] for cell_id in book.by_cell(book.pois)],
    }
    assert_rows_equal(
        grids.grid_multipolygon(spark, book.folder),
        [
            (
                stage,
                len(stage_cells),
                f"MULTIPOLYGON ({', '.join(map(outline, stage_cells))})",
            )
            for stage, stage_cells in stages.items()
        ],
    )


def test_grid_summary(spark, book):
    poi_cells, (replicas, dropped) = book.cells_met(
        book.poi_rows
    ), expected_boundary_replicas(book)
    cell_counts = (
        49,
        len({cell for _, cell in poi_cells}),
        len({cell for _, cell in replicas}),
    )
    boundary_counts = (
        sum(row.box is not None for row in book.boundary_rows),
        len(replicas),
        len(dropped),
    )
    assert_rows_equal(
        grids.grid_summary(spark, book.folder),
        [
            (
                *cell_counts,
                len({row for row, _ in poi_cells}),
                len(poi_cells),
                *boundary_counts,
            )
        ],
    )


def test_grid_size_sweep(spark, book):
    expected = []
    for partitions, n in [(3, 2), (8, 3), (50, 7), (200, 14), (1000, 31), (10000, 100)]:
        poi_counts, boundary_counts = (
            Counter(cell for _, cell in book.cells_met(rows, n))
            for rows in (book.poi_rows, book.boundary_rows)
        )
        replicas = sum(boundary_counts[cell] for cell in poi_counts)
        pairs = sum(boundary_counts[cell] * count for cell, count in poi_counts.items())
        expected.append(
            (
                partitions,
                n,
                len(poi_counts),
                poi_counts.total(),
                replicas,
                max(poi_counts.values()),
                pairs,
            )
        )
    assert_rows_equal(grids.grid_size_sweep(spark, book.folder), expected)


def test_cell_join_load(spark, book):
    boundaries_by_cell = book.by_cell(book.boundary_rows)
    expected = []
    for cell, pois in book.by_cell(book.poi_rows).items():
        if boundaries := boundaries_by_cell.get(cell):
            envelopes = boxes(pois)
            intersecting_pairs = sum(
                envelopes.meets(boundary.box).sum() for boundary in boundaries
            )
            expected.append(
                (
                    cell,
                    len(pois),
                    len(boundaries),
                    len(pois) * len(boundaries),
                    intersecting_pairs,
                )
            )
    assert_rows_equal(grids.cell_join_load(spark, book.folder), expected)


def test_cell_mode_audit(spark, book):
    boundaries_by_cell = book.by_cell(book.boundaries)
    poi_cells = book.cells_met(book.pois)
    replica_counts = Counter(
        poi for poi, cell in poi_cells if cell in boundaries_by_cell
    )
    assert_rows_equal(
        grids.cell_mode_audit(spark, book.folder),
        [
            (
                poi.poi_id,
                n,
                replica_counts[poi],
                "repeated" if replica_counts[poi] else "dropped",
                poi.insured_value,
            )
            for poi, n in Counter(poi for poi, _ in poi_cells).items()
            if replica_counts[poi] != 1
        ],
    )
