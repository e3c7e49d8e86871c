import bisect

import numpy as np

from tests.compare import (
    assert_approx_quantile,
    assert_rows_equal,
    collect_rows,
    count_scanned_rows,
)
from tests.model import made_up
from tests.model.book import coordinates, group_by
from tests.model.geometry import Box
from zonetag.plans import partitioning


def test_copartition_by_cell(spark, book):
    partition_by_cell = {cell: i for i, cell in enumerate(book.by_cell(book.pois))}
    assert_rows_equal(
        partitioning.copartition_by_cell(spark, book.folder),
        [
            (side, partition_by_cell[cell], getattr(row, f"{side}_id"))
            for side, rows in [("poi", book.poi_rows), ("boundary", book.boundary_rows)]
            for row, cell in book.cells_met(rows)
            if cell in partition_by_cell
        ],
    )


def test_window_read(spark, book):
    left, right, bottom, top = book.extent
    width, height = right - left, top - bottom
    window = Box(
        left + width / 4, left + width / 2, bottom + height / 2, bottom + 0.75 * height
    )
    assert_rows_equal(
        partitioning.window_read(spark, book.folder),
        [
            (p.poi_id, p.wkt, window.covers(p.box))
            for p in book.pois
            if p.box and window.meets(p.box)
        ],
    )


def test_window_read_prunes_most_rows_from_scan(spark, large_book):
    window_df = partitioning.window_read(spark, large_book.folder)
    assert (
        0
        < window_df.count()
        <= count_scanned_rows(window_df)
        < len(large_book.pois) / 3
    )


def quadtree_partitions(points, cell, path=""):
    if len(points) <= 20 or len(set(points)) == 1 or len(path) == 20:
        yield path, len(points)
        return
    xs, ys = ((low, (low + high) / 2, high) for low, high in (cell[:2], cell[2:]))
    for (i, j), quadrant in group_by(
        points, lambda p: (p[0] >= xs[1], p[1] >= ys[1])
    ).items():
        yield from quadtree_partitions(
            quadrant, Box(*xs[i : i + 2], *ys[j : j + 2]), f"{path}{2 * i + j}"
        )


def test_split_hot_cells(spark, book):
    assert_rows_equal(
        partitioning.split_hot_cells(spark, book.folder),
        [
            (cell, *leaf)
            for cell, pois in group_by(book.point_rows, book.home_cell).items()
            for leaf in quadtree_partitions(
                [poi.xy for poi in pois], book.cells()[cell]
            )
        ],
    )


def kd_tree_partitions(points, path=""):
    if len(path) == 6:
        yield path, len(points), *Box.around(points)
    elif points:
        axis = len(path) % 2
        median = sorted(point[axis] for point in points)[(len(points) - 1) // 2]
        for branch, partition in group_by(
            points, lambda point: int(point[axis] > median)
        ).items():
            yield from kd_tree_partitions(partition, f"{path}{branch}")


def test_median_split_partitions(spark, book):
    expected = kd_tree_partitions([poi.xy for poi in book.point_rows])
    assert_rows_equal(
        partitioning.median_split_partitions(spark, book.folder), expected
    )


def validate_and_split_axis(points, axis, splits):
    """Validate the quantile splits along one axis and return the points bucketed by those splits."""
    values = sorted(point[axis] for point in points)
    assert splits[6] is None
    if not values:
        assert splits == [None] * 7
        return [[]] * 7
    for k, split in enumerate(splits[:6], 1):
        assert_approx_quantile(split, values, k / 7, 0.01)
    assert splits[:6] == sorted(splits[:6])
    buckets = group_by(
        points, lambda point: bisect.bisect_left(splits[:6], point[axis])
    )
    return [buckets[k] for k in range(7)]


def test_approx_balanced_grid(spark, book):
    cells = sorted(partitioning.approx_balanced_grid(spark, book.folder).collect())
    assert [(cell.i, cell.j) for cell in cells] == [
        divmod(cell_id, 7) for cell_id in range(49)
    ]
    points = [poi.xy for poi in book.point_rows]
    for i, strip in enumerate(
        validate_and_split_axis(points, 0, [cell.x_cut for cell in cells[::7]])
    ):
        column = cells[7 * i : 7 * i + 7]
        buckets = validate_and_split_axis(strip, 1, [cell.y_cut for cell in column])
        assert len({cell.x_cut for cell in column}) == 1
        assert [cell.poi_rows for cell in column] == list(map(len, buckets))


def scatter(groups):
    return sum(
        coordinates(pois).var(axis=1).sum() * len(pois) for pois in groups.values()
    )


def test_learned_partition_centres(spark, book):
    result = collect_rows(partitioning.learned_partition_centres(spark, book.folder))
    assert_rows_equal(
        [row[:3] for row in result], [(poi.poi_id, *poi.xy) for poi in book.points]
    )
    centres = {row[3:] for row in result}
    assert len(centres) == len(
        {partition_no for partition_no, _, _ in centres} & set(range(50))
    )

    x, y, _, centre_x, centre_y = np.array([row[1:] for row in result]).T
    squared_distances = (x - centre_x) ** 2 + (y - centre_y) ** 2
    assert all(
        (squared_distances <= (x - cx) ** 2 + (y - cy) ** 2).all()
        for _, cx, cy in centres
    )
    partition_by_poi = {row[0]: row[3] for row in result}
    assert (
        scatter(group_by(book.points, lambda poi: partition_by_poi[poi.poi_id]))
        >= 0.99 * squared_distances.sum()
    )
    assert squared_distances.sum() <= 1.1 * scatter(
        group_by(book.points, book.home_cell)
    )


def test_outlier_does_not_skew_learned_partitions(spark, tmp_path):
    coords = [
        *np.random.default_rng(0).uniform(0, 30_000, (15_000, 2)).round(2),
        (2e7, 2e7),
    ]
    pois = [{"poi_id": i, "wkt": made_up.point(*xy)} for i, xy in enumerate(coords)]
    assigned_df = partitioning.learned_partition_centres(
        spark, made_up.write_tables(tmp_path, {"pois": pois})
    )
    outlier_size, *sizes = sorted(
        size for _, size in assigned_df.groupBy("partition_no").count().collect()
    )
    assert (
        (outlier_size, len(sizes)) == (1, 49) and 150 < min(sizes) and max(sizes) < 600
    )
