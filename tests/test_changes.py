import itertools

from tests.compare import assert_rows_equal, max_partition_fraction
from tests.model.book import (
    apply_changes,
    find_containing_areas,
    first,
    group_by,
    sort_changes,
)
from tests.model.made_up import square
from zonetag.operators import box_join
from zonetag.operators.containment import AreaIndex
from zonetag.plans import changes


def test_merge_poi_changes(spark, book):
    assert_rows_equal(
        changes.merge_poi_changes(spark, book.folder),
        [
            (
                poi.poi_id,
                poi.account_id,
                poi.insured_value,
                poi.wkt,
                book.tag(poi),
                poi.change_id,
            )
            for poi in apply_changes(book.pois, book.poi_changes, "poi_id")
        ],
    )


def test_tag_changes_as_of(spark, book):
    versions = book.boundaries + sort_changes(book.boundary_changes)
    history = group_by(versions, lambda version: version.boundary_id)

    def is_effective_at(version, as_of):
        versions_as_of = [
            v for v in history[version.boundary_id] if (v.changed_at or as_of) <= as_of
        ]
        return versions_as_of[-1:] == [version] and not version.is_delete

    containing_areas = find_containing_areas(
        book.poi_changes, sorted(versions, key=lambda v: v.boundary_id)
    )
    expected = []
    for row in book.poi_changes:
        if row.is_point and not row.is_delete:
            area = first(
                version
                for version in containing_areas[row]
                if is_effective_at(version, row.changed_at)
            )
            expected.append(
                (
                    row.change_id,
                    row.poi_id,
                    row.changed_at,
                    area.boundary_id,
                    area.label,
                )
            )
    assert_rows_equal(changes.tag_changes_as_of(spark, book.folder), expected)


def test_poi_tag_history(spark, book):
    def get_tag(version):
        return None if version.is_delete else book.tag(version)

    expected = []
    for poi_id, rows in group_by(
        book.pois + sort_changes(book.poi_changes), lambda r: r.poi_id
    ).items():
        versions = {row.changed_at: row for row in rows}.values()
        runs = [
            (label, next(run).changed_at)
            for label, run in itertools.groupby(versions, get_tag)
        ]
        end_times = [start for _, start in runs[1:]] + [None]
        periods = [
            (*run, end) for run, end in zip(runs, end_times) if run[0] is not None
        ]
        expected += [
            (poi_id, period_no, *period) for period_no, period in enumerate(periods, 1)
        ]
    assert_rows_equal(changes.poi_tag_history(spark, book.folder), expected)


def test_tagging_spreads_skewed_points_across_partitions(
    spark, monkeypatch, no_broadcast
):
    """Half of the points are assigned to the first square, and a third of all fall just outside their square."""
    monkeypatch.setattr(box_join, "_POINTS_PER_TASK", 1000)
    squares = [(i, square(100 * i, 0, 10)) for i in range(500)]
    index = AreaIndex.for_tagging(
        spark.createDataFrame(squares, "boundary_id bigint, wkt string")
    )
    points_df = spark.range(90_000).selectExpr(
        "id", "id % 2 * (id % 500) * 100D + 5 AS x", "id % 3 * 5D + 1 AS y"
    )
    tagged_df = index.tag(points_df, unique=True).select("id", "boundary_id")
    assert_rows_equal(
        tagged_df,
        [(i, i % 2 * (i % 500) if i % 3 < 2 else None) for i in range(90_000)],
    )
    assert max_partition_fraction(tagged_df) < 0.1
