"""Tests for the daily exposure backfill, compared with a full recompute of each day."""

from datetime import UTC, date, datetime

from tests.compare import assert_rows_equal
from tests.model import made_up
from tests.model.book import (
    apply_changes,
    find_containing_areas,
    first,
    group_by,
    total_value,
)
from tests.model.made_up import point, square
from zonetag.plans.changes import daily_exposure_backfill


def expected_daily_exposure(book, day):
    def build_snapshot(rows, changes, key):
        return apply_changes(
            rows, [change for change in changes if change.changed_at.date() <= day], key
        )

    points = [
        row
        for row in build_snapshot(book.pois, book.poi_changes, "poi_id")
        if row.is_point
    ]
    areas_by_poi = find_containing_areas(
        points, build_snapshot(book.boundaries, book.boundary_changes, "boundary_id")
    )
    by_label = group_by(points, lambda poi: first(areas_by_poi[poi]).label)
    return [
        (day, label, len(rows), total_value(rows)) for label, rows in by_label.items()
    ]


def change(change_id, iso_time, **fields):
    timestamp = datetime.fromisoformat(iso_time).replace(tzinfo=UTC)
    return {
        "change_id": change_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "is_delete": False,
    } | fields


def test_backfill_matches_daily_full_recompute(spark, book):
    days = {row.changed_at.date() for row in book.poi_changes + book.boundary_changes}
    assert_rows_equal(
        daily_exposure_backfill(spark, book.folder),
        [row for day in days for row in expected_daily_exposure(book, day)],
    )


def test_backfill_uses_utc_dates_and_overwrites_existing_output(spark, tmp_path):
    folder = made_up.write_tables(
        tmp_path,
        {
            "pois": [
                {"poi_id": 1, "insured_value": 10, "wkt": point(5, 5)},
                {"poi_id": 2, "wkt": point(5, 5)},
            ],
            "boundaries": [
                {"boundary_id": 5, "risk_label": "Low", "wkt": square(0, 0, 10)}
            ],
            "poi_changes": [
                change(
                    1, "1969-12-31 23:59", poi_id=3, insured_value=4, wkt=point(50, 50)
                ),
                change(
                    3, "2024-06-03 00:00", poi_id=1, insured_value=20, wkt=point(6, 6)
                ),
                change(2, "2024-06-03 00:00", poi_id=1, is_delete=True),
                change(4, "2024-06-03 12:00", poi_id=3, insured_value=4),
            ],
            "boundary_changes": [
                change(
                    1,
                    "2024-06-02 23:59",
                    boundary_id=4,
                    risk_label="High",
                    wkt=square(0, 0, 10),
                ),
                change(2, "2200-01-01 00:00", boundary_id=4, is_delete=True),
            ],
        },
    )
    tokyo_session = spark.newSession()
    output_path = str(tmp_path / "history")
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    spark.range(3).write.parquet(output_path)
    daily_exposure_backfill(tokyo_session, folder, output_path)
    assert_rows_equal(
        spark.read.parquet(output_path),
        [
            (date(1969, 12, 31), "Low", 2, 10),
            (date(1969, 12, 31), "", 1, 4),
            (date(2024, 6, 2), "High", 2, 10),
            (date(2024, 6, 2), "", 1, 4),
            (date(2024, 6, 3), "High", 2, 20),
            (date(2200, 1, 1), "Low", 2, 20),
        ],
    )
