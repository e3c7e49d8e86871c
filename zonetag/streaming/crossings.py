"""Reporting when moving locations enter or leave boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.operators.changes import VERSION, last_changes
from zonetag.operators.columns import to_named_columns
from zonetag.operators.geometry import with_point
from zonetag.operators.lookup import Lookup
from zonetag.operators.timeline import with_window_columns
from zonetag.plans.book import Book
from zonetag.session import materialize
from zonetag.sources.key_ranges import among
from zonetag.streaming.job import StreamJob

_CHANGE_COLUMNS = ["change_id", "poi_id", "changed_at"]


class BoundaryCrossings(StreamJob):
    """Detect crossings by comparing the boundaries containing a location before and after each change.

    Every change is stored with its predecessor's id. A late change alters that link for just one
    other change, so only the crossings of those two are recomputed. History is sorted by location,
    so a batch reads only the history of the locations it affects.
    """

    FEEDS = ("poi_changes",)

    def __init__(self, book: Book, inbox: str, folder: str):
        super().__init__(book, inbox, folder)
        self._boundaries = book.area_index().select("boundary_id")
        sort_columns = ["poi_id", "change_id"]
        self._inside = self.table(
            "inside",
            "poi_id bigint, change_id bigint, boundary_id bigint",
            order=sort_columns,
        )
        self._changes = self.table(
            "changes",
            "change_id bigint, poi_id bigint, changed_at timestamp, previous_id bigint",
            key=["change_id"],
            order=sort_columns,
        )
        self._crossings = self.table(
            "crossings",
            "change_id bigint, boundary_id bigint, poi_id bigint, changed_at timestamp,"
            " crossing string",
            key=["change_id", "boundary_id"],
        )

    def source(self) -> DataFrame:
        changes = self.feed("poi_changes").selectExpr(
            *_CHANGE_COLUMNS, "IF(is_delete, NULL, wkt) AS wkt"
        )
        return with_point(changes).drop("wkt")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        poi_filter = among(batch_df, "poi_id")
        stored_changes = self._changes.read(batch_id, poi_filter)
        new_changes = materialize(
            batch_df.join(
                stored_changes.join(batch_df, "change_id", "left_semi"),
                "change_id",
                "left_anti",
            )
        )
        self._inside.write(
            batch_id, self._boundaries.matches(new_changes.drop("changed_at"))
        )
        relinked = materialize(
            _relink_predecessors(new_changes.select(*_CHANGE_COLUMNS), stored_changes)
        )
        self._changes.write(batch_id, relinked)
        boundary_matches = self._inside.read(batch_id + 1, poi_filter).drop("poi_id")
        self._crossings.write(batch_id, _crossings(relinked, boundary_matches))

    def result(self) -> DataFrame:
        return self._crossings.read().where("crossing IS NOT NULL")


def _relink_predecessors(
    new_changes: DataFrame, stored_changes: DataFrame
) -> DataFrame:
    """Return changes that are new or have a new predecessor, with the new and old predecessor ids."""
    start_times = new_changes.groupBy("poi_id").agg(
        *to_named_columns(since="min(changed_at)")
    )
    history = Lookup.measured(start_times).join(stored_changes, ["poi_id"])
    preceding_changes = last_changes(
        history.where("changed_at < since").select(*_CHANGE_COLUMNS), "poi_id"
    )
    timeline = (
        history.where("changed_at >= since")
        .selectExpr(
            *_CHANGE_COLUMNS, "previous_id AS replaced_id", "'stored' AS origin"
        )
        .union(new_changes.selectExpr(*_CHANGE_COLUMNS, "NULL", "'fresh'"))
        .union(preceding_changes.selectExpr(*_CHANGE_COLUMNS, "NULL", "'before'"))
    )
    linked = with_window_columns(
        timeline, "poi_id", VERSION, previous={"previous_id": "change_id"}
    )
    return linked.where("origin = 'fresh' OR previous_id IS DISTINCT FROM replaced_id")


def _crossings(relinked: DataFrame, boundary_matches: DataFrame) -> DataFrame:
    """Compute crossings for the relinked changes. A null ``crossing`` marks a retraction."""
    unpivoted = relinked.selectExpr(
        "*",
        "stack(3, change_id, 1, previous_id, -1, replaced_id, 0) AS (visit_id, step)",
    )
    return (
        unpivoted.join(
            boundary_matches.withColumnRenamed("change_id", "visit_id"), "visit_id"
        )
        .groupBy(*_CHANGE_COLUMNS, "origin", "boundary_id")
        .agg(
            *to_named_columns(
                crossing="CASE sum(step) WHEN 1 THEN 'enter' WHEN -1 THEN 'exit' END"
            )
        )
        .where("crossing IS NOT NULL OR origin = 'stored'")
    )
