"""Streaming jobs that consume the fire perimeter feed."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame

from zonetag.functions.planar import BOX, INSIDE, OUTSIDE, POINT
from zonetag.operators.columns import to_named_columns
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import keep_top_n_per_shape
from zonetag.operators.geometry import parse_points
from zonetag.plans.book import Book
from zonetag.session import materialize
from zonetag.sources.batch_table import BatchTable
from zonetag.sources.folders import entries
from zonetag.sources.key_ranges import among, place_of, placed_within
from zonetag.streaming.job import HOUR_MICROS, StreamJob, delay_exceeds

ALERT_DISTANCE = 500.0
ACTIVE_HOURS = 72
IGNORED_AFTER_HOURS = 168

_TILE_SIDE = 1024.0
_ACTIVE_MICROS = ACTIVE_HOURS * HOUR_MICROS
# Maximum delay between an event and the arrival of a matching row.
_PERIOD_MICROS = (ACTIVE_HOURS + IGNORED_AFTER_HOURS) * HOUR_MICROS
_EVENT_SCHEMA = "is_outline boolean, event_id bigint, subject_id bigint, micros bigint, received bigint, wkt string"


class FireAlerts(StreamJob):
    """Maintain one alert per fire and location within the alert distance of any of its perimeters.

    Every non-key field is a minimum, so late and duplicate perimeters can be merged without history.
    Locations are stored by spatial key on first start, and a batch reads only those near its perimeters.
    """

    FEEDS = ("fire_perimeters",)
    _KEY = ["fire_id", "poi_id"]

    def __init__(
        self, book: Book, inbox: str, folder: str, within: float = ALERT_DISTANCE
    ):
        super().__init__(book, inbox, folder)
        self._within = within
        self._points = self.table(
            "points",
            "place bigint, poi_id bigint, x double, y double",
            order=["place", "poi_id"],
        )
        if not self._points.next_batch:
            self._points.write(
                0,
                book.points().selectExpr(
                    "*", f"{place_of(POINT, _TILE_SIDE)} AS place"
                ),
            )
        self._alerts = self.table(
            "alerts",
            "fire_id bigint, poi_id bigint, warned_at timestamp, reached_at timestamp,"
            " least_distance_m double",
            key=self._KEY,
            order=self._KEY,
        )

    def source(self) -> DataFrame:
        perimeters = self.feed("fire_perimeters")
        return perimeters.where("observed_at IS NOT NULL").drop("received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_perimeters = keep_top_n_per_shape(
            batch_df, ["observed_at", "perimeter_id"], same=["fire_id"]
        )
        perimeter_index = AreaIndex.build(
            earliest_perimeters, reach=self._within, unique=True
        )
        spatial_filter = placed_within(
            perimeter_index.areas, _TILE_SIDE, BOX.grown(self._within + 1)
        )
        matches = perimeter_index.near(
            self._points.read(where=spatial_filter).drop("place"), unique=True
        ).selectExpr(
            *self._KEY,
            "observed_at AS warned_at",
            f"IF(placement = {INSIDE}, observed_at, NULL) AS reached_at",
            f"IF(placement = {OUTSIDE}, ring_distance, 0D) AS least_distance_m",
        )
        new_alerts = materialize(self._earliest(matches))
        stored_alerts = self._alerts.read(batch_id, among(new_alerts, "fire_id")).join(
            new_alerts, self._KEY, "left_semi"
        )
        self._alerts.write(batch_id, self._earliest(new_alerts.union(stored_alerts)))

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _earliest(self, alerts: DataFrame) -> DataFrame:
        min_exprs = {
            name: f"min({name})" for name in alerts.columns if name not in self._KEY
        }
        return alerts.groupBy(*self._KEY).agg(*to_named_columns(**min_exprs))


class ChangesInActiveFires(StreamJob):
    """Join location changes to containing fire perimeters observed in the preceding ``ACTIVE_HOURS``.

    Either side may arrive first. Both are logged, in one table per ten-day event-time period, and each
    batch is joined with itself and with logged events in the join window. A pair is written by the
    batch in which its second row arrives. ``expired`` lists the tables that are safe to delete.
    """

    FEEDS = ("poi_changes", "fire_perimeters")

    def __init__(self, book: Book, inbox: str, folder: str):
        super().__init__(book, inbox, folder)
        self._matches = self.table(
            "matches",
            "change_id bigint, perimeter_id bigint, poi_id bigint, fire_id bigint,"
            " changed_at timestamp, observed_at timestamp",
        )

    def source(self) -> DataFrame:
        def to_events(
            df: DataFrame,
            is_perimeter: bool,
            id_column: str,
            subject_column: str,
            time_column: str,
        ) -> DataFrame:
            return df.where(
                f"NOT {delay_exceeds(time_column, IGNORED_AFTER_HOURS)}"
            ).selectExpr(
                f"{is_perimeter} AS is_outline",
                f"{id_column} AS event_id",
                f"{subject_column} AS subject_id",
                f"unix_micros({time_column}) AS micros",
                "unix_micros(received_at) AS received",
                "wkt",
            )

        changes = self.feed("poi_changes").where("NOT is_delete")
        perimeters = self.feed("fire_perimeters")
        return to_events(changes, False, "change_id", "poi_id", "changed_at").union(
            to_events(perimeters, True, "perimeter_id", "fire_id", "observed_at")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        period_sql = f"(micros - pmod(micros, {_PERIOD_MICROS}L)) DIV {_PERIOD_MICROS}L"
        time_ranges = (
            batch_df.groupBy(*to_named_columns(period=period_sql))
            .agg(*to_named_columns(first="min(micros)", last="max(micros)"))
            .collect()
        )
        if not time_ranges:
            return
        time_filter = " OR ".join(
            f"micros BETWEEN {start - _ACTIVE_MICROS}L AND {end + _ACTIVE_MICROS}L"
            for _, start, end in time_ranges
        )
        periods = {
            period + offset for period, _, _ in time_ranges for offset in (-1, 0, 1)
        }
        logged_events = functools.reduce(
            DataFrame.union,
            [self._log(period).read(batch_id, time_filter) for period in periods],
        )
        new_events = materialize(
            batch_df.join(logged_events, ["is_outline", "event_id"], "left_anti")
        )
        events = new_events.selectExpr("*", "true AS is_fresh").union(
            logged_events.selectExpr("*", "false")
        )
        perimeters = events.where("is_outline").selectExpr(
            "event_id AS perimeter_id",
            "subject_id AS fire_id",
            "micros AS observed",
            "is_fresh AS is_fresh_outline",
            "wkt",
        )
        matches = AreaIndex.build(perimeters).matches(
            parse_points(events.where("NOT is_outline")),
            f"(is_fresh OR is_fresh_outline) AND micros >= observed AND micros < observed + {_ACTIVE_MICROS}L",
        )
        for period, _, _ in time_ranges:
            self._log(period).write(
                batch_id, new_events.where(f"{period_sql} = {period}")
            )
        self._matches.write(
            batch_id,
            matches.selectExpr(
                "event_id AS change_id",
                "perimeter_id",
                "subject_id AS poi_id",
                "fire_id",
                "timestamp_micros(micros) AS changed_at",
                "timestamp_micros(observed) AS observed_at",
            ),
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    def expired(self) -> list[str]:
        """Return the event log directories too old to match rows received after both feeds' latest rows.

        This deletes nothing. While the directories are retained, out-of-order files can still match.
        """
        logs = {
            int(name): self._log(int(name))
            for name in entries(self.spark, f"{self.folder}/events")
        }
        # Exclude the last batch, which may still be replayed.
        committed_logs = [
            log.read(self._matches.next_batch - 1) for log in logs.values()
        ]
        if not committed_logs:
            return []
        latest_per_feed = (
            functools.reduce(DataFrame.union, committed_logs)
            .groupBy("is_outline")
            .max("received")
            .collect()
        )
        if len(latest_per_feed) < len(self.FEEDS):
            return []
        watermark = min(received for _, received in latest_per_feed) - _PERIOD_MICROS
        return [
            log.folder
            for period, log in sorted(logs.items())
            if (period + 1) * _PERIOD_MICROS <= watermark
        ]

    def _log(self, period: int) -> BatchTable:
        return self.table(f"events/{period}", _EVENT_SCHEMA)
