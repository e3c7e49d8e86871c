"""Counting location changes per day and risk label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.operators.columns import to_named_columns
from zonetag.operators.geometry import parse_points
from zonetag.plans.book import Book, fill_missing_label
from zonetag.session import materialize, materialize_with_metrics
from zonetag.sources.key_ranges import among
from zonetag.streaming.job import StreamJob, delay_exceeds

LATE_AFTER_HOURS = 24

_SECONDS_PER_DAY = 24 * 60 * 60
_MEASURES = {
    "change_count": "count_if(NOT is_late)",
    "total_value": "sum(IF(is_late, 0, coalesce(insured_value, 0)))",
    "late_count": "count_if(is_late)",
}


class DailyLabelCounts(StreamJob):
    """Count each change with a point geometry exactly once; late changes are also written to ``late``.

    Files may arrive out of order and with any delay: a change is dropped only if its id is already stored.
    Redeliveries keep their original ``received_at``, so deduplication only checks ids from the batch's
    received days. Lateness depends on a row's own timestamps, not on batch boundaries.
    """

    FEEDS = ("poi_changes",)

    def __init__(self, book: Book, inbox: str, folder: str):
        super().__init__(book, inbox, folder)
        self._tags = book.tag_index()
        self._seen = self.table(
            "seen",
            "received_day bigint, change_id bigint",
            order=["received_day", "change_id"],
        )
        measures_schema = ", ".join(f"{name} bigint" for name in _MEASURES)
        self._counts = self.table(
            "counts", f"change_day date, risk_label string, {measures_schema}"
        )
        self.late = self.table(
            "late",
            "change_id bigint, poi_id bigint, changed_at timestamp, received_at timestamp,"
            " account_id bigint, insured_value bigint, x double, y double",
        )

    def source(self) -> DataFrame:
        changes = parse_points(self.feed("poi_changes").where("NOT is_delete"))
        return changes.selectExpr(
            "*",
            f"{delay_exceeds('changed_at', LATE_AFTER_HOURS)} AS is_late",
            f"{_epoch_day_sql('received_at')} AS received_day",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        seen_ids = self._seen.read(
            batch_id,
            f"{among(batch_df, 'received_day')} AND {among(batch_df, 'change_id')}",
        )
        batch_df, (new_count,) = materialize_with_metrics(
            batch_df.join(seen_ids, "change_id", "left_anti"), "count(*)"
        )
        if not new_count:
            return
        self._seen.write(batch_id, batch_df)
        self.late.write(batch_id, batch_df.where("is_late"))
        day_sql = f"date_from_unix_date(int({_epoch_day_sql('changed_at')}))"
        points = batch_df.selectExpr(
            "change_id",
            f"{day_sql} AS change_day",
            "is_late",
            "insured_value",
            "x",
            "y",
        )
        grouped = fill_missing_label(self._tags.tag(points, unique=True)).groupBy(
            "change_day", "risk_label"
        )
        self._counts.write(batch_id, grouped.agg(*to_named_columns(**_MEASURES)))

    def result(self) -> DataFrame:
        totals = to_named_columns(**{name: f"sum({name})" for name in _MEASURES})
        return self._counts.read().groupBy("change_day", "risk_label").agg(*totals)


def _epoch_day_sql(time_column: str) -> str:
    return f"floor(unix_seconds({time_column}) / {_SECONDS_PER_DAY})"
