"""Tagging location files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.operators.lines import (
    BOUNDARY_LAYOUT,
    POI_LAYOUT,
    build_label_index,
    get_rejected_lines,
    classify_lines,
    tag_point_lines,
)
from zonetag.plans.book import Book
from zonetag.session import materialize
from zonetag.sources.text import watch_lines
from zonetag.streaming.job import StreamJob


class FileTagging(StreamJob):
    """Append each point or empty-geometry line once, with the minimum label of its containing boundaries.

    All other lines go to ``quarantine`` with a rejection reason. Boundaries are loaded once per run.
    """

    FEEDS = ("poi_lines",)

    def __init__(self, book: Book, inbox: str, folder: str):
        super().__init__(book, inbox, folder)
        boundaries = materialize(
            classify_lines(book.read("boundary_lines"), BOUNDARY_LAYOUT, "fault")
        )
        self._index = build_label_index(boundaries)
        self._tagged = self.table(
            "tagged", "file_name string, poi_text string, risk_label string"
        )
        self.quarantine = self.table(
            "quarantine", "file_name string, reason string, line_text string"
        )

    def source(self) -> DataFrame:
        return watch_lines(self.spark, f"{self.inbox}/poi_lines")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(classify_lines(batch_df, POI_LAYOUT, POI_LAYOUT.refusal))
        self.quarantine.write(batch_id, get_rejected_lines(lines).hint("rebalance"))
        tagged = tag_point_lines(
            lines.where("reason IS NULL"), self._index, "file_name"
        )
        self._tagged.write(batch_id, tagged.withColumnRenamed("payload", "poi_text"))

    def result(self) -> DataFrame:
        return self._tagged.read()
