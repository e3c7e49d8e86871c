"""Jobs that process the location and boundary change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.operators import history
from zonetag.operators.changes import (
    AS_FIRST_STATE,
    VERSION,
    last_changes,
    periods,
    versions,
)
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import keep_top_n_per_shape
from zonetag.operators.geometry import parse_points, with_point
from zonetag.plans.book import LABEL_SQL, VALUE_SQL, Book
from zonetag.plans.tag_store import TagStore
from zonetag.session import materialize, new_work_path
from zonetag.sources.folders import overwrite_table


def merge_poi_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the tagged locations, merge in their change feed, and return the final table."""
    portfolio, store = _load_tag_store(spark, data_dir, output)
    store.merge(poi_changes=portfolio.read("poi_changes"))
    return store.locations().selectExpr(
        "poi_id",
        "account_id",
        "insured_value",
        "wkt",
        "risk_label",
        "change_id AS last_change_id",
    )


def retag_after_boundary_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge boundary changes into the store, update the tags, and return the locations whose label changed."""
    portfolio, store = _load_tag_store(spark, data_dir, output)
    store.merge(boundary_changes=portfolio.read("boundary_changes"))
    old_labels = store.locations(version=1).selectExpr(
        "poi_id", "risk_label AS old_label"
    )
    new_labels = store.altered_since(1).selectExpr(
        "poi_id", "risk_label AS new_label", "insured_value"
    )
    return old_labels.join(new_labels, "poi_id").where("old_label != new_label")


def tag_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each location change using the boundary versions valid at its ``changed_at`` time.

    All boundary versions share one index, and the validity period is part of the join condition.
    """
    portfolio = Book(spark, data_dir)
    states = _read_state_history(
        portfolio, "boundaries", "boundary_changes", "boundary_id", "risk_label", "wkt"
    )
    boundary_versions = versions(states.distinct(), "boundary_id")
    deduplicated = keep_top_n_per_shape(
        boundary_versions, ["boundary_id"], same=["valid_from", "valid_to"]
    )
    index = AreaIndex.build(deduplicated, unique=True)
    changes = portfolio.read("poi_changes").where("NOT is_delete")
    tagged = index.tag(
        parse_points(changes.select("change_id", "poi_id", "changed_at", "wkt")),
        "coalesce(changed_at >= valid_from, true) AND coalesce(changed_at < valid_to, true)",
    )
    return tagged.selectExpr(
        "change_id", "poi_id", "changed_at", "boundary_id", LABEL_SQL
    )


def poi_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's risk label history as validity periods."""
    portfolio = Book(spark, data_dir)
    states = with_point(
        _read_state_history(portfolio, "pois", "poi_changes", "poi_id", "wkt")
    ).drop("wkt")
    effective_states = materialize(last_changes(states, "poi_id", "changed_at"))
    tagged = portfolio.tag_index().tag(effective_states, unique=True)
    labelled = tagged.selectExpr(
        "poi_id",
        "changed_at",
        "IF(is_delete, NULL, coalesce(risk_label, '')) AS risk_label",
    )
    return periods(materialize(labelled), "poi_id", "risk_label")


def daily_exposure_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the end-of-day location count and insured value per risk label for every day with a change.

    Each UTC day's totals match a full retag of that day's locations against that day's boundaries.
    Overwrites any existing table in ``output``.
    """
    portfolio = Book(spark, data_dir)
    poi_states = with_point(
        _read_state_history(
            portfolio, "pois", "poi_changes", "poi_id", VALUE_SQL, "wkt"
        )
    ).drop("wkt")
    boundary_states = _read_state_history(
        portfolio, "boundaries", "boundary_changes", "boundary_id", LABEL_SQL, "wkt"
    )
    deltas = history.compute_label_deltas(
        history.get_end_of_day_states(poi_states, "poi_id").where("x IS NOT NULL"),
        history.get_end_of_day_states(boundary_states, "boundary_id"),
        "boundary_id",
        "risk_label",
        poi_count="count(*)",
        total_value="sum(value)",
    )
    change_times = portfolio.read("poi_changes", "changed_at").union(
        portfolio.read("boundary_changes", "changed_at")
    )
    daily = history.compute_daily_totals(deltas, "risk_label", change_times).where(
        "poi_count > 0"
    )
    return overwrite_table(
        daily.withColumnRenamed("date", "as_of_date"),
        output or new_work_path(spark, "daily-exposure"),
    )


def _read_state_history(
    portfolio: Book, snapshot_table: str, change_table: str, *columns: str
) -> DataFrame:
    """Union an initial snapshot and its change feed into a single state history."""
    initial_states = portfolio.read(snapshot_table, *columns, *AS_FIRST_STATE)
    return initial_states.union(
        portfolio.read(change_table, *columns, "is_delete", *VERSION)
    )


def _load_tag_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Book, TagStore]:
    portfolio = Book(spark, data_dir)
    store = TagStore(spark, output or new_work_path(spark, "tags"))
    store.load(portfolio.read("pois"), portfolio.read("boundaries"))
    return portfolio, store
