"""Daily totals by label for points and areas that both change over time.

Rather than tagging a snapshot per day, each point state is joined once to the area states that contain
it during its validity interval. This gives the days on which it enters and leaves each label, and a
running sum of those deltas gives the totals. Days are UTC dates, expressed as days since the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonetag.operators.changes import VERSION, last_changes
from zonetag.operators.columns import (
    with_columns_evaluated_once,
    to_named_columns,
    columns_except,
)
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import keep_top_n_per_shape
from zonetag.operators.timeline import with_window_columns
from zonetag.session import materialize, materialize_with_metrics

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_DAY_SQL = f"(unix_micros(changed_at) - pmod(unix_micros(changed_at), {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"

# Sentinel days before and after the range of representable timestamps.
_ALWAYS, _NEVER = f"{-2**40}L", f"{2**40}L"


def get_end_of_day_states(states: DataFrame, key: str) -> DataFrame:
    """Return the end-of-day states, each valid from ``first_day`` (inclusive) to ``end_day`` (exclusive).

    A state with a null ``changed_at`` sorts first. Hot keys are reduced to one state per day before the
    shuffle, which also bounds the window size.
    """
    latest_per_day = last_changes(
        states.selectExpr("*", f"coalesce({_EPOCH_DAY_SQL}, {_ALWAYS}) AS first_day"),
        key,
        "first_day",
    )
    end_day_sql = (
        f"lead(first_day, 1, {_NEVER}) OVER (PARTITION BY {key} ORDER BY first_day)"
    )
    return (
        latest_per_day.selectExpr("*", f"{end_day_sql} AS end_day")
        .where("NOT is_delete")
        .drop("is_delete", *VERSION)
    )


def compute_label_deltas(
    points: DataFrame, areas: DataFrame, key: str, label_col: str, **totals: str
) -> DataFrame:
    """Return the change in ``totals`` per label and ``day``.

    Both inputs come from ``get_end_of_day_states``. A point takes the label of the containing area with
    the lowest ``key``, or '' if unmatched. The totals are counts or sums over the points.
    """
    point_intervals = materialize(
        points.groupBy(
            "x", "y", *to_named_columns(arrives="first_day", leaves="end_day")
        ).agg(*to_named_columns(**totals))
    )
    candidate_areas = keep_top_n_per_shape(areas, [key], same=["first_day", "end_day"])
    matches = AreaIndex.build(candidate_areas, unique=True).hits(
        point_intervals, "first_day < leaves AND arrives < end_day"
    )
    # Only the lowest-key area per point and date range can be selected, so the distinct ranges bound the list size.
    match_intervals = (
        matches.groupBy(
            *point_intervals.columns,
            *to_named_columns(
                since="greatest(first_day, arrives)", until="least(end_day, leaves)"
            ),
        )
        .agg(*to_named_columns(area=f"min(struct({key}, {label_col}))"))
        .groupBy(*point_intervals.columns)
        .agg(*to_named_columns(claims="collect_list(struct(area, since, until))"))
    )

    def label_as_of_sql(day: str) -> str:
        active_matches = (
            f"filter(claims, _claim -> _claim.since <= {day} AND {day} < _claim.until)"
        )
        return f"coalesce(array_min({active_matches}).area.{label_col}, '')"

    transition_days = match_intervals.selectExpr(
        "*", "explode(array_union(claims.since, claims.until)) AS day"
    )
    relabel_deltas = (
        with_columns_evaluated_once(
            transition_days,
            _old=label_as_of_sql("day - 1"),
            _new=label_as_of_sql("day"),
        )
        .where("_old != _new")
        .selectExpr(
            *totals, "day", f"stack(2, _new, 1, _old, -1) AS ({label_col}, sign)"
        )
    )
    # Every point is added and removed under ''. If an area contains it, same-day relabel deltas offset this.
    base_deltas = point_intervals.selectExpr(
        *totals, f"'' AS {label_col}", "stack(2, arrives, 1, leaves, -1) AS (day, sign)"
    )
    signed_sums = {name: f"sum(sign * {name})" for name in totals}
    return (
        base_deltas.unionByName(relabel_deltas)
        .where(f"day < {_NEVER}")
        .groupBy(label_col, "day")
        .agg(*to_named_columns(**signed_sums))
    )


def compute_daily_totals(
    deltas: DataFrame, label_col: str, changes: DataFrame
) -> DataFrame:
    """Accumulate ``compute_label_deltas`` output into end-of-day totals per label and ``date``.

    The dates come from ``changed_at`` in ``changes`` and must include the dates of all deltas. Each label
    has rows from its first delta onward.
    """
    total_cols = columns_except(deltas, label_col, "day")
    days = materialize(
        changes.selectExpr("0 AS calendar", f"{_EPOCH_DAY_SQL} AS day").distinct()
    )
    numbered_days = with_window_columns(
        days, "calendar", ["day"], running={"day_no": "1"}
    ).drop("calendar")
    calendar, (day_count,) = materialize_with_metrics(numbered_days, "count(*)")
    window_sql = f"OVER (PARTITION BY {label_col} ORDER BY day)"
    return (
        deltas.join(calendar, "day", "left")
        .selectExpr(
            label_col,
            "coalesce(day_no, 1) AS first_no",
            f"coalesce(lead(day_no) {window_sql} - 1, {day_count}) AS last_no",
            *(f"sum({name}) {window_sql} AS {name}" for name in total_cols),
        )
        .where("first_no <= last_no")
        .selectExpr("*", "explode(sequence(first_no, last_no)) AS day_no")
        .join(calendar, "day_no")
        .selectExpr("date_from_unix_date(int(day)) AS date", label_col, *total_cols)
    )
