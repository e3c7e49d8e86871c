"""Split edges into segments whose adjacent polygons are constant, as the basis for exact overlays.

Edge runs are joined by tile to the ring pieces they intersect, which gives the positions where each
side of an edge enters or exits a polygon. Running sums along the edge then determine which polygons
lie on either side. Coordinates are snapped to an integer lattice, so every predicate is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, xxhash64

from zonetag.functions.planar import BOX, Box
from zonetag.kernels.contacts import CONTACT_SCHEMA, contacts
from zonetag.kernels.subdivision import subdivide
from zonetag.operators.box_join import Boxes
from zonetag.operators.columns import to_named_columns, columns_except
from zonetag.operators.edges import explode_edge_runs
from zonetag.operators.geometry import PIECES_TYPE
from zonetag.session import materialize, get_shuffle_partitions, compute_task_count

SIDES = ("left", "right")
ENDS = ("x", "y", "next_x", "next_y")
RUN = Box.of("run.box")
PIECE = Box.of("piece.box")

_COVER = Box.of("cover_box")
_ON_EDGE = "PARTITION BY run_id, edge_no"
_ALONG = "ORDER BY x, IF(heading < 0, -y, y)"
_SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Limits task memory: a task buffers the contacts of its pairs in up to six sorts at once.
_PAIRS_PER_TASK = 20_000


def steps_per_unit_sql(box: Box = BOX) -> str:
    """Return SQL for a box's finest lattice scale: seven decimals, or fewer to keep coordinates within 15 digits."""
    max_abs_coord = f"greatest(1D, {', '.join(f'abs({bound})' for bound in box)})"
    return f"pow(10, least(7, 15 - ceil(log10({max_abs_coord}))))"


def choose_lattices(areas: Boxes, covers: Boxes, condition: str = "true") -> DataFrame:
    """Add ``steps``, a lattice scale valid for each area and the covers its box intersects, and ``cover_count``.

    A shape with very large coordinates therefore lowers precision only for the areas it intersects.
    ``condition`` can filter pairs on ``area_id`` and ``cover_id`` (the cover's ``area_id``).
    """
    pairs = _join_on_boxes(areas.select("area_id", "box", box=BOX), covers, condition)
    cover_stats = pairs.groupBy("area_id").agg(
        *to_named_columns(
            _steps=f"min({steps_per_unit_sql(_COVER)})", _count="count(*)"
        )
    )
    return areas.rows.join(cover_stats, "area_id", "left").selectExpr(
        *areas.rows.columns,
        f"least(_steps, {steps_per_unit_sql()}) AS steps",
        "coalesce(_count, 0) AS cover_count",
    )


def assign_covers_to_lattices(
    lattices: Boxes, covers: Boxes, condition: str = "true"
) -> DataFrame:
    """Return each cover once per distinct ``steps`` among the ``choose_lattices`` areas its box intersects."""
    cover_steps = (
        _join_on_boxes(lattices, covers, condition)
        .selectExpr("cover_id AS area_id", "steps")
        .distinct()
    )
    return covers.rows.join(cover_steps, "area_id")


def build_runs_and_pieces(
    areas: DataFrame, run_exprs: Sequence[str], piece_exprs: Sequence[str]
) -> tuple[Boxes, Boxes]:
    """Snap ``polygons`` to their ``steps`` lattice and return edge runs and pieces with the given SQL expressions."""
    ring_fields = ", ".join(
        f"'{axis}', transform(_ring.{axis}, _value -> rint(_value * steps))"
        for axis in ("xs", "ys")
    )
    repartitioned = areas.repartition(
        get_shuffle_partitions(areas.sparkSession), xxhash64("polygons")
    )
    snapped = materialize(
        repartitioned.selectExpr(
            "* EXCEPT (polygons)",
            "monotonically_increasing_id() AS _area_no",
            f"transform(polygons, _rings -> transform(_rings, _ring -> named_struct({ring_fields}))) AS polygons",
        )
    )
    runs = explode_edge_runs(snapped).selectExpr(
        *run_exprs,
        "monotonically_increasing_id() AS run_id",
        "struct(xs, ys, run_box AS box) AS run",
    )
    pieces = snapped.withColumn(
        "_piece", explode(arrow_udf(subdivide, PIECES_TYPE)("polygons"))
    ).selectExpr(
        *piece_exprs,
        "xxhash64(_area_no, _piece.polygon_no) AS polygon_id",
        "struct(_piece.xs, _piece.ys, _piece.box) AS piece",
    )
    return Boxes.of(runs, RUN), Boxes.of(pieces, PIECE)


def join_runs_to_pieces(runs: Boxes, pieces: Boxes) -> DataFrame:
    """Join runs to pieces on intersecting boxes and equal ``steps``."""
    # Use an integer join key: with a floating-point key, Spark would add a shuffle and pick its own task count.
    decimals = "int(round(log10(steps))) AS _decimals"
    runs = runs.select("*", decimals, box=RUN)
    pieces = pieces.select("* EXCEPT (steps)", decimals, box=PIECE)
    return runs.meeting(pieces, keys=["_decimals"], by_pairs=True).drop("_decimals")


def split_edges(pairs: DataFrame, **conditions: str) -> DataFrame:
    """Return one row per contact in the ``run``/``piece`` pairs, with the segment from it to the next contact.

    ``conditions`` maps each polygon kind to a predicate on the pair's other columns. The flags
    ``{kind}_left`` and ``{kind}_right`` indicate whether a polygon of that kind lies on that side. When
    contacts share a position, ``has_length`` is true for only one. The pairs are counted first so that a
    larger or denser map increases the task count rather than the task size.
    """
    num_tasks = compute_task_count(pairs.sparkSession, pairs.count(), _PAIRS_PER_TASK)
    edge_contacts = pairs.mapInArrow(
        contacts,
        f"{pairs.drop('run', 'piece').schema.toNullable().toDDL()}, {CONTACT_SCHEMA}",
    )
    polygon_window = f"OVER ({_ON_EDGE}, polygon_id {_ALONG} {_SO_FAR})"
    edge_window = f"OVER ({_ON_EDGE} {_ALONG})"
    flag_exprs = [
        f"sum(IF({condition}, _entered_{side}, 0)) {edge_window} > 0 AS {kind}_{side}"
        for kind, condition in conditions.items()
        for side in SIDES
    ]
    endpoint_exprs = [
        f"coalesce(lead({axis}) {edge_window}, end_{axis}) AS next_{axis}"
        for axis in "xy"
    ]
    return (
        edge_contacts.repartition(num_tasks, "run_id")
        .selectExpr(
            "*",
            *(
                f"sum(int(flips_{side})) {polygon_window} % 2 = 1 AS _in_{side}"
                for side in SIDES
            ),
        )
        .selectExpr(
            "*",
            *(
                f"IF(flips_{side}, IF(_in_{side}, 1, -1), 0) AS _entered_{side}"
                for side in SIDES
            ),
        )
        .selectExpr(*edge_contacts.columns, *endpoint_exprs, *flag_exprs)
        .selectExpr("*", "x != next_x OR y != next_y AS has_length")
    )


def find_adjacent_polygons(
    segments: DataFrame, condition: str, *flags: str
) -> DataFrame:
    """Return each ``split_edges`` segment that matches ``condition``, once per adjacent polygon.

    ``inside_left`` and ``inside_right`` indicate which side the polygon is on. ``stretch`` is a struct of
    the segment's ``ENDS`` and the given ``flags``; the other columns come from the pair. Only matching
    segments are numbered and replicated, so those deep inside overlapping polygons add no cost.
    """
    order_by = f"{_ALONG}, _is_wanted"
    polygon_window = f"OVER ({_ON_EDGE}, polygon_id {order_by})"
    segment_expr = f"IF(_is_wanted = 1 AND _no = _first, struct({', '.join([*ENDS, *flags])}), NULL)"
    return (
        segments.selectExpr("*", f"int(has_length AND ({condition})) AS _is_wanted")
        .selectExpr("*", f"sum(_is_wanted) OVER ({_ON_EDGE}) AS _count")
        .where("_count > 0")
        .selectExpr(
            "*", f"sum(_is_wanted) OVER ({_ON_EDGE} {order_by}) - _is_wanted AS _first"
        )
        .selectExpr(
            "*",
            f"coalesce(lead(_first) {polygon_window}, _count) - 1 AS _last",
            *(
                f"sum(int(flips_{side})) {polygon_window} % 2 = 1 AS inside_{side}"
                for side in SIDES
            ),
        )
        .where("_first <= _last AND (_is_wanted = 1 OR inside_left OR inside_right)")
        .selectExpr(
            "*",
            "explode(sequence(_first, IF(inside_left OR inside_right, _last, _first))) AS _no",
        )
        .selectExpr(
            "*", f"first({segment_expr}, true) OVER ({_ON_EDGE}, _no) AS stretch"
        )
        .where("inside_left OR inside_right")
        .select(
            *columns_except(segments, *ENDS, *flags),
            "stretch",
            "inside_left",
            "inside_right",
        )
    )


def _join_on_boxes(areas: Boxes, covers: Boxes, condition: str) -> DataFrame:
    return areas.meeting(
        covers.select("area_id AS cover_id", "box AS cover_box", box=_COVER), condition
    )
