"""Explode areas into rings, edge runs and individual edges.

Spark interprets the lambdas of higher-order array functions but compiles generators, so iterating over
edges is many times faster with ``explode`` and an aggregate. The exploded rows stay within whole-stage
codegen: only paths, stored as plain numeric arrays, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonetag.functions.planar import Box, Edge, Path
from zonetag.operators.columns import with_columns_evaluated_once

PATH = Path("xs", "ys")
RING_BOX = Box.of("ring_box")
RUN_BOX = Box.of("run_box")

EDGES_PER_RUN = 16


def explode_rings(areas: DataFrame) -> DataFrame:
    """Explode ``parse_areas`` output into one row per ring: ``polygon_no``, ``ring_no``, ``xs``, ``ys``."""
    return (
        areas.selectExpr(
            "* EXCEPT (polygons, box)", "posexplode(polygons) AS (polygon_no, _rings)"
        )
        .selectExpr("* EXCEPT (_rings)", "posexplode(_rings) AS (ring_no, _ring)")
        .selectExpr("* EXCEPT (_ring)", "_ring.*")
    )


def explode_edge_runs(areas: DataFrame) -> DataFrame:
    """Like ``explode_rings``, but per short run of edges, adding ``run_start``, ``run_box`` and ``ring_box``."""
    run_starts_sql = f"sequence(0, size(xs) - 2, {EDGES_PER_RUN})"
    return (
        explode_rings(areas)
        .selectExpr("*", f"{PATH.box.struct()} AS ring_box")
        .selectExpr("*", f"explode({run_starts_sql}) AS run_start")
        .selectExpr(
            "* EXCEPT (xs, ys)",
            *(
                f"slice({column}, run_start + 1, {EDGES_PER_RUN + 1}) AS {column}"
                for column in PATH
            ),
        )
        .selectExpr("*", f"{PATH.box.struct()} AS run_box")
    )


def explode_edges(
    df: DataFrame, path: Path = PATH, prefix: str = "edge"
) -> tuple[DataFrame, Edge]:
    """Return one row per path edge, indexed from 0 as ``{prefix}_no``, and the edge's column names.

    A row with no edges is kept once, with a null index. Its coordinates are NaN rather than null,
    so Spark can omit null checks from the code it generates for expressions over them.
    """
    edge = Edge(*(f"{prefix}_{field}" for field in Edge._fields))
    index_col = f"{prefix}_no"
    end_vertices = Path(
        *(f"slice({column}, 2, array_size({column}) - 1)" for column in path)
    )
    array_exprs = [
        f"{sql} AS _{column}" for sql, column in zip([*path, end_vertices.xs], edge)
    ]
    exploded_df = df.selectExpr("*", *array_exprs).selectExpr(
        "*", f"posexplode_outer({end_vertices.ys}) AS ({index_col}, _{edge.y2})"
    )
    value_exprs = [*(f"_{column}[{index_col}]" for column in edge[:3]), f"_{edge.y2}"]
    coordinate_exprs = [
        f"coalesce({sql}, double('nan')) AS {column}"
        for sql, column in zip(value_exprs, edge)
    ]
    return exploded_df.selectExpr("*", *coordinate_exprs), edge


def find_intersecting_edges(
    pairs: DataFrame, left_col: str, right_col: str
) -> tuple[DataFrame, Edge, Edge]:
    """Explode each pair of paths into one row per pair of intersecting edges.

    ``left_col`` and ``right_col`` are struct columns of ``xs``, ``ys`` and the ``box`` to search. Their
    edges are indexed as ``a_no`` and ``b_no``.
    """
    overlap_cols = Box(*(f"_shared_{bound}" for bound in Box._fields))
    overlap = Box.of(f"{left_col}.box").overlap(Box.of(f"{right_col}.box"))
    overlap_df = pairs.selectExpr(
        "*", *(f"{sql} AS {bound}" for sql, bound in zip(overlap, overlap_cols))
    )
    left_edges, a = explode_edges(overlap_df, Path.of(left_col), "a")
    edge_pairs, b = explode_edges(
        left_edges.where(a.box.meets(overlap_cols)), Path.of(right_col), "b"
    )
    intersects_sql = (
        f"{b.box.meets(overlap_cols)} AND {a.straddles(b)} AND {b.straddles(a)}"
    )
    return (
        with_columns_evaluated_once(
            edge_pairs.where(a.box.meets(b.box)), _meets=intersects_sql
        ).where("_meets"),
        a,
        b,
    )
