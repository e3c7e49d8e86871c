"""Link the edges of finished outlines into paths, and assemble the paths into rings and polygons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonetag.kernels.edges import Edges, count_ray_crossings
from zonetag.kernels.graph import find_component_roots
from zonetag.kernels.lists import (
    to_list_array,
    to_struct_array,
    expand_ranges,
    lengths_to_offsets,
    list_offsets,
    list_parent_indices,
    run_ids,
    run_offsets,
)

# Rings below this area, in square metres, are slivers caused by rounding error.
_AREA_EPSILON = 1e-9


def link_edges(tiles: pa.Array) -> pa.Array:
    """Link each array of edges (x1, y1, x2, y2, heading) into paths (xs, ys, heading, last_heading).

    Each array must contain either all or none of a vertex's outgoing edges. Paths end at junctions.
    They are also split at their minimum vertex, so a ring starts at its own minimum vertex
    regardless of how the edges were partitioned.
    """
    *endpoints, heading = map(np.asarray, tiles.flatten().flatten())
    edges = Edges(*endpoints, list_parent_indices(tiles))
    order = np.lexsort((heading % 4, edges.y1, edges.x1, edges.path))
    edges = edges.take(order)
    heading = heading[order]
    edge_ids = np.arange(len(order))

    successors = _unambiguous_successors(edges)
    roots = find_component_roots(edge_ids, successors, len(edge_ids))
    chain_ends, distances = _find_chain_ends(
        (successors == edge_ids) | (successors == roots), successors
    )
    order = np.lexsort((-distances, chain_ends))
    edges = edges.take(order)
    heading = heading[order]
    offsets = run_offsets(chain_ends[order])
    first, last = offsets[:-1], offsets[1:] - 1
    paths = to_struct_array(
        **_path_coordinates(edges, offsets),
        heading=heading[first],
        last_heading=heading[last],
    )
    return to_list_array(
        paths, np.searchsorted(edges.path[first], np.arange(len(tiles) + 1))
    )


def assemble(outlines: pa.Array, steps: pa.Array) -> pa.Array:
    """Build the ``polygons`` and their total area (``size``) for each array of paths from ``link_edges``.

    Paths must meet only at endpoints and have the polygon interior on their left. ``steps`` is the
    number of coordinate steps per unit of length. Headings are scaled so that a full turn is 4.
    """
    xs, ys, *headings = outlines.flatten().flatten()
    x = np.asarray(xs.flatten())
    y = np.asarray(ys.flatten())
    first = list_offsets(xs)[:-1]
    last = list_offsets(xs)[1:] - 1
    paths = Edges(x[first], y[first], x[last], y[last], list_parent_indices(outlines))
    order, ring_ids = _ring_order(paths, np.array(headings))
    outline_ids = paths.path[order[run_offsets(ring_ids)[:-1]]]
    path_idx, vertex_idx = expand_ranges(first[order], last[order])
    ring_ids = ring_ids[path_idx]
    offsets = run_offsets(ring_ids)
    scale = np.asarray(steps)[outline_ids[ring_ids]]

    edges = Edges(
        x[vertex_idx] / scale,
        y[vertex_idx] / scale,
        x[vertex_idx + 1] / scale,
        y[vertex_idx + 1] / scale,
        ring_ids,
    )
    base_y = edges.y1[offsets[:-1]][edges.path]
    signed_areas = (
        -np.bincount(edges.path, edges.dx * (edges.y1 - base_y + (edges.y2 - base_y)))
        / 2
    )
    shell_ids = _assign_shells(edges, outline_ids, signed_areas)
    valid_rings = np.flatnonzero(shell_ids >= 0)
    valid_rings = valid_rings[
        np.lexsort((signed_areas[valid_rings] < 0, shell_ids[valid_rings]))
    ]
    polygons = to_list_array(
        to_struct_array(**_path_coordinates(edges, offsets)).take(valid_rings),
        run_offsets(shell_ids[valid_rings]),
    )
    polygon_counts = np.bincount(
        outline_ids[signed_areas > _AREA_EPSILON], minlength=len(outlines)
    )
    total_areas = np.bincount(
        outline_ids[valid_rings], signed_areas[valid_rings], len(outlines)
    ).astype(float)
    return to_struct_array(
        polygons=to_list_array(polygons, lengths_to_offsets(polygon_counts)),
        size=total_areas,
    )


def _path_coordinates(edges: Edges, offsets: np.ndarray) -> dict[str, pa.ListArray]:
    """Return the ``xs`` and ``ys`` of each path, where consecutive offsets delimit a path's edges."""
    return {
        name: to_list_array(
            np.insert(starts, offsets[1:], ends[offsets[1:] - 1]),
            offsets + np.arange(len(offsets)),
        )
        for name, starts, ends in (
            ("xs", edges.x1, edges.x2),
            ("ys", edges.y1, edges.y2),
        )
    }


def _unambiguous_successors(edges: Edges) -> np.ndarray:
    """Map each edge to its successor if its end vertex has in-degree and out-degree 1, otherwise to itself."""
    num_edges = len(edges.path)
    keys = (
        np.append(edges.y1, edges.y2),
        np.append(edges.x1, edges.x2),
        np.tile(edges.path, 2),
    )
    order = np.lexsort(keys)
    successors = np.arange(num_edges)
    offsets = run_offsets(*(key[order] for key in keys))
    outgoing, incoming = (
        order[offsets[:-1][np.diff(offsets) == 2] + shift] for shift in (0, 1)
    )
    is_link = (outgoing < num_edges) & (incoming >= num_edges)
    successors[incoming[is_link] - num_edges] = outgoing[is_link]
    return successors


def _ring_order(paths: Edges, headings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return path indices in ring traversal order and their ring IDs, given path endpoints and headings."""
    start_order = np.lexsort((headings[0] % 4, paths.y1, paths.x1, paths.path))
    paths = paths.take(start_order)
    headings = headings[:, start_order]
    path_ids = np.arange(len(start_order))
    # Turning toward the interior traces one region's boundary. Split it into rings wherever it touches itself.
    boundary_ids = find_component_roots(
        path_ids, _successors(paths, headings, -1), len(path_ids)
    )
    successors = _successors(paths._replace(path=boundary_ids), headings, 1)
    ring_starts = find_component_roots(path_ids, successors, len(path_ids))
    _, distances = _find_chain_ends(successors == ring_starts, successors)
    order = np.lexsort((-distances, ring_starts))
    return start_order[order], run_ids(ring_starts[order])


def _successors(edges: Edges, headings: np.ndarray, turn: int) -> np.ndarray:
    """Return the index of each edge's successor within the same path.

    The successor is the first outgoing edge found by rotating left (``turn`` is 1) or right (-1)
    from the edge's reversed heading. Incoming and outgoing edges must alternate around each vertex.
    """
    reverse_headings = (turn * (headings[1] + 2)) % 4
    forward_headings = (turn * headings[0]) % 4
    incoming = np.lexsort((reverse_headings, edges.y2, edges.x2, edges.path))
    outgoing = np.lexsort((forward_headings, edges.y1, edges.x1, edges.path))
    offsets = run_offsets(edges.path[outgoing], edges.x1[outgoing], edges.y1[outgoing])
    first, out_degree = (
        np.repeat(values, np.diff(offsets))
        for values in (offsets[:-1], np.diff(offsets))
    )
    shift = forward_headings[outgoing[first]] < reverse_headings[incoming[first]]
    successors = np.empty_like(incoming)
    successors[incoming] = outgoing[
        first + (np.arange(len(first)) - first + shift) % out_degree
    ]
    return successors


def _find_chain_ends(
    is_last: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping to find the end of each item's chain and the number of links to it."""
    pointers = np.where(is_last, np.arange(len(is_last)), successors)
    distances = (~is_last).astype(int)
    while not is_last[pointers].all():
        pointers, distances = pointers[pointers], distances + distances[pointers]
    return pointers, distances


def _assign_shells(
    edges: Edges, outline_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the shell ID of each ring, given the signed ring areas in ``sizes``.

    Shells map to themselves, holes to their smallest enclosing shell, and all other rings to -1.
    """
    is_shell, holes = sizes > _AREA_EPSILON, np.flatnonzero(sizes < -_AREA_EPSILON)
    shell_ids = np.where(is_shell, np.arange(len(sizes)), -1)
    shells = np.flatnonzero(is_shell)
    start, end = (
        np.searchsorted(outline_ids[shells], outline_ids[holes], side)
        for side in ("left", "right")
    )
    shell_ids[holes[end - start == 1]] = shells[start[end - start == 1]]

    # Ray casting is only needed for outlines with multiple shells.
    holes = holes[end - start > 1]
    hole_edges = edges.take(np.isin(edges.path, holes))
    longest = hole_edges.take(
        np.lexsort((-hole_edges.length, hole_edges.path))[
            run_offsets(hole_edges.path)[:-1]
        ]
    )
    midpoints = (
        outline_ids[holes],
        longest.x1 + longest.dx / 2,
        longest.y1 + longest.dy / 2,
    )
    candidate_edges = edges.take(
        (is_shell & np.isin(outline_ids, outline_ids[holes]))[edges.path]
    )
    hole_idx, candidate_shells, crossings = count_ray_crossings(
        midpoints, candidate_edges, outline_ids, shell_ids
    )
    hole_idx = hole_idx[crossings % 2 != 0]
    candidate_shells = candidate_shells[crossings % 2 != 0]
    by_area_desc = np.argsort(-sizes[candidate_shells])
    shell_ids[holes[hole_idx[by_area_desc]]] = candidate_shells[by_area_desc]
    return shell_ids
