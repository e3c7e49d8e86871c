"""Douglas-Peucker line simplification, vectorized over all rings in a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonetag.kernels.lists import to_list_array, list_offsets

_MIN_VERTICES = 4


def simplify_polygons(polygons: pa.Array, tolerance: float) -> pa.Array:
    """Simplify the rings in a column of polygon arrays, preserving the nested structure."""
    rings = polygons.flatten().flatten()
    x, y = (rings.field(name).flatten().to_numpy() for name in ("xs", "ys"))
    offsets = list_offsets(rings.field("xs"))
    keep_mask = _douglas_peucker(x + 1j * y, offsets, tolerance)
    new_offsets = np.append(0, np.cumsum(keep_mask))[offsets]
    paths = [to_list_array(values[keep_mask], new_offsets) for values in (x, y)]
    simplified = pa.StructArray.from_arrays(paths, names=["xs", "ys"])
    for parent_lists in (polygons.flatten(), polygons):
        simplified = to_list_array(simplified, list_offsets(parent_lists))
    return simplified


def _douglas_peucker(
    vertices: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask that keeps ring endpoints and the farthest vertex of each span exceeding the tolerance."""
    keep_mask = np.zeros(len(vertices), dtype=bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    first = offsets[:-1]
    last = offsets[1:] - 1
    ring_ids = np.arange(len(offsets) - 1)
    vertex_counts = np.full(len(ring_ids), 2)
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        ring_ids = ring_ids[has_interior]
        farthest, distances = _find_farthest_vertices(vertices, first, last)
        should_split = distances > tolerance

        # If a ring has too few vertices, split its span with the largest deviation even when within tolerance.
        worst_spans = np.lexsort((-distances, ring_ids))
        worst_spans = worst_spans[np.diff(ring_ids[worst_spans], prepend=-1) > 0]
        should_split[
            worst_spans[vertex_counts[ring_ids[worst_spans]] < _MIN_VERTICES]
        ] = True

        keep_mask[farthest[should_split]] = True
        vertex_counts += np.bincount(
            ring_ids[should_split], minlength=len(vertex_counts)
        )
        first = np.concatenate([first[should_split], farthest[should_split]])
        last = np.concatenate([farthest[should_split], last[should_split]])
        ring_ids = np.tile(ring_ids[should_split], 2)
    return keep_mask


def _find_farthest_vertices(
    vertices: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the vertex farthest from the chord joining each span's endpoints."""
    sizes = last - first - 1
    starts = np.cumsum(sizes) - sizes
    span_ids = np.repeat(np.arange(len(sizes)), sizes)
    interior_ids = np.arange(sizes.sum()) - starts[span_ids] + first[span_ids] + 1
    chord = (vertices[last] - vertices[first])[span_ids]
    displacement = vertices[interior_ids] - vertices[first][span_ids]
    fraction = np.divide(
        displacement, chord, out=np.zeros_like(displacement), where=chord != 0
    ).real
    distances = np.abs(displacement - chord * fraction.clip(0, 1))
    max_distances = np.maximum.reduceat(distances, starts)
    return (
        np.minimum.reduceat(
            np.where(distances < max_distances[span_ids], len(vertices), interior_ids),
            starts,
        ),
        max_distances,
    )
