"""Fixed-radius neighbourhood sums for many centres, avoiding most pairwise distance checks."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from zonetag.kernels.lists import expand_ranges_in_batches

_MIN_POINTS_PER_STRIP = 256


def disc_sums(
    centres: pa.Table, points: pa.Table, radius: float, weight_columns: Sequence[str]
) -> pa.Table:
    """Return each centre's ``x`` and ``y`` with the weight columns summed over the points within ``radius``.

    Points are partitioned into thin horizontal strips, each sorted by x. Prefix sums handle the x range
    of a strip that lies fully inside a disc, so only points at either end need a distance check.
    """
    centres, points = centres.select(["x", "y"]).sort_by("y"), points.sort_by("y")
    cx, cy, x, y = (
        table[axis].to_numpy() for table in (centres, points) for axis in "xy"
    )
    weights = np.stack([points[name].to_numpy() for name in weight_columns])
    sums = np.zeros((len(weight_columns), len(centres)), weights.dtype)
    tolerance = 1e-12 * (radius + np.abs([x, y]).max(initial=0))
    strip_size = max(2 * math.isqrt(len(x)), _MIN_POINTS_PER_STRIP)
    for start in range(0, len(x), strip_size):
        strip = start + np.argsort(x[start : start + strip_size])
        y_range = [
            y[strip].min() - radius - tolerance,
            y[strip].max() + radius + tolerance,
        ]
        nearby = slice(*np.searchsorted(cy, y_range))
        _accumulate_strip(
            sums[:, nearby],
            cx[nearby],
            cy[nearby],
            x[strip],
            y[strip],
            weights[:, strip],
            radius,
            tolerance,
        )
    return pa.table({"x": cx, "y": cy, **dict(zip(weight_columns, sums))})


def _accumulate_strip(
    sums: np.ndarray,
    cx: np.ndarray,
    cy: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    radius: float,
    tolerance: float,
) -> None:
    def find_chord_range(radius: float, dy: np.ndarray) -> list[np.ndarray]:
        half_width = np.sqrt((radius**2 - dy.clip(0) ** 2).clip(0))
        return [
            np.searchsorted(x, bound) for bound in (cx - half_width, cx + half_width)
        ]

    outer_start, outer_end = find_chord_range(
        radius + tolerance, np.maximum(y.min() - cy, cy - y.max())
    )
    inner_start, inner_end = find_chord_range(
        max(radius - tolerance, 0), np.maximum(y.max() - cy, cy - y.min())
    )
    prefix_sums = np.pad(weights.cumsum(axis=1), [(0, 0), (1, 0)])
    sums += prefix_sums.take(inner_end, axis=1) - prefix_sums.take(inner_start, axis=1)
    for candidate_range in [(outer_start, inner_start), (inner_end, outer_end)]:
        for centre, point in expand_ranges_in_batches(*candidate_range):
            in_radius = (cx[centre] - x[point]) ** 2 + (
                cy[centre] - y[point]
            ) ** 2 <= radius * radius
            centre = centre.compress(in_radius)
            point = point.compress(in_radius)
            for total, weight in zip(sums, weights):
                np.add.at(total, centre, weight[point])
