"""Nearest-centre lookup for a few centres. The SQL equivalent generates a method too large for the JVM to compile."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def nearest_centres(
    xs: pa.Array, ys: pa.Array, centres: Sequence[tuple[float, float]]
) -> pa.Array:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    x, y = xs.to_numpy(), ys.to_numpy()
    nearest = np.zeros(len(x), dtype=np.int32)
    min_sq_distance = np.full(len(x), np.inf)
    for i, (centre_x, centre_y) in enumerate(centres):
        sq_distance = (x - centre_x) ** 2 + (y - centre_y) ** 2
        nearest[sq_distance < min_sq_distance] = i
        np.minimum(min_sq_distance, sq_distance, out=min_sq_distance)
    return pa.array(nearest)
