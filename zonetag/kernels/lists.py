"""Vectorized helpers for flattening and building nested Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ITEMS_PER_BATCH = 50_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.append(0, np.cumsum(lengths))


def list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent list index of each flattened item."""
    return np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def run_ids(*keys: np.ndarray) -> np.ndarray:
    """Label each item with the index of its run of equal keys."""
    lengths = np.diff(run_offsets(*keys))
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (ends - np.cumsum(ends - starts))[range_ids],
    )


def expand_ranges_in_batches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``expand_ranges`` in bounded batches, without splitting a range."""
    batch_ids = np.cumsum(ends - starts) // _ITEMS_PER_BATCH
    for batch in np.split(
        np.arange(len(starts)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        range_ids, values = expand_ranges(starts[batch], ends[batch])
        yield batch[range_ids], values


def to_list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
