"""Helpers for rebatching Arrow data by size and converting it to and from NumPy."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonetag.kernels.lists import lengths_to_offsets, run_offsets

_BYTES_PER_ROW = 16
_TEXT_BYTES_PER_BATCH = 1 << 20


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, lot_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows in order, ending each table at the row where the size of ``column`` reaches ``lot_bytes``.

    Table boundaries depend only on the rows, not on the input batch boundaries.
    """
    buffered, remaining_bytes = [], lot_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(byte_lengths(batch[column]) + _BYTES_PER_ROW)
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= byte_offsets[end] - byte_offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], lot_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by integer columns into (key, batch iterator) pairs, like ``itertools.groupby``."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[column].to_numpy() for column in columns]
            for start, end in itertools.pairwise(run_offsets(*keys)):
                yield tuple(int(key[start]) for key in keys), batch.slice(
                    start, end - start
                )

    return (
        (key, map(itemgetter(1), slices))
        for key, slices in itertools.groupby(iter_runs(), itemgetter(0))
    )


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield Python strings, converting in batches to limit memory use. Nulls become empty strings."""
    for batch in rebatch_by_bytes(
        pa.table({"text": texts}).to_batches(), "text", _TEXT_BYTES_PER_BATCH
    ):
        yield from batch["text"].fill_null("").to_numpy()


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each slice between consecutive offsets as one binary value holding its raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary(
    encoded: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat numeric array and row offsets. Inverse of ``to_binary``."""
    encoded = (
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    )
    encoded = encoded.cast(pa.binary())
    _, byte_offsets, data = encoded.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(encoded) + 1, 4 * encoded.offset
    ).astype(np.int64)
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def append_delimiter(
    delimiter: int, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a delimiter to each slice between consecutive offsets and return the new values and offsets."""
    return np.insert(values, offsets[1:], delimiter), offsets + np.arange(len(offsets))


def split_on_delimiter(
    delimiter: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``append_delimiter``, assuming the delimiter does not occur in the original values."""
    ends = np.flatnonzero(values == delimiter)
    return np.delete(values, ends), np.append(0, ends - np.arange(len(ends)))
