"""Byte-aligned variable-length encoding of 32-bit integers, with the lengths in separate control bytes.

Each value takes one to four little-endian data bytes. A control byte stores length - 1 for four
values, starting at its lowest two bits. All control bytes precede all data bytes, so decoding takes
one table lookup per four values (Lemire, Kurz and Rupp, "Stream VByte", 2018).
"""

from __future__ import annotations

import numpy as np

_VALUE_DTYPE = np.dtype("<u4")
_SHIFTS = np.array([0, 2, 4, 6], dtype=np.uint8)
_BYTE_LENGTHS = 1 + ((np.arange(256)[:, None] >> _SHIFTS) & 3)
# For each control byte, which of the sixteen bytes of its four values are stored.
_STORED_BYTE_MASK = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode values as a four-byte count, control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((-(-len(values) // 4), 4), _VALUE_DTYPE)
    groups.ravel()[: len(values)] = values
    length_codes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = np.compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel(), groups.view(np.uint8)
    )
    return b"".join(
        [len(values).to_bytes(4, "little"), control.tobytes(), data.tobytes()]
    )


def decode(encoded: bytes | memoryview) -> np.ndarray:
    """Decode the output of ``encode``. Raise ValueError if it is truncated or has trailing bytes."""
    count = int.from_bytes(encoded[:4], "little")
    control = np.frombuffer(encoded, np.uint8, -(-count // 4), offset=4)
    data = np.frombuffer(encoded, np.uint8)[4 + len(control) :]
    byte_offsets = np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))
    if len(byte_offsets) != len(data):
        raise ValueError(
            f"the control bytes describe {len(byte_offsets)} data bytes, not {len(data)}"
        )
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[byte_offsets] = data
    return unpacked.view(_VALUE_DTYPE)[:count]
