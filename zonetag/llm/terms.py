"""Term hashing for texts: lowercased words, plus prefix stems that match their inflected forms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonetag.kernels.lists import to_list_array
from zonetag.llm.batches import iter_texts, rebatch_by_bytes

STEM_LENGTHS = (3, 4, 5, 7)
MAX_TERM_FREQUENCY = 3

_CHUNK_BYTES = 128 << 10
_HASH_BASE = 0x9E3779B97F4A7C15
_WHOLE_WORD_FLAG = np.uint64(1 << 40)


def hash_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's sorted 32-bit term hashes, one per occurrence, up to ``MAX_TERM_FREQUENCY`` per term.

    A word is a run of letters and digits. Its stems are its prefixes of each length in ``STEM_LENGTHS``
    that is shorter than the word. A null text has no terms.
    """
    chunks = rebatch_by_bytes(
        pa.table({"text": texts}).to_batches(), "text", _CHUNK_BYTES
    )
    hashed = (
        _hash_chunk([text.lower() + " " for text in iter_texts(chunk["text"])])
        for chunk in chunks
    )
    return pa.chunked_array(hashed, pa.list_(pa.int32())).combine_chunks()


def _hash_chunk(texts: list[str]) -> pa.ListArray:
    """Hash the terms of a chunk of texts, splitting long texts at spaces to bound intermediate array sizes."""
    joined = "".join(texts)
    text_ends = np.cumsum([len(text) for text in texts])
    encoded_segments = []
    start = 0
    while start < len(joined):
        end = joined.find(" ", start + 2 * _CHUNK_BYTES) + 1 or len(joined)
        encoded_segments.append(
            _encode_term_occurrences(joined[start:end], text_ends - start)
        )
        start = end
    keys = np.sort(np.concatenate(encoded_segments))
    keys = np.append(
        keys[:MAX_TERM_FREQUENCY],
        keys[MAX_TERM_FREQUENCY:][
            keys[MAX_TERM_FREQUENCY:] != keys[:-MAX_TERM_FREQUENCY]
        ],
    )
    signed_hashes = ((keys & 0xFFFFFFFF) - 2**31).astype(np.int32)
    return to_list_array(
        signed_hashes, np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    )


def _encode_term_occurrences(segment: str, text_ends: np.ndarray) -> np.ndarray:
    """Pack each term occurrence into an int64 key: text index in the high 32 bits, term hash in the low 32."""
    code_points = np.frombuffer(segment.encode("utf-32-le"), "<u4")
    starts, ends = (
        np.flatnonzero(
            np.diff(np.strings.isalnum(code_points.view("<U1")), prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    text_indices = np.searchsorted(text_ends, starts, side="right")

    # Polynomial rolling hash: a substring's hash is the difference of two prefix sums, rescaled by its start offset.
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(code_points * _powers(_HASH_BASE, len(code_points)))
    )
    start_sums = prefix_sums[starts]
    scale = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))[starts]
    hashes = [(prefix_sums[ends] - start_sums) * scale + _WHOLE_WORD_FLAG]
    row_indices = [text_indices]
    for length in STEM_LENGTHS:
        longer_words = np.flatnonzero(ends - starts > length)
        hashes.append(
            (prefix_sums[starts[longer_words] + length] - start_sums[longer_words])
            * scale[longer_words]
        )
        row_indices.append(text_indices[longer_words])
    return np.concatenate(row_indices) << 32 | _mix_high_bits(np.concatenate(hashes))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_high_bits(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 29) * np.uint64(_HASH_BASE) >> 32).view(np.int64)
