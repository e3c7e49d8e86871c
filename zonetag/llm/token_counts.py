"""Count the tokens in texts without retaining the token ids."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from zonetag.kernels.lists import to_struct_array
from zonetag.llm.batches import byte_lengths, iter_texts
from zonetag.llm.frames import with_text_metrics
from zonetag.llm.tokenizing import TokenizerFile

# Positions where the byte-level pre-tokenizer always splits: before whitespace that follows
# non-whitespace, and before a period or comma that follows a letter or digit.
_SAFE_SPLIT_PATTERN = re.compile(
    r"(?<=[^\s\u180e])[ \t\n\r]|(?<=[0-9A-Za-zぁ-ゖ一-龥])[.,。，、]"
)


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    segment_chars: int = 2048,
    batch_bytes: int = 128 << 10,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for ``text``, using the tokenizer defined in a JSON file.

    Long texts are split at the first safe boundary after every ``segment_chars`` characters, and the
    segments are encoded in batches of about ``batch_bytes``, so memory use scales with neither the longest
    text nor the row count. A span without a safe boundary is not split, and splitting is disabled for
    tokenizers other than plain byte-level BPE. No shuffle is required.

    No special tokens are added. Null and empty texts count as 0. All rows, including duplicates, are
    preserved with their other columns; existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    file = TokenizerFile.read(tokenizer_path)
    counter = _TokenCounter(
        file, segment_chars if _supports_safe_splits(file) else None, batch_bytes
    )
    return with_text_metrics(
        documents, counter.measure, "n_bytes bigint, n_tokens bigint"
    )


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split a text at boundaries that do not change its byte-level BPE tokenization."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _supports_safe_splits(file: TokenizerFile) -> bool:
    definition = json.loads(file.definition)
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    may_span_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,。，、]", token["content"])
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and required_config.items() <= (definition["pre_tokenizer"] or {}).items()
        and not any(may_span_boundary)
    )


@dataclass
class _TokenCounter:
    file: TokenizerFile
    segment_chars: int | None
    batch_bytes: int

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        return self.file.load()

    def measure(self, texts: pa.Array) -> pa.StructArray:
        counts = np.zeros(len(texts), np.int64)
        for row_indices, segments in self._batches(iter_texts(texts)):
            encodings = self.tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
            np.add.at(counts, row_indices, [len(encoding) for encoding in encodings])
        return to_struct_array(n_bytes=byte_lengths(texts), n_tokens=counts)

    def _batches(self, texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
        row_indices, segments, n_bytes = [], [], 0
        for row_index, text in enumerate(texts):
            for segment in (
                split_at_safe_boundaries(text, self.segment_chars)
                if self.segment_chars
                else [text]
            ):
                row_indices.append(row_index)
                segments.append(segment)
                n_bytes += len(segment.encode())
                if n_bytes >= self.batch_bytes:
                    yield row_indices, segments
                    row_indices, segments, n_bytes = [], [], 0
        if row_indices:
            yield row_indices, segments
