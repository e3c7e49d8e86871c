"""Encode full texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from zonetag.kernels.lists import to_list_array, lengths_to_offsets, list_offsets
from zonetag.llm.batches import (
    to_binary,
    iter_texts,
    append_delimiter,
    from_binary,
    rebatch_by_bytes,
    split_on_delimiter,
)

_LOT_BYTES = 4 << 20
_MOST_TABLE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer's JSON file, serialized with the tasks so executors need no local copy."""

    definition: str

    @classmethod
    def read(cls, path: str | os.PathLike) -> TokenizerFile:
        return cls(Path(path).read_text(encoding="utf-8"))

    def load(self) -> Tokenizer:
        """Load the tokenizer without truncation or padding, single-threaded by default since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with its token ids and per-text offsets, appending ``end_id`` to every text."""
        encoder = None
        for chunk in rebatch_by_bytes(batches, "text", _LOT_BYTES):
            encoder = encoder or Encoder(self.load())
            yield chunk, *append_delimiter(
                end_id, *encoder.encode(chunk["text"].combine_chunks())
            )


class Encoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without adding special tokens.

    If the tokenizer splits on and discards whitespace, and also splits before a word's trailing period
    or comma, a text's ids are the concatenation of its words' ids. Each distinct word is then encoded
    once and stored in a size-bounded cache, which is several times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.by_word = _splits_into_words(tokenizer)
        self.separator = self._ids_of(_SEPARATOR)
        self.ends_word = _build_word_end_mask(tokenizer)
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them."""
        if not self.by_word:
            ids = self._one_by_one(iter_texts(texts))
            return ids.flatten().to_numpy(), list_offsets(ids)
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), list_offsets(ids)[list_offsets(words)]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on this batch's words, which are far fewer than the cached words.
        matches = pc.index_in(self.words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        is_alpha = np.asarray(pc.utf8_is_alpha(distinct_words))
        alpha_misses = np.flatnonzero((cache_indices < 0) & is_alpha)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_alpha)
        new_words = distinct_words.take(np.append(alpha_misses, other_misses))
        cache_indices[np.append(alpha_misses, other_misses)] = len(
            self.words
        ) + np.arange(len(new_words))
        encoded = (
            encode(words)
            for encode, indices in (
                (self._by_word_ends, alpha_misses),
                (self._by_separators, other_misses),
            )
            for words in itertools.batched(
                distinct_words.take(indices).to_numpy(zero_copy_only=False),
                _WORDS_PER_CALL,
            )
        )
        word_ids = pa.concat_arrays([self.word_ids, *encoded])
        if self.words.nbytes + new_words.nbytes + word_ids.nbytes <= _MOST_TABLE_BYTES:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _by_word_ends(self, words: Sequence[str]) -> pa.ListArray:
        """Encode alphabetic words in one call; fall back to separators unless each has exactly one end-of-word token."""
        ids = self._ids_of(" ".join(words))
        ends = np.flatnonzero(self.ends_word.take(ids))
        return (
            to_list_array(ids, np.append(0, ends + 1))
            if len(ends) == len(words)
            else self._by_separators(words)
        )

    def _by_separators(self, words: Sequence[str]) -> pa.ListArray:
        """Encode separator-delimited words in one call, or individually if any word contains the separator's id."""
        if len(self.separator) == 1:
            ids, offsets = split_on_delimiter(
                self.separator[0], self._ids_of(f" {_SEPARATOR} ".join([*words, ""]))
            )
            if len(offsets) == len(words) + 1:
                return to_list_array(ids, offsets)
        return self._one_by_one(words)

    def _one_by_one(self, texts: Iterable[str]) -> pa.ListArray:
        ids = [self._ids_of(text) for text in texts]
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets([len(text_ids) for text_ids in ids])
        )

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return is_word_end


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows a-z, to reduce the number of distinct words."""
    data, offsets = from_binary(texts, np.uint8)
    positions = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    positions = positions[
        (ord("a") <= data[positions - 1]) & (data[positions - 1] <= ord("z"))
    ]
    return to_binary(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    ).view(pa.string())


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        re.search(r"[\s.,]", content) for content in added_tokens
    ):
        return False
    probe = " a b  c\td\ne\vf\fg\rh. i,j , k \n"
    if tokenizer.normalizer is not None:
        probe = tokenizer.normalizer.normalize_str(probe)
    return [
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
    ] == list("abcdefgh.i,j,k")
