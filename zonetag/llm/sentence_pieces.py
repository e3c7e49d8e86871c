"""SentencePiece encoding via a lookup table of deduplicated chunks, and decoding.

SentencePiece replaces whitespace with a marker. If no piece has a marker after another character, no
piece can span the start of a run of markers, so a text's token ids are the concatenated ids of its
chunks (marker-prefixed words). Each distinct chunk in the corpus is therefore tokenized only once:

1. Each block of documents dictionary-encodes its chunks, storing each text as a list of indices (slots).
2. The block's distinct chunks are hash-partitioned into buckets as requests.
3. Each bucket tokenizes its distinct chunks and returns the token ids to the requesting blocks.
4. Each block replaces its slots with the token ids, preserving their order.

A frequent word is thus shuffled once per block rather than per occurrence, and cannot skew a bucket.
The texts are indexed in one pass, whose shuffle carries both the requests and the blocks' slot lists.
The slot lists stay in their shuffle partition until they are cogrouped with the responses.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from zonetag.kernels.lists import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    run_offsets,
)
from zonetag.llm import varbyte
from zonetag.llm.batches import (
    to_binary,
    group_batches_by_key,
    iter_texts,
    append_delimiter,
    from_binary,
    rebatch_by_bytes,
    split_on_delimiter,
)
from zonetag.llm.frames import (
    Batches,
    with_small_arrow_batches,
    map_batches,
    estimate_num_partitions,
    texts_by_id,
)
from zonetag.session import get_shuffle_partitions

SPACE_MARKER = "▁"

# Appending this protobuf field to a serialized model disables its normalizer: no character map,
# no dummy prefix and no whitespace removal.
_NORMALIZER_OFF = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
# This byte never occurs in UTF-8, so it can safely delimit the chunks in a request.
_END_OF_CHUNK = 0xFF
_SLICE_BYTES = 1 << 20
_CHUNKS_PER_CALL = 4096
_BUCKETS_PER_TASK = 2

# ``place`` is the partition key: a bucket id for requests, or the partition assigned to ``block``. Each row
# holds one of: a block's request, its slots in request order, or a slice of its dictionary-encoded texts.
_MESSAGE_SCHEMA = pa.schema(
    {"place": pa.int32(), "block": pa.int64()}
    | {"from_place": pa.int32(), "from_block": pa.int64(), "chunks": pa.binary()}
    | {"asked": pa.binary()}
    | {"doc_ids": pa.list_(pa.int64()), "counts": pa.binary(), "slots": pa.binary()}
)
_RESPONSE_SCHEMA = "place int, block bigint, bucket int, ids binary"


def encode(
    documents: DataFrame,
    model_path: str | os.PathLike,
    add_eos: bool = True,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each ``text``, returning ``doc_id`` and the same ``ids`` as SentencePiece's ``encode``.

    ``block_bytes`` limits how much text a task indexes at a time. Models with pieces that cross whitespace
    markers are rejected. Null or empty texts yield only the EOS id, if enabled. Rows with a null or
    duplicate ``doc_id`` are preserved. Other columns are ignored.
    """
    texts = texts_by_id(documents)
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = _BUCKETS_PER_TASK * max(
        num_partitions, estimate_num_partitions(texts, block_bytes)
    )
    model_proto = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    _validate_vocabulary(processor)
    table = _ChunkTable(
        model_proto, processor.eos_id() if add_eos else None, block_bytes, num_buckets
    )

    # Sort on both columns so that a retried task builds the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    messages = _group_by_destination(
        map_batches(sorted_texts, table.index, from_arrow_schema(_MESSAGE_SCHEMA)),
        num_partitions,
    )
    responses = _group_by_destination(
        messages.applyInArrow(lambda rows: table.answer(rows), _RESPONSE_SCHEMA),
        num_partitions,
    )
    return messages.cogroup(responses).applyInArrow(
        lambda block, block_responses: table.fill_in(block, block_responses),
        "doc_id bigint, ids array<int>",
    )


def decode(
    df: DataFrame,
    model_path: str | os.PathLike,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids with SentencePiece, adding or overwriting ``output_col``.

    An empty list decodes to an empty string and a null list to null; null ids within a list are skipped.
    """
    decoder = _Decoder(Path(model_path).read_bytes())
    decode_udf = arrow_udf(lambda id_lists: decoder.decode(id_lists), "string")
    return with_small_arrow_batches(df).withColumn(output_col, decode_udf(ids_col))


def _group_by_destination(df: DataFrame, num_partitions: int) -> GroupedData:
    return df.repartitionById(num_partitions, "place").groupBy("place", "block")


def _build_message_batch(count: int, **columns: Sequence) -> pa.RecordBatch:
    """Build a batch of ``count`` messages, filling omitted columns with nulls."""
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(count, field.type))
            for field in _MESSAGE_SCHEMA
        ],
        _MESSAGE_SCHEMA,
    )


def _validate_vocabulary(processor: SentencePieceProcessor) -> None:
    for piece in map(processor.id_to_piece, range(processor.get_piece_size())):
        if re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece):
            raise ValueError(f"the piece {piece!r} crosses a white-space marker")


def split_chunks(normalized: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split normalized texts before each run of markers; return all chunks and the count per text."""
    data, offsets = from_binary(normalized, np.uint8)
    first, second, third = SPACE_MARKER.encode()
    markers = np.flatnonzero(data[:-2] == first)
    markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.diff(np.searchsorted(boundaries, offsets))


@dataclass(frozen=True)
class _DocumentSlice:
    """A small batch of documents: their ids, their chunk counts and all their chunks in order."""

    doc_ids: pa.Array
    counts: np.ndarray
    chunks: pa.DictionaryArray
    digest: bytes

    @classmethod
    def of(
        cls, documents: pa.Table, processor: SentencePieceProcessor
    ) -> _DocumentSlice:
        # Copy the ids, because a view would keep the whole batch's texts in memory.
        doc_ids = documents["doc_id"].take(np.arange(len(documents))).combine_chunks()
        normalized = pa.array(
            map(processor.normalize, iter_texts(documents["text"])), pa.string()
        )
        content = b"".join(
            [doc_ids.fill_null(0).to_numpy(), *from_binary(normalized, np.uint8)]
        )
        chunks, counts = split_chunks(normalized)
        return cls(
            doc_ids, counts, chunks.dictionary_encode(), xxhash.xxh3_64_digest(content)
        )


@dataclass(frozen=True)
class _Block:
    """A group of slices and their distinct ``chunks``, identified by ``key``, a seeded content hash.

    Chunks are sorted by ``buckets``, and ``asked`` holds each chunk's slot. Frequent chunks get low slots,
    which encode to fewer bytes. ``slots`` maps each slice's local dictionary indices to block-level slots.
    """

    key: int
    chunks: pa.BinaryArray
    buckets: np.ndarray
    asked: np.ndarray
    slices: Sequence[_DocumentSlice]
    slots: list[np.ndarray]

    @classmethod
    def of(
        cls, slices: Sequence[_DocumentSlice], num_buckets: int, seed: int
    ) -> _Block:
        encoded = (
            pa.chunked_array([doc_slice.chunks.dictionary for doc_slice in slices])
            .dictionary_encode()
            .combine_chunks()
        )
        ends = np.cumsum([len(doc_slice.chunks.dictionary) for doc_slice in slices])
        indices_by_slice = np.split(encoded.indices.to_numpy(), ends[:-1])
        frequencies = np.zeros(len(encoded.dictionary), int)
        for indices, doc_slice in zip(indices_by_slice, slices):
            frequencies[indices] += np.bincount(doc_slice.chunks.indices.to_numpy())
        slot_by_index = np.argsort(np.argsort(-frequencies, kind="stable")).astype(
            np.uint32
        )
        hashes = (
            xxhash.xxh32_intdigest(chunk) for chunk in iter_texts(encoded.dictionary)
        )
        buckets = np.fromiter(hashes, np.int64) % num_buckets
        order = np.argsort(buckets, kind="stable")
        key = (
            xxhash.xxh3_64_intdigest(
                b"".join(doc_slice.digest for doc_slice in slices), seed
            )
            - 2**63
        )
        slots = [slot_by_index.take(indices) for indices in indices_by_slice]
        return cls(
            key,
            encoded.dictionary.take(order),
            buckets[order],
            slot_by_index[order],
            slices,
            slots,
        )

    def rows(self, place: int) -> Batches:
        """Yield one request per bucket, then the block's own data with ``place`` as its partition key."""
        data, offsets = append_delimiter(
            _END_OF_CHUNK, *from_binary(self.chunks, np.uint8)
        )
        runs = run_offsets(self.buckets)
        count = len(runs) - 1
        buckets = self.buckets[runs[:-1]]
        chunks = to_binary(data, offsets[runs])
        yield _build_message_batch(
            count,
            place=buckets,
            from_place=[place] * count,
            from_block=[self.key] * count,
            chunks=chunks,
        )
        build_block_message = functools.partial(
            _build_message_batch, 1, place=[place], block=[self.key]
        )
        yield build_block_message(asked=[varbyte.encode(self.asked)])
        for doc_slice, slots in zip(self.slices, self.slots):
            yield build_block_message(
                doc_ids=to_list_array(
                    doc_slice.doc_ids, np.array([0, len(doc_slice.doc_ids)])
                ),
                counts=[varbyte.encode(doc_slice.counts)],
                slots=[varbyte.encode(slots.take(doc_slice.chunks.indices.to_numpy()))],
            )


@dataclass
class _ChunkTable:
    """Executor-side logic for the four encoding steps. Slots and counts are shuffled ``varbyte``-encoded."""

    model: bytes
    end_id: int | None
    block_bytes: int
    buckets: int

    @functools.cached_property
    def normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @functools.cached_property
    def segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + _NORMALIZER_OFF)

    @functools.cached_property
    def id_type(self) -> np.iinfo:
        """The narrowest integer type for token ids that leaves its maximum free as a chunk delimiter."""
        return np.iinfo(np.min_scalar_type(self.segmenter.get_piece_size()))

    def index(self, documents: Batches) -> Batches:
        """Build one input partition's blocks, assigning consecutive partition keys to balance task load."""
        slice_bytes = min(_SLICE_BYTES, self.block_bytes)
        for (partition,), batches in group_batches_by_key(documents, "partition"):
            slices = (
                _DocumentSlice.of(batch, self.normalizer)
                for batch in rebatch_by_bytes(batches, "text", slice_bytes)
            )
            for partition_key, block_slices in enumerate(
                itertools.batched(slices, self.block_bytes // slice_bytes), partition
            ):
                yield from _Block.of(block_slices, self.buckets, seed=partition).rows(
                    partition_key
                )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Tokenize one bucket's distinct chunks and return the token ids for each request."""
        if requests["block"][0].is_valid:
            return pa.table({})
        data, request_offsets = from_binary(requests["chunks"], np.uint8)
        chunk_offsets = np.searchsorted(
            np.flatnonzero(data == _END_OF_CHUNK), request_offsets
        )
        encoded = (
            to_binary(*split_on_delimiter(_END_OF_CHUNK, data))
            .view(pa.string())
            .dictionary_encode()
        )
        chunk_batches = itertools.batched(
            iter_texts(encoded.dictionary), _CHUNKS_PER_CALL
        )
        tokenized = (
            self.segmenter.encode(list(chunks), num_threads=1)
            for chunks in chunk_batches
        )
        id_lists = (
            pa.chunked_array(tokenized, pa.list_(pa.int32()))
            .combine_chunks()
            .take(encoded.indices)
        )
        ids = id_lists.flatten().to_numpy().astype(self.id_type.dtype)
        ids, offsets = append_delimiter(self.id_type.max, ids, list_offsets(id_lists))
        destination = {"place": requests["from_place"], "block": requests["from_block"]}
        return pa.table(
            destination
            | {
                "bucket": requests["place"],
                "ids": to_binary(ids, offsets[chunk_offsets]),
            }
        )

    def fill_in(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Replace the slots in one block's texts with the token ids from the bucket responses."""
        if not len(requested_slots := block["asked"].drop_null()):
            return pa.table({})
        ids, _ = from_binary(responses.sort_by("bucket")["ids"], self.id_type.dtype)
        lookup = to_list_array(*split_on_delimiter(self.id_type.max, ids))
        row_by_slot = np.argsort(varbyte.decode(requested_slots[0].as_py()))
        if len(row_by_slot) != len(lookup):
            raise RuntimeError("the documents changed when a task was run again")
        batches = []
        for doc_ids, counts, slots in zip(
            *block.select(["doc_ids", "counts", "slots"]).drop_null().columns
        ):
            id_lists = lookup.take(row_by_slot.take(varbyte.decode(slots.as_py())))
            chunk_offsets = lengths_to_offsets(
                varbyte.decode(counts.as_py()).astype(np.int64)
            )
            ids = id_lists.flatten().to_numpy()
            offsets = list_offsets(id_lists)[chunk_offsets]
            if self.end_id is not None:
                ids, offsets = append_delimiter(self.end_id, ids, offsets)
            batches.append(
                pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "ids": to_list_array(ids.astype(np.int32), offsets),
                    }
                )
            )
        return pa.Table.from_batches(batches)


@dataclass
class _Decoder:
    model: bytes

    @functools.cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        texts = (
            (
                self.processor.decode(ids.values.drop_null().to_numpy().tolist()) or ""
                if ids.is_valid
                else None
            )
            for ids in id_lists
        )
        return pa.array(texts, pa.string())
