"""Pack documents into training sequences with little padding and balanced compute cost.

With attention restricted to each chunk, the cost of an n-token chunk has a linear and a quadratic term.
Sequences of equal length can therefore differ in cost, and the most expensive one delays the training
step. Assigning chunks longest first to the lowest-cost sequence with enough space balances the load.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from zonetag.llm.batches import (
    to_binary,
    group_batches_by_key,
    byte_lengths,
    rebatch_by_bytes,
)
from zonetag.llm.frames import MAX_TASKS, Batches, estimate_num_partitions, texts_by_id
from zonetag.llm.tokenizing import TokenizerFile
from zonetag.operators.salting import KeySkewStats

_ID_BYTES = 4
_PIECES_PER_BATCH = 512
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
    " cost double, ids binary"
)


@dataclass(frozen=True)
class Packer:
    """Bin packer for sequences of ``capacity`` tokens. Chunks are not split to fill gaps under ``least_gap``.

    A layer of width d takes 24 d^2 n operations for its projections and 4 d n^2 for attention, so relative
    to one token's projection cost, an n-token chunk costs n + n^2 / (6 d).
    """

    capacity: int = 4096
    model_width: int = 2048
    least_gap: int = 16

    def __post_init__(self):
        if min(self.capacity, self.model_width, self.least_gap) < 1:
            raise ValueError("capacity, model_width and least_gap must be positive")

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + length * length / (6 * self.model_width)

    def place(self, lengths: list[int]) -> np.ndarray:
        """Assign chunks to sequences and return sorted (sequence, offset, document, start, length) rows.

        Packing starts with the minimum number of sequences that could hold all tokens. A document is split
        only if it exceeds the capacity or fits in no sequence; it then fills the one with the most free
        space, and the remainder is requeued. Ties are broken by lowest document and sequence index.
        """
        pending = [
            (-min(self.capacity, length - start), document, start)
            for document, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        heapq.heapify(pending)
        num_sequences = -(-sum(lengths) // self.capacity)
        # Chunk lengths never increase, so a sequence with enough space stays eligible until it is next used.
        cost_heap = [(0.0, sequence, 0) for sequence in range(num_sequences)]
        fill_heap = []
        placements = []
        while pending:
            neg_length, document, start = heapq.heappop(pending)
            length = -neg_length
            while fill_heap and fill_heap[0][0] + length <= self.capacity:
                fill, sequence, cost = heapq.heappop(fill_heap)
                heapq.heappush(cost_heap, (cost, sequence, fill))
            if cost_heap:
                cost, sequence, fill = heapq.heappop(cost_heap)
            elif (gap := self.capacity - fill_heap[0][0]) >= self.least_gap:
                fill, sequence, cost = heapq.heappop(fill_heap)
                heapq.heappush(pending, (gap - length, document, start + gap))
                length = gap
            else:
                cost, sequence, fill = 0.0, num_sequences, 0
                num_sequences += 1
            placements.append((sequence, fill, document, start, length))
            heapq.heappush(
                fill_heap, (fill + length, sequence, cost + self.cost(length))
            )
        return np.array(sorted(placements), np.int64).reshape(-1, 5)


def pack(
    documents: DataFrame,
    tokenizer: str | os.PathLike,
    end_id: int,
    packer: Packer = Packer(),
    group_bytes: int = 32 << 20,
    most_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and assign every token to exactly one chunk.

    Each output row is a chunk, with its ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens,
    its ``length``, ``cost`` and ``ids`` (little-endian uint32), and its ``offset`` in sequence ``sequence_id``.

    A single shuffle hash-partitions the documents into groups of about ``group_bytes``, which mixes
    sources and duplicates, and up to ``most_tasks`` tasks pack them. The result does not depend on the input's
    order or partitioning, unless a ``doc_id`` is skewed enough to be salted by input partition id.
    Sequence ids are unique but not consecutive: the upper 32 bits hold the group.

    A null or empty text produces only the end id. Rows with a null or duplicate ``doc_id`` are packed
    normally. Other columns are ignored, and empty input produces an empty result.
    """
    texts = texts_by_id(documents)
    num_groups = estimate_num_partitions(texts, group_bytes)
    is_hot_key = xxhash64("doc_id").isin(list(KeySkewStats.of(texts, ["doc_id"]).salts))
    row_hash = xxhash64("doc_id", "text", when(is_hot_key, spark_partition_id()))
    grouped_df = texts.withColumn("group", pmod(row_hash, lit(num_groups)).cast("int"))
    # Sort by every column so that task retries produce the same placements.
    sorted_df = grouped_df.repartitionById(
        min(num_groups, most_tasks), "group"
    ).sortWithinPartitions("group", "doc_id", "text")
    pack_groups = functools.partial(
        _pack_groups,
        file=TokenizerFile.read(tokenizer),
        end_id=end_id,
        packer=packer,
        lot_bytes=2 * group_bytes,
    )
    return sorted_df.mapInArrow(pack_groups, _PIECE_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Aggregate chunks into one row per sequence, with ``doc_ids``, ``lengths``, ``cost`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    ids = "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece))"
    padded_bytes = f"int({_ID_BYTES} * IF(bit_count(n_tokens) = 1, n_tokens, greatest(n_tokens, {capacity})))"
    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "n_tokens",
        "cost",
        f"rpad({ids}, {padded_bytes}, X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}') AS ids",
    )


def _pack_groups(
    batches: Batches, file: TokenizerFile, end_id: int, packer: Packer, lot_bytes: int
) -> Batches:
    encoded = (
        pa.record_batch(
            {name: batch[name].combine_chunks() for name in ("group", "doc_id")}
            | {"ids": to_binary(ids.astype("<u4", copy=False), offsets)}
        )
        for batch, ids, offsets in file.encode(batches, end_id)
    )
    for (group,), documents in group_batches_by_key(encoded, "group"):
        yield from _pack_group(documents, group, packer, lot_bytes)


def _pack_group(
    encoded: Batches, group: int, packer: Packer, lot_bytes: int
) -> Batches:
    """Pack a group's documents in batches of about ``lot_bytes`` of token ids; a group usually fits in one."""
    num_sequences = 0
    for batch in rebatch_by_bytes(encoded, "ids", lot_bytes):
        doc_ids = batch["doc_id"].combine_chunks()
        doc_tokens = byte_lengths(batch["ids"]) // _ID_BYTES
        ids = [np.frombuffer(value.as_buffer(), "<u4") for value in batch["ids"]]
        placements = packer.place(doc_tokens.tolist())
        base_sequence_id = (group << 32) + num_sequences
        for placement_batch in itertools.batched(
            placements.tolist(), _PIECES_PER_BATCH
        ):
            sequence, offset, document, start, length = np.array(placement_batch).T
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(document),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[document],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "cost": packer.cost(length),
                    "ids": [
                        ids[row][first : first + count].tobytes()
                        for _, _, row, first, count in placement_batch
                    ],
                }
            )
        num_sequences += placements[-1, 0] + 1
