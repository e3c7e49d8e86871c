"""Read and write a corpus as binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so that the common ones take one
byte in ``varbyte`` encoding. The folder layout is:

``vocabulary/``  Parquet: ``rank``, ``token_id`` and ``occurrences`` of each token id in the corpus.
``shards/``      one ``.tok`` file per contiguous range of documents, named by its starting token offset.
``manifest/``    Parquet: one row per shard. It is committed last; unlisted shards are ignored.

A shard is ``MAGIC`` followed by blocks, all little-endian. A block is ``BLOCK_HEADER``, the document
ids as int64, the document lengths as uint32 and the ``varbyte``-encoded token ranks.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from zonetag.kernels.lists import lengths_to_offsets, run_offsets
from zonetag.llm import varbyte
from zonetag.llm.batches import to_binary, from_binary, rebatch_by_bytes
from zonetag.llm.frames import MAX_TASKS, Batches, estimate_num_partitions, texts_by_id
from zonetag.llm.tokenizing import TokenizerFile
from zonetag.session import get_shuffle_partitions, new_work_path
from zonetag.sources.folders import entries, exists, qualify_path

MAGIC = b"ZTOK\x01\x00\x00\x00"
# Document count, number of leading null doc ids, byte length of the encoded ranks, CRC-32 of the block body.
BLOCK_HEADER = "<IIII"

_BLOCK_BYTES = 256 << 10
_VOCABULARY_SCHEMA = "rank bigint, token_id bigint, occurrences bigint"
_MANIFEST_SCHEMA = (
    "shard string, start bigint, n_documents bigint, n_tokens bigint, n_bytes bigint,"
    " first_doc_id bigint, last_doc_id bigint"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    run_bytes: int = 32 << 20,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids to a new ``folder`` on shared storage.

    The texts are range-partitioned into sorted runs of about ``run_bytes`` and tokenized once, into a
    staging table. Token frequencies are computed over the whole table, then each task encodes its
    partition. A retried task rewrites the same shards, using a temporary name until each is complete.

    A null or empty text yields only the end id. Rows with a null ``doc_id`` sort first. Rows with a
    duplicate ``doc_id`` are all kept, ordered by text hash. Other columns are ignored. Empty input
    produces a manifest with no shards.
    """
    spark = documents.sparkSession
    if entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file = TokenizerFile.read(tokenizer_path)
    id_type = np.min_scalar_type(max(end_id, *file.load().get_vocab().values()))
    staged = _tokenize_in_order(
        texts_by_id(documents), file, end_id, id_type, run_bytes
    )

    vocabulary = _rank_ids_by_frequency(staged, id_type)
    spark.createDataFrame(vocabulary, _VOCABULARY_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/vocabulary"
    )
    token_ids = vocabulary["token_id"].to_numpy()
    ranks = np.zeros(token_ids.max(initial=0) + 1, np.uint32)
    ranks[token_ids] = np.arange(len(token_ids))

    writer = _ShardWriter(
        qualify_path(spark, f"{folder}/shards"),
        id_type,
        ranks,
        _compute_run_offsets(staged),
    )
    manifest = staged.drop("n_tokens").mapInArrow(writer.write, _MANIFEST_SCHEMA)
    manifest.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds the original token ids as
    little-endian uint32. Raises an error if the manifest is missing or incomplete, or a shard is corrupt.
    """
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete token files")
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA)
        .parquet(f"{folder}/vocabulary")
        .toArrow()
        .sort_by("rank")
    )
    read_partition = functools.partial(
        _read_shards,
        folder=qualify_path(spark, f"{folder}/shards"),
        token_ids=vocabulary["token_id"].to_numpy().astype("<u4"),
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = manifest.repartitionByRange(get_shuffle_partitions(spark), "start")
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@dataclass(frozen=True)
class Block:
    """A block of consecutive documents: their ``doc_ids``, ``lengths`` and concatenated token ``ranks``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        encoded = varbyte.encode(self.ranks)
        doc_ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        body = b"".join(
            [doc_ids.tobytes(), self.lengths.astype("<u4").tobytes(), encoded]
        )
        header = struct.pack(
            BLOCK_HEADER,
            len(doc_ids),
            self.doc_ids.null_count,
            len(encoded),
            zlib.crc32(body),
        )
        return header + body


def read_blocks(shard: BinaryIO) -> Iterator[Block]:
    """Yield the blocks of an open shard. A training data loader can call this without Spark."""
    if shard.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token shard")
    while header := shard.read(struct.calcsize(BLOCK_HEADER)):
        n_docs, n_null_ids, encoded_size, checksum = struct.unpack(BLOCK_HEADER, header)
        body = memoryview(shard.read(12 * n_docs + encoded_size))
        if zlib.crc32(body) != checksum:
            raise ValueError("a block of the token shard is damaged")
        doc_ids = pa.array(
            np.frombuffer(body, "<i8", n_docs), mask=np.arange(n_docs) < n_null_ids
        )
        yield Block(
            doc_ids,
            np.frombuffer(body, "<u4", n_docs, 8 * n_docs),
            varbyte.decode(body[12 * n_docs :]),
        )


def _tokenize_in_order(
    texts: DataFrame,
    file: TokenizerFile,
    end_id: int,
    id_type: np.dtype,
    run_bytes: int,
) -> DataFrame:
    """Write and return a staging table of each document's ``ids``, ``run`` and token ``offset`` within the run."""

    def tokenize(batches: Batches) -> Batches:
        base_offset = 0
        for chunk, ids, offsets in file.encode(batches, end_id):
            columns = {name: chunk[name].combine_chunks() for name in ("run", "doc_id")}
            columns |= {
                "offset": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                columns | {"ids": to_binary(ids.astype(id_type), offsets)}
            )
            base_offset += len(ids)

    sort_keys = (col("doc_id"), xxhash64("text"))
    n_partitions = min(estimate_num_partitions(texts, run_bytes), MAX_TASKS)
    # Order among duplicate rows does not matter, so the source partition id can spread them across runs.
    runs = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        n_partitions, *sort_keys, "origin"
    )
    runs = runs.sortWithinPartitions(*sort_keys).drop("origin")
    staged = runs.withColumn("run", spark_partition_id()).mapInArrow(
        tokenize, "run int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"
    )
    path = new_work_path(texts.sparkSession, "token-ids")
    staged.write.parquet(path, compression="zstd")
    return texts.sparkSession.read.schema(staged.schema).parquet(path)


def _rank_ids_by_frequency(staged: DataFrame, id_type: np.dtype) -> pa.Table:
    """Rank the observed token ids by descending frequency, breaking ties by ascending id."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            occurrences = np.bincount(from_binary(batch["ids"], id_type)[0])
            seen_ids = np.flatnonzero(occurrences)
            yield pa.record_batch(
                {"token_id": seen_ids, "occurrences": occurrences[seen_ids]}
            )

    partial_counts = staged.select("ids").mapInArrow(
        count_tokens, "token_id bigint, occurrences bigint"
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    ranked = totals.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _compute_run_offsets(staged: DataFrame) -> np.ndarray:
    """Return each run's starting token offset in the corpus."""
    runs, totals = (
        column.to_numpy()
        for column in staged.groupBy("run").sum("n_tokens").toArrow().columns
    )
    sizes = np.zeros(runs.max(initial=0) + 1, np.int64)
    sizes[runs] = totals
    return lengths_to_offsets(sizes)


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    id_type: np.dtype
    ranks: np.ndarray
    run_starts: np.ndarray

    def write(self, batches: Batches) -> Batches:
        """Write each contiguous range of the partition's documents as one shard and yield its manifest row."""
        filesystem, folder = _resolve_filesystem(self.folder)
        for start, blocks in itertools.groupby(
            self._blocks(batches), key=lambda pair: pair[0]
        ):
            name = f"{start:020}.tok"
            temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
            filesystem.create_dir(folder)
            n_documents, n_tokens, boundary_doc_ids = 0, 0, []
            with filesystem.open_output_stream(temp_path) as shard:
                shard.write(MAGIC)
                for _, block in blocks:
                    shard.write(block.to_bytes())
                    n_documents += len(block.lengths)
                    n_tokens += len(block.ranks)
                    boundary_doc_ids += [
                        block.doc_ids[0].as_py(),
                        block.doc_ids[-1].as_py(),
                    ]
                n_bytes = shard.tell()
            filesystem.move(temp_path, f"{folder}/{name}")
            shard_stats = {
                "start": start,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
                "n_bytes": n_bytes,
                "first_doc_id": boundary_doc_ids[0],
                "last_doc_id": boundary_doc_ids[-1],
            }
            yield pa.record_batch(
                {"shard": [name]}
                | {
                    key: pa.array([value], pa.int64())
                    for key, value in shard_stats.items()
                }
            )

    def _blocks(self, batches: Batches) -> Iterator[tuple[int, Block]]:
        """Yield blocks of consecutive documents, each paired with its shard's starting token offset."""
        shard_start, expected_start = None, None
        for chunk in rebatch_by_bytes(batches, "ids", _BLOCK_BYTES):
            ids, offsets = from_binary(chunk["ids"], self.id_type)
            starts = (
                self.run_starts[chunk["run"].to_numpy()] + chunk["offset"].to_numpy()
            )
            for start_row, end_row in itertools.pairwise(
                run_offsets(starts - offsets[:-1])
            ):
                if starts[start_row] != expected_start:
                    shard_start = int(starts[start_row])
                ranks = self.ranks.take(ids[offsets[start_row] : offsets[end_row]])
                doc_ids = chunk["doc_id"][start_row:end_row].combine_chunks()
                yield shard_start, Block(
                    doc_ids, np.diff(offsets[start_row : end_row + 1]), ranks
                )
                expected_start = starts[start_row] + len(ranks)


def _read_shards(manifest: Batches, folder: str, token_ids: np.ndarray) -> Batches:
    filesystem, folder = _resolve_filesystem(folder)
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in manifest):
        start = entry["start"]
        with filesystem.open_input_stream(f"{folder}/{entry['shard']}") as shard:
            for block in read_blocks(shard):
                lengths = block.lengths.astype(np.int64)
                offsets = lengths_to_offsets(lengths)
                ids = to_binary(token_ids.take(block.ranks), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": ids,
                    }
                )
                start += offsets[-1]
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"the token shard {entry['shard']} is not as long as its manifest says"
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
