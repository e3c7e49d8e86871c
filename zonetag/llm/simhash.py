"""Near-duplicate detection with SimHash, using the codewords of a covering code as join keys.

Every point is within the covering radius of some codeword, so any point within a threshold of it is
within radius plus threshold of that codeword. Replicating each point to all codewords (anchors)
within that distance and comparing per anchor finds every close pair (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

This module uses the radius-1 Hamming code on 32 bits and treats each fingerprint half as a point. If
two fingerprints differ in at most d bits, one pair of halves differs in at most d // 2, so that is the
threshold. For d = 3 a fingerprint is replicated to 33 of 2^28 anchors on average; the same kind of
code on all 64 bits would replicate it over 10,000 times.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, isnull, row_number, xxhash64

from zonetag.kernels.graph import local_roots
from zonetag.kernels.lists import to_struct_array, expand_ranges_in_batches
from zonetag.llm.batches import iter_texts
from zonetag.llm.frames import (
    Batches,
    streaming_cogroup,
    sanitize_text,
    texts_by_id,
    unused_column_name,
    with_text_metrics,
)
from zonetag.operators.columns import to_named_columns
from zonetag.operators.components import connected_components
from zonetag.operators.lookup import Lookup, join_lookup
from zonetag.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

HASH_SEED = 42
HALF_BITS = 32
COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 5

_SHINGLES_PER_BATCH = 65_535
_BUILD_ROWS_PER_BUCKET = 250_000
_BUCKETS_PER_TASK = 4


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component is
    identified by its smallest ``doc_id``. Fingerprints are deduplicated before comparison.

    Null texts and texts without words get fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. A null ``doc_id`` is skipped when choosing ``component_id``, which is null only if the
    component has no other id. Other columns are ignored.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all its columns.

    Exactly one row is kept even if several share that id or all ids in the component are null.
    """
    min_id_rows = _assign_components(documents, shingle_words, max_distance).where(
        "doc_id <=> component_id"
    )
    representatives = min_id_rows.groupBy("component", "doc_id").agg(
        *to_named_columns(text_hash="min(text_hash)")
    )
    key_col = unused_column_name(documents)
    keyed = documents.withColumn(key_col, _document_key(xxhash64(sanitize_text())))
    row_number_col = unused_column_name(keyed)
    ranked = keyed.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(isnull("text"))),
    )
    representative_keys = representatives.select(
        _document_key(col("text_hash")).alias(key_col)
    )
    # Unlike a semi join, an inner join stays above the window and reuses its shuffle, so texts are shuffled once.
    return (
        ranked.where(col(row_number_col) == 1)
        .join(representative_keys, key_col)
        .drop(key_col, row_number_col)
    )


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half the shingles, counting duplicates.

    Words are split on ASCII whitespace and only A-Z are lowercased. Text shorter than a shingle forms just one.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def find_anchors_within(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` within ``radius`` bits of one of its halves.

    A value's syndrome is the XOR of its set bit positions, and codewords are the values with syndrome 0.
    Flipping bits whose positions XOR to a half's syndrome therefore yields a codeword.
    """
    flip_masks = [[] for _ in range(HALF_BITS)]
    for num_flips in range(radius + 1):
        for bits in itertools.combinations(range(HALF_BITS), num_flips):
            flip_masks[functools.reduce(operator.xor, bits, 0)].append(
                sum(1 << bit for bit in bits)
            )
    if radius == COVERING_RADIUS:
        flip_masks = [masks_by_distance[:1] for masks_by_distance in flip_masks]
    parity_masks = [
        sum(1 << bit for bit in range(HALF_BITS) if bit >> digit & 1)
        for digit in range(5)
    ]
    syndrome = " | ".join(
        f"(bit_count(half & {mask}L) & 1) << {digit}"
        for digit, mask in enumerate(parity_masks)
    )
    halves = fingerprints.selectExpr(
        "fingerprint",
        f"stack(2, 0, fingerprint & {2**HALF_BITS - 1}L, 1, fingerprint >>> {HALF_BITS}) AS (side, half)",
    )
    flipped = halves.selectExpr(
        "*",
        f"explode(from_json('{flip_masks}', 'array<array<bigint>>')[{syndrome}]) AS flip",
    )
    return flipped.selectExpr("fingerprint", "2 * (half ^ flip) + side AS anchor")


def find_spanning_edges(
    fingerprints: DataFrame,
    count: int,
    max_distance: int,
    build_rows_per_cell: int = 1024,
) -> DataFrame:
    """Return edges ``a``, ``b`` over ``count`` distinct fingerprints, with the connectivity of all close pairs.

    Anchors with more than ``build_rows_per_cell`` build rows are salted into a square grid of cells, where
    each build/probe pair is compared once. Each task returns a spanning forest instead of all its pairs.
    """
    build_df = find_anchors_within(fingerprints, COVERING_RADIUS)
    probe_df = find_anchors_within(fingerprints, COVERING_RADIUS + max_distance // 2)
    salt_counts = build_df.groupBy("anchor").agg(
        *to_named_columns(parts=f"int(ceil(count(*) / {build_rows_per_cell}))")
    )
    skewed_anchors = Lookup.measured(salt_counts.where("parts > 1"))
    num_buckets = max(
        _BUCKETS_PER_TASK * get_shuffle_partitions(fingerprints.sparkSession),
        math.ceil(2 * count / _BUILD_ROWS_PER_BUCKET),
    )

    def assign_cells(df: DataFrame, salt_cols: str) -> DataFrame:
        salted = skewed_anchors.join(
            df, ["anchor"], how="left", identity=["fingerprint"]
        ).selectExpr(
            "fingerprint",
            "anchor",
            "coalesce(pmod(hash(fingerprint), parts), 0) AS own",
            "explode(sequence(0, coalesce(parts, 1) - 1)) AS other",
        )
        cells = salted.selectExpr("fingerprint", f"hash(anchor, {salt_cols}) AS cell")
        return cells.selectExpr("*", f"pmod(cell, {num_buckets}) AS lot")

    compare = functools.partial(_find_close_pairs, max_distance=max_distance)
    return streaming_cogroup(
        assign_cells(build_df, "own, other"),
        assign_cells(probe_df, "other, own"),
        "lot",
        compare,
        "a bigint, b bigint",
    )


def _document_key(text_hash: Column) -> Column:
    return concat_ws(
        ":", col("doc_id").cast("bigint").cast("string"), text_hash.cast("string")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and max_distance must be from 0 to {MAX_HAMMING_DISTANCE}"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = (fingerprint(text, shingle_words) for text in iter_texts(texts))
        return to_struct_array(
            fingerprint=np.fromiter(values, np.uint64).view(np.int64)
        )

    fingerprinted = with_text_metrics(
        texts_by_id(documents), compute_fingerprints, "fingerprint bigint"
    )
    doc_fingerprints = materialize(
        fingerprinted.selectExpr("doc_id", "xxhash64(text) AS text_hash", "fingerprint")
    )
    distinct_fingerprints, (count,) = materialize_with_metrics(
        doc_fingerprints.groupBy("fingerprint").agg(
            *to_named_columns(first_id="min(doc_id)", copies="count(*)")
        ),
        "count(*)",
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), count, max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = duplicates.groupBy("component").agg(
        *to_named_columns(component_id="min(first_id)")
    )
    component_lookup = join_lookup(
        duplicates.drop("first_id"), component_ids, ["component"]
    )
    return join_lookup(
        doc_fingerprints, component_lookup, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "coalesce(component_id, doc_id) AS component_id",
    )


def _find_close_pairs(homes: pa.Table, visitors: Batches, max_distance: int) -> Batches:
    """Compare each probe row (``visitors``) with the build rows (``homes``) in the same cell."""
    homes = homes.sort_by("cell")
    build_cells = homes["cell"].to_numpy()
    build_fingerprints = homes["fingerprint"].to_numpy()

    def iter_edges() -> Batches:
        for batch in visitors:
            probe_cells = batch["cell"].to_numpy()
            probe_fingerprints = batch["fingerprint"].to_numpy()
            ranges = np.searchsorted(build_cells, probe_cells), np.searchsorted(
                build_cells, probe_cells, side="right"
            )
            for probe_indices, build_indices in expand_ranges_in_batches(*ranges):
                a = build_fingerprints[build_indices]
                b = probe_fingerprints[probe_indices]
                is_close = (a < b) & (
                    np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
                )
                if is_close.any():
                    yield from _spanning_forest(
                        iter([pa.record_batch({"a": a[is_close], "b": b[is_close]})])
                    )

    return _spanning_forest(iter_edges())


def _spanning_forest(edges: Batches) -> Batches:
    for batch in local_roots(edges, seed=0):
        root_edges = pa.record_batch({"a": batch["node"], "b": batch["root"]})
        yield root_edges.filter(pc.not_equal(batch["node"], batch["root"]))
