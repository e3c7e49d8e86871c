"""Approximate cosine nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and each pair of centroids defines a cell.
A query probes cells in order of the summed distances of its halves, and the entries in those cells
are reranked by exact cosine similarity.

Entries are range-partitioned by cell into equal-sized shards, so a large cell spans several. Each query
is shuffled once to every shard it probes. Within a shard, all queries that probe a cell are scored
against its entries in one matrix multiplication.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from zonetag.kernels.lists import (
    to_list_array,
    expand_ranges,
    lengths_to_offsets,
    list_parent_indices,
    run_offsets,
)
from zonetag.llm.frames import Batches, with_small_arrow_batches, streaming_cogroup
from zonetag.session import materialize, get_shuffle_partitions

log = logging.getLogger(__name__)

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_TRAINING_ROWS_PER_CENTROID = 200
_KMEANS_ITERATIONS = 15
_ROWS_PER_BATCH = 2048
_SCORES_PER_BATCH = 1 << 22
# Well above the floating-point error from summing a cosine similarity in a different order.
_SCORE_TOLERANCE = 1e-11
_MIN_SHARD_ROWS = 256
_SHARD_BYTES = 16 << 20
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the ``first`` and ``second`` halves of unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def learn(cls, vectors: np.ndarray, num_centroids: int) -> Codebooks:
        return cls(
            *(_k_means(half, num_centroids) for half in _normalize_and_split(vectors))
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of a vector to its centroids, up to an additive constant."""
        first, second = _normalize_and_split(vector[None])
        return (
            _centroid_distances(first, self.first)[0],
            _centroid_distances(second, self.second)[0],
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _normalize_and_split(vectors)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The frontier heap holds at most one cell per first-half centroid."""
        distances = self.distances(vector)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An index of ``entries`` (``vec_id``, ``vector``, ``cell``), with per-cell entry counts in ``sizes``.

    Entries and queries are dropped if their id is null, or their vector is null, all zeros, contains
    a null or non-finite value or differs from the most common entry dimension. Rows are deduplicated by
    id, keeping the greatest vector. Other columns are ignored. An empty index returns no matches.
    """

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray

    @classmethod
    def build(cls, embeddings: DataFrame, training_rows: int = 50_000) -> MultiIndex:
        """Index every ``vec_id`` and ``embedding``, fitting the centroids on at most ``training_rows`` rows."""
        vectors = materialize(_get_valid_vectors(embeddings))
        length_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        vectors = vectors.where(size("vector") == dimensions)

        num_centroids = min(_MAX_CENTROIDS, math.isqrt(count // _ENTRIES_PER_CELL) + 1)
        sample = _sample_vectors(
            vectors,
            count,
            min(training_rows, _TRAINING_ROWS_PER_CENTROID * num_centroids),
            seed=0,
        )
        codebooks = Codebooks.learn(
            _to_scaled_matrix(sample["vector"]) if count else np.ones((1, 1)),
            num_centroids,
        )

        assign_cell = arrow_udf(
            lambda list_array: pa.array(codebooks.cells(_to_scaled_matrix(list_array))),
            "bigint",
        )
        entries = materialize(
            with_small_arrow_batches(vectors).withColumn("cell", assign_cell("vector"))
        )
        cells, counts = (
            column.to_numpy()
            for column in entries.groupBy("cell").count().toArrow().columns
        )
        sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        sizes[cells] = counts
        return cls(entries, codebooks, sizes)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        Each query scans its ``probes`` nearest non-empty cells, continuing until they contain ``k`` other
        entries. Self-matches are excluded. The score is the double-precision cosine similarity, and ties
        are broken by ascending ``vec_id``.
        """
        spark = self.entries.sparkSession
        target_rows = max(
            _MIN_SHARD_ROWS, self.sizes.sum() // (2 * get_shuffle_partitions(spark))
        )
        shard_rows = int(
            min(target_rows, math.ceil(_SHARD_BYTES / (8 * self.codebooks.dimensions)))
        )

        occupied = np.flatnonzero(self.sizes)
        cell_ranges = pa.table(
            {
                "cell": occupied,
                "first": lengths_to_offsets(self.sizes)[occupied],
                "size": self.sizes[occupied],
            }
        )
        shards = self.entries.join(
            broadcast(spark.createDataFrame(cell_ranges)), "cell"
        ).selectExpr(
            "vec_id",
            "vector",
            "cell",
            f"(first + pmod(xxhash64(vec_id), size)) DIV {shard_rows} AS shard",
        )
        route = functools.partial(
            _route_queries,
            codebooks=self.codebooks,
            sizes=self.sizes,
            probes=probes,
            k=k,
            shard_rows=shard_rows,
        )
        valid_queries = _get_valid_vectors(queries).where(
            size("vector") == self.codebooks.dimensions
        )
        routed_queries = valid_queries.repartition(
            get_shuffle_partitions(spark), xxhash64("vec_id")
        ).mapInArrow(
            route,
            "vec_id bigint, vector array<double>, shard bigint, cells array<bigint>",
        )
        matches = streaming_cogroup(
            shards,
            routed_queries,
            "shard",
            functools.partial(_rerank, k=k),
            _MATCH_SCHEMA,
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def probes_for(self, recall: float, k: int, sample_size: int = 256) -> int:
        """Estimate the minimum number of probes needed to reach the target ``recall`` at ``k``.

        Up to ``sample_size`` entries serve as queries, with ground truth from a brute-force search of all entries.
        """
        sample = _sample_vectors(
            self.entries, int(self.sizes.sum()), sample_size, seed=1
        )
        ids = sample["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(sample["vector"])
        exact_matches = self.entries.mapInArrow(
            functools.partial(_brute_force_search, query_ids=ids, queries=vectors, k=k),
            _MATCH_SCHEMA,
        )
        queries_by_id = dict(zip(ids.tolist(), vectors))
        required_probes = []
        for query_id, cells in (
            _top_k_matches(exact_matches, k)
            .groupBy("query_id")
            .agg(collect_list("cell"))
            .collect()
        ):
            distances = np.add.outer(
                *self.codebooks.distances(queries_by_id[query_id])
            ).ravel()
            required_probes += [
                np.count_nonzero((distances <= distances[cell]) & (self.sizes > 0))
                for cell in cells
            ]
        required_probes = np.array(required_probes or [1])
        probes = int(np.quantile(required_probes, recall, method="higher"))
        num_occupied = np.count_nonzero(self.sizes)
        log.info(
            "%d probes of %d cells give a recall of %.3f",
            probes,
            num_occupied,
            np.mean(required_probes <= probes),
        )
        return probes


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _sample_vectors(
    vectors: DataFrame, total_rows: int, max_rows: int, seed: int
) -> pa.Table:
    """Sample up to ``max_rows`` rows by id hash, pre-filtering to keep task output close to the sample size."""
    sample_key = pmod(xxhash64("vec_id", lit(seed)), lit(2**53)) / 2**53
    candidates = vectors.where(sample_key < (1.2 * max_rows + 50) / max(total_rows, 1))
    return candidates.orderBy(sample_key, "vec_id").limit(max_rows).toArrow()


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _route_queries(
    queries: Batches,
    codebooks: Codebooks,
    sizes: np.ndarray,
    probes: int,
    k: int,
    shard_rows: int,
) -> Batches:
    """Yield one row per query and target shard, listing the cells to probe in that shard."""
    offsets = lengths_to_offsets(sizes)
    cell_sizes = sizes.tolist()
    for batch in queries:
        for row, vector in enumerate(_to_scaled_matrix(batch["vector"])):
            cells, num_entries = [], 0
            for cell in filter(cell_sizes.__getitem__, codebooks.walk(vector)):
                cells.append(cell)
                num_entries += cell_sizes[cell]
                if len(cells) >= probes and num_entries > k:
                    break
            cells = np.sort(np.array(cells, np.int64))
            cell_indices, shards = expand_ranges(
                offsets[cells] // shard_rows, (offsets[cells + 1] - 1) // shard_rows + 1
            )
            shard_offsets = run_offsets(shards)
            routed = batch.take(np.full(len(shard_offsets) - 1, row))
            routed = routed.append_column("shard", pa.array(shards[shard_offsets[:-1]]))
            yield routed.append_column(
                "cells", to_list_array(cells[cell_indices], shard_offsets)
            )


def _rerank(entries: pa.Table, visits: Batches, k: int) -> Batches:
    shard = _EntryBatch(entries.sort_by("cell"))
    chunk_size = math.ceil(_SCORES_PER_BATCH / max(1, len(entries)))
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in visits
        for start in range(0, len(batch), chunk_size)
    ):
        queries = _to_scaled_matrix(chunk["vector"])
        probed_cells = chunk["cells"].flatten().to_numpy()
        order = np.argsort(probed_cells, kind="stable")
        query_indices = list_parent_indices(chunk["cells"])[order]
        probed_cells = probed_cells[order]
        unit_queries = _l2_normalize(queries)
        similarities = np.full((len(chunk), len(entries)), -np.inf)
        for start, end in itertools.pairwise(run_offsets(probed_cells)):
            rows = slice(
                *np.searchsorted(
                    shard.cells, [probed_cells[start], probed_cells[start] + 1]
                )
            )
            if rows.start < rows.stop:
                similarities[query_indices[start:end], rows] = (
                    unit_queries[query_indices[start:end]] @ shard.units[rows].T
                )
        yield shard.best(chunk["vec_id"].to_numpy(), queries, similarities, k)


def _brute_force_search(
    entries: Batches, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Batches:
    for batch in map(_EntryBatch, entries):
        yield batch.best(query_ids, queries, _l2_normalize(queries) @ batch.units.T, k)


class _EntryBatch:
    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.ids = rows["vec_id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = _to_scaled_matrix(rows["vector"])
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / self.norms[:, None]

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        similarities: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` matches from its row of ``similarities``, where unprobed entries are -inf."""
        similarities[query_ids[:, None] == self.ids] = -np.inf
        cutoff = (
            np.partition(similarities, -k)[:, -k, None] if len(self.ids) > k else -1
        )
        is_candidate = similarities >= np.maximum(cutoff, -1) - _SCORE_TOLERANCE
        matches = [
            self._ranked(*args, k)
            for args in zip(query_ids, queries, map(np.flatnonzero, is_candidate))
        ]
        return pa.record_batch(
            list(map(np.concatenate, zip(*matches))),
            names=["query_id", "vec_id", "cell", "score"],
        )

    def _ranked(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        # Unlike a matrix multiplication, einsum sums each row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors[rows], query) / (
            self.norms[rows] * np.linalg.norm(query)
        )
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        return (
            np.full(len(top_k), query_id),
            self.ids[rows[top_k]],
            self.cells[rows[top_k]],
            scores[top_k],
        )


def _to_scaled_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled by a power of two to avoid overflow without changing cosines."""
    if not len(list_array):
        return np.ones((0, 1))
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    vectors = list_array.flatten().to_numpy().reshape(len(list_array), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(_l2_normalize(vectors), 2, axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids, deduplicating the points so that none are wasted on duplicates."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
