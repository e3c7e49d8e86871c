import math

import numpy as np
import pytest

from tests.llm import samples
from zonetag.llm import jobs
from zonetag.llm.multi_index import Codebooks, MultiIndex


def create_embeddings_df(spark, rows):
    return samples.with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def validate_and_compute_recall(results, rows, query_ids, k=5):
    """Validate the ranks and scores of the search results and return recall@k against exact search."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert {row.query_id for row in results} == set(query_ids)
    hits = 0
    for query_id in query_ids:
        similarities = dict(
            zip(
                ids[ids != query_id],
                vectors[ids != query_id] @ vectors[ids == query_id][0],
            )
        )
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-13
        )
        hits += len(
            set(sorted(similarities, key=similarities.get)[-k:])
            & {row.vec_id for row in neighbours}
        )
    return hits / k / len(query_ids)


def test_walk_yields_all_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    distances = np.linalg.norm(centroids - query / np.linalg.norm(query), axis=1)
    assert list(codebooks.walk(query)) == np.argsort(distances).tolist()


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.3 * rng.normal(
        size=(6000, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings = create_embeddings_df(spark, rows)
    index = MultiIndex.build(embeddings, training_rows=2000)
    probes = index.probes_for(0.95, k=5)
    assert index.sizes.sum() == 6000 and probes < np.count_nonzero(index.sizes) / 10
    assert (
        validate_and_compute_recall(
            index.search(embeddings.where("vec_id % 50 = 0"), 5, probes).collect(),
            rows,
            range(0, 6000, 50),
        )
        > 0.9
    )


def test_duplicate_vectors_across_shards_break_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 7))
    vectors[::3] = vectors[0]
    embeddings = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = MultiIndex.build(embeddings).search(
        embeddings.where("vec_id IN (3, 2997)"), k=3, probes=1
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 6, 9, 0, 3, 6]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (3, [-2.0, 0.0]),
        (3, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    embeddings = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    index = MultiIndex.build(embeddings)
    results = sorted(index.search(embeddings, 5, index.probes_for(0.9, 5)).collect())
    assert [row[:3] for row in results] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in results[:2]] == pytest.approx([0.5**0.5, -1])


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_search_without_neighbours_returns_no_rows(spark, rows):
    index = MultiIndex.build(create_embeddings_df(spark, rows))
    assert (
        index.search(
            create_embeddings_df(spark, [(1, [2.0])]), 5, index.probes_for(0.9, 5)
        ).collect()
        == []
    )


def test_job_meets_recall_threshold(spark, large_corpus):
    rows = samples.read_table_rows(large_corpus, "embeddings", "vec_id", "embedding")
    results = jobs.nearest_embeddings(spark, large_corpus).collect()
    assert (
        validate_and_compute_recall(
            results, rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
        )
        >= 0.93
    )
