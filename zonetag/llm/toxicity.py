"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a low-rank factor vector. A text's margin is the sum of its terms'
weights plus the dot products of the factors of all its term pairs. These interactions let the model
learn that an insult and the name of a group are toxic together although neither is alone.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, broadcast, col

from zonetag.kernels.lists import (
    to_list_array,
    to_struct_array,
    list_offsets,
    run_offsets,
)
from zonetag.llm.examples import sample_examples, prior_log_odds, sigmoid
from zonetag.llm.frames import Batches, with_text_metrics
from zonetag.llm.terms import hash_terms
from zonetag.operators.columns import to_named_columns
from zonetag.session import materialize_with_metrics

_EPOCHS = 200
_FACTOR_INIT_SCALE = 0.05
_FACTOR_LEARNING_RATE = 0.1
_WEIGHT_L1_PENALTY = 0.2
_FACTOR_L2_PENALTY = 5.0
# Significance thresholds: the minimum log-likelihood ratio of a term and the minimum z-score of a pair.
_MIN_TERM_SCORE = 4.0
_MIN_PAIR_SCORE = 5.0
_RESIDUAL_THRESHOLD = 0.02
_HASH_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with one weight and one ``factors`` column per hash in the sorted ``terms``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        rank: int = 4,
        max_rows: int = 30_000,
        max_bytes: int = 128 << 20,
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` and ``max_bytes`` of the texts labelled 0 or 1 in ``labels``.

        Spark counts the sample's terms, and the model is fitted on those significantly associated with a label.
        Spark then tests every term pair against the residuals. If any are significant, the model is refitted with
        their terms added, even those that are uninformative alone. Neither set of terms is limited in size.
        With no examples every score is 0.5; with a single class, scores are biased towards that class.
        """
        examples = sample_examples(documents, labels, max_rows, max_bytes)
        hashed = with_text_metrics(
            examples,
            lambda texts: to_struct_array(terms=hash_terms(texts)),
            "terms array<int>",
        )
        hashed, (toxic_fraction,) = materialize_with_metrics(
            hashed.select("draw", "label", "weight", "terms"),
            "(sum(label * size(terms)) + 1) / (sum(size(terms)) + 2)",
        )
        terms, gradient_scales = _select_informative_terms(
            hashed, toxic_fraction or 0.5
        )
        sample_keys, targets, weights, term_lists = _collect_examples(hashed, terms)
        sample_weights = _compute_sample_weights(targets, weights)
        model = _train_factorization_machine(
            terms, gradient_scales, rank, term_lists, targets, sample_weights
        )

        residuals = _predict_probabilities(term_lists, **vars(model)) - targets
        has_error = np.abs(residuals) > _RESIDUAL_THRESHOLD
        # The residuals of an uninformative pair only cancel out when weighted as in training.
        residuals *= sample_weights
        new_terms = np.setdiff1d(
            _select_interaction_terms(
                hashed, sample_keys[has_error], residuals[has_error]
            ),
            terms,
        )
        if not len(new_terms):
            return model
        indices = np.searchsorted(terms, new_terms)
        terms = np.insert(terms, indices, new_terms)
        gradient_scales = np.insert(gradient_scales, indices, 1)
        return _train_factorization_machine(
            terms,
            gradient_scales,
            rank,
            _collect_examples(hashed, terms)[-1],
            targets,
            sample_weights,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full ``text``, replacing any existing column of that name.

        A null or empty text scores the same as one with no known terms. All rows and other columns are preserved.
        """
        params = vars(self)
        return with_text_metrics(
            documents,
            lambda texts: to_struct_array(
                score=_predict_probabilities(hash_terms(texts), **params)
            ),
            "score double",
        )


def _select_informative_terms(
    examples: DataFrame, toxic_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms with a significant likelihood ratio and the absolute log-odds shift of each."""
    by_term = examples.selectExpr(
        "label", "explode(array_distinct(terms)) AS term"
    ).groupBy("term")
    counts = by_term.agg(
        *to_named_columns(toxic="sum(label)", clean="sum(1 - label)", texts="count(*)")
    ).where("texts > 1")
    p = f"{toxic_fraction!r}D"
    q = f"{1 - toxic_fraction!r}D"
    scored = counts.selectExpr(
        "term",
        f"coalesce(toxic * ln(toxic / texts / {p}), 0) + coalesce(clean * ln(clean / texts / {q}), 0) AS surprise",
        f"abs(ln((toxic / {p} + 2) / (clean / {q} + 2))) AS shift",
    )
    significant = (
        scored.where(col("surprise") >= _MIN_TERM_SCORE).toArrow().sort_by("term")
    )
    return significant["term"].to_numpy(), significant["shift"].to_numpy()


def _collect_examples(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Collect ``draw``, ``label``, ``weight`` and the term lists filtered to ``terms``, sorted by ``draw``."""

    def filter_known_terms(term_lists: pa.Array) -> pa.Array:
        rows, columns = _to_sparse_indices(term_lists, terms)
        return to_list_array(
            terms[columns], np.searchsorted(rows, np.arange(len(term_lists) + 1))
        )

    sample = (
        examples.withColumn(
            "terms", arrow_udf(filter_known_terms, "array<int>")("terms")
        )
        .toArrow()
        .sort_by("draw")
    )
    return (
        *(sample[name].to_numpy() for name in ("draw", "label", "weight")),
        sample["terms"].combine_chunks(),
    )


def _select_interaction_terms(
    examples: DataFrame, sample_keys: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return the terms of all pairs with systematically biased residuals, among the sorted ``sample_keys``."""
    spark = examples.sparkSession
    mispredicted = examples.join(
        broadcast(spark.createDataFrame(pa.table({"draw": sample_keys}))),
        "draw",
        "left_semi",
    )
    mispredicted = mispredicted.withColumn("terms", array_distinct("terms"))
    # A pair's score is below the square root of its text count, so rarer terms cannot be in a significant pair.
    counts = mispredicted.selectExpr("explode(terms) AS term").groupBy("term").count()
    terms = np.sort(
        counts.where(col("count") > _MIN_PAIR_SCORE**2).toArrow()["term"].to_numpy()
    )
    if not len(terms):
        return terms
    term_lists = _collect_examples(mispredicted, terms)[-1]
    num_partitions = spark.sparkContext.defaultParallelism

    def search_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for partition_id in batch["id"].to_pylist():
                yield pa.record_batch(
                    {
                        "term": _find_significant_pair_terms(
                            terms[partition_id::num_partitions],
                            terms,
                            term_lists,
                            residuals,
                        )
                    }
                )

    pair_terms = spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
        search_pairs, "term int"
    )
    return np.unique(pair_terms.toArrow()["term"].to_numpy())


def _find_significant_pair_terms(
    first_terms: np.ndarray,
    terms: np.ndarray,
    term_lists: pa.ListArray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Return both terms of each significant pair that starts with one of ``first_terms``.

    Only one term's pairs are held in memory at a time.
    """
    hashes = term_lists.flatten().to_numpy()
    offsets = list_offsets(term_lists)
    columns = np.searchsorted(terms, hashes).astype(np.int32)
    positions = np.flatnonzero(np.isin(terms, first_terms)[columns])
    positions = positions[np.argsort(columns[positions], kind="stable")]
    is_significant = np.zeros(len(terms), bool)
    for run_start, run_end in itertools.pairwise(run_offsets(columns[positions])):
        starts = positions[run_start:run_end]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        ends = offsets[rows + 1]
        second_columns = np.concatenate(
            [columns[start:stop] for start, stop in zip(starts, ends)], dtype=np.intp
        )
        pair_residuals = np.repeat(residuals[rows], ends - starts)
        sums = np.bincount(second_columns, pair_residuals)
        sum_squares = np.bincount(second_columns, np.square(pair_residuals))
        significant_columns = np.flatnonzero(
            np.abs(sums) >= _MIN_PAIR_SCORE * np.sqrt(sum_squares + 1)
        )
        is_significant[significant_columns] = True
        is_significant[second_columns[0]] |= len(significant_columns) > 0
    return terms[is_significant]


def _to_sparse_indices(
    term_lists: pa.ListArray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into ``terms`` of each known hash in ``term_lists``."""
    hashes = term_lists.flatten().to_numpy()
    hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
    hash_filter[terms & len(hash_filter) - 1] = True
    positions = np.flatnonzero(hash_filter[hashes & len(hash_filter) - 1])
    columns = np.searchsorted(terms, hashes[positions])
    is_known = np.append(terms, 2**32)[columns] == hashes[positions]
    return (
        np.searchsorted(list_offsets(term_lists), positions[is_known], side="right")
        - 1,
        columns[is_known],
    )


def _predict_probabilities(
    term_lists: pa.ListArray,
    terms: np.ndarray,
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
) -> np.ndarray:
    return sigmoid(
        _compute_margins(
            bias,
            weights,
            factors,
            *_to_sparse_indices(term_lists, terms),
            len(term_lists),
        )[0]
    )


def _compute_margins(
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    num_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's margin and factor sums. Pairwise interactions total (squared sum - sum of squares) / 2."""
    factor_sums = np.array(
        [np.bincount(rows, factor[columns], num_rows) for factor in factors]
    ).reshape(len(factors), num_rows)
    adjusted_weights = weights - np.square(factors).sum(axis=0) / 2
    return (
        bias
        + np.bincount(rows, adjusted_weights[columns], num_rows)
        + np.square(factor_sums).sum(axis=0) / 2,
        factor_sums,
    )


def _compute_sample_weights(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Upweight the minority class by the square root of the class ratio over all labelled rows, sampled or not."""
    return weights * np.exp(-labels * prior_log_odds(labels, weights) / 2)


def _train_factorization_machine(
    terms: np.ndarray,
    gradient_scales: np.ndarray,
    rank: int,
    term_lists: pa.ListArray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> ToxicityModel:
    """Minimize logistic loss with proximal AdaGrad. Weights of less informative terms shrink more towards 0."""
    rows, columns = _to_sparse_indices(term_lists, terms)
    bias = prior_log_odds(labels, sample_weights)
    weights = np.zeros(len(terms))
    factors = np.random.default_rng(0).normal(0, _FACTOR_INIT_SCALE, (rank, len(terms)))
    bias_grad_sq_sum = 1.0
    weight_grad_sq_sum = np.ones_like(weights)
    factor_grad_sq_sum = np.ones_like(factors)
    for _ in range(_EPOCHS):
        margins, factor_sums = _compute_margins(
            bias, weights, factors, rows, columns, len(labels)
        )
        residuals = sample_weights * (sigmoid(margins) - labels)
        weight_grads = np.bincount(columns, residuals[rows], len(terms))
        factor_grads = -weight_grads * factors
        for grads, row_sums in zip(factor_grads, factor_sums):
            grads += np.bincount(columns, (residuals * row_sums)[rows], len(terms))

        bias_grad_sq_sum += residuals.sum() ** 2
        bias -= residuals.sum() / np.sqrt(bias_grad_sq_sum)
        weight_grad_sq_sum += np.square(weight_grads)
        step_sizes = 1 / np.sqrt(weight_grad_sq_sum)
        weights -= step_sizes * gradient_scales * weight_grads
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes * _WEIGHT_L1_PENALTY, 0
        )
        factor_grad_sq_sum += np.square(factor_grads)
        step_sizes = _FACTOR_LEARNING_RATE / np.sqrt(factor_grad_sq_sum)
        factors = (factors - step_sizes * factor_grads) / (
            1 + step_sizes * _FACTOR_L2_PENALTY
        )
    return ToxicityModel(terms, float(bias), weights, factors)
