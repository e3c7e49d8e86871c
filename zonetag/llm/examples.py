"""Size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from zonetag.llm.frames import texts_by_id
from zonetag.operators.lookup import join_lookup
from zonetag.session import materialize

_MIN_TEXTS_IN_BUDGET = 16
_TEXTS_PER_ID = 16


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts within ``max_bytes``, giving each label half of both limits.

    ``labels`` has ``doc_id`` and ``label`` columns; rows whose label is not 0 or 1 or whose id is null or
    unmatched are ignored. The result has ``text``, ``label``, a ``weight`` that restores the original
    class proportions, and ``draw``, a deterministic pseudo-random sort key. Texts are deduplicated per
    label, and heavily repeated ids are downsampled. The sample does not depend on the input's row order
    or partitioning.

    Texts larger than 1/16 of their label's byte budget are sampled last, and only if they fit the
    remaining budget, so that a few long texts cannot dominate the sample.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(label) AS label"
    ).where("label IN (0, 1)")
    texts = texts_by_id(documents)
    labelled = join_lookup(texts.select("doc_id"), valid_labels.distinct(), ["doc_id"])
    valid_labels = materialize(
        labelled.groupBy("doc_id", "label").agg(count("*").alias("sharers"))
    )
    totals = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())

    # Pre-filter by hash to keep task output close to the sample size.
    rows_per_label = max_rows // 2
    bytes_per_label = max_bytes // 2
    label_total = when(col("label") == 1, totals[1]).otherwise(totals[0])
    approx_rank = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53 * label_total
    sampled_ids = (
        valid_labels.where(approx_rank < rows_per_label)
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_rows)
    )
    eligible = texts.where(octet_length("text") <= bytes_per_label)
    matched = eligible.join(broadcast(sampled_ids), "doc_id").where(
        f"pmod(xxhash64(text), sharers) < {_TEXTS_PER_ID}"
    )
    examples = materialize(matched.select("text", "label").distinct()).withColumn(
        "draw", xxhash64("text", "label")
    )

    sizes = (
        examples.select("label", "draw", octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    classes, sort_keys, lengths = (column.to_numpy() for column in sizes.columns)
    selected = {
        label: _select_within_budget(
            sort_keys[classes == label], lengths[classes == label], bytes_per_label
        )
        for label in np.unique(classes).tolist()
    }
    counts = {
        label: len(short_keys) + len(long_keys)
        for label, (short_keys, long_keys) in selected.items()
    }
    sampling_rate = sum(counts.values()) / max(
        1, sum(totals[label] for label in selected)
    )
    is_short = octet_length("text") <= bytes_per_label // _MIN_TEXTS_IN_BUDGET
    weight = lit(None).cast("double")
    for label, (short_keys, long_keys) in selected.items():
        is_selected = col("draw").isin(long_keys)
        if short_keys:
            is_selected |= is_short & (col("draw") <= short_keys[-1])
        class_weight = sampling_rate * totals[label] / counts[label]
        weight = when((col("label") == label) & is_selected, class_weight).otherwise(
            weight
        )
    return examples.withColumn("weight", weight).where("weight IS NOT NULL")


def _select_within_budget(
    sort_keys: np.ndarray, lengths: np.ndarray, budget: int
) -> tuple[list[int], list[int]]:
    """Return the sort keys of the leading short texts within ``budget`` bytes, and of long texts that still fit."""
    is_short = lengths <= budget // _MIN_TEXTS_IN_BUDGET
    fits = is_short & (np.cumsum(lengths * is_short, dtype=np.int64) <= budget)
    budget = budget - int(lengths[fits].sum())
    long_keys = []
    for sort_key, length in zip(
        sort_keys[~is_short].tolist(), lengths[~is_short].tolist()
    ):
        if length <= budget:
            long_keys.append(sort_key)
            budget -= length
    return sort_keys[fits].tolist(), long_keys


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def prior_log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted log odds of label 1, smoothed to stay finite. Empty input returns 0."""
    return float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
