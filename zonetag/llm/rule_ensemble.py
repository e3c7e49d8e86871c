"""Quality classifier built from a few interpretable rules (RuleFit; Friedman and Popescu, 2008).

Boosted trees are trained on text statistics, and the path to each node becomes a candidate rule.
A lasso logistic regression shrinks most rule weights to zero. The remaining rules are compiled into
one column expression, so both the statistics and the score are computed in Spark without Python UDFs.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    exp,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    when,
)

from zonetag.llm.examples import sample_examples, prior_log_odds, sigmoid
from zonetag.llm.frames import sanitize_text, unused_column_name

# SQL templates over the struct of parsed text that ``with_statistics`` builds first.
STATISTICS = {
    "words": "size({t}.words)",
    "chars_per_word": "{t}.chars / greatest(size({t}.words), 1)",
    "words_per_line": "size({t}.words) / greatest(size({t}.lines), 1)",
    # Counted per 100-word window, because any sufficiently long text repeats most of its words.
    "repeated_word_share": (
        "aggregate(sequence(1, size({t}.words) + 1, 100), size({t}.words),"
        " (rest, first) -> rest - size(array_distinct(slice({t}.words, first, 100))))"
        " / greatest(size({t}.words), 1)"
    ),
    "repeated_line_share": "1 - greatest(size(array_distinct({t}.lines)), 1) / greatest(size({t}.lines), 1)",
    "doubled_word_share": (
        "size(filter({t}.words, (word, no) -> word = get({t}.words, no + 1))) / greatest(size({t}.words), 1)"
    ),
    "upper_case_share": r"length(regexp_replace({t}.marks, r'\P{{Lu}}+', '')) / greatest({t}.chars, 1)",
    "digit_share": r"length(regexp_replace({t}.marks, r'\P{{N}}+', '')) / greatest({t}.chars, 1)",
    "symbols_per_word": "length(regexp_replace({t}.marks, '[^#*$%&|<>]+', '')) / greatest(size({t}.words), 1)",
    "shouts_per_word": "length(regexp_replace({t}.marks, '[^!?]+', '')) / greatest(size({t}.words), 1)",
    "stops_per_word": "length(regexp_replace({t}.marks, '[^.,;:]+', '')) / greatest(size({t}.words), 1)",
}

_NUM_TREES = 60
_MAX_DEPTH = 3
_FEATURES_PER_SPLIT = 5
_MIN_SAMPLES_PER_LEAF = 3
_SHRINKAGE = 0.1
_MAX_SWEEPS = 200
_FULL_SWEEP_INTERVAL = 10
_CONVERGENCE_TOLERANCE = 1e-3


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        values = statistics[self.statistic]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``bias`` plus the weights of the matching ``rules``."""

    bias: float
    rules: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        l1_penalty: float = 0.5,
        max_rows: int = 20_000,
        max_bytes: int = 96 << 20,
    ) -> RuleEnsemble:
        """Train on a sample of the texts labeled 0 or 1, capped at ``max_rows`` and ``max_bytes``.

        Only their statistics are collected to the driver. ``l1_penalty`` is scaled by each rule's length and
        is relative to the summed log loss. Unless both classes are represented, the model has no rules
        and always predicts the smoothed positive rate, which is 0.5 for an empty sample.
        """
        examples = with_statistics(
            sample_examples(documents, labels, max_rows, max_bytes), "statistics"
        )
        sample = (
            examples.select("draw", "label", "weight", "statistics.*")
            .toArrow()
            .sort_by("draw")
        )
        y = sample["label"].to_numpy()
        sample_weights = sample["weight"].to_numpy()
        statistics = {name: sample[name].to_numpy() for name in STATISTICS}
        if len(np.unique(y)) < 2:
            return cls(prior_log_odds(y, sample_weights), {})

        # Deduplicate rules that match the same examples, keeping the shortest.
        longest_first = sorted(
            set(_generate_candidate_rules(statistics, y)),
            key=lambda rule: (-len(rule), rule),
        )
        rules = list(
            {
                np.packbits(_evaluate_rule(rule, statistics)).tobytes(): rule
                for rule in longest_first
            }.values()
        )
        rules.sort(key=len)
        rows_by_rule = [
            np.flatnonzero(_evaluate_rule(rule, statistics)).astype(np.int32)
            for rule in rules
        ]
        bias, weights = _fit_lasso_logistic(
            rows_by_rule, [l1_penalty * len(rule) for rule in rules], y, sample_weights
        )
        return cls(
            bias, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def column(self, statistics: Column) -> Column:
        """Build the score expression over the struct added by ``with_statistics``."""
        terms = (
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        )
        return 1 / (1 + exp(-_balanced_sum([lit(self.bias), *terms])))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, a value from 0 to 1 computed on the full ``text``.

        Null or empty texts are scored on all-zero statistics. All rows and other columns are preserved.
        """
        stats_col = unused_column_name(documents)
        return (
            with_statistics(documents, stats_col)
            .withColumn("score", self.column(col(stats_col)))
            .drop(stats_col)
        )

    def __str__(self) -> str:
        by_weight = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        ]
        return "\n".join([f"{self.bias:+.3f} always", *lines])


def with_statistics(documents: DataFrame, output_col: str) -> DataFrame:
    """Add the ``STATISTICS`` of each ``text`` as a struct of doubles."""

    def evaluate_once(df: DataFrame, value: Column) -> DataFrame:
        # Catalyst inlines a projected expression at every reference, but never inlines generator output.
        return df.withColumn(output_col, explode(array(value)))

    text = col(output_col)
    parsed = struct(
        length(text).alias("chars"),
        array_remove(split(text, r"\s"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        regexp_replace(text, r"[\p{Ll}\s]+", "").alias("marks"),
    )
    values = (
        expr(f"double({sql.format(t=output_col)})").alias(key)
        for key, sql in STATISTICS.items()
    )
    return evaluate_once(
        evaluate_once(evaluate_once(documents, sanitize_text()), parsed),
        struct(*values),
    )


def _evaluate_rule(
    rule: Rule, statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return functools.reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray], y: np.ndarray
) -> Iterator[Rule]:
    """Fit boosted regression trees on random 50% subsamples and yield the path to every node."""
    rng = np.random.default_rng(0)
    residuals = y - y.mean()

    def grow_tree(path: Rule, rows: np.ndarray) -> Iterator[Rule]:
        names = rng.choice(
            list(statistics), _FEATURES_PER_SPLIT, replace=False
        ).tolist()
        splits = [
            (*_best_split(statistics[name][rows], residuals[rows]), name)
            for name in names
            if len(path) < _MAX_DEPTH
        ]
        gain, threshold, name = max(splits, default=(0, 0, ""))
        if gain < 1e-9:
            if path:
                residuals[_evaluate_rule(path, statistics)] -= (
                    _SHRINKAGE * residuals[rows].mean()
                )
            return
        for is_above in (False, True):
            condition = Condition(name, is_above, threshold)
            yield tuple(sorted((*path, condition)))
            yield from grow_tree(
                (*path, condition), rows[condition.holds(statistics)[rows]]
            )

    for _ in range(_NUM_TREES):
        yield from grow_tree((), np.flatnonzero(rng.random(len(y)) < 0.5))


def _best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's squared-error reduction and its threshold, midway between adjacent values."""
    order = np.argsort(values, kind="stable")
    values, num_left = values[order], np.arange(1, len(values))
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(num_left, len(values) - num_left) >= _MIN_SAMPLES_PER_LEAF
    )
    if not is_valid.any():
        return 0.0, 0.0
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    gains = (
        is_valid
        * np.square(left_sums)
        * len(values)
        / (num_left * (len(values) - num_left))
    )
    best = gains.argmax()
    return float(gains[best]), float((values[best] + values[best + 1]) / 2)


def _fit_lasso_logistic(
    rows_by_rule: list[np.ndarray],
    penalties: list[float],
    y: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, list[float]]:
    """Fit the bias and rule weights by coordinate descent with clipped Newton steps."""
    rows_by_rule = [np.arange(len(y)), *rows_by_rule]
    penalties = [0.0, *penalties]
    weights = np.zeros(len(rows_by_rule))
    margins = np.zeros(len(y))
    probs = sigmoid(margins)
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_INTERVAL == 0
        max_step = 0.0
        for i in range(len(rows_by_rule)) if is_full_sweep else np.flatnonzero(weights):
            rows = rows_by_rule[i]
            row_probs = probs[rows]
            row_weights = sample_weights[rows]
            hessian = row_weights @ (row_probs * (1 - row_probs)) + 1e-9
            unpenalized = weights[i] - row_weights @ (row_probs - y[rows]) / hessian
            soft_thresholded = np.sign(unpenalized) * max(
                abs(unpenalized) - penalties[i] / hessian, 0
            )
            if step := np.clip(soft_thresholded - weights[i], -1, 1):
                weights[i] += step
                margins[rows] += step
                probs[rows] = sigmoid(margins[rows])
                max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < _CONVERGENCE_TOLERANCE:
            break
    return float(weights[0]), weights[1:].tolist()
