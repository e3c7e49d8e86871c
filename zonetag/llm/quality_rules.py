"""First-pass quality filter: count-based heuristics, then a threshold on a calibrated n-gram model.

The model is a logistic regression on the relative frequencies of hashed character 1- to 3-grams and
word 1- and 2-grams. Its margins are converted to probabilities by Platt scaling on held-out examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zonetag.kernels.lists import to_struct_array
from zonetag.llm.batches import iter_texts
from zonetag.llm.examples import sample_examples, prior_log_odds, sigmoid
from zonetag.llm.frames import with_text_metrics

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_HASH_BITS = 18
_MAX_CHAR_NGRAM = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS = 5
_LEARNING_RATE = 1.0
_INITIAL_ACCUMULATOR = 1e-3
_CALIBRATION_STRIDE = 5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Thresholds:
    least_words: int = 10
    most_repeat_percent: int = 20
    least_probability: float = 0.5


@dataclass(frozen=True)
class NgramQuality:
    """Linear model on hashed n-grams; ``slope`` and ``intercept`` map its margin to log odds of good quality."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 4000,
        max_bytes: int = 12 << 20,
    ) -> NgramQuality:
        """Train on a sample of the texts labeled 0 or 1, capped at ``max_rows`` and ``max_bytes``.

        One in five examples of each class is held out for calibration. Unless both classes are represented,
        the model always predicts the smoothed positive rate, which is 0.5 for an empty sample.
        """
        sample = (
            sample_examples(documents, labels, max_rows, max_bytes)
            .toArrow()
            .sort_by("draw")
        )
        y = sample["label"].to_numpy()
        sample_weights = sample["weight"].to_numpy()
        features = [_sparse_features(text) for text in iter_texts(sample["text"])]
        rank_in_class = np.where(y == 1, np.cumsum(y), np.cumsum(1 - y))
        is_holdout = rank_in_class % _CALIBRATION_STRIDE == 2
        if len(np.unique(y[is_holdout])) < 2:
            return cls(
                np.zeros(1 << _HASH_BITS, np.float32),
                0.0,
                prior_log_odds(y, sample_weights),
            )

        weights = _train(
            [features[row] for row in np.flatnonzero(~is_holdout)], y[~is_holdout]
        )
        margins = np.array(
            [weights[indices] @ frequencies for indices, frequencies in features],
            np.float64,
        )
        return cls(
            weights,
            *_platt_scaling(
                margins[is_holdout], y[is_holdout], sample_weights[is_holdout]
            ),
        )

    def judge(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Add ``COUNT_COLUMNS``, ``probability``, ``base_failed`` and ``kept``, computed on the full ``text``.

        A text fails the base rules if it has too few words or too many in repeated word n-grams. ``kept`` is
        true if it passes and its probability meets the threshold. Null or empty texts have all-zero counts
        and therefore fail. All rows and other columns are preserved; same-named columns are overwritten.
        """
        weights = self.weights
        slope = self.slope
        intercept = self.intercept

        def compute_metrics(texts: pa.Array) -> pa.Array:
            counts = np.zeros((len(COUNT_COLUMNS), len(texts)), np.int64)
            margins = np.zeros(len(texts))
            for row, text in enumerate(iter_texts(texts)):
                words = text.encode().split()
                counts[:, row] = base_counts(text, words)
                margins[row] = sum(
                    weights.take(indices).sum(dtype=float) / len(indices)
                    for indices in _hash_ngrams(text, words)
                )
            return to_struct_array(
                **dict(zip(COUNT_COLUMNS, counts)),
                probability=sigmoid(slope * margins + intercept),
            )

        schema = (
            ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
            + ", probability double"
        )
        base_failed = expr(
            f"n_words < {thresholds.least_words}"
            f" OR 100 * n_repeat_words > {thresholds.most_repeat_percent} * n_words"
        )
        is_kept = ~base_failed & (col("probability") >= thresholds.least_probability)
        return with_text_metrics(documents, compute_metrics, schema).withColumns(
            {"base_failed": base_failed, "kept": is_kept}
        )


def base_counts(text: str, words: list[bytes]) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for a text, given its words split on ASCII whitespace.

    Returns the number of words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, and words covered by a repeated n-gram of ``WINDOW_WORDS`` words.
    """
    data = text.encode()
    lines = list(filter(bytes.strip, data.split(b"\n")))
    num_whitespace = len(data) - sum(map(len, words))
    num_symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (
        len(words),
        len(text) - num_whitespace,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    num_words = len(words)
    if num_words <= WINDOW_WORDS:
        return 0
    # A word's id is its first position; a window's key packs its word ids as digits in base num_words.
    word_ids = np.fromiter(
        map({}.setdefault, words, range(num_words)), np.int64, num_words
    )
    window_keys, key_bound = word_ids, num_words
    for offset in range(1, WINDOW_WORDS):
        if key_bound * num_words >= 2**63:
            window_keys = np.unique(window_keys, return_inverse=True)[1]
            key_bound = num_words
        window_keys = window_keys[:-1] * num_words + word_ids[offset:]
        key_bound = key_bound * num_words
    order = np.argsort(window_keys)
    duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
    if not len(duplicates):
        return 0
    starts = np.sort(np.concatenate([order[duplicates], order[duplicates + 1]]))
    return int(np.minimum(np.diff(starts), WINDOW_WORDS).sum()) + WINDOW_WORDS


def _hash_ngrams(text: str, words: list[bytes]) -> list[np.ndarray]:
    """Hash a text's n-grams to feature indices, returning one array per n-gram type present."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_CHAR_NGRAM):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    word_hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
    # Subtracting hashes maps every doubled word to the same bigram feature, which the model can learn.
    ngram_hashes += [
        word_hashes,
        (word_hashes[:-1] - word_hashes[1:]) * _HASH_MULTIPLIER,
    ]
    return [hashes >> (32 - _HASH_BITS) for hashes in ngram_hashes if len(hashes)]


def _sparse_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature indices and their frequencies, which sum to 1 per n-gram type."""
    ngram_groups = _hash_ngrams(text, text.encode().split())
    sizes = np.array([len(group) for group in ngram_groups], np.int64)
    indices, inverse = np.unique(
        np.concatenate([np.zeros(0, np.uint32), *ngram_groups]), return_inverse=True
    )
    return indices, np.bincount(inverse, np.repeat(1 / sizes, sizes)).astype(np.float32)


def _train(features: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray) -> np.ndarray:
    """Minimize logistic loss with per-example AdaGrad. The bias is discarded, as calibration replaces it."""
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    accumulators = np.full_like(weights, _INITIAL_ACCUMULATOR)
    bias, bias_accumulator = 0.0, 1.0
    for _ in range(_EPOCHS):
        for (indices, frequencies), label in zip(features, y.tolist()):
            error = float(sigmoid(bias + weights[indices] @ frequencies)) - label
            gradients = error * frequencies
            accumulators[indices] += np.square(gradients)
            weights[indices] -= (
                _LEARNING_RATE * gradients / np.sqrt(accumulators[indices])
            )
            bias_accumulator += error**2
            bias -= _LEARNING_RATE * error / bias_accumulator**0.5
    return weights


def _platt_scaling(
    margins: np.ndarray, y: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the calibration slope and intercept, smoothing the 0/1 targets to keep the solution finite."""
    num_positive = y.sum()
    num_negative = len(y) - y.sum()
    targets = np.where(
        y == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs, params = np.stack([margins, np.ones_like(margins)]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, candidate @ inputs) - targets * (candidate @ inputs)
        )

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(params @ inputs)
        hessian = inputs * (sample_weights * probs * (1 - probs)) @ inputs.T
        step = np.linalg.lstsq(hessian, inputs @ (sample_weights * (probs - targets)))[
            0
        ]
        params = min((params - step / 4**exponent for exponent in range(8)), key=loss)
    return float(params[0]), float(params[1])
