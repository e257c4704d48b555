"""A quality classifier: a linear support vector machine on naive Bayes features (NBSVM).

Features are binary indicators of word n-grams and word shape n-grams. Shapes capture all-caps
text, markup and repeated words in any language. Each indicator is scaled by its log-count ratio
between good and bad texts (Wang and Manning, 2012). The hinge loss is minimized by dual
coordinate descent (Hsieh et al., 2008), and Platt scaling converts margins to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trug.llm.arrays import (
    hash_combine,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    pair_counts,
)
from trug.llm.examples import SampleBound, labelled_examples
from trug.llm.logistic import fit_logistic, sigmoid
from trug.llm.words import TokenizedTexts, window_hashes
from trug.llm.workers import Columns, with_text_columns
from trug.sources.scratch import scratch_scope

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4)

# Hash buckets per feature family. Word n-grams use the first range and shape n-grams the second.
FAMILY_WIDTH = 1 << 20

_MAX_EPOCHS = 50
_TOLERANCE = 0.01

# Inclusive upper bounds, in characters, of the length buckets used in word shapes.
_LENGTH_CLASSES = (3, 16)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model whose weights incorporate the log-count ratios and the calibration slope."""

    weights: np.ndarray
    bias: float

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleBound = SampleBound(),
        cost: float = 1.0,
    ) -> QualityClassifier:
        """Train on ``(doc_id, label)``, where 1 means good, using a sample capped by ``limits``.

        ``cost`` is the SVM's C parameter, trading margin violations against weight magnitude. If
        only one class is present, every text is scored with the smoothed class prior, or 0.5 if
        there are no labels.
        """
        examples = with_text_columns(
            labelled_examples(docs, labels, limits),
            lambda texts: {"features": list_array(*ngram_indicators(texts))},
            "features ARRAY<INT>",
        )
        table = examples.select("rank", "label", "features").toArrow()
        features, lengths = flatten_lists(table["features"])
        offsets = lengths_to_offsets(lengths)
        order = np.argsort(table["rank"].to_numpy())
        indicators = [features[offsets[row] : offsets[row + 1]] for row in order]
        is_good = table["label"].to_numpy()[order] == 1
        if is_good.all() or not is_good.any():
            odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
            return cls(np.zeros(2 * FAMILY_WIDTH, np.float32), float(np.log(odds)))

        ratios = log_count_ratios(indicators, is_good, 2 * FAMILY_WIDTH)
        vectors = [(row, ratios[row] * _unit_scales(row)) for row in indicators]
        weights, bias = fit_hinge(vectors, np.where(is_good, 1, -1), len(ratios), cost)
        margins = np.array([weights[row] @ values + bias for row, values in vectors])
        slope, intercept = _fit_sigmoid(margins, is_good)
        return cls(
            (slope * weights * ratios).astype(np.float32), slope * bias + intercept
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each full ``text`` is good.

        Rows are scored independently. A null or empty text has no features, so its score depends
        only on the bias.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            return {output_col: broadcast_model.value.probabilities(texts)}

        return with_text_columns(docs, score_batch, f"`{output_col}` DOUBLE")

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features, lengths = ngram_indicators(texts)
        rows = np.split(features, np.cumsum(lengths)[:-1])
        margins = [
            np.sum(self.weights[row] * _unit_scales(row), dtype=float) for row in rows
        ]
        return sigmoid(np.array(margins) + self.bias)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices (flattened) and the count per text."""
    words = TokenizedTexts.split(texts)
    rows, features = [], []
    families = (words.hashes, WORD_NGRAMS), (_word_shape_hashes(words), SHAPE_NGRAMS)
    for family, (symbols, sizes) in enumerate(families):
        for size in sizes:
            starts = words.window_starts(size)
            hashes = window_hashes(symbols, size)[starts]
            rows.append(words.rows[starts])
            features.append(family * FAMILY_WIDTH + (hashes & FAMILY_WIDTH - 1))
    rows, features, _ = pair_counts(np.concatenate(rows), np.concatenate(features))
    return features.astype(np.int32), np.bincount(rows, minlength=len(texts))


def log_count_ratios(
    indicators: list[np.ndarray], is_good: np.ndarray, width: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed document frequency in good vs. bad texts."""
    counts = np.zeros((2, width))
    for features, label in zip(indicators, is_good.astype(int)):
        counts[label, features] += 1
    class_sizes = np.bincount(is_good, minlength=2)[:, None]
    # Smoothing in proportion to class size gives unseen features a log ratio of zero.
    bad_freq, good_freq = counts / class_sizes + 2 / len(is_good)
    return np.log(good_freq / bad_freq).astype(np.float32)


def fit_hinge(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    width: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimize ``(|w|^2 + b^2) / 2 + cost * sum(max(0, 1 - sign * (w @ x + b)))`` via its dual.

    Each step solves for one example's dual variable in closed form, clips it to ``[0, cost]`` and
    updates the weights accordingly. Each sparse vector is a pair of feature indices and values.
    """
    weights, bias = np.zeros(width), 0.0
    alphas = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            (features, values), sign = vectors[i], signs[i]
            gradient = sign * (weights[features] @ values + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := new_alpha - alphas[i]:
                alphas[i] = new_alpha
                weights[features] += step * sign * values
                bias += step * sign
                max_update = max(max_update, abs(step) * hessian_diag[i])
        if max_update < _TOLERANCE:
            break
    return weights, float(bias)


def _word_shape_hashes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's case, length bucket, last character class and consecutive-repeat flag."""
    vocabulary = words.vocabulary
    shapes = np.searchsorted(_LENGTH_CLASSES, pc.utf8_length(vocabulary).to_numpy())
    for has_case in pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title:
        shapes = 2 * shapes + has_case(vocabulary).to_numpy(zero_copy_only=False)
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
    char_classes = [
        _character_class(character) for character in last_chars.dictionary.to_pylist()
    ]
    shapes = hash_combine(
        shapes, np.array(char_classes, np.int64)[last_chars.indices.to_numpy()]
    )
    return hash_combine(shapes[words.codes], words.echoes)


def _character_class(character: str) -> int:
    return ord(
        "a" if character.isalpha() else "0" if character.isdigit() else character
    )


def _unit_scales(features: np.ndarray) -> np.ndarray:
    """Return the scale factors that L2-normalize a text's indicators within each feature family."""
    families = features // FAMILY_WIDTH
    return (1 / np.sqrt(np.bincount(families).clip(1), dtype=np.float32))[families]


def _fit_sigmoid(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    rows = np.arange(len(margins))
    slope, intercept = fit_logistic(
        rows, np.zeros_like(rows), margins, targets, width=1
    )
    return float(slope[0]), intercept
