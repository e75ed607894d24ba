"""Document quality scoring using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector maps hashed text features to a score ``s``, and increasing thresholds split the scores into
grades: the probability of grade ``k`` or higher is ``sigmoid(s - threshold[k])``. Grade probabilities are therefore
always consistent, and one model supports any quality cutoff.
"""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.learning import (
    Features,
    SparseRows,
    collect_examples,
    count_buckets,
    minimise,
    sample,
    sigmoid,
)
from skyhazard.llm.texts import hash_bytes, hash_ngrams, map_texts

# Character shape of each byte: "A" for uppercase, "a" for lowercase or non-ASCII, "0" for a digit.
_CHAR_SHAPES = re.sub(
    rb"\d",
    b"0",
    re.sub(rb"[a-z\x80-\xff]", b"a", re.sub(rb"[A-Z]", b"A", bytes(range(256)))),
)
_SHAPE_HASHES = hash_bytes([b"shape %c" % shape for shape in _CHAR_SHAPES])
_REPEAT_HASH = hash_bytes([b"same word again"])


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model: ascending grades, the thresholds between them, and one weight per feature bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def chances(self, text: bytes) -> np.ndarray:
        """Return the predicted probability of each grade."""
        buckets, values = quality_features(text)
        tail_probs = sigmoid(float(self.weights[buckets] @ values) - self.thresholds)
        return -np.diff(np.concatenate([[1], tail_probs, [0]]))

    def judge(self, text: Column, min_grade: float) -> Column:
        """Predict a text's ``expected_grade`` and ``tail_probability`` (the probability of ``min_grade`` or higher)."""
        result_type = "struct<expected_grade: double, tail_probability: double>"
        if not len(self.grades):
            return F.lit(None).cast(result_type)

        def score_text(text_bytes: bytes) -> tuple[float, float]:
            probs = self.chances(text_bytes)
            return probs @ self.grades, min(probs[self.grades >= min_grade].sum(), 1.0)

        return map_texts(text, score_text, result_type)


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 8000, penalty: float = 1e-4
) -> QualityModel:
    """Fit a model on a sample of at most ``max_examples`` ``(doc_id, grade)`` ratings, with an L2 ``penalty``.

    Grades can be any numbers; higher is better. Ratings with a null or no matching document are ignored.
    Identical ratings are deduplicated, while different ratings of the same document all count.
    """
    labels = (
        ratings.select("doc_id", F.col("grade").cast("double").alias("target"))
        .dropna()
        .distinct()
    )
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    examples, targets = collect_examples(
        docs, sample(labels, max_examples), quality_features
    )
    grades, levels = np.unique(targets, return_inverse=True)
    n_thresholds = max(len(grades) - 1, 0)
    params = np.zeros(n_thresholds + len(examples.buckets))
    if n_thresholds:
        params = minimise(
            lambda x: ordinal_loss(x, examples, levels, penalty), params, steps=60
        )
    return QualityModel(
        grades,
        _decode_thresholds(params[:n_thresholds]),
        examples.by_bucket(params[n_thresholds:]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``.

    A row is kept if its tail probability is at least ``min_probability``. Scores depend only on the row's full text,
    with null treated as empty. A model trained on a single grade always predicts that grade. A model trained on no
    ratings returns null scores and keeps every row.
    """
    prediction = model.judge(docs["text"], min_grade)
    scores = {name: prediction[name] for name in ("expected_grade", "tail_probability")}
    return docs.withColumns(
        {**scores, "kept": _meets_quality_threshold(prediction, min_probability)}
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all input columns unchanged."""
    return docs.filter(
        _meets_quality_threshold(model.judge(docs["text"], min_grade), min_probability)
    )


def quality_features(text: bytes) -> Features:
    """Hash words, character shape transitions and adjacent repeats into features weighted by sqrt(rate per word)."""
    word_hashes = hash_bytes(text.lower().split())
    shape_hashes = _SHAPE_HASHES[np.frombuffer(b" %b " % text, np.uint8)]
    transitions = hash_ngrams(shape_hashes, 2)[shape_hashes[1:] != shape_hashes[:-1]]
    repeats = _REPEAT_HASH.repeat(np.count_nonzero(word_hashes[1:] == word_hashes[:-1]))
    buckets, counts = count_buckets(word_hashes, transitions, repeats)
    return buckets, np.sqrt(
        counts / max(len(word_hashes), len(transitions) / 4, 1), dtype=np.float32
    )


def ordinal_loss(
    params: np.ndarray, examples: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised mean negative log-likelihood and its gradient.

    ``params`` holds the first threshold, the log gaps between consecutive thresholds (which keeps them ordered),
    and then the weights. ``levels`` holds each example's zero-based grade index.
    """
    spacing, weights = np.split(params, [len(params) - len(examples.buckets)])
    bounds = np.concatenate([[-np.inf], _decode_thresholds(spacing), [np.inf]])
    scores = examples.times(weights)
    p_at_least = sigmoid(scores - bounds[levels])
    p_above = sigmoid(scores - bounds[levels + 1])
    likelihood = np.maximum(p_at_least - p_above, 1e-300)
    grad_lower = p_at_least * (1 - p_at_least) / likelihood / len(levels)
    grad_upper = -p_above * (1 - p_above) / likelihood / len(levels)

    grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
        levels + 1, grad_upper, len(bounds)
    )
    grad_spacing = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(spacing[1:])]
    )
    grad_weights = penalty * weights - examples.transposed_times(
        grad_lower + grad_upper
    )
    return penalty / 2 * weights @ weights - np.log(likelihood).mean(), np.concatenate(
        [grad_spacing, grad_weights]
    )


def _decode_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def _meets_quality_threshold(prediction: Column, min_probability: float) -> Column:
    return F.coalesce(prediction["tail_probability"] >= min_probability, F.lit(True))
