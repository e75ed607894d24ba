"""Toxicity classification using non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation provides positive (toxic) labels but no negative (clean) ones. Given the class *prior*, the fraction of
toxic texts in the corpus, the negative-class risk is the risk on unlabelled texts minus the prior times that on
positives. An estimate below zero indicates overfitting, so training then switches to gradient ascent on that term.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.learning import (
    NUM_BUCKETS,
    Features,
    SparseRows,
    collect_examples,
    count_buckets,
    sample,
    sigmoid,
)
from skyhazard.llm.texts import HashedWords, map_texts

# Word prefixes of these lengths are also features, so that inflected forms of a word share weights.
STEM_LENGTHS = (4, 5, 7)
# Feature selection threshold: the minimum G statistic for a feature's association with the toxic examples.
MIN_G_STATISTIC = 12.0

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with a bias and one weight per feature bucket."""

    bias: float
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Return a score in [0, 1], where higher means more likely to be toxic."""
        buckets, values = toxicity_features(text)
        return float(sigmoid(self.bias + float(self.weights[buckets] @ values)))


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 2000,
    max_unlabelled: int = 6000,
    l2_penalty: float = 1e-5,
) -> ToxicityModel:
    """Fit on samples of at most ``max_confirmed`` toxic ``doc_id``s and ``max_unlabelled`` ids from all ``docs``.

    Null ids and ids with no matching document are ignored, and duplicate ids or texts count once. If there are no
    confirmed texts, or the prior is 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    ids = docs.select("doc_id").dropna().distinct()
    positive = sample(
        ids.join(confirmed.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_confirmed,
    )
    unlabelled = sample(ids, max_unlabelled)
    training_ids = positive.withColumn("target", F.lit(1)).union(
        unlabelled.withColumn("target", F.lit(0))
    )
    examples, targets = collect_examples(docs, training_ids, toxicity_features)
    return train(examples, targets == 1, prior, l2_penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Each row is scored independently on its full text. Null or empty texts are scored from the bias alone.
    """
    scored = docs.withColumn("score", map_texts(docs["text"], model.score, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_features(text: bytes) -> Features:
    """Extract hashed word and prefix features. Values grow with term frequency, nearing 1 at one word in 150."""
    words = HashedWords(text)
    word_hashes = words.hashes()
    buckets, counts = count_buckets(
        word_hashes, *(words.hashes(length) + length for length in STEM_LENGTHS)
    )
    return buckets, np.tanh(300 * counts / (len(word_hashes) + 100), dtype=np.float32)


def train(
    examples: SparseRows, is_positive: np.ndarray, prior: float, l2_penalty: float
) -> ToxicityModel:
    """Minimise the nnPU risk with Adam. Weights are kept non-negative so benign padding cannot offset toxic words."""
    log_odds = np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
    if not 0 < prior < 1 or is_positive.all() or not is_positive.any():
        return ToxicityModel(log_odds, np.zeros(NUM_BUCKETS, np.float32))
    examples = examples.only(_g_statistics(examples, is_positive) >= MIN_G_STATISTIC)
    params = np.append(np.zeros(len(examples.buckets)), log_odds)
    avg_grad = np.zeros_like(params)
    avg_sq_grad = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        margin_grads = risk_gradients(
            examples.times(params[:-1]) + params[-1], is_positive, prior
        )
        gradient = np.append(
            examples.transposed_times(margin_grads) + l2_penalty * params[:-1],
            margin_grads.sum(),
        )
        avg_grad = 0.9 * avg_grad + 0.1 * gradient
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * gradient**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return ToxicityModel(float(params[-1]), examples.by_bucket(params[:-1]))


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the training objective with respect to each example's margin, using sigmoid loss.

    The objective is the positive-class risk plus the estimated negative-class risk. When that estimate is
    below zero, the objective is the negated estimate instead.
    """
    scores = sigmoid(margins)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    sample_weights = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return sample_weights * scores * (1 - scores)


def _g_statistics(examples: SparseRows, is_positive: np.ndarray) -> np.ndarray:
    """Return each feature's one-sided G statistic for over-representation in positive versus unlabelled examples."""
    n_columns = len(examples.buckets)
    observed = np.bincount(
        examples.columns[is_positive.repeat(examples.lengths)], minlength=n_columns
    )
    unlabelled_counts = np.bincount(examples.columns, minlength=n_columns) - observed
    expected = (unlabelled_counts + 1) * is_positive.sum() / (~is_positive).sum()
    observed = np.maximum(observed, expected)
    return 2 * (observed * np.log(observed / expected) - observed + expected)
