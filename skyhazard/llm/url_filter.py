"""URL filtering with rules and logistic regression on hashed character n-grams, using only built-in expressions.

Explicit allow and block rules take precedence. The model generalises from a small table of labelled URLs to all
others, including unseen hosts whose names resemble those in the training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.learning import minimise, sample
from skyhazard.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path prefix, e.g. ``example.org/news/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with a bias and one weight per n-gram hash bucket."""

    bias: float
    weights: tuple[float, ...]

    def margin(self, buckets: Column) -> Column:
        """Return the log-odds that a URL with these n-gram buckets should be blocked."""
        # Spark constant-folds this into one array, which is much faster than creating a literal per weight.
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return self.bias + total * _feature_value(buckets)


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 5000,
    n_buckets: int = 2**14,
    l2_penalty: float = 1e-4,
    steps: int = 15,
) -> UrlModel:
    """Fit on a sample of at most ``max_examples`` distinct ``(url, blocked)`` rows, with L2 regularisation.

    Each step computes the loss and gradient in one aggregation. Classes are weighted equally to handle imbalance.
    Rows containing nulls are ignored, and a model trained on no examples blocks nothing.
    """
    sampled = sample(
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct(),
        max_examples,
    )
    features = _ngram_buckets(F.col("host"), F.col("path"), n_buckets)
    examples = materialize(
        sampled.withColumns(split_url(F.col("url"))).select(
            "blocked", features.alias("buckets")
        )
    )
    n_blocked, n_allowed = examples.agg(
        F.count_if("blocked"), F.count_if(~F.col("blocked"))
    ).first()
    sign = F.when(F.col("blocked"), 1.0).otherwise(-1.0)
    class_weight = F.when(F.col("blocked"), 0.5 / max(n_blocked, 1)).otherwise(
        0.5 / max(n_allowed, 1)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scored = examples.withColumn(
            "right",
            _sigmoid(sign * _model_from_params(params).margin(F.col("buckets"))),
        )
        # Treat the bias as an extra bucket that occurs exactly once in every example.
        terms = scored.select(
            (-class_weight * F.log(F.greatest("right", F.lit(1e-300)))).alias("loss"),
            (class_weight * sign * (F.col("right") - 1)).alias("slope"),
            _feature_value(F.col("buckets")).alias("value"),
            F.explode(F.array_append("buckets", n_buckets)).alias("bucket"),
        )
        value = F.when(F.col("bucket") == n_buckets, 1.0).otherwise(F.col("value"))
        weights = np.append(params[:-1], 0)
        loss = l2_penalty / 2 * weights @ weights
        gradient = l2_penalty * weights
        bucket_totals = terms.groupBy("bucket").agg(
            F.sum(F.col("slope") * value), F.sum("loss")
        )
        for bucket, bucket_gradient, bucket_loss in bucket_totals.collect():
            gradient[bucket] += bucket_gradient
            loss += bucket_loss if bucket == n_buckets else 0
        return loss, gradient

    return _model_from_params(minimise(objective, np.zeros(n_buckets + 1), steps))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule determines the verdict, with block taking precedence over allow on ties. If no rule
    matches, ``rule`` is null and the URL is blocked when the model's probability exceeds ``threshold``. Null or
    malformed URLs are treated as having an empty host and path. Rows are classified independently, without a shuffle.
    """
    host, path, probability, rule = (
        F.col(name) for name in ("host", "path", "block_probability", "rule")
    )
    ranked_rules = sorted(rules, key=lambda r: (-len(r.name), r.verdict != BLOCK))
    rule_matches = [
        F.when(r.fits(host, path), F.array(F.lit(r.name), F.lit(r.verdict)))
        for r in ranked_rules
    ]
    model_verdict = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    # Reuse the output column names for intermediate values to avoid overwriting other input columns.
    return (
        pages.withColumns(split_url(pages["url"]))
        .withColumn("block_probability", _ngram_buckets(host, path, len(model.weights)))
        .withColumn("block_probability", _sigmoid(model.margin(probability)))
        .withColumn(
            "rule", F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
        )
        .withColumns({"rule": rule[0], "verdict": F.coalesce(rule[1], model_verdict)})
    )


def _ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    def hash_component(component: str, text: Column) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
                for n in NGRAM_LENGTHS
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(component), ngram), F.lit(n_buckets)),
        )

    return F.concat(
        hash_component("host", host),
        hash_component("path", F.translate(path, ascii_uppercase, ascii_lowercase)),
    )


def _feature_value(buckets: Column) -> Column:
    """Return the value of each n-gram, scaled so that long and short URLs have roughly the same L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _model_from_params(params: np.ndarray) -> UrlModel:
    return UrlModel(float(params[-1]), tuple(params[:-1].tolist()))
