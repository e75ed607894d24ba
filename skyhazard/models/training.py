"""Shared training utilities: exact holdout splits, model fitting and metrics reporting."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.session import run_concurrently
from skyhazard.sources.tables import write_table

logger = logging.getLogger(__name__)

_HISTOGRAM_BITS = 14


def in_top_fraction(df: DataFrame, column: str, one_in: int) -> Column:
    """Return a predicate matching exactly the ``count // one_in`` highest values of a unique BIGINT column.

    To avoid a global sort, each pass builds a histogram of at most 16,385 buckets and narrows the search to the
    bucket containing the threshold. This usually takes two passes and never more than five.
    """
    value = F.col(column)
    total, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    remaining = total // one_in
    if remaining == 0:
        return F.lit(False)
    while True:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        buckets = df.filter(value.between(low, high)).groupBy(
            F.shiftright(value, shift)
        )
        histogram = buckets.agg(F.count(value), F.min(value), F.max(value)).collect()
        for _, count, low, high in sorted(histogram, reverse=True):
            if count == remaining:
                return value >= low
            if count > remaining:
                break
            remaining -= count
        if low == high:
            raise ValueError(f"{column} must be unique, but {low} occurs {count} times")


@dataclass(frozen=True)
class Classifier:
    """A logistic regression classifier that falls back to a probability of 0.5 if the training set was empty."""

    model: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_column: str,
        encoder: Transformer,
        l2_penalty: float = 4,
    ) -> "Classifier":
        """Fit a model that predicts the boolean ``label_column`` from the ``features`` produced by ``encoder``.

        ``l2_penalty`` is the L2 regularisation strength. It is divided by the number of examples, so it shrinks
        the weights of rare features and has less effect as the training set grows.
        """
        count = examples.count()
        if count == 0:
            return cls(None)
        regression = LogisticRegression(
            family="binomial",
            regParam=l2_penalty / count,
            standardization=False,
            tol=1e-4,
        )
        labelled = examples.withColumn("label", F.col(label_column).cast("double"))
        return cls(Pipeline(stages=[encoder, regression]).fit(labelled))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of the positive class."""
        if self.model is None:
            return df.withColumn("probability", F.lit(0.5))
        return self.model.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )

    def save(self, path: str) -> None:
        """Save the fitted model, if any, so it can be loaded with ``PipelineModel.load``."""
        if self.model is not None:
            self.model.save(path)


def fit_clusters(
    points: DataFrame, k: int, restarts: int = 1, **kmeans_params: object
) -> KMeansModel | None:
    """Return the lowest-cost k-means fit on ``features``, or None if there are fewer than two distinct points."""
    feature_hash = F.xxhash64(vector_to_array("features"))
    if not points.agg(F.min(feature_hash) < F.max(feature_hash)).first()[0]:
        return None
    # The default block solver can fail when there are fewer distinct points than clusters.
    fit_tasks = (
        partial(KMeans(k=k, seed=seed, solver="row", **kmeans_params).fit, points)
        for seed in range(restarts)
    )
    return min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def evaluate_classifier(
    predictions: DataFrame, label_column: str
) -> dict[str, float | None]:
    """Return the holdout row count and ROC AUC. The AUC is None unless both classes are present."""
    row_count, positives = predictions.agg(
        F.count("*"), F.count_if(label_column)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    labelled = predictions.select(
        "probability", F.col(label_column).cast("double").alias("label")
    )
    return {
        "held_out_rows": row_count,
        "area_under_roc": (
            evaluator.evaluate(labelled) if 0 < positives < row_count else None
        ),
    }


def report_metrics(
    spark: SparkSession, metrics: dict[str, float | None], path: str
) -> None:
    """Log the metrics and write them as a single-row table."""
    logger.info("%s: %s", path, metrics)
    columns = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    write_table(spark.range(1, numPartitions=1).select(*columns), path)
