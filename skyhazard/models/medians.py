"""A regression model that predicts the median target value of each feature bin.

The feeds contain extreme outliers, which distort a least-squares fit but barely affect a median. Fitting is a
single aggregation, and the model is a small, human-readable lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.numbers import clamp, is_finite
from skyhazard.schemas import DOUBLE, LONG, make_schema
from skyhazard.sources.tables import write_table

_MAX_BINS = 500_000
_PERCENTILE_ACCURACY = 200


@dataclass(frozen=True)
class Bins:
    """Equal-width bins for a column. Out-of-range values are clamped; null and non-finite values get their own bin."""

    column: str
    low: float
    high: float
    width: float

    @property
    def name(self) -> str:
        """Name of the bin index column in the saved model."""
        return f"{self.column}_by_{self.width:g}".replace(".", "_")

    @property
    def count(self) -> int:
        """Upper bound on the number of bins."""
        return ceil((self.high - self.low) / self.width) + 2

    @property
    def index(self) -> Column:
        """Zero-based bin index, or -1 if the value is null or non-finite."""
        bin_index = F.floor(
            (clamp(F.col(self.column), self.low, self.high) - self.low) / self.width
        )
        return F.when(is_finite(self.column), bin_index).otherwise(-1)


@dataclass(frozen=True)
class MedianModel:
    """A rollup of medians over binned features. Predictions use the most granular level with enough examples."""

    features: Sequence[Bins]
    medians: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        target: Column,
        features: Sequence[Bins],
        path: str,
        min_examples: int = 20,
    ) -> "MedianModel":
        """Compute the median of ``target`` per bin and save the model as a table.

        The examples are scanned once, at the most granular level. Each coarser bin uses the weighted median of
        the medians of its most granular bins.
        """
        if prod(bins.count for bins in features) > _MAX_BINS:
            raise ValueError(
                f"the model is broadcast, so it may have at most {_MAX_BINS} bins"
            )
        bin_columns = [bins.name for bins in features]
        medians = (
            examples.select(
                *(bins.index.alias(bins.name) for bins in features),
                target.alias("target"),
            )
            .filter(is_finite("target"))
            .groupBy(*bin_columns)
            .agg(
                F.count("*").alias("weight"),
                F.percentile_approx("target", 0.5, _PERCENTILE_ACCURACY).alias(
                    "finest"
                ),
            )
            .rollup(*bin_columns)
            .agg(
                F.sum("weight").alias("examples"),
                F.percentile("finest", 0.5, F.col("weight")).alias("median"),
            )
            .filter(F.col("examples") >= min_examples)
        )
        write_table(medians, path)
        return cls.load(examples.sparkSession, features, path)

    @classmethod
    def load(
        cls, spark: SparkSession, features: Sequence[Bins], path: str
    ) -> "MedianModel":
        """Load a model saved by ``fit``. ``features`` must match those used for fitting."""
        schema = make_schema(
            **{bins.name: LONG for bins in features}, examples=LONG, median=DOUBLE
        )
        return cls(features, spark.read.schema(schema).parquet(path))

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as ``output_column``; null if there were too few examples even for a global median."""
        depths = range(len(self.features), 0, -1)
        lookup = F.broadcast(
            self.medians.select(self._bin_number(depths[0]).alias("_bin"), "median")
        )
        scored = df.withColumns({bins.name: bins.index for bins in self.features})
        for depth in depths:
            level_lookup = lookup.toDF("_bin", f"_median_{depth}")
            scored = scored.join(
                level_lookup, self._bin_number(depth) == F.col("_bin"), "left"
            ).drop("_bin")
        global_median = (
            self.medians.filter(F.isnull(self.features[0].name))
            .select("median")
            .scalar()
        )
        return scored.select(
            *df.columns,
            F.coalesce(*(f"_median_{depth}" for depth in depths), global_median).alias(
                output_column
            ),
        )

    def _bin_number(self, depth: int) -> Column:
        """Encode the first ``depth`` bin indices as a mixed-radix join key. A 0 digit marks a rolled-up feature."""
        join_key, stride = F.lit(0), 1
        for bins in self.features[:depth]:
            join_key += F.zeroifnull(F.col(bins.name) + 2) * stride
            stride *= bins.count + 1
        return join_key
