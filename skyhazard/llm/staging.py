"""Staging tables on shared storage, and helpers for broadcast and skewed joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.sources.tables import write_table
from skyhazard.sources.workspace import resolve_output_dir

MAX_BROADCAST_BYTES = 32 * 2**20

# Upstream shuffle files are no longer needed once a table is written. Without this setting, Spark retains them
# until garbage collection happens to run.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Eagerly writes a DataFrame to a staging table and returns that table.
Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Create a staging directory for an operator's intermediate tables, and delete it on exit.

    Staged tables survive executor loss and support column pruning. Any result derived from them must be
    checkpointed before the context exits.
    """
    staging_dir = resolve_output_dir(spark)
    table_ids = count()
    path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())

    def stage(rows: DataFrame) -> DataFrame:
        previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
        spark.conf.set(_RELEASE_SHUFFLES, True)
        try:
            return write_table(rows, f"{staging_dir}/{next(table_ids)}")
        finally:
            spark.conf.set(_RELEASE_SHUFFLES, previous_setting)

    fs.mkdirs(path)
    try:
        yield stage
    finally:
        fs.delete(path, True)


def fits_broadcast(n_bytes: int) -> bool:
    """Check whether ``n_bytes`` is within the broadcast size limit."""
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes: int = 128) -> DataFrame:
    """Add a broadcast hint to a materialised table of fixed-size rows if it fits within ``MAX_BROADCAST_BYTES``."""
    return (
        table.hint("broadcast") if fits_broadcast(table.count() * row_bytes) else table
    )


def summary(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute per-key aggregates that can be joined back to ``rows`` with skew join optimisation.

    Spark only splits a skewed join partition if both sides come directly from a shuffle. Adding a hash of the
    keys to the grouping leaves the groups unchanged, but forces the join to reshuffle the aggregated side.
    """
    return (
        rows.groupBy(*keys, F.hash(*keys).alias("key_hash"))
        .agg(*aggregates)
        .drop("key_hash")
    )
