"""Shared working directory for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Row count threshold for broadcasting, assuming a few narrow columns.
MAX_BROADCAST_ROWS = 200_000


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skyhazard-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared working directory."""
    return output_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, for plans that read it more than once."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is small. Larger inputs use a shuffle join."""
    rows = materialize(rows)
    return rows.hint("broadcast") if rows.count() <= MAX_BROADCAST_ROWS else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it. Lost blocks are recomputed."""
    # In threads without an active session, a plan that parses JSON can miss the cache and be recomputed.
    spark = rows.sparkSession
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
