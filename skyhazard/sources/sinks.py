"""Table sinks for appends, upserts and daily partition overwrites.

Parquet output is written to a hidden staging directory and committed with a single rename. A job can therefore
stop at any point without exposing a partial write to batch or streaming readers. A replayed micro-batch skips the
write if it was committed and retries it otherwise, giving exactly-once semantics. No data is ever deleted.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyhazard.operators.keys import null_safe_join, latest_per_key
from skyhazard.schemas import BOOLEAN, LONG, concat_schemas, make_schema
from skyhazard.session import get_shuffle_partitions
from skyhazard.sources.files import exists, find_paths, make_hidden_path, rename
from skyhazard.sources.tables import commit_folder, read_paths
from skyhazard.sources.workspace import cached

# Maximum number of parallel JDBC connections used to read a table.
_MAX_CONNECTIONS = 32

_CHANGE = make_schema(_version=LONG, _deleted=BOOLEAN)

# Idempotency key that identifies a write across retries: a micro-batch ID or the name of a batch load.
BatchId = int | str | None


class Sink(Protocol):
    """An append-only table or topic."""

    def append(self, rows: DataFrame, batch_id: BatchId = None) -> None:
        """Append rows. ``batch_id`` optionally identifies the micro-batch or named load."""

    def read(self) -> DataFrame:
        """Read all appended rows."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table, created on first write. At most one stream may write to it."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, rows: DataFrame, batch_id: BatchId = None) -> None:
        """Append rows, skipping the write if ``batch_id`` has already been committed."""
        _write_if_absent(
            rows.select(*self.schema.names), self.path, f"batch={_batch_name(batch_id)}"
        )

    def read(self) -> DataFrame:
        """Read all appended rows."""
        paths = [self.path] if exists(self.spark, self.path) else []
        return read_paths(self.spark, paths, self.schema, recursiveFileLookup="true")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single micro-batch."""
        return read_paths(self.spark, [f"{self.path}/batch={batch_id}"], self.schema)


@dataclass(frozen=True)
class ShardedLog:
    """A log of streaming state from earlier batches, partitioned by the integer column ``shard``.

    A batch lists and reads only the shards it requests, so its cost does not scale with the full history.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch. A retry commits only the shards that earlier attempts left uncommitted."""
        staging_dir = _write_attempt(
            rows.select(*self.schema.names), f"{self.path}/_attempts", "shard"
        )
        for shard in find_paths(self.spark, staging_dir, "shard=*"):
            if not exists(
                self.spark, target := f"{self.path}/{shard}/batch={batch_id}"
            ):
                rename(self.spark, f"{staging_dir}/{shard}", target)

    def read(self, shards: Iterable[int], before: int) -> DataFrame:
        """Read the given shards from batches with an ID less than ``before``."""
        batch_paths = (
            path
            for shard in shards
            for path in find_paths(self.spark, self.path, f"shard={shard}/batch=*")
        )
        earlier_paths = [
            f"{self.path}/{path}"
            for path in batch_paths
            if int(path.rpartition("=")[2]) < before
        ]
        return read_paths(self.spark, earlier_paths, self.schema, basePath=self.path)


@dataclass(frozen=True)
class JdbcTable:
    """An append-only JDBC table of polled records, created on first write. Retries can insert duplicate rows.

    ``properties`` are passed through Spark's JDBC connector to the database and can include ``user`` and ``password``.
    """

    spark: SparkSession
    url: str
    name: str
    schema: StructType
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, rows: DataFrame, batch_id: BatchId = None) -> None:
        """Insert rows, with one connection and one transaction per task."""
        rows.select(*self.schema.names).write.jdbc(
            self.url, self.name, "append", dict(self.properties)
        )

    def read(self) -> DataFrame:
        """Read all rows in parallel, with one connection per ``poll_id`` range."""
        bounds_query = f"(SELECT min(poll_id) AS low, max(poll_id) AS high FROM {self.name}) extent"
        min_id, max_id = self.spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.properties)
        ).first()
        partition_args = (
            "poll_id",
            min_id or 0,
            max_id or 0,
            min(get_shuffle_partitions(self.spark), _MAX_CONNECTIONS),
        )
        return self.spark.read.jdbc(
            self.url, self.name, *partition_args, properties=dict(self.properties)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key. Upserts are versioned consecutively from 0.

    An upsert writes only the changed rows. Every ``snapshot_every`` versions, it writes a full snapshot instead,
    so a read opens at most that many version directories and older ones can be expired. ``shard_by`` names a
    low-cardinality integer key column used for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 32
    shard_by: str | None = None

    def next_version(self) -> int:
        """Return the version for a batch job's next upsert. Streams use the micro-batch ID instead."""
        version_dirs = find_paths(self.spark, self.path, "version=*")
        return 1 + max(
            (int(name.removeprefix("version=")) for name in version_dirs), default=-1
        )

    def read(
        self, before: int | None = None, shards: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to version ``before``, optionally limited to ``shards``."""
        end = self.next_version() if before is None else before
        start = max(end - 1, 0) // self.snapshot_every * self.snapshot_every
        snapshot = self._versions(start, min(start + 1, end), shards).select(
            *self.schema.names
        )
        return (
            snapshot
            if end <= start + 1
            else self._applied(snapshot, self._versions(start + 1, end, shards))
        )

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Like ``read``, but return only rows matching ``keys_df``, which has some or all of the key columns."""
        return null_safe_join(
            self.read(before), keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def upsert(
        self, rows: DataFrame, version: int, deleted: Column | bool = False
    ) -> None:
        """Upsert rows, which must be unique by key. Rows where ``deleted`` is true delete their key."""
        changes = rows.select(*self.schema.names, *_change_columns(version, deleted))
        if version == 0:
            changes = changes.filter(~F.col("_deleted"))
        elif version % self.snapshot_every == 0:
            existing = self.read(before=version).select(
                "*", *_change_columns(version - 1, False)
            )
            changes = latest_per_key(
                existing.unionByName(changes), self.keys, "_version"
            ).filter(~F.col("_deleted"))
        _write_if_absent(changes, self.path, f"version={version}", self.shard_by)

    def replace(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the existing rows in ``old_df`` with ``new_df``, writing only the diff."""
        if version == 0:
            self.upsert(new_df, version)
            return
        value_struct = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        combined = new_df.select(*self.keys, value_struct.alias("_new")).unionByName(
            old_df.select(*self.keys, value_struct.alias("_old")), True
        )
        paired = combined.groupBy(*self.keys).agg(
            *(F.first(name, True).alias(name) for name in ("_old", "_new"))
        )
        changes = paired.filter(~F.col("_new").eqNullSafe(F.col("_old"))).select(
            "*", "_new.*"
        )
        self.upsert(changes, version, deleted=F.isnull("_new"))

    def accumulate(
        self, rows: DataFrame, version: int, **combine: Callable[[str], Column]
    ) -> None:
        """Aggregate new and existing rows by key, with one function per non-key column, and upsert the result."""
        with cached(rows):
            existing = self.lookup(rows.select(*self.keys), version)
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in combine.items()
            ]
            self.upsert(
                rows.unionByName(existing).groupBy(*self.keys).agg(*agg_exprs), version
            )

    def _versions(
        self, start: int, end: int, shards: Collection[int] | None
    ) -> DataFrame:
        paths = [f"{self.path}/version={version}" for version in range(start, end)]
        if not all(exists(self.spark, path) for path in paths):
            raise FileNotFoundError(
                f"{self.path} lacks some of its versions from {start} to {end - 1}"
            )
        if shards is not None:
            shard_glob = f"{self.shard_by}={{{','.join(map(str, shards))}}}"
            paths = [
                f"{path}/{shard}"
                for path in paths
                for shard in find_paths(self.spark, path, shard_glob)
            ]
        return read_paths(
            self.spark, paths, concat_schemas(self.schema, _CHANGE), basePath=self.path
        )

    def _applied(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` to ``rows``. If the changes are small enough to broadcast, ``rows`` is not shuffled."""
        upserts = (
            latest_per_key(changes, self.keys, "_version")
            .filter(~F.col("_deleted"))
            .select(*self.schema.names)
        )
        return null_safe_join(
            rows, changes.select(*self.keys), self.keys, "left_anti"
        ).unionByName(upserts)


@dataclass(frozen=True)
class DailyTable:
    """A plain Parquet table partitioned by ``ingest_day``."""

    spark: SparkSession
    path: str
    schema: StructType

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the daily partitions present in ``rows``, leaving the others unchanged.

        Partitions are swapped in only after all have been written. Replaced ones are archived in a hidden directory.
        """
        staging_dir = make_hidden_path(self.path, "attempt")
        archive_dir = make_hidden_path(self.path, "replaced")
        rows.select(*self.schema.names).write.partitionBy("ingest_day").parquet(
            staging_dir
        )
        for partition in find_paths(self.spark, staging_dir, "ingest_day=*"):
            commit_folder(
                self.spark,
                f"{staging_dir}/{partition}",
                f"{self.path}/{partition}",
                archive_dir,
            )

    def read(self) -> DataFrame:
        """Read the current rows. Filtering on ``ingest_day`` enables partition pruning."""
        return read_paths(self.spark, [self.path], self.schema)


def collect_shard_ids(rows: DataFrame, shard: Column | str = "shard") -> list[int]:
    """Collect the distinct shard IDs. The result is bounded because every sharding scheme has a fixed shard count."""
    return [shard_id for (shard_id,) in rows.select(shard).distinct().collect()]


def _batch_name(batch_id: BatchId) -> str:
    if isinstance(batch_id, int):
        return str(batch_id)
    if batch_id is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError(
            f"a load is named with letters, digits, '_', '.' and '-', not {batch_id!r}"
        )
    return f"load-{batch_id or uuid.uuid4().hex}"


def _change_columns(version: int, deleted: Column | bool) -> list[Column]:
    return [
        F.lit(version).cast(LONG).alias("_version"),
        F.lit(deleted).alias("_deleted"),
    ]


def _write_if_absent(
    rows: DataFrame, table_dir: str, subdir: str, shard_by: str | None = None
) -> None:
    """Write rows to a table subdirectory, unless an earlier attempt already committed it."""
    if exists(rows.sparkSession, f"{table_dir}/{subdir}"):
        # A stateful stream commits its state only after the micro-batch has been fully consumed.
        rows.write.format("noop").mode("append").save()
    else:
        rename(
            rows.sparkSession,
            _write_attempt(rows, table_dir, shard_by),
            f"{table_dir}/{subdir}",
        )


def _write_attempt(rows: DataFrame, parent_dir: str, shard_by: str | None) -> str:
    staging_dir = make_hidden_path(parent_dir, "attempt")
    writer = (
        rows.hint("rebalance", shard_by).write.partitionBy(shard_by)
        if shard_by
        else rows.write
    )
    writer.parquet(staging_dir)
    return staging_dir
