"""Helpers for starting streaming queries, awaiting them and running them over stored tables."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyhazard.operators.keys import union_all
from skyhazard.schemas import INPUT_TABLES
from skyhazard.session import run_concurrently, get_shuffle_partitions
from skyhazard.sources.files import find_paths
from skyhazard.sources.sinks import AppendTable
from skyhazard.sources.tables import read_table, table_path

Streams = StreamingQuery | Sequence[StreamingQuery]

# Maximum input bytes per task in one micro-batch when processing a backlog.
BATCH_BYTES_PER_TASK = 256 * 2**20


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)


def start_stream(
    rows: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the output directory.

    With a trigger ``interval`` such as ``"10 seconds"`` it runs indefinitely; otherwise it stops once caught up.
    """
    writer = rows.writeStream.outputMode(mode).foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    ).start()


def await_streams(queries: Streams) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


@dataclass(frozen=True)
class CatchUpRunner:
    """Runs a streaming job over the tables in a data directory until it has caught up.

    Tables are streamed in place in bounded batches, and a later run with the same output directory processes only
    new files. Setting ``instalments`` above 1 simulates a live run instead: each instalment copies one arrival range,
    unchanged, to a landing directory and restarts the job. A later run resumes after the last copied range.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    instalments: int

    def run(self, start: Callable[..., Streams], *table_names: str) -> None:
        """Start a job on the named tables and wait for it to finish."""
        if self.instalments < 1:
            raise ValueError(f"instalments must be at least 1, not {self.instalments}")
        source_options = f"?maxBytesPerTrigger={get_max_batch_bytes(self.spark)}"
        source_paths = [table_path(self.data_dir, name) for name in table_names]
        for paths in (
            self._land_instalments(table_names) if self._replays() else [source_paths]
        ):
            await_streams(
                start(
                    self.spark,
                    *(path + source_options for path in paths),
                    self.output_dir,
                )
            )

    def _replays(self) -> bool:
        """Return whether to use replay mode. Resumed runs keep their mode, as checkpoints track only its files."""
        if find_paths(self.spark, self.output_dir, "landing/*"):
            return True
        return self.instalments > 1 and not find_paths(
            self.spark, self.output_dir, "checkpoints/*"
        )

    def _land_instalments(self, table_names: Sequence[str]) -> Iterator[list[str]]:
        """Copy each arrival range to the landing tables and yield their paths, resuming from any previous run."""
        source_dfs = [
            read_table(self.spark, self.data_dir, name) for name in table_names
        ]
        landing_tables = [
            AppendTable(
                self.spark, f"{self.output_dir}/landing/{name}", INPUT_TABLES[name]
            )
            for name in table_names
        ]
        high_water_marks = [
            _get_arrival_bounds([table.read()])[1] for table in landing_tables
        ]
        for upper in _compute_batch_boundaries(
            source_dfs, self.instalments, high_water_marks
        ):
            batch_dfs = [
                filter_arrival_range(df, lower, upper)
                for df, lower in zip(source_dfs, high_water_marks)
            ]
            run_concurrently(
                self.spark,
                *(
                    partial(table.append, df, f"to{upper}")
                    for table, df in zip(landing_tables, batch_dfs)
                ),
            )
            high_water_marks = [upper] * len(table_names)
            yield [table.path for table in landing_tables]


def filter_arrival_range(
    rows: DataFrame, lower: int | None, upper: int | None
) -> DataFrame:
    """Return rows whose first column is in ``(lower, upper]``. A bound of None leaves that side unbounded."""
    arrival_col = F.col(rows.columns[0])
    filtered = rows if lower is None else rows.filter(arrival_col > lower)
    return filtered if upper is None else filtered.filter(arrival_col <= upper)


def _get_arrival_bounds(dfs: Sequence[DataFrame]) -> tuple[int | None, int | None]:
    """Return the minimum and maximum of the DataFrames' shared first column, which holds the arrival order."""
    arrival_col = dfs[0].columns[0]
    return (
        union_all(df.select(arrival_col) for df in dfs)
        .agg(F.min(arrival_col), F.max(arrival_col))
        .first()
    )


def _compute_batch_boundaries(
    dfs: Sequence[DataFrame], count: int, high_water_marks: Sequence[int | None]
) -> list[int]:
    """Return upper bounds of equal-width arrival ranges, never below any high-water mark so tables stay aligned."""
    first, last = (value or 0 for value in _get_arrival_bounds(dfs))
    non_null_marks = [value for value in high_water_marks if value is not None]
    return sorted(
        {
            max([first + (last - first) * step // count, *non_null_marks])
            for step in range(1, count + 1)
        }
    )
