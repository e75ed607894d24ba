"""Streams that process rows in arrival order, in steps of bounded size.

Spark's file source picks files by modification time and advances each input independently, so rate limiting would
deliver rows out of order. Here a micro-batch contains only the names of all pending files. Their rows are split into
``seq`` ranges, and each range is one *step* that is read in place, processed and marked complete. A failure
therefore loses at most one step of work. Parquet statistics let each step skip data outside its range.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyhazard.operators.keys import union_all
from skyhazard.sources.files import read_metadata, write_metadata
from skyhazard.sources.tables import (
    read_paths,
    parse_location,
    repartition_if_small,
    stream_file_names,
)
from skyhazard.sources.topics import (
    TOPIC_MESSAGE,
    KafkaTopic,
    from_folder_rows,
    open_topic,
)
from skyhazard.streaming.runner import (
    filter_arrival_range,
    get_max_batch_bytes,
    start_stream,
)


def start_ordered_stream(
    spark: SparkSession,
    source_schemas: Mapping[str, StructType],
    handle_step: Callable[..., None],
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Like ``start_stream``, but for file sources sharing a ``seq`` order, given as a location-to-schema mapping.

    ``handle_step`` receives one DataFrame per source for each range, followed by the step number. Steps are numbered
    consecutively from 0. A location's ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` sets the step size.
    """
    sources = [
        _Input.at(spark, location, schema)
        for location, schema in source_schemas.items()
    ]
    metadata_dir = f"{output_dir}/checkpoints/{name}/steps"

    def process_batch(pending_files: DataFrame, batch_id: int) -> None:
        all_files = pending_files.collect()
        files_by_source = [
            [file for file in all_files if file.input == index]
            for index in range(len(sources))
        ]
        dfs = [
            read_paths(spark, (file.path for file in files), source.schema)
            for source, files in zip(sources, files_by_source)
        ]

        # Persist the plan before processing so that a retry uses the same steps.
        if (plan := read_metadata(spark, metadata_dir, f"plan-{batch_id}")) is None:
            first_step = (
                read_metadata(spark, metadata_dir, f"plan-{batch_id - 1}")["next"]
                if batch_id
                else 0
            )
            boundaries = _compute_quantile_boundaries(
                dfs,
                max(
                    source.steps_for(files)
                    for source, files in zip(sources, files_by_source)
                ),
            )
            plan = {
                "first": first_step,
                "cuts": boundaries,
                "next": first_step + len(boundaries) + 1,
            }
            write_metadata(spark, metadata_dir, f"plan-{batch_id}", plan)

        for step, (lower, upper) in enumerate(
            pairwise([None, *plan["cuts"], None]), plan["first"]
        ):
            if not read_metadata(spark, metadata_dir, f"done-{step}"):
                handle_step(
                    *(filter_arrival_range(df, lower, upper) for df in dfs), step
                )
                write_metadata(spark, metadata_dir, f"done-{step}", True)

    file_names = union_all(
        source.file_names.withColumn("input", F.lit(index))
        for index, source in enumerate(sources)
    )
    return start_stream(file_names, process_batch, output_dir, name, interval)


def start_ordered_topic(
    spark: SparkSession,
    location: str,
    handle_step: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
) -> StreamingQuery:
    """Process a topic's unconsumed messages in steps, starting from the earliest, and stop once caught up."""
    topic = open_topic(spark, location)
    if isinstance(topic, KafkaTopic):
        return start_stream(topic.stream(), handle_step, output_dir, name, None)

    def handle_rows(df: DataFrame, step: int) -> None:
        handle_step(from_folder_rows(repartition_if_small(df)), step)

    return start_ordered_stream(
        spark, {location: TOPIC_MESSAGE}, handle_rows, output_dir, name, None
    )


@dataclass(frozen=True)
class _Input:
    """A source directory represented as a stream of file names, with per-step size limits."""

    file_names: DataFrame
    schema: StructType
    max_files: float
    max_bytes: int

    @classmethod
    def at(cls, spark: SparkSession, location: str, schema: StructType) -> "_Input":
        path, options = parse_location(location)
        max_files = float(options.pop("maxFilesPerTrigger", math.inf))
        size_limit = options.pop("maxBytesPerTrigger", str(get_max_batch_bytes(spark)))
        max_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                size_limit
            )
        )
        return cls(
            stream_file_names(spark, path, **options), schema, max_files, max_bytes
        )

    def steps_for(self, files: Sequence[Row]) -> int:
        """Return the number of steps the size limits require, capped at one per file as with micro-batches."""
        required_steps = max(
            len(files) / self.max_files,
            sum(file.length for file in files) / self.max_bytes,
        )
        return min(math.ceil(required_steps), len(files))


def _compute_quantile_boundaries(dfs: Sequence[DataFrame], n_steps: int) -> list[int]:
    if n_steps < 2:
        return []
    quantiles = F.percentile_approx(
        "seq", [step / n_steps for step in range(1, n_steps)]
    )
    return sorted(
        set(union_all(df.select("seq") for df in dfs).agg(quantiles).first()[0] or ())
    )
