"""Streaming deduplication and hotspot counts over stored turbulence reports.

A resent report can arrive hours late and must still be handled, so there are no watermarks and state never expires.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.grid import map_cell_columns
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.numbers import floor_to_multiple
from skyhazard.functions.times import HOUR_S, observed_at, time_shard
from skyhazard.operators.keys import alias_columns
from skyhazard.operators.reports import deduplicate_reports, report_content_hash
from skyhazard.schemas import INPUT_TABLES, INT, LONG, make_schema
from skyhazard.sources.sinks import (
    AppendTable,
    KeyedTable,
    ShardedLog,
    collect_shard_ids,
)
from skyhazard.sources.workspace import materialize
from skyhazard.streaming.ordered import start_ordered_stream

_STORED_REPORT = INPUT_TABLES["turbulence_reports"]
_WINDOW = make_schema(
    window_start=LONG, lat_cell=INT, lon_cell=INT, reports=LONG, rough_reports=LONG
)

_SLIDE_S = 600
_SHARD_S = 6 * HOUR_S


def unique_reports(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of deduplicated reports."""
    return AppendTable(spark, f"{output_dir}/unique_reports", _STORED_REPORT)


def report_windows(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of report counts per one-hour sliding window and grid cell."""
    return KeyedTable(
        spark,
        f"{output_dir}/report_windows",
        _WINDOW,
        ["window_start", "lat_cell", "lon_cell"],
    )


class ReportDigestStore:
    """Content hashes of all reports seen so far, sharded by observation time so that duplicates share a shard."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = ShardedLog(spark, path, make_schema(shard=INT, digest=BinaryType()))

    def first_sightings(self, batch_df: DataFrame, step: int) -> DataFrame:
        """Return deduplicated reports not seen in earlier steps, and record their hashes for subsequent steps."""
        shard = time_shard(observed_at(), _SHARD_S)
        seen_digests = self.log.read(
            collect_shard_ids(batch_df, shard), before=step
        ).select("digest")
        reports = deduplicate_reports(batch_df).withColumns(
            {"shard": shard, "digest": report_content_hash()}
        )
        new_reports = materialize(reports.join(seen_digests, "digest", "left_anti"))
        self.log.append(new_reports, step)
        return new_reports.drop("shard", "digest")


def start_report_dedup(
    spark: SparkSession, reports: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each pilot report to ``unique_reports`` once, dropping all duplicates however late they arrive."""
    table = unique_reports(spark, output_dir)
    digest_store = ReportDigestStore(spark, f"{output_dir}/dedup_seen")

    def append_new_reports(batch_df: DataFrame, step: int) -> None:
        table.append(
            digest_store.first_sightings(batch_df, step).withColumnRenamed(
                "report_id", "seq"
            ),
            step,
        )

    return start_ordered_stream(
        spark,
        {reports: _STORED_REPORT},
        append_new_reports,
        output_dir,
        "dedup",
        interval,
    )


def start_hotspot_counts(
    spark: SparkSession, reports: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``report_windows``: distinct reports per one-degree cell and one-hour window, sliding by ten minutes."""
    table = report_windows(spark, output_dir)
    digest_store = ReportDigestStore(spark, f"{output_dir}/hotspot_seen")

    def update_counts(batch_df: DataFrame, step: int) -> None:
        new_reports = digest_store.first_sightings(
            batch_df.filter(point_from_columns().located), step
        )
        latest_start = floor_to_multiple("ingestion_timestamp", _SLIDE_S)
        window_starts = F.sequence(
            latest_start - HOUR_S + _SLIDE_S, latest_start, F.lit(_SLIDE_S)
        )
        counts = (
            new_reports.withColumn("window_start", F.explode(window_starts))
            .groupBy(
                "window_start", *alias_columns(map_cell_columns(point_from_columns()))
            )
            .agg(
                F.count("*").alias("reports"),
                F.count_if(is_rough()).alias("rough_reports"),
            )
        )
        table.accumulate(counts, step, reports=F.sum, rough_reports=F.sum)

    return start_ordered_stream(
        spark,
        {reports: _STORED_REPORT},
        update_counts,
        output_dir,
        "hotspots",
        interval,
    )
