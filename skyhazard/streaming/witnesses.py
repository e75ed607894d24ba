"""Find the aircraft that were near each rough-air report around its ingestion time.

Records from either stream can arrive hours late and must still be matched, so no watermark could bound the state of
a stream-stream join. Instead, both inputs are persisted to Parquet in hourly shards, and each micro-batch reads
only the shards that can contain matches.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.times import HOUR_S, time_shard
from skyhazard.operators.nearby_reports import join_nearby_reports
from skyhazard.schemas import (
    DOUBLE,
    INPUT_TABLES,
    INT,
    LONG,
    STRING,
    concat_schemas,
    make_schema,
)
from skyhazard.session import run_concurrently
from skyhazard.sources.sinks import KeyedTable, ShardedLog, collect_shard_ids
from skyhazard.streaming.ordered import start_ordered_stream
from skyhazard.streaming.reports import ReportDigestStore

_WITNESS = make_schema(
    report_id=LONG, icao24=STRING, positions=LONG, first_seq=LONG, last_seq=LONG
)
_WHERE_AND_WHEN = make_schema(
    latitude=DOUBLE, longitude=DOUBLE, ingestion_timestamp=DOUBLE, shard=INT
)
_POSITION = concat_schemas(make_schema(seq=LONG, icao24=STRING), _WHERE_AND_WHEN)
_REPORT = concat_schemas(make_schema(report_id=LONG), _WHERE_AND_WHEN)


def witnesses(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the witnesses table, which has one row per report and nearby aircraft."""
    return KeyedTable(
        spark, f"{output_dir}/witnesses", _WITNESS, ["report_id", "icao24"]
    )


def start_witness_search(
    spark: SparkSession,
    flights: str,
    reports: str,
    output_dir: str,
    interval: str | None = None,
    within_s: float = 600,
) -> StreamingQuery:
    """Start a stream that updates ``witnesses`` with the aircraft near each rough report around its ingestion time."""
    witness_table = witnesses(spark, output_dir)
    digest_store = ReportDigestStore(spark, f"{output_dir}/witness_seen")
    position_log = ShardedLog(spark, f"{output_dir}/witness_positions", _POSITION)
    report_log = ShardedLog(spark, f"{output_dir}/witness_reports", _REPORT)

    def process_batch(
        flights_batch: DataFrame, reports_batch: DataFrame, step: int
    ) -> None:
        hour_shard = time_shard("ingestion_timestamp")
        valid_flights = flights_batch.filter(
            F.isnotnull("icao24") & point_from_columns().usable
        )
        positions = valid_flights.withColumn("shard", hour_shard).select(
            *_POSITION.names
        )
        deduplicated_reports = digest_store.first_sightings(
            reports_batch.filter(is_rough() & point_from_columns().usable), step
        )
        new_reports = deduplicated_reports.withColumn("shard", hour_shard).select(
            *_REPORT.names
        )

        def upsert_witnesses() -> None:
            old_positions = position_log.read(
                _get_nearby_hour_shards(new_reports, within_s), before=step
            )
            old_reports = report_log.read(
                _get_nearby_hour_shards(positions, within_s), before=step
            )
            all_positions = _union_with_history(
                positions, old_positions, "new_position"
            )
            witness_counts = _count_new_witnesses(
                all_positions,
                _union_with_history(new_reports, old_reports, "new_report"),
                within_s,
            )
            witness_table.accumulate(
                witness_counts, step, positions=F.sum, first_seq=F.min, last_seq=F.max
            )

        run_concurrently(
            spark,
            upsert_witnesses,
            lambda: position_log.append(positions, step),
            lambda: report_log.append(new_reports, step),
        )

    sources = {
        flights: INPUT_TABLES["flights"],
        reports: INPUT_TABLES["turbulence_reports"],
    }
    return start_ordered_stream(
        spark, sources, process_batch, output_dir, "witnesses", interval
    )


def _get_nearby_hour_shards(rows: DataFrame, within_s: float) -> list[int]:
    """Return the hourly shards that can hold records ingested within ``within_s`` seconds of any of the rows."""
    max_offset_s = math.ceil(within_s) + 1
    offsets = [*range(-max_offset_s, max_offset_s, HOUR_S), max_offset_s]
    return collect_shard_ids(
        rows,
        F.explode(
            F.array(
                *(
                    time_shard(F.col("ingestion_timestamp") + offset)
                    for offset in offsets
                )
            )
        ),
    )


def _union_with_history(
    new_df: DataFrame, history_df: DataFrame, is_new_col: str
) -> DataFrame:
    return new_df.withColumn(is_new_col, F.lit(True)).unionByName(
        history_df.withColumn(is_new_col, F.lit(False))
    )


def _count_new_witnesses(
    positions: DataFrame, reports: DataFrame, within_s: float
) -> DataFrame:
    """Count matches per report and aircraft where at least one side is new; earlier batches counted the rest."""
    return (
        join_nearby_reports(positions, reports, within_s, "new_report")
        .filter(F.col("new_position") | F.col("new_report"))
        .groupBy("report_id", "icao24")
        .agg(
            F.count("*").alias("positions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
