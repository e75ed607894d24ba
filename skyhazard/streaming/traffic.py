"""Streaming traffic density and signal loss detection over stored flights. Both handle arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyhazard.functions.geo import point_from_columns
from skyhazard.functions.grid import map_cell_columns
from skyhazard.functions.numbers import finite_or_null, floor_to_multiple
from skyhazard.functions.times import seconds_between, time_shard
from skyhazard.operators.keys import null_safe_join, latest_per_key, alias_columns
from skyhazard.schemas import (
    BOOLEAN,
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
from skyhazard.sources.tables import stream_folder
from skyhazard.sources.workspace import materialize
from skyhazard.streaming.runner import start_stream

# An aircraft is considered silent after more than this many seconds without contact.
SILENCE_S = 600

_DENSITY_WINDOW_S = 300
_SLOT = make_schema(window_start=LONG, lat_cell=INT, lon_cell=INT)
_DENSITY = concat_schemas(
    _SLOT, make_schema(positions=LONG, aircraft=LONG, mean_velocity=DOUBLE)
)
_VISIT = concat_schemas(
    _SLOT,
    make_schema(
        icao24=STRING, positions=LONG, velocities=LONG, velocity_sum=DOUBLE, shard=INT
    ),
)
_LAST_HEARD = make_schema(
    seq=LONG, on_ground=BOOLEAN, latitude=DOUBLE, longitude=DOUBLE, baro_altitude=DOUBLE
)
_SILENCE = concat_schemas(
    make_schema(icao24=STRING, heard_from=LONG, lost_at=LONG, resumed_at=LONG),
    _LAST_HEARD,
)


def traffic_density(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of airborne traffic per time window and grid cell."""
    return KeyedTable(
        spark,
        f"{output_dir}/traffic_density",
        _DENSITY,
        ["window_start", "lat_cell", "lon_cell"],
    )


def silences(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of contact sessions and the gap after each. ``resumed_at`` is null while a gap is open."""
    return KeyedTable(spark, f"{output_dir}/silences", _SILENCE, ["icao24", "lost_at"])


def detect_signal_losses(sessions: DataFrame) -> DataFrame:
    """Return gaps over ``SILENCE_S`` for airborne aircraft. Open gaps are measured to the feed's latest contact."""
    max_event_time = sessions.select(F.max("lost_at")).scalar()
    exceeds_timeout = (
        seconds_between("lost_at", F.coalesce("resumed_at", max_event_time)) > SILENCE_S
    )
    return sessions.filter(~F.col("on_ground") & exceeds_timeout)


def start_traffic_density(
    spark: SparkSession, flights: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``traffic_density``: airborne traffic per five-minute window and one-degree cell.

    Counting distinct aircraft requires all previous visits to a cell. Visits are sharded by hour, and each
    micro-batch reads only the shards that its rows fall into.
    """
    table = traffic_density(spark, output_dir)
    visit_log = ShardedLog(spark, f"{output_dir}/density_visits", _VISIT)

    def update_density(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = {
            "positions": F.count("*"),
            "velocities": F.count("velocity"),
            "velocity_sum": F.sum("velocity"),
        }
        visits = batch_df.groupBy(*table.keys, "icao24").agg(
            *alias_columns(partial_aggs)
        )
        visits = materialize(visits.withColumn("shard", time_shard("window_start")))
        affected_keys = visits.select(*table.keys).distinct()
        previous_visits = null_safe_join(
            visit_log.read(collect_shard_ids(visits), before=batch_id),
            affected_keys,
            table.keys,
            "left_semi",
        )
        final_aggs = {
            "positions": F.sum("positions"),
            "aircraft": F.count_distinct("icao24"),
            "mean_velocity": F.try_divide(F.sum("velocity_sum"), F.sum("velocities")),
        }
        density = (
            visits.unionByName(previous_visits)
            .groupBy(*table.keys)
            .agg(*alias_columns(final_aggs))
        )
        run_concurrently(
            spark,
            lambda: table.upsert(density, batch_id),
            lambda: visit_log.append(visits, batch_id),
        )

    positions = (
        stream_folder(spark, flights, INPUT_TABLES["flights"])
        .filter(
            ~F.col("on_ground")
            & F.isnotnull("time_position")
            & point_from_columns().located
        )
        .select(
            floor_to_multiple("time_position", _DENSITY_WINDOW_S).alias("window_start"),
            *alias_columns(map_cell_columns(point_from_columns())),
            "icao24",
            finite_or_null("velocity").alias("velocity"),
        )
    )
    return start_stream(positions, update_density, output_dir, "density", interval)


def start_signal_watch(
    spark: SparkSession, flights: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``silences``. A late row that falls within a gap shortens, splits or removes that gap."""
    table = silences(spark, output_dir)

    def update_sessions(contacts: DataFrame, batch_id: int) -> None:
        existing = table.lookup(contacts.select("icao24"), batch_id)
        # Pre-aggregate to 144 rows a day, even for a shared address. Lossless, as no bucket can contain a session gap.
        buckets = _aggregate_runs(
            contacts.withColumn("run", F.floor(F.col("lost_at") / SILENCE_S))
        )
        merged = _merge_adjacent_runs(buckets.unionByName(existing.drop("resumed_at")))
        table.replace(existing, merged, batch_id)

    last_contact = F.col("last_contact")
    df = stream_folder(spark, flights, INPUT_TABLES["flights"]).filter(
        F.isnotnull("icao24") & last_contact.isNotNull()
    )
    df = df.select(
        "icao24",
        last_contact.alias("heard_from"),
        last_contact.alias("lost_at"),
        *_LAST_HEARD.names,
    )
    return start_stream(df, update_sessions, output_dir, "silences", interval)


def _aggregate_runs(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by aircraft and ``run``. Ties on last contact time are broken by earliest arrival."""
    sort_key = F.struct("lost_at", F.bitwise_not("seq"))
    return latest_per_key(
        sessions, ["icao24", "run"], sort_key, heard_from=F.min("heard_from")
    ).drop("run")


def _merge_adjacent_runs(sessions: DataFrame) -> DataFrame:
    """Merge sessions at most ``SILENCE_S`` apart, and set ``resumed_at`` to the start of the next session."""
    window = Window.partitionBy("icao24").orderBy("heard_from")
    previous_end = F.max("lost_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "after_silence", seconds_between(previous_end, "heard_from") > SILENCE_S
    )
    sessionized = flagged.withColumn(
        "run", F.count_if("after_silence").over(window)
    ).drop("after_silence")
    return _aggregate_runs(sessionized).withColumn(
        "resumed_at", F.lead("heard_from").over(window)
    )
