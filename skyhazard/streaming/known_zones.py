"""Turbulence zone state persisted across micro-batches.

Spark's stream-stream joins cannot express a zone that is replaced or moved, and keyed state would route all
traffic in a hot cell through a single task. Zones are therefore stored in a table, and each batch of positions runs
the batch join against it. This gives streaming the same results and the same skew handling as the backfill.

Every zone version is stored with its ``seq`` validity interval, so reports can be consumed arbitrarily far
ahead of positions. Versions are stored twice, sharded by each side's lookup key: the region for positions, and
the day in the zone id for reports.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns, square_bounding_box
from skyhazard.functions.grid import Grid
from skyhazard.functions.times import DAY_S, observed_at, time_shard
from skyhazard.operators.zones import (
    HALF_WIDTH,
    buffer_report_zones,
    find_version_starts,
)
from skyhazard.schemas import DOUBLE, INT, LONG, STRING, concat_schemas, make_schema
from skyhazard.session import run_concurrently
from skyhazard.sources.sinks import KeyedTable
from skyhazard.sources.workspace import materialize

REGIONS = Grid(per_degree=1 / 30)

# Safety margin in degrees, well above the rounding error in zone bounds.
_MARGIN = 0.01

_SHARD_COLUMNS = ("region", "day")


class ZoneVersionStore:
    """Version history of all zones. ``arrival`` names the columns that order reports, starting with ``seq``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        half_width: float = HALF_WIDTH,
        arrival: tuple[str, ...] = ("seq",),
    ) -> None:
        self.half_width = half_width
        self.arrival = arrival
        arrival_schema = make_schema(**dict.fromkeys(arrival, LONG))
        key_schema = concat_schemas(
            make_schema(zone_id=STRING),
            arrival_schema,
            make_schema(**dict.fromkeys(_SHARD_COLUMNS, INT)),
        )
        first_set_type = arrival_schema if len(arrival) > 1 else LONG
        state_schema = make_schema(
            latitude=DOUBLE,
            longitude=DOUBLE,
            hazard_type=STRING,
            valid_to=LONG,
            first_set=first_set_type,
        )
        self.by_region, self.by_day = (
            KeyedTable(
                spark,
                f"{path}/by_{shard_col}",
                concat_schemas(key_schema, state_schema),
                key_schema.names,
                shard_by=shard_col,
            )
            for shard_col in _SHARD_COLUMNS
        )

    def remember(self, updates: DataFrame, step: int) -> None:
        """Upsert zones by id, closing superseded versions and inserting new ones."""
        updates = updates.withColumns(
            {
                "region": REGIONS.cell(point_from_columns()),
                "day": time_shard(observed_at(), DAY_S),
            }
        )
        existing = _read_active_versions(self.by_day, updates, "day", step).join(
            updates.select("zone_id").distinct(), "zone_id"
        )
        existing = materialize(existing) if step else existing
        merged = find_version_starts(
            updates.unionByName(existing, allowMissingColumns=True),
            self.arrival,
            _SHARD_COLUMNS,
        )
        first_inserts = existing.groupBy("zone_id").agg(
            F.min("first_set").alias("inserted_at")
        )
        merged = merged.join(first_inserts, "zone_id", "left").withColumn(
            "first_set", F.least("first_set", "inserted_at")
        )
        merged = materialize(merged.select(*self.by_day.schema.names))
        writes = (
            partial(table.replace, existing, merged, step)
            for table in (self.by_region, self.by_day)
        )
        run_concurrently(updates.sparkSession, *writes)

    def versions_around(self, positions: DataFrame) -> DataFrame:
        """Return candidate versions for the positions, like ``build_zone_versions``. Other regions are pruned."""
        search_box = square_bounding_box(
            point_from_columns(), self.half_width + _MARGIN
        )
        versions = _read_active_versions(
            self.by_region,
            REGIONS.cover(positions.filter(point_from_columns().usable), search_box),
            "cell",
        )
        return buffer_report_zones(versions, self.half_width).withColumnRenamed(
            "seq", "valid_from"
        )


def _read_active_versions(
    table: KeyedTable, df: DataFrame, shard_col: str, before: int | None = None
) -> DataFrame:
    """Read versions from the shards referenced by ``df``, excluding those closed before its minimum ``seq``."""
    if before == 0:
        return table.read(before)
    shard_ids, min_seq = df.agg(F.collect_set(shard_col), F.min("seq")).first()
    return table.read(before, shard_ids).filter(
        F.isnull("valid_to") | (F.col("valid_to") >= F.lit(min_seq))
    )
