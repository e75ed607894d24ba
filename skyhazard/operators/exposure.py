"""Aircraft exposure to turbulence zones: past encounters, their duration, and predicted zone entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.geo import (
    Box,
    Point,
    box_from_columns,
    bounding_box,
    point_from_columns,
)
from skyhazard.functions.grid import DEGREE_GRID
from skyhazard.functions.intensity import intensity_level, intensity_name, is_rough
from skyhazard.functions.times import HOUR_S, utc_day
from skyhazard.operators.bumps import MAX_LEVEL_VERTICAL_RATE
from skyhazard.operators.cell_join import Probes, join_matching_pairs
from skyhazard.operators.enrichment import join_positions_to_zones
from skyhazard.operators.fixes import pair_consecutive_fixes, step_seconds
from skyhazard.operators.timeline import Timeline, last_before, sum_before
from skyhazard.operators.tracks import extrapolate_positions
from skyhazard.operators.worst_zone import with_worst_zone
from skyhazard.operators.zone_counts import (
    count_traffic_per_zone,
    count_zones_per_position,
)
from skyhazard.operators.zones import (
    is_valid_at,
    zone_spans,
    zone_updates,
    build_zone_versions,
)
from skyhazard.sources.workspace import broadcast_if_small, materialize


def find_encounters(
    flights: DataFrame, versions: DataFrame, max_gap_s: float = 900
) -> DataFrame:
    """Sessionize each aircraft's consecutive in-zone positions into encounters.

    Sessions are derived from one flag per position. Zones are counted afterwards, so zone lists are never stored.
    """
    positions = flights.filter(F.isnotnull("icao24") & point_from_columns().usable)
    positions = positions.select(
        "seq",
        "icao24",
        "latitude",
        "longitude",
        F.col("ingestion_timestamp").alias("at"),
    )
    zones = zone_spans(versions, "first_set", F.lit(1).alias("grade"))
    flagged = materialize(with_worst_zone(positions, zones))

    timeline = Timeline.of(flagged, ["icao24"], ["seq"])
    is_exposed = F.isnotnull("worst")
    exposed = timeline.scan(
        flagged, previous=last_before(F.struct(is_exposed.alias("exposed"), "at"))
    ).filter(is_exposed)
    continues_session = F.col("previous.exposed") & (
        F.abs(F.col("at") - F.col("previous.at")) <= max_gap_s
    )
    session_start = F.when(continues_session, None).otherwise(F.col("seq"))
    sessionized = timeline.scan(
        timeline.settled(exposed), earlier_start=last_before(session_start)
    )
    sessionized = materialize(
        sessionized.select(
            *positions.columns,
            F.coalesce(session_start, "earlier_start").alias("first_seq"),
        )
    )

    encounters = sessionized.groupBy("icao24", "first_seq").agg(
        F.max("seq").alias("last_seq"),
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.count("*").alias("positions"),
    )
    zone_counts = (
        join_positions_to_zones(sessionized, zones)
        .groupBy("first_seq")
        .agg(F.count_distinct("first_set").alias("zones"))
    )
    return encounters.join(zone_counts, "first_seq").select(
        *encounters.columns, "zones"
    )


def rank_zone_traffic(
    flights: DataFrame, reports: DataFrame, stale_after_s: float = HOUR_S
) -> DataFrame:
    """Rank zones by aircraft count, with total positions and those seen after the zone's last report went stale."""
    updates = zone_updates(reports)
    traffic = count_traffic_per_zone(flights, updates, stale_after_s)
    zone_ids = updates.groupBy("zone_id").agg(F.min("seq").alias("first_set"))
    impact = materialize(zone_ids.join(traffic, "first_set", "left").fillna(0))

    # Derive ranks from a histogram of aircraft counts to avoid sorting all zones in a single task.
    histogram = (
        impact.groupBy("aircraft")
        .count()
        .withColumns({"board": F.lit(0), "place": -F.col("aircraft")})
    )
    ranks = Timeline.of(histogram, ["board"], ["place"]).scan(
        histogram, ahead=sum_before(F.col("count"))
    )
    return impact.join(broadcast_if_small(ranks), "aircraft").select(
        "zone_id",
        "positions",
        "aircraft",
        "stale_positions",
        (F.col("ahead") + 1).alias("impact_rank"),
    )


def count_labels_by_ttl(
    flights: DataFrame, reports: DataFrame, ttls_s: Sequence[int]
) -> DataFrame:
    """Count, per day and TTL, the labels that would remain if zones expired that long after their last report."""
    retained_by_ttl = F.arrays_zip(
        F.lit(list(ttls_s)).alias("lifetime_s"), F.col("younger").alias("kept")
    )
    label_count = F.sum("kept")
    labelled_position_count = F.count_if(F.col("kept") > 0)
    return (
        count_zones_per_position(flights, zone_updates(reports), ttls_s)
        .select(
            utc_day("ingestion_timestamp").alias("ingest_day"),
            "zones",
            F.inline(retained_by_ttl),
        )
        .groupBy("ingest_day", "lifetime_s")
        .agg(
            label_count.alias("labels"),
            (label_count / F.sum("zones")).alias("label_share"),
            labelled_position_count.alias("labelled_positions"),
            (labelled_position_count / F.count("*")).alias("position_share"),
        )
    )


def exposure_per_operator(flights: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the airborne positions inside any zone and inside a rough zone, per operator and day."""
    callsign_prefix = F.regexp_extract("callsign", r"\A[A-Za-z]{3}", 0)
    airborne = flights.filter(~F.col("on_ground")).select(
        "seq",
        "icao24",
        "latitude",
        "longitude",
        F.upper(F.nullif(callsign_prefix, F.lit(""))).alias("operator"),
        "ingestion_timestamp",
    )
    return (
        with_worst_zone(
            airborne, zone_spans(versions, is_rough("hazard_type").alias("grade"))
        )
        .withColumnRenamed("worst", "rough")
        .groupBy("operator", utc_day("ingestion_timestamp").alias("ingest_day"))
        .agg(
            F.count("*").alias("positions"),
            F.count("rough").alias("hazard_positions"),
            F.count_if("rough").alias("rough_positions"),
            F.count_distinct(F.when(F.col("rough"), F.col("icao24"))).alias(
                "rough_aircraft"
            ),
        )
        .withColumn("hazard_share", F.col("hazard_positions") / F.col("positions"))
    )


def ride_quality(
    flights: DataFrame,
    versions: DataFrame,
    max_vertical_rate: float = MAX_LEVEL_VERTICAL_RATE,
) -> DataFrame:
    """Summarize vertical rate variation in level flight, grouped by the worst zone intensity at each position."""
    is_level_flight = ~F.col("on_ground") & F.col("vertical_rate").between(
        -max_vertical_rate, max_vertical_rate
    )
    positions = flights.filter(is_level_flight & point_from_columns().usable).select(
        "seq", "latitude", "longitude", "vertical_rate"
    )
    worst = F.col("worst")
    intensity = (
        F.when(worst.isNull(), "NO_ZONE")
        .when(worst == 0, "OTHER")
        .otherwise(intensity_name(worst))
    )
    return (
        with_worst_zone(
            positions,
            zone_spans(versions, intensity_level("hazard_type").alias("grade")),
        )
        .groupBy(intensity.alias("intensity"))
        .agg(
            F.count("*").alias("positions"),
            F.avg(F.abs("vertical_rate")).alias("mean_abs_rate"),
            F.stddev_pop("vertical_rate").alias("stddev_rate"),
        )
    )


def zones_ahead(
    flights: DataFrame, versions: DataFrame, lookahead_s: float = 600
) -> DataFrame:
    """Return the positions whose straight-line extrapolation ends in zones the aircraft is not in yet."""
    current = point_from_columns()
    predicted = point_from_columns("ahead_lat", "ahead_lon")
    seq = F.col("seq")
    extrapolated = extrapolate_positions(flights, lookahead_s).select(
        "seq", "icao24", *current, *predicted
    )
    zone_entries = join_matching_pairs(
        Probes(extrapolated.withColumn("cell", DEGREE_GRID.cell(predicted)), seq),
        zone_spans(versions, "zone_id", "first_set"),
        box_from_columns().contains(predicted)
        & ~box_from_columns().contains(current)
        & is_valid_at(seq),
    )
    return zone_entries.groupBy("seq", "icao24", "ahead_lat", "ahead_lon").agg(
        F.count("*").cast("int").alias("zones_ahead"),
        F.min_by("zone_id", "first_set").alias("zone_id"),
    )


def find_zone_crossings(
    flights: DataFrame,
    versions: DataFrame,
    max_gap_s: int = 900,
    max_step_deg: float = 2,
) -> DataFrame:
    """Find the zones that intersect the segment between two consecutive fixes but contain neither fix."""
    start = point_from_columns("from_lat", "from_lon")
    end = point_from_columns()
    seq = F.col("seq")
    within_max_step = (F.abs(end.lat - start.lat) < max_step_deg) & (
        F.abs(end.lon - start.lon) < max_step_deg
    )
    steps = pair_consecutive_fixes(flights, max_gap_s).select(
        "icao24",
        step_seconds().alias("seconds"),
        F.col("previous.seq").alias("from_seq"),
        F.col("previous.latitude").alias("from_lat"),
        F.col("previous.longitude").alias("from_lon"),
        seq,
        *end,
    )
    segments = materialize(steps.filter(within_max_step))

    zone = box_from_columns()
    segment_bbox = bounding_box(start, end)
    fraction_inside = _segment_fraction_inside(start, end, zone)
    is_candidate = (
        zone.touches(segment_bbox) & ~zone.contains(start) & ~zone.contains(end)
    )
    # A segment and a zone can match in several cells. Deduplicate by keeping the one cell containing this corner.
    is_reference_cell = F.col("cell") == DEGREE_GRID.cell(
        zone.shared_corner(segment_bbox)
    )
    return join_matching_pairs(
        Probes(DEGREE_GRID.cover(segments, segment_bbox), seq),
        zone_spans(versions, "zone_id"),
        is_valid_at(seq) & is_candidate & is_reference_cell & (fraction_inside > 1e-9),
    ).select(
        "icao24",
        "from_seq",
        seq.alias("to_seq"),
        "zone_id",
        (fraction_inside * F.col("seconds")).alias("seconds_inside"),
    )


def _segment_fraction_inside(start: Point, end: Point, zone: Box) -> Column:
    """Return the fraction of a segment strictly inside a box; zero or negative if they do not intersect."""

    def clip_axis(
        origin: Column, target: Column, low: Column, high: Column
    ) -> tuple[Column, Column]:
        t_low = F.try_divide(low - origin, target - origin)
        t_high = F.try_divide(high - origin, target - origin)
        parallel_exit = F.when((low < origin) & (origin < high), 1.0).otherwise(0.0)
        return F.least(t_low, t_high), F.coalesce(
            F.greatest(t_low, t_high), parallel_exit
        )

    enter_x, exit_x = clip_axis(start.lon, end.lon, zone.west, zone.east)
    enter_y, exit_y = clip_axis(start.lat, end.lat, zone.south, zone.north)
    return F.least(exit_x, exit_y, F.lit(1.0)) - F.greatest(
        enter_x, enter_y, F.lit(0.0)
    )
