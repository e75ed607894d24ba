"""Traffic and feed statistics, computed exactly or estimated from mergeable sketches."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyhazard.functions.geo import point_from_columns, metres_to_feet
from skyhazard.functions.grid import map_cell_columns
from skyhazard.functions.intensity import is_rough
from skyhazard.functions.numbers import finite_or_null, floor_to_multiple
from skyhazard.functions.times import HOUR_S, observed_at, utc_day
from skyhazard.operators.keys import alias_columns

# A theta sketch with 2**14 entries is exact up to that many aircraft, with about 0.8% error beyond that.
_SKETCH_LOG_ENTRIES = 14

# This many counters keeps the error in frequent-item counts below 0.2% of the row count.
_ADDRESS_COUNTERS = 2000

_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
_QUANTILE_ACCURACY = 2000


def roll_up_traffic(flights: DataFrame) -> DataFrame:
    """Aggregate traffic by day and country, with subtotals for each and a grand total.

    Rows are pre-aggregated by day, country and aircraft to reduce the number of rows the cube expands.
    """
    is_airborne = ~F.col("on_ground")
    speed = F.when(is_airborne, finite_or_null("velocity"))
    per_aircraft = flights.groupBy(
        utc_day("ingestion_timestamp").alias("ingest_day"), "origin_country", "icao24"
    ).agg(
        F.count("*").alias("positions"),
        F.count_if(is_airborne).alias("airborne"),
        F.count_if(point_from_columns().usable).alias("placed"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speeds"),
    )
    cube = per_aircraft.cube("ingest_day", "origin_country").agg(
        _grouping_level("day", "ingest_day", "country", "origin_country"),
        F.sum("positions").alias("positions"),
        F.count_distinct("icao24").alias("aircraft"),
        F.sum("airborne").alias("airborne"),
        F.sum(F.col("positions") - F.col("placed")).alias("without_position"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_velocity"),
    )
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def build_aircraft_sketches(flights: DataFrame, cell_deg: int = 5) -> DataFrame:
    """Count positions and build a mergeable sketch of aircraft addresses per day and cell.

    A theta sketch depends only on the set of input values, so duplicates and row order never change an estimate.
    """
    return (
        flights.filter(F.isnotnull("icao24") & point_from_columns().located)
        .groupBy(
            utc_day("ingestion_timestamp").alias("ingest_day"),
            floor_to_multiple("latitude", cell_deg).cast("int").alias("lat_cell"),
            floor_to_multiple("longitude", cell_deg).cast("int").alias("lon_cell"),
        )
        .agg(
            F.count("*").alias("positions"),
            # Hash the address first, because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("icao24"), _SKETCH_LOG_ENTRIES).alias(
                "sketch"
            ),
        )
    )


def merge_aircraft_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft by day and cell, with subtotals and a grand total, from ``build_aircraft_sketches``."""
    day_keys = ["ingest_day"]
    cell_keys = ["lat_cell", "lon_cell"]
    return (
        sketches.groupingSets(
            [day_keys + cell_keys, day_keys, cell_keys, []], *day_keys, *cell_keys
        )
        .agg(
            _grouping_level("day", "ingest_day", "cell", "lat_cell"),
            F.sum("positions").alias("positions"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _SKETCH_LOG_ENTRIES)
            ).alias("aircraft"),
        )
        .select("level", *day_keys, *cell_keys, "positions", "aircraft")
    )


def latency_quantiles(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimate ingestion latency quantiles per feed and hour. ``reports`` is the output of ``deduplicate_reports``."""

    def compute_latencies(df: DataFrame, feed: str, event_time: Column) -> DataFrame:
        ingestion_time = F.col("ingestion_timestamp")
        hour = floor_to_multiple(ingestion_time, HOUR_S).alias("hour_start")
        return df.select(
            F.lit(feed).alias("feed"),
            hour,
            (ingestion_time - event_time).alias("latency"),
        )

    quantiles = F.percentile_approx(
        "latency", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_latencies(flights, "flights", F.col("time_position"))
        .unionByName(compute_latencies(reports, "turbulence", observed_at()))
        .filter(F.isnotnull("latency"))
        .groupBy("feed", "hour_start")
        .agg(
            F.count("*").alias("latencies"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("latency").alias("max_s"),
        )
    )


def find_frequent_addresses(flights: DataFrame) -> DataFrame:
    """Find hourly heavy hitters: addresses with at least 2% of the rows are included, those below 1.5% never are."""
    min_frequency = 0.0175
    top_k = F.call_function(
        "approx_top_k", F.col("icao24"), F.lit(int(1 / 0.015)), F.lit(_ADDRESS_COUNTERS)
    )
    return (
        flights.filter(F.isnotnull("icao24"))
        .groupBy(floor_to_multiple("ingestion_timestamp", HOUR_S).alias("hour_start"))
        .agg(top_k.alias("top"), F.count("*").alias("hour_rows"))
        .select(
            "hour_start", F.inline("top").alias("icao24", "estimated_rows"), "hour_rows"
        )
        .filter(F.col("estimated_rows") >= min_frequency * F.col("hour_rows"))
    )


def compare_turbulence_to_traffic(
    flights: DataFrame, reports: DataFrame, band_ft: int = 5000
) -> DataFrame:
    """Count reports and airborne positions for each one-degree cell and altitude band with at least one report."""

    def group_by_cell_and_band(df: DataFrame, altitude_ft: Column) -> GroupedData:
        valid_rows = df.filter(
            point_from_columns().located & altitude_ft.between(0, 60000)
        )
        return valid_rows.groupBy(
            *alias_columns(map_cell_columns(point_from_columns())),
            floor_to_multiple(altitude_ft, band_ft).cast("int").alias("band_ft"),
        )

    report_counts = group_by_cell_and_band(reports, F.col("altitude_ft_msl")).agg(
        F.count("*").alias("reports"), F.count_if(is_rough()).alias("rough_reports")
    )
    position_counts = group_by_cell_and_band(
        flights.filter(~F.col("on_ground")), metres_to_feet("baro_altitude")
    ).agg(F.count("*").alias("positions"))
    return (
        report_counts.join(position_counts, ["lat_cell", "lon_cell", "band_ft"], "left")
        .withColumn(
            "rough_per_1000", 1000 * F.col("rough_reports") / F.col("positions")
        )
        .fillna({"positions": 0})
    )


def _grouping_level(
    first_label: str, first_column: str, second_label: str, second_column: str
) -> Column:
    grouped_by_first = F.grouping(first_column) == 0
    grouped_by_second = F.grouping(second_column) == 0
    return (
        F.when(grouped_by_first & grouped_by_second, f"{first_label}_{second_label}")
        .when(grouped_by_first, first_label)
        .when(grouped_by_second, second_label)
        .otherwise("total")
        .alias("level")
    )
