"""Builders for small input tables. All aircraft, reports and advisories in the tests are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyhazard.schemas import INPUT_TABLES

# 2024-01-01T00:00:00Z
T0 = 1_704_067_200


def write_tables(data_dir: Path, records_by_table: dict[str, list[dict]]) -> str:
    assert set(records_by_table) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        write_file(data_dir / f"{name}.parquet", name, records_by_table.get(name, []))
    return str(data_dir)


def write_file(path: Path, table_name: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def flight(seq: int, latitude=40.0, longitude=-100.0, at: int = 0, **others) -> dict:
    """Build an airborne flight record timestamped ``at`` seconds after T0."""
    return {
        "seq": seq,
        "icao24": "a1b2c3",
        "callsign": "TST123",
        "origin_country": "Nowhere",
        "time_position": T0 + at,
        "last_contact": T0 + at,
        "longitude": longitude,
        "latitude": latitude,
        "baro_altitude": 10000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "geo_altitude": 10100.0,
        "ingestion_timestamp": float(T0 + at),
        **others,
    }


def report(
    seq: int, latitude=40.0, longitude=-100.0, intensity="MOD", at: int = 0, **others
) -> dict:
    """Build a turbulence report. Its zone ID is unique unless it shares another report's type and time."""
    return {
        "seq": seq,
        "raw_text": f"TST UA /RM {seq}",
        "aircraft_type": "ZZ01",
        "time_observed": str(T0 + at),
        "latitude": latitude,
        "longitude": longitude,
        "altitude_ft_msl": 33000.0,
        "turbulence_intensity": intensity,
        "turbulence_type": f"KIND{seq}",
        "ingestion_timestamp": float(T0 + at),
        **others,
    }


def advisory(
    seq: int, ring: list, at: int = 0, hazard: str | None = "TURB", **properties
) -> dict:
    """Build a stored advisory record from a polygon ring of (lon, lat) vertices."""
    return {
        "seq": seq,
        "type": hazard,
        "geometry": json.dumps({"type": "Polygon", "coordinates": [ring]}),
        "properties": json.dumps(properties),
        "source": "GAIRMET",
        "ingested_at": float(T0 + at),
    }


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north)]


def make_poll(
    poll_id: int,
    body: object,
    status: int | None = 200,
    at: float | None = None,
    poller_id: int = 1,
) -> dict:
    """Build a raw poll response record. The body is serialised as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetched_at = T0 + (10.0 * poll_id if at is None else at)
    return {
        "poll_id": poll_id,
        "poller_id": poller_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": text,
    }


def message(record: dict) -> dict:
    """Convert a flight or report record to a topic message."""
    return {
        "seq": record["seq"],
        "value": json.dumps(
            {key: value for key, value in record.items() if key != "seq"}
        ),
    }


def vector(record: dict) -> list:
    """Convert a flight record to a state vector."""
    values = list(record.values())
    return [*values[1:13], None, record["geo_altitude"]]
