"""Small adversarial tables that exercise boundary conditions. All data, including corrupted text, is synthetic.

Coordinates and timestamps are drawn from coarse grids, so that points fall exactly on edges and time gaps exactly
on thresholds. ``seq`` values overlap across tables, and keys are skewed: one address and one zone id account for
over a third of the rows. Wherever a column allows it, some values are null, NaN, infinite or out of range.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.records import (
    T0,
    advisory,
    flight,
    message,
    make_poll,
    rectangle,
    report,
    vector,
)

LOCATIONS = [
    (40, -100),
    (40, -100),
    (0, 0),
    (46.5, 8),
    (-17, 179.5),
    (-17, -179.5),
    (89.25, 30),
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e300, -1e300, 181.0]
# Speeds are averaged, and summing doubles that include both 1e300 and -1e300 is order-dependent in any engine.
BAD_SPEEDS = [number for number in BAD_NUMBERS if number != -1e300]
INTENSITIES = [
    "NEG",
    "LGT",
    "MOD",
    "MOD",
    "SEV",
    "EXTRM",
    "mod-sev ",
    " lgt",
    "Unknown",
    "",
    "a,b",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "None",
        "0",
        "12:00Z",
        f" {T0}",
        f"{T0}\n",
        f"-{T0}",
        "9" * 18,
        "9" * 20,
        "2024-01-01T00:00:00",
    ),
    *(
        "2024-02-30T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:00.5Z",
        "2024-01-01 00:00:00Z",
    ),
]
EDGE_CASE_TIME_STEPS = [-600, 121, 300, 301, 600, 601, 900, 901, 1800, 1801, -3600]
EDGE_CASE_VALUES = [
    None,
    "",
    "n/a",
    "12",
    "1.5e1",
    "nan",
    "1d",
    " 7",
    3,
    2.5,
    True,
    [],
    [1],
    {},
    {"a": 1},
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "{}",
    " { } ",
    "[]",
    "[1]",
    "7",
    '"text"',
    "{bad",
    '{"icao24": NaN}',
    "[1,]",
    "{}{}",
]
EXTREME_TIMESTAMPS = [0.0, -1.5, 1e18, -1e18, 1e300, -1e300, 1.7e308, -1.7e308]
EXTREME_INTEGERS = [2**63 - 1, 2**63 - 30, 2**63 - 300, 2**53 + 1, 30 - 2**63, -(2**63)]
EXTREMES_BY_COLUMN = {
    **dict.fromkeys(
        ["ingestion_timestamp", "fetched_at", "ingested_at"], EXTREME_TIMESTAMPS
    ),
    **dict.fromkeys(["time_position", "last_contact"], EXTREME_INTEGERS),
    "time_observed": [str(2**63 - 1)],
    "true_track": [1e300],
    "geometry": [
        f'{{"type": "Polygon", "coordinates": [[{vertex}, [2, 1.2], [3, 1.1]]]}}'
        for vertex in ("[1e300, 1]", "[1, -1e300]", "[1e999, 1]")
    ],
}


def make_adversarial_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "flights": _make_flights(rng, 900) + _make_plausible_legs(rng, first_seq=1500),
        "turbulence_reports": _make_reports(rng, 350),
        "advisories": _make_advisories(rng, 200),
        "telemetry_messages": _messages(rng, _make_flights(rng, 400)),
        "turbulence_messages": _messages(rng, _make_reports(rng, 250)),
        "state_polls": _polls(
            rng,
            lambda: {
                "states": [
                    _make_state_vector(rng, row) for row in _make_flights(rng, 6)
                ]
            },
        ),
        "pirep_polls": _polls(
            rng, lambda: [_make_pilot_report(rng, row) for row in _make_reports(rng, 6)]
        ),
        "isigmet_polls": _polls(rng, lambda: _make_advisory_body(rng)),
        "gairmet_polls": _polls(rng, lambda: _make_advisory_body(rng)),
    }


def make_extreme_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build adversarial tables whose ids, timestamps and vertices also reach the limits of their data types."""
    tables = make_adversarial_tables(seed)
    rng = random.Random(seed)
    for records in tables.values():
        order_col = "poll_id" if "poll_id" in records[0] else "seq"
        records[0][order_col], records[-1][order_col] = -(2**63), 2**63 - 1
        for record in records:
            for column, values in EXTREMES_BY_COLUMN.items():
                if column in record:
                    record[column] = _maybe_replace(rng, record[column], values, 0.1)
    # Make advisories with extreme timestamps unique: a huge validity period would correctly expand to a row per hour.
    for record in tables["advisories"]:
        if record["ingested_at"] in EXTREME_TIMESTAMPS:
            record["properties"] = json.dumps({"listing": record["seq"]})
    return tables


def _sample_arrival_seqs(rng, count):
    return sorted(rng.sample(range(-50, 1500), count))


def _maybe_replace(rng, value, replacements, probability=0.05):
    return rng.choice(replacements) if rng.random() < probability else value


def _jitter_location(rng, location):
    return [
        _maybe_replace(rng, coordinate + rng.randint(-5, 5) / 4, BAD_NUMBERS, 0.03)
        for coordinate in location
    ]


def _make_flights(rng, count):
    addresses = ["000000"] * 6 + [
        "aaaaaa",
        "AAAAAA",
        "bbbbbb",
        "cccccc",
        "dddddd",
        "é",
        "",
        None,
    ]
    time_offsets = {}
    base_locations = {}
    headings = {}
    rows = []
    for seq in _sample_arrival_seqs(rng, count):
        if rows and rng.random() < 0.06:
            rows.append({**rng.choice(rows), "seq": seq})
            continue
        address = rng.choice(addresses)
        step_s = _maybe_replace(
            rng, rng.choice([0, 30, 30, 60, 120]), EDGE_CASE_TIME_STEPS, 0.15
        )
        offset_s = time_offsets[address] = time_offsets.get(address, 0) + step_s
        if address not in base_locations or rng.random() < 0.08:
            base_locations[address] = rng.choice(LOCATIONS)
        headings[address] = (
            headings.get(address, 0) + rng.choice([0, 60, 90, 90.5, 180, -30])
        ) % 360
        record = flight(
            seq,
            *_jitter_location(rng, base_locations[address]),
            at=offset_s,
            icao24=address,
            callsign=_maybe_replace(
                rng, "TST1", [None, None, "", "tst2", "ABC9", "1AB", "ÄBC"], 0.5
            ),
            origin_country=rng.choice(["Nowhere", 'Zürn "land"\n\U0001f6eb', None]),
            on_ground=_maybe_replace(rng, False, [True, True, None], 0.25),
            baro_altitude=_maybe_replace(
                rng,
                rng.choice([9144.0, 9300.0, 9444.0, 10363.2, 0.0]),
                BAD_NUMBERS,
                0.1,
            ),
            velocity=_maybe_replace(
                rng, rng.choice([0.0, 150.0, 400.0, 401.0]), BAD_SPEEDS, 0.1
            ),
            true_track=_maybe_replace(
                rng, float(headings[address]), [None, math.nan, math.inf, 360.0, -1.0]
            ),
            vertical_rate=_maybe_replace(
                rng, rng.choice([-5.0, 0.0, 2.5, 5.0, 6.0]), BAD_NUMBERS
            ),
            geo_altitude=_maybe_replace(rng, 9500.0, BAD_NUMBERS, 0.2),
            ingestion_timestamp=T0
            + offset_s
            + _maybe_replace(rng, 0.0, [0.5, 300.0, 7200.0, 86400.0], 0.15),
        )
        for time_col in ("time_position", "last_contact"):
            record[time_col] = _maybe_replace(
                rng, record[time_col], [None, None, 0, -61, 10**12], 0.04
            )
        rows.append(record)
    return rows


def _make_plausible_legs(rng, first_seq, n_legs=6, positions_per_leg=25):
    """Build flight legs with physically plausible positions; some of their measurements are still invalid."""
    return [
        flight(
            first_seq + leg * positions_per_leg + step,
            39.5 + rng.randint(0, 2) / 32,
            -101 + step / 8,
            at=60 * step,
            icao24=f"e{leg}",
            baro_altitude=_maybe_replace(rng, 9000.0, BAD_NUMBERS, 0.2),
            velocity=_maybe_replace(rng, 200.0, BAD_SPEEDS, 0.2),
            vertical_rate=_maybe_replace(rng, 0.0, BAD_NUMBERS, 0.2),
        )
        for leg in range(n_legs)
        for step in range(positions_per_leg)
    ]


def _make_reports(rng, count):
    rows = []
    for seq in _sample_arrival_seqs(rng, count):
        offset_s = rng.randrange(-1800, 7200, 300)
        if rows and rng.random() < 0.25:
            rows.append(
                {
                    **rng.choice(rows),
                    "seq": seq,
                    "ingestion_timestamp": float(T0 + offset_s),
                }
            )
            continue
        observed_at = T0 + offset_s - rng.choice([0, 600, 3600, 3900, -300])
        tz = timezone(timedelta(minutes=rng.choice([0, 60, -330])))
        observed_iso = (
            datetime.fromtimestamp(observed_at, tz).isoformat().replace("+00:00", "Z")
        )
        is_hot_key = rng.random() < 0.4
        rows.append(
            report(
                seq,
                *_jitter_location(rng, rng.choice(LOCATIONS)),
                intensity=rng.choice(INTENSITIES),
                at=offset_s,
                raw_text=rng.choice(
                    [
                        None,
                        "UA /TB LGT-MOD\tsev/IC EXTRM",
                        "ua /tb neg",
                        "/TBMOD",
                        "/RM SEV /TB /TB MOD",
                        "/TB MODERATE",
                    ]
                ),
                time_observed=(
                    None
                    if is_hot_key
                    else _maybe_replace(
                        rng,
                        rng.choice([str(observed_at), observed_iso]),
                        EDGE_CASE_TIMESTAMPS,
                        0.2,
                    )
                ),
                turbulence_type=(
                    "CAT" if is_hot_key else rng.choice(["CAT", "CHOP", "None", None])
                ),
                altitude_ft_msl=_maybe_replace(
                    rng,
                    rng.choice([26000.0, 30000.0, 34001.0, 60000.0]),
                    BAD_NUMBERS,
                    0.1,
                ),
            )
        )
    return rows


def _make_ring(rng):
    lat, lon = rng.choice(LOCATIONS)
    random_vertices = [
        (lon + rng.randint(-6, 6) / 4, lat + rng.randint(-6, 6) / 4)
        for _ in range(rng.choice([2, 3, 3, 4, 5, 21]))
    ]
    box = rectangle(lon - 0.75, lat - 0.75, lon + 0.25, lat + 1)
    return rng.choice(
        [
            random_vertices,
            random_vertices,
            random_vertices + random_vertices[:1],
            box,
            box[::-1] + box[:1] * 2,
            [(lon, lat), (lon + 1, lat + 1), (lon + 2, lat + 2)],
            [(179, lat), (-179, lat), (-179, lat + 0.5)],
            [(lon, lat)] * 3,
        ]
    )


def _make_advisories(rng, count):
    edge_case_geometries = [
        "null",
        '{"type": "Polygon", "coordinates": []}',
        '{"type": "Polygon", "coordinates": [[[1, 2], [3, "4"], [5, 1]]]}',
        '{"type": "Polygon", "coordinates": [[[1, 2], [3, null], [5, 1], [2, 2]]]}',
        '{"type": "LineString", "coordinates": [[1, 2], [3, 4], [5, 1]]}',
        '{"type": "MultiLineString", "coordinates": [[[1, 2], [3, 4], [5, 1]]]}',
    ]
    rows = []
    for seq in _sample_arrival_seqs(rng, count):
        offset_s = _maybe_replace(
            rng, rng.randrange(-3600, 10800, 900), [86400, -86400]
        )
        if rows and rng.random() < 0.65:
            rows.append(
                {
                    **rng.choice(rows[-8:]),
                    "seq": seq,
                    "ingested_at": float(T0 + offset_s),
                }
            )
            continue
        ring, hazard = _make_ring(rng), rng.choice(
            ["TURB", "turb-hi", "ICE", "null", None]
        )
        properties = {
            "base_ft": rng.choice(["SFC", 30000, 30001, None]),
            "top_ft": rng.choice(["1", 30000, 50000.5]),
        }
        properties |= rng.choice(
            [
                {},
                {"points": ""},
                {"points": None, "latlonpairs": "x"},
                {"points": [1]},
                {"severity": "sev"},
            ]
        )
        if any(
            isinstance(properties.get(key), str) for key in ("points", "latlonpairs")
        ):
            ring = [vertex[::-1] for vertex in ring]
        row = advisory(seq, ring, offset_s, hazard, **properties)
        rows.append(
            {
                **row,
                "geometry": _maybe_replace(
                    rng, row["geometry"], edge_case_geometries, 0.15
                ),
                "properties": _maybe_replace(rng, row["properties"], ["null", "[]"]),
            }
        )
    return rows


def _nullify_non_finite(record):
    return {
        key: None if isinstance(value, float) and not math.isfinite(value) else value
        for key, value in record.items()
    }


def _corrupt_fields(rng, fields, probability=0.06):
    return {
        key: _maybe_replace(rng, value, EDGE_CASE_VALUES, probability)
        for key, value in fields.items()
        if rng.random() > probability
    }


def _messages(rng, records):
    rows = []
    for record in records:
        payload = message(
            {**_corrupt_fields(rng, _nullify_non_finite(record)), "seq": record["seq"]}
        )["value"]
        payload_variants = [
            payload[:-5],
            payload + " x",
            payload + ",1]",
            f"\n {payload}\t",
            f"[{payload}]",
            payload[:-1] + ', "latitude": 40.25, "icao24": "twice"}',
        ]
        rows.append(
            {
                "seq": record["seq"],
                "value": _maybe_replace(
                    rng, payload, payload_variants * 2 + EDGE_CASE_PAYLOADS, 0.25
                ),
            }
        )
    return rows


def _polls(rng, make_body):
    rows = []
    for poll_id in sorted(rng.sample(range(500), 70)):
        payload = json.dumps(make_body())
        payload_variants = [
            payload[:-3],
            payload + "]",
            '{"states": null}',
            '{"states": {"a": []}}',
            '{"features": null}',
            *EDGE_CASE_PAYLOADS,
        ]
        status = _maybe_replace(rng, 200, [None, 203, 204, 399, 400, 500], 0.2)
        offset_s = rng.choice([10, 60]) * rng.randrange(120)
        rows.append(
            make_poll(
                poll_id,
                _maybe_replace(rng, payload, payload_variants, 0.2),
                status,
                offset_s,
                poller_id=rng.choice([1, 1, 2, 3]),
            )
        )
    return rows


def _make_state_vector(rng, record):
    values = [
        _maybe_replace(rng, value, [*EDGE_CASE_VALUES, 2**63, -(2**63)], 0.04)
        for value in vector(_nullify_non_finite(record))
    ]
    values[1] = _maybe_replace(
        rng, values[1], ["", "   ", " A B\t", "\u00a0X\u2003"], 0.3
    )
    return _maybe_replace(
        rng,
        values,
        [values[:13], [], None, {"0": 1}, "text", values + [{}, "more"]],
        0.15,
    )


def _make_pilot_report(rng, record):
    record = _nullify_non_finite(record)
    fields = {
        "raw_text": record["raw_text"],
        "ac_type": "ZZ01",
        "obs_time": rng.choice([record["time_observed"], T0, -5]),
        "alt_ft_msl": record["altitude_ft_msl"],
        rng.choice(["turb", "turb", "turb-int", "TURB"]): rng.choice([True, None]),
        "turb_int": record["turbulence_intensity"],
        "turb_type": record["turbulence_type"],
        "lat": 1,
        "lon": 2,
    }
    position = [record["longitude"], record["latitude"]]
    geometry = _corrupt_fields(
        rng,
        {
            "coordinates": _maybe_replace(
                rng, position, [position[:1], position + [9], ["1", 2], [0, 0.0]], 0.15
            )
        },
    )
    fields = _corrupt_fields(rng, fields, 0.1)
    return rng.choice(
        [
            _corrupt_fields(rng, {"geometry": geometry, "properties": fields}),
            {**fields, "geometry": geometry},
            fields,
        ]
    )


def _make_advisory_body(rng):
    def make_flat_record():
        pairs = [
            (
                str(lat),
                _maybe_replace(
                    rng,
                    str(lon),
                    ["+1e1", ".5", "5.", "x", "nan", "1_0", "1,2", ""],
                    0.06,
                ),
            )
            for lon, lat in _make_ring(rng)
        ]
        separator = rng.choice([" ", " ", "\t", " \n ", "\u2003"])
        points = separator.join(",".join(pair) for pair in pairs) + rng.choice(
            ["", "", separator, " 9"]
        )
        lat_lon_pairs = (
            separator
            + separator.join(separator.join(pair) for pair in pairs)
            + rng.choice(["", " junk", " 9 "])
        )
        ring_fields = rng.choice(
            [
                {"points": points},
                {"latlonpairs": lat_lon_pairs},
                {"points": points, "latlonpairs": lat_lon_pairs},
            ]
        )
        return _corrupt_fields(
            rng,
            {
                "hazard": "TS",
                "top_ft": 1.0,
                "properties": {"hazard": "inner"},
                **ring_fields,
            },
            0.15,
        )

    def make_geojson_feature():
        geometry = _corrupt_fields(
            rng, {"type": "Polygon", "coordinates": [_make_ring(rng)]}, 0.1
        )
        return _corrupt_fields(
            rng,
            {
                "properties": _corrupt_fields(rng, {"hazard": "IFR"}, 0.2),
                "geometry": geometry,
                "points": "1,1 2,2 3,1",
            },
            0.15,
        )

    def make_items(factory):
        return [
            _maybe_replace(rng, factory(), EDGE_CASE_VALUES, 0.1)
            for _ in range(rng.randrange(7))
        ]

    return rng.choice(
        [
            make_items(make_flat_record),
            make_items(make_flat_record),
            {"features": make_items(make_geojson_feature)},
        ]
    )
