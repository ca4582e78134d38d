"""Synthetic test datasets: one made almost entirely of edge cases, and one that is empty.

Timestamps fall on every threshold and one microsecond off it. Positions lie on boundaries, at the
poles and on both sides of the antimeridian. One skewed address holds a third of the rows, and any
measurement can be null.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from airtrace import schemas
from tests.rows import (
    START_EPOCH,
    airport,
    make_arrow_table,
    at,
    make_raw_row,
    make_report,
    to_state_vector,
)

SCHEMAS = {
    "snapshots": schemas.SNAPSHOT,
    "raw_states": schemas.RAW_STATE,
    "stored_states": schemas.REPORT,
    "airway_states": schemas.REPORT,
    "event_log": schemas.EVENT,
    "flight_labels": schemas.LABEL,
    "airports": schemas.AIRPORT,
    "airport_zones": schemas.ZONE,
    "countries": schemas.COUNTRY,
}

ICAO_ADDRESSES = [
    "abc123",
    "ABC123",
    "",
    "～",
    "\U0001f6e9",
    *(f"f0000{n}" for n in range(9)),
]
GAP_SECONDS = [
    1e-6,
    30,
    30,
    60,
    60,
    60,
    60,
    60,
    120,
    120.000001,
    300,
    599.999999,
    600,
    600.000001,
]

COORDINATES = [
    (40.6, -74.2),
    (40.8, -73.9),
    (40.8000001, -74.0),
    (51.1, 0.3),
    (90.0, 0.0),
    (89.99, 170.0),
    (-90.0, -180.0),
    (0.0, 180.0),
    (0.01, -179.99),
    (0.0, -179.95),
    (-0.5, -0.5),
    (0.0, 0.0),
    (-0.005, 0.005),
    (1.0, 1.0),
    (1.0, 2.0),
    (2.0, 1.0),
    (1.5, 1.0),
    (0.5, 0.5),
    (0.125, -0.125),
]

FIELD_VALUES = {
    "callsign": ["ONE1    "] * 8 + [" ONE1   ", "TWO2    ", "        ", "", None],
    "origin_country": [
        "Testland",
        "Testland",
        "TESTLAND",
        "Testland ",
        "",
        "Ré",
        "Ré",
    ],
    "baro_altitude": [None, -1000, -0.5, 3000, 3000, 3299.5, 3300, 3550, 15000, 15001],
    "on_ground": [False, False, False, False, True, None],
    "velocity": [None, 0.0, 199.5, 200.0, 200.0, 200.25, 201.0, 400.0, 400.5],
    "true_track": [None, 0.0, 90.0, 180.0, 180.0, 270.0, 359.9],
    "vertical_rate": [None, 0.0, 0.0, 5.0, -5.0, 25.0, -25.0, 25.5, -26.0],
    "squawk": [None, "0010", "7700", "7700", "7500", "7700 "],
    "spi": [None, False, True],
}

# Deliberately malformed response bodies.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "{}",
    "no feed today",
    '{"time":1,"states":[["cut',
    '{"time":1,"states":[["abc123"]]} trailing',
    '{"time":1},{"time":2}',
    '[{"time":1,"states":[["abc123"]]}]',
    '{"time":"1","states":[["abc123"]]}',
    '{"time":1.5,"states":[["abc123"]]}',
    '{"time":1,"states":[["abc123"],7]}',
    '{"time":1,"states":{}}',
    "{'time':1,'states':[['abc123']]}",
    '{"time":5,"states":null}',
    '{"time":null,"states":[null,[],[123456]]}',
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    raw_rows = _random_raw_rows(rng)
    return _write(
        output_dir,
        stored_states=[
            make_report(
                address,
                time,
                **_random_state_vector(rng),
                ingest_ts=at(time + rng.choice([1, 900])),
            )
            for address, time in _keys(rng)
        ],
        raw_states=raw_rows,
        snapshots=_snapshots(rng, raw_rows),
        event_log=_random_events(rng),
        flight_labels=_random_labels(rng),
        airports=[
            airport("BBB", 0.0, 0.0),
            airport("AAA", 0.0, 0.0, reach=0.0),
            airport("CCC", 1.0, 1.0, reach=0.5),
            airport("POL", 89.875, 0.0),
            airport("EST", 0.0, 179.875),
            airport("NIL", -45.0, 100.0),
        ],
        airport_zones=[
            _make_zone(4, "BBB", 2, (0, 0), (2, 0), (2, 2), (1, 1), (0, 2)),
            _make_zone(3, "CCC", 2, (1, 1), (1, 3), (3, 3), (3, 1), (1, 1)),
            _make_zone(9, "AAA", 1, (-1, -1), (0.5, -1), (0.5, 0.5)),
            _make_zone(5, "EST", 1, (179, -1), (180, -1), (180, 1), (179, 1)),
            _make_zone(6, "POL", 1, (-5, 89), (5, 89), (5, 90), (-5, 90)),
        ],
        countries=[
            {"country_code": code, "country_name": name}
            for code, name in [("TL", "Testland"), ("T2", "Testland"), ("RE", "Ré")]
        ],
    )


def write_empty_dataset(output_dir: Path) -> Path:
    return _write(output_dir)


def _write(output_dir: Path, **tables: list[dict]) -> Path:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _keys(rng: random.Random) -> list[tuple[str, float]]:
    keys = [
        ("000000", seconds / 2) for seconds in rng.sample(range(-14400, 28800, 15), 500)
    ]
    for address in ICAO_ADDRESSES:
        seconds = -7200.0
        for _ in range(70):
            seconds = round(seconds + rng.choice([*GAP_SECONDS * 3, 4000]), 6)
            keys.append((address, seconds))
    return keys


def _random_state_vector(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    sampled_fields = {
        column: rng.choice(options) for column, options in FIELD_VALUES.items()
    }
    return {"latitude": latitude, "longitude": longitude, **sampled_fields}


def _random_raw_rows(rng: random.Random) -> list[dict]:
    defects = [
        {"icao24": None},
        {"origin_country": None},
        {"icao24": None, "time_position": None},
        {"time_position": 0.0},
        {"time_position": -1.0},
        {"time_position": 1e300},
        {"last_contact": 1e300},
        {"last_contact": -6.5},
        {"source_time": 9 * 10**18},
        {"longitude": None},
        {"longitude": 180.5, "latitude": -90.5},
        {"baro_altitude": -1000.5},
        {"velocity": -0.5},
        {"sensors": []},
        {"sensors": [7.0, None, 7.0]},
        {"sensors": [7.0, 8.0]},
    ]
    rows = []
    for address, seconds in _keys(rng):
        for _ in range(rng.choice([1, 1, 2, 3])):
            arrival_seconds = (
                int(seconds) // 30 + rng.choice([1, 1, 1, 1, 20, 21, 200])
            ) * 30
            overrides = {**_random_state_vector(rng), **rng.choice(defects + [{}] * 40)}
            rows += [
                make_raw_row(address, seconds, arrival_seconds, **overrides)
            ] * rng.choice([1, 1, 1, 2])
    return rows


def _snapshots(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    bodies = list(MALFORMED_BODIES)
    for _ in range(40):
        vectors = []
        for row in rng.sample(raw_rows, 20):
            vector = [*to_state_vector(row), "extra"]
            vector[rng.choice([7, 9, 11, 17, 17, 17])] = rng.choice(
                ["n/a", "", "250", 12]
            )
            vectors.append(vector[: rng.choice([0, 9, 17, 17, 17, 18])])
        body = {"unknown": {"time": 3}, "states": vectors, "time": START_EPOCH}
        bodies.append(json.dumps(body, indent=rng.choice([None, 1])))
    return [
        {
            "snapshot_id": snapshot_id,
            "fetched_at": at(snapshot_id // 2 - 10.5),
            "body": body,
        }
        for snapshot_id, body in enumerate([*bodies, bodies[-1]])
    ]


def _random_events(rng: random.Random) -> list[dict]:
    def make_expectation() -> dict | None:
        expectation = {
            "dataset": rng.choice(["bronze"] * 9 + [None]),
            "name": rng.choice(["first", "first", "second", None]),
            "passed": rng.choice([None, 0, 7, 9, 90, 90]),
            "failed": rng.choice([None, 0, 1, 1, 3, 10]),
        }
        return rng.choice([expectation] * 9 + [None])

    events = []
    for event_id in range(600):
        origin = {
            "update_id": rng.choice([f"run{event_id // 3}"] * 9 + [None]),
            "pipeline_id": rng.choice(["busy", "busy", "busy", "rare", None]),
        }
        event = {
            "event_id": event_id,
            "event_type": rng.choice(["flow_progress"] * 5 + ["update_progress"]),
            "event_time": at(event_id // 12 * 20_000),
            "origin": rng.choice([origin] * 9 + [None]),
            "expectations": rng.choice(
                [
                    None,
                    [],
                    [make_expectation()],
                    [make_expectation(), make_expectation(), make_expectation()],
                ]
            ),
        }
        events += [event] * rng.choice([1, 1, 2])
    return events


def _random_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "icao24": rng.choice([*ICAO_ADDRESSES, "nobody", *["000000"] * 7]),
            "label_ts": at(
                rng.randrange(-7500, 20000, 300) + rng.choice([0, -1e-6, 17])
            ),
            "delay_minutes": rng.choice([None, -5.0, 10.0, 300.0]),
            "needs_maintenance": rng.choice([None, False, True]),
        }
        for label_id in range(300)
    ]


def _make_zone(
    zone_id: int, airport_code: str, priority: int, *vertices: tuple[float, float]
) -> dict:
    ring = [{"lon": float(lon), "lat": float(lat)} for lon, lat in vertices]
    return {
        "zone_id": zone_id,
        "airport": airport_code,
        "priority": priority,
        "ring": ring,
    }
