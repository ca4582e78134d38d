"""Test data builders. All aircraft, countries and positions in the tests are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtrace import Catalog, Landing
from airtrace.schemas import REPORT, SNAPSHOT, STATE_VECTOR
from airtrace.sources.loads import Load
from airtrace.sources.tables import Table

# Midnight, so that negative offsets fall on the previous date.
START_TIME = datetime(2025, 3, 11, tzinfo=UTC)
START_EPOCH = int(START_TIME.timestamp())

JFK_POSITION = {"latitude": 40.7, "longitude": -74.0}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def offset(timestamp: datetime) -> float:
    return (timestamp - START_TIME).total_seconds()


def make_report(icao24: str | None, seconds: float, /, **overrides) -> dict:
    """Build a default airborne report with an event time `seconds` after `START_TIME`."""
    return {
        "icao24": icao24,
        "callsign": "TEST1   ",
        "origin_country": "Testland",
        "time_position": at(seconds),
        "longitude": 10.0,
        "latitude": 20.0,
        "baro_altitude": 5000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "ingest_ts": at(seconds + 5),
        **overrides,
    }


def make_raw_row(
    icao24: str | None,
    seconds: float,
    ingest_seconds: int | None = None,
    /,
    **overrides,
) -> dict:
    """Build a default raw row for the load ingested `ingest_seconds` after `START_TIME`."""
    ingest_seconds = int(seconds) + 5 if ingest_seconds is None else ingest_seconds
    raw_fields = {
        "time_position": START_EPOCH + float(seconds),
        "ingest_ts": at(ingest_seconds),
        "source_time": START_EPOCH + ingest_seconds,
        "batch_id": ingest_seconds,
    }
    return make_report(icao24, seconds, **{**raw_fields, **overrides})


def to_state_vector(row: dict) -> list:
    """Convert a raw row to the feed's positional state vector format."""
    return [row.get(name) for name in STATE_VECTOR.fieldNames()]


def make_snapshot(snapshot_id: int, fetch_seconds: float, *rows: dict) -> dict:
    body = {
        "time": START_EPOCH + int(fetch_seconds),
        "states": [to_state_vector(row) for row in rows],
    }
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": at(fetch_seconds),
        "body": json.dumps(body),
    }


def airport(code: str, latitude: float, longitude: float, reach: float = 0.125) -> dict:
    return {
        "airport": code,
        "latitude": latitude,
        "longitude": longitude,
        "min_lat": latitude - reach,
        "max_lat": latitude + reach,
        "min_lon": longitude - reach,
        "max_lon": longitude + reach,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from the rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = REPORT
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append(catalog: Catalog, table: Table, rows: Iterable[dict]) -> None:
    """Append rows to a table, simulating an upstream job."""
    with Load(catalog, "delivery") as load:
        load.append(table, frame(catalog.spark, rows, table.schema).coalesce(1))


def write_landing_file(directory: Path, *snapshots: dict) -> Landing:
    """Write snapshots to a new file in a landing directory, simulating a poller."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(snapshots, SNAPSHOT), directory / f"{uuid.uuid4().hex}.parquet"
    )
    return Landing(str(directory))


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted column values (tuples for multiple columns), with timestamps as seconds from `START_TIME`."""
    tuples = [
        tuple(
            offset(value) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in collect_records(df.select(*columns))
    ]
    tuples.sort(key=lambda row: [(value is not None, value) for value in row])
    return tuples if len(columns) > 1 else [row[0] for row in tuples]
