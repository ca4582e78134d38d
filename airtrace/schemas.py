"""Declared schemas for the raw, bronze and silver position layers and for external tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by nullable `columns`."""
    inherited = [field for schema in schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of `schema`, in the order given."""
    return StructType([schema[name] for name in names])


def with_required_fields(schema: StructType, *names: str) -> StructType:
    """Return `schema` with the named fields declared NOT NULL and all others nullable."""
    return StructType(
        [StructField(f.name, f.dataType, f.name not in names) for f in schema]
    )


# State vector fields, in the order the feed sends them.
STATE_VECTOR = struct(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=DOUBLE,
    last_contact=DOUBLE,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(DOUBLE),
    geo_altitude=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=LONG,
)

RAW_STATE = with_required_fields(
    struct(STATE_VECTOR, ingest_ts=TIMESTAMP, source_time=LONG, batch_id=LONG),
    "ingest_ts",
    "source_time",
    "batch_id",
)

BRONZE_STATE = struct(RAW_STATE, time_position_ts=TIMESTAMP)

# A report is a silver row: the state vector without `sensors`, with epoch times as timestamps.
REPORT_KEY = ("icao24", "time_position")
REPORT = with_required_fields(
    struct(
        **{
            field.name: (
                TIMESTAMP
                if field.name in ("time_position", "last_contact")
                else field.dataType
            )
            for field in STATE_VECTOR
            if field.name != "sensors"
        },
        ingest_ts=TIMESTAMP,
    ),
    *REPORT_KEY,
    "ingest_ts",
)

SNAPSHOT = struct(snapshot_id=LONG, fetched_at=TIMESTAMP, body=STRING)

RULE_OUTCOMES = ArrayType(struct(dataset=STRING, name=STRING, passed=LONG, failed=LONG))

EVENT = struct(
    event_id=LONG,
    event_type=STRING,
    event_time=TIMESTAMP,
    origin=struct(update_id=STRING, pipeline_id=STRING),
    expectations=RULE_OUTCOMES,
    message=STRING,
)

LABEL = struct(
    label_id=LONG,
    icao24=STRING,
    label_ts=TIMESTAMP,
    delay_minutes=DOUBLE,
    needs_maintenance=BOOLEAN,
)

AIRPORT = struct(
    airport=STRING,
    airport_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation=DOUBLE,
    min_lat=DOUBLE,
    max_lat=DOUBLE,
    min_lon=DOUBLE,
    max_lon=DOUBLE,
)

ZONE = struct(
    zone_id=LONG,
    airport=STRING,
    priority=INT,
    ring=ArrayType(struct(lon=DOUBLE, lat=DOUBLE)),
)

COUNTRY = struct(country_code=STRING, country_name=STRING)
