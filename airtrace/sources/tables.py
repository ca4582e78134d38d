"""Catalog table definitions: names, schemas, keys and partitioning."""

from dataclasses import dataclass

from pyspark.sql.types import ArrayType, BinaryType, StructType

from airtrace import schemas
from airtrace.schemas import (
    DOUBLE,
    INT,
    LONG,
    REPORT,
    REPORT_KEY,
    STRING,
    TIMESTAMP,
    select_fields,
    struct,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table, named `layer.table`.

    Incremental tables are partitioned by the UTC date of their `dated_by` timestamp column. All
    other tables are written as full snapshots, with one partition per version.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partition_column(self) -> str:
        if self.dated_by is None:
            return "version"
        return "ingest_date" if self.dated_by.startswith("ingest_") else "event_date"


_AIRCRAFT = ("icao24",)
_FAILED_RULES = struct(failed_rules=ArrayType(STRING))
_MEASURES = select_fields(REPORT, "baro_altitude", "velocity", "vertical_rate")

RAW = Table(
    "bronze.raw_states",
    struct(struct(snapshot_id=LONG, vector_index=INT), schemas.RAW_STATE),
    dated_by="ingest_ts",
)
CORRUPT_SNAPSHOTS = Table(
    "bronze.corrupt_snapshots",
    struct(snapshot_id=LONG, ingest_ts=TIMESTAMP, body=STRING),
    ("snapshot_id",),
    "ingest_ts",
)
BRONZE = Table("bronze.valid_states", schemas.BRONZE_STATE, dated_by="ingest_ts")
QUARANTINE = Table(
    "bronze.quarantined_states",
    struct(schemas.RAW_STATE, _FAILED_RULES),
    dated_by="ingest_ts",
)
ON_TIME_STATES = Table(
    "bronze.punctual_states", schemas.BRONZE_STATE, dated_by="ingest_ts"
)

SILVER = Table("silver.clean_states", REPORT, REPORT_KEY, "time_position")
AIRWAY_HISTORY = Table("silver.airway_states", REPORT, REPORT_KEY, "time_position")
REJECTED = Table(
    "silver.rejected_states", struct(REPORT, _FAILED_RULES), REPORT_KEY, "time_position"
)
SILVER_CHANGES = Table(
    "silver.changes",
    struct(REPORT, change_type=STRING, commit_version=LONG, committed_ts=TIMESTAMP),
    ("commit_version", *REPORT_KEY, "change_type"),
    "committed_ts",
)
SILVER_COMMITS = Table(
    "silver.commits",
    struct(commit_version=LONG, committed_ts=TIMESTAMP, job=STRING, change_count=LONG),
)
ZONED_REPORTS = Table(
    "silver.zoned_states",
    struct(REPORT, zone_id=LONG, airport=STRING),
    REPORT_KEY,
    "time_position",
)
ACCEPTED_LOADS = Table("silver.accepted_loads", schemas.RAW_STATE, dated_by="ingest_ts")
DISTINCT_POSITIONS = Table(
    "silver.distinct_positions",
    struct(
        select_fields(REPORT, *REPORT_KEY, "callsign", "origin_country"),
        select_fields(
            REPORT, "longitude", "latitude", "baro_altitude", "velocity", "ingest_ts"
        ),
    ),
    REPORT_KEY,
    "time_position",
)

CURRENT_FLIGHTS = Table("gold.current_flights", REPORT, _AIRCRAFT)
LAST_SEEN = Table(
    "gold.last_seen", select_fields(REPORT, *REPORT_KEY, "ingest_ts"), _AIRCRAFT
)
CONGESTION = Table(
    "gold.airport_congestion",
    struct(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        airport=STRING,
        flight_count=LONG,
        avg_altitude=DOUBLE,
        max_velocity=DOUBLE,
    ),
    ("window_start", "airport"),
    "window_start",
)
ZONE_CONGESTION = Table(
    "gold.zone_congestion",
    struct(
        zone_id=LONG,
        airport=STRING,
        window_start=TIMESTAMP,
        flight_count=LONG,
        aircraft_count=LONG,
        avg_altitude=DOUBLE,
        max_velocity=DOUBLE,
    ),
    ("zone_id", "window_start"),
    "window_start",
)
ANOMALY_FEED = Table(
    "gold.anomaly_feed",
    struct(
        select_fields(REPORT, "icao24", "callsign", "origin_country", "time_position"),
        select_fields(REPORT, "longitude", "latitude"),
        _MEASURES,
        ingest_ts=TIMESTAMP,
    ),
    REPORT_KEY,
    "time_position",
)
ANOMALY_CONTEXT = Table(
    "gold.anomaly_context",
    struct(
        select_fields(REPORT, *REPORT_KEY),
        _MEASURES,
        prior_count=LONG,
        prior_anomalies=LONG,
        prior_avg_altitude=DOUBLE,
        prior_avg_velocity=DOUBLE,
    ),
    REPORT_KEY,
    "time_position",
)
FLIGHT_LEGS = Table(
    "gold.flight_legs",
    struct(
        icao24=STRING,
        start_ts=TIMESTAMP,
        end_ts=TIMESTAMP,
        position_count=LONG,
        max_altitude=DOUBLE,
        max_velocity=DOUBLE,
    ),
    ("icao24", "start_ts"),
    "start_ts",
)
SIGNAL_LOSSES = Table(
    "gold.signal_losses",
    struct(
        struct(icao24=STRING, last_seen_ts=TIMESTAMP),
        select_fields(REPORT, "callsign", "longitude", "latitude", "baro_altitude"),
    ),
    ("icao24", "last_seen_ts"),
    "last_seen_ts",
)
AIRPORT_CROSSINGS = Table(
    "gold.airport_crossings",
    struct(
        select_fields(REPORT, *REPORT_KEY), left_airport=STRING, entered_airport=STRING
    ),
    REPORT_KEY,
    "time_position",
)
AIRCRAFT_SKETCHES = Table(
    "gold.aircraft_sketches",
    struct(
        origin_country=STRING,
        hour_start=TIMESTAMP,
        report_count=LONG,
        sketch=BinaryType(),
    ),
    ("origin_country", "hour_start"),
    "hour_start",
)

FEATURES = Table(
    "ml_features.flight_features",
    struct(
        icao24=STRING,
        feature_ts=TIMESTAMP,
        avg_velocity=DOUBLE,
        max_velocity=DOUBLE,
        avg_altitude=DOUBLE,
        max_altitude=DOUBLE,
        avg_vertical_rate=DOUBLE,
        position_count=LONG,
    ),
    ("icao24", "feature_ts"),
    "feature_ts",
)
LABELS = Table("ml_features.flight_labels", schemas.LABEL, ("label_id",), "label_ts")
OUTLIER_SCORES = Table(
    "ml_features.outlier_scores",
    struct(
        icao24=STRING, feature_ts=TIMESTAMP, score=DOUBLE, is_outlier=schemas.BOOLEAN
    ),
    ("icao24", "feature_ts"),
    "feature_ts",
)
FLEET_OUTLOOK = Table(
    "ml_features.fleet_outlook",
    struct(icao24=STRING, as_of=TIMESTAMP, predicted_delay=DOUBLE, risk=DOUBLE),
    _AIRCRAFT,
)
CONGESTION_OUTLOOK = Table(
    "ml_features.congestion_outlook",
    struct(
        airport=STRING,
        slot_start=TIMESTAMP,
        flight_count=LONG,
        predicted_count=DOUBLE,
        usual_count=DOUBLE,
    ),
    ("airport", "slot_start"),
    "slot_start",
)
FLIGHT_PHASES = Table(
    "ml_features.flight_phases",
    struct(
        select_fields(REPORT, *REPORT_KEY),
        phase=INT,
        centre_velocity=DOUBLE,
        centre_altitude=DOUBLE,
        centre_vertical_rate=DOUBLE,
        distance=DOUBLE,
    ),
    REPORT_KEY,
    "time_position",
)
USUAL_TRAFFIC = Table(
    "models.usual_traffic", struct(airport=STRING, usual_count=DOUBLE)
)

EVENT_LOG = Table("governance.event_log", schemas.EVENT, ("event_id",), "event_time")
DQ_RESULTS = Table(
    "governance.dq_results",
    struct(
        event_id=LONG,
        update_id=STRING,
        pipeline_id=STRING,
        event_ts=TIMESTAMP,
        expectations=schemas.RULE_OUTCOMES,
        published_ts=TIMESTAMP,
        catalog=STRING,
    ),
    ("event_id",),
    "event_ts",
)
LAYER_COUNTS = Table(
    "governance.layer_row_counts",
    struct(layer=STRING, row_count=LONG, published_ts=TIMESTAMP),
    dated_by="published_ts",
)
TABLE_CHECKS = Table(
    "governance.table_checks",
    struct(table_name=STRING, check_name=STRING, violations=LONG, checked_ts=TIMESTAMP),
    dated_by="checked_ts",
)
HOURLY_RULE_COUNTS = Table(
    "governance.hourly_rule_counts",
    struct(ingest_hour=TIMESTAMP, name=STRING, passed=LONG, failed=LONG),
    ("ingest_hour", "name"),
    "ingest_hour",
)
ARRIVALS = Table(
    "governance.arrivals",
    struct(ingest_ts=TIMESTAMP, cutoff_ts=TIMESTAMP, kept_rows=LONG, late_rows=LONG),
    ("ingest_ts",),
    "ingest_ts",
)
REJECTED_LOADS = Table(
    "governance.refused_loads",
    struct(struct(ingest_ts=TIMESTAMP, batch_id=LONG, row_count=LONG), _FAILED_RULES),
    dated_by="ingest_ts",
)
STREAM_COUNTS = Table(
    "governance.stream_row_counts",
    struct(
        job=STRING, batch_id=LONG, outcome=STRING, row_count=LONG, counted_ts=TIMESTAMP
    ),
    ("job", "batch_id", "outcome"),
    "counted_ts",
)

AIRPORTS = Table("lookup.airports", schemas.AIRPORT, ("airport",))
ZONES = Table("lookup.airport_zones", schemas.ZONE, ("zone_id",))
COUNTRIES = Table("lookup.countries", schemas.COUNTRY, ("country_code",))

# Streaming state persisted between micro-batches. These tables are used instead of Spark's state
# store, which would send all rows for a hot key (ICAO address) to a single task.
LAST_ARRIVALS = Table(
    "state.last_arrivals", struct(ingest_ts=TIMESTAMP, newest=TIMESTAMP)
)
LAST_SILVER_ARRIVALS = Table("state.last_silver_arrivals", LAST_ARRIVALS.schema)
OPEN_LEGS = Table("state.open_legs", FLIGHT_LEGS.schema)
PENDING_ALERTS = Table(
    "state.pending_alerts",
    struct(
        select_fields(FLIGHT_LEGS.schema, "icao24", "start_ts", "end_ts"),
        last=select_fields(
            REPORT.toNullable(),
            *(
                "time_position",
                "callsign",
                "longitude",
                "latitude",
                "baro_altitude",
                "on_ground",
            ),
        ),
    ),
)
OPEN_ZONE_REPORTS = Table(
    "state.open_zone_reports",
    select_fields(
        ZONED_REPORTS.schema,
        "zone_id",
        "airport",
        *REPORT_KEY,
        "baro_altitude",
        "velocity",
    ),
)
RECENT_KEYS = Table("state.recent_keys", select_fields(REPORT, *REPORT_KEY))
LAST_AIRPORT = Table(
    "state.last_airport", struct(select_fields(REPORT, *REPORT_KEY), airport=STRING)
)
RECENT_REPORTS = Table(
    "state.recent_reports", struct(select_fields(REPORT, *REPORT_KEY), _MEASURES)
)

TABLES = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
