"""Test track analyses with no SQL equivalent against brute force or simulated ground truth."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from airtrace.schemas import AIRPORT
from airtrace.session import TASK_ROWS_SETTING, session_settings
from airtrace.sources.datasets import read_reports
from airtrace.statements import load_statement
from airtrace.tracks import queries
from airtrace.tracks.alerts import holding_patterns, position_jumps
from airtrace.tracks.corridors import CorridorConfig
from airtrace.tracks.movements import extract_flights
from airtrace.tracks.shared_addresses import split_shared_addresses
from airtrace.tracks.simplification import simplify
from airtrace.tracks.smoothing import smooth
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.rows import airport, frame, offset, collect_records, make_report, values

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def simulate_flight(
    icao24,
    start,
    latitude,
    longitude,
    heading,
    count=40,
    step=60,
    turn=0.0,
    **overrides,
):
    """Return noise-free reports for a flight at 200 m/s that turns `turn` degrees per second."""
    reports = []
    for second in range(count * step):
        if second % step == 0:
            position = {
                "latitude": latitude,
                "longitude": (longitude + 180) % 360 - 180,
            }
            reports.append(
                make_report(
                    icao24, start + second, true_track=heading % 360, **position
                )
            )
        course = math.radians(heading + turn / 2)
        latitude += 200 * math.cos(course) / METRES_PER_DEGREE
        longitude += (
            200
            * math.sin(course)
            / METRES_PER_DEGREE
            / math.cos(math.radians(latitude))
        )
        heading += turn
    return [{**row, **overrides} for row in reports]


def offset_position(row, north_metres, east_metres):
    east_degrees = (
        east_metres / METRES_PER_DEGREE / math.cos(math.radians(row["latitude"]))
    )
    return {
        **row,
        "latitude": row["latitude"] + north_metres / METRES_PER_DEGREE,
        "longitude": (row["longitude"] + east_degrees + 180) % 360 - 180,
    }


def add_position_noise(rows, metres=40):
    rng = random.Random(17)
    return [
        offset_position(row, rng.gauss(0, metres), rng.gauss(0, metres)) for row in rows
    ]


@pytest.mark.parametrize("task_rows", ["1000", "2"], ids=["whole", "cut"])
def test_simplification_matches_recursive_reference(spark, task_rows):
    rows = add_position_noise(
        [
            *simulate_flight("curved", 0, 0, 0, 90, count=150, turn=0.05),
            *simulate_flight("curved", 0.5, 10, 179, 90, callsign="ACROSS  "),
            *(
                row
                for n in range(4)
                for row in simulate_flight("shared", n, 20 * n, -50 * n, 100 * n)
            ),
            *simulate_flight("straight", 0, 0, 0, 0, count=90),
            *simulate_flight("pair", 0, 0, 0, 0, count=2, baro_altitude=None),
            *simulate_flight("lone", 0, 0, 0, 0, count=1),
        ]
    )
    rows += [
        make_report("tied", n, latitude=0.03 if n in (9, 10, 40) else 0.0)
        for n in range(50)
    ]
    tracks = defaultdict(list)
    for row in rows:
        point = (offset(row["time_position"]), row["longitude"], row["latitude"])
        tracks[row["icao24"], row["callsign"]].append(point)
    no_callsign_rows = [
        make_report("blank", 0, callsign="   "),
        make_report("blank", 1, callsign=None),
    ]

    with session_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        simplified_df = simplify(frame(spark, rows + no_callsign_rows))
    assert values(
        simplified_df, "icao24", "callsign", "time_position", "longitude", "latitude"
    ) == sorted(
        (*key, *point)
        for key, track in tracks.items()
        for point in brute_force.simplify_track(sorted(track), tolerance=0.02)
    )


def test_airport_rank_matches_reference_pagerank(spark, datasets):
    data_dir = datasets["sf0.01"]
    routes_sql = f"""SELECT origin, destination, flight_count FROM ({load_statement("route_matrix")})
        WHERE origin <> destination"""
    expected = brute_force.page_rank(
        run_sql("SELECT airport FROM airports", data_dir)["airport"].to_pylist(),
        (row.values() for row in run_sql(routes_sql, data_dir).to_pylist()),
    )
    scores = dict(values(queries.airport_rank(spark, data_dir), "airport", "score"))
    assert scores == pytest.approx(expected, abs=1e-11)


def test_holding_pattern_requires_full_circle_within_ten_minutes(spark):
    weaving = [
        make_report("weaving", 60 * n, true_track=n % 2 * 170.0) for n in range(20)
    ]
    circling = simulate_flight("circling", 0, 0, 0, 0, count=12, turn=-0.6)
    slow_turn = simulate_flight("slow", 0, 0, 0, 0, count=30, turn=0.54)
    invalid_heading = [
        make_report("garbled", 0),
        make_report("garbled", 60, true_track=1e300),
    ]
    patterns_df = holding_patterns(
        frame(spark, weaving + circling + slow_turn + invalid_heading)
    )
    # The ten-minute window is inclusive at both ends, so it covers eleven heading changes:
    # 396 degrees for the circling flight, but only 356.4 for the slow turn.
    assert values(patterns_df, "icao24", "first_ts", "max_turn") == [
        ("circling", 600, 396)
    ]


GROUND_TRUTH_TRACK = simulate_flight("a", 0, 50, 179, 80, count=300, step=10, turn=0.02)
OUTLIER_INDICES = {0, 57, 130, 131, 299}


@pytest.fixture(scope="module")
def observed_path(spark):
    rows = add_position_noise(GROUND_TRUTH_TRACK)
    for index in OUTLIER_INDICES:
        rows[index] = offset_position(rows[index], 30_000 * (-1) ** index, 5_000)
    rows[20] |= {"velocity": None}
    rows[80] |= {"true_track": None}
    rows[200] |= {"velocity": 900.0}
    rows[250] |= {"velocity": 600.0}
    return frame(spark, [*rows, make_report("lone", 5000)])


@pytest.fixture(scope="module")
def smoothed_path(observed_path):
    return smooth(observed_path).orderBy("time_position").toArrow()


def test_smoothing_rejects_outliers_and_reduces_position_error(smoothed_path):
    *track, isolated_report = smoothed_path.to_pylist()
    assert {
        index for index, row in enumerate(track) if row["is_glitch"]
    } == OUTLIER_INDICES
    assert (isolated_report["is_glitch"], isolated_report["correction_km"]) == (
        False,
        pytest.approx(0, abs=1e-9),
    )

    raw_errors, smoothed_errors = [], []
    for row, true_row in zip(track, GROUND_TRUTH_TRACK, strict=True):
        estimate = {
            "latitude": row["smoothed_latitude"],
            "longitude": row["smoothed_longitude"],
        }
        raw_errors.append(brute_force.distance_km(row, true_row))
        smoothed_errors.append(brute_force.distance_km(estimate, true_row))
    assert max(smoothed_errors) < 0.15
    assert statistics.median(smoothed_errors) < 0.6 * statistics.median(raw_errors)


@pytest.mark.usefixtures("tight_limits")
def test_smoothing_is_unchanged_by_slicing(observed_path, smoothed_path):
    assert_same_rows(smooth(observed_path), smoothed_path)


def test_incorrect_velocity_does_not_create_outliers_or_extra_tracks(spark):
    low_velocity_rows = simulate_flight(
        "000000", 0, 0, 0, 90, velocity=175.0, squawk="1234"
    )
    reports_df = frame(
        spark,
        add_position_noise(
            low_velocity_rows
            + simulate_flight("000000", 0.5, 30, 30, 0, callsign="OTHER   ")
        ),
    )
    assert smooth(reports_df).where("is_glitch").isEmpty()
    assert len(set(values(split_shared_addresses(reports_df), "track_id"))) == 2


def test_split_assigns_one_track_per_aircraft_sharing_an_address(spark):
    reports_by_aircraft = {
        "eastbound": simulate_flight("000000", 0.1, 0, -2, 90),
        "crossing it, with the same callsign": simulate_flight("000000", 0.2, -2, 0, 0),
        "turning": simulate_flight(
            "000000", 0.3, 30, 179, 60, turn=0.03, callsign="OTHER   "
        ),
        "nameless": simulate_flight("000000", 0.4, -40, 20, 200, callsign=None),
        "alone": simulate_flight("abc123", 0, 10, 10, 90),
    }
    reports_by_aircraft["turning"][10] |= {"callsign": None}
    reports_by_aircraft["alone"][10] |= {"latitude": 50.0}
    del reports_by_aircraft["turning"][20:23]
    aircraft_by_key = {
        (row["icao24"], row["time_position"]): name
        for name, rows in reports_by_aircraft.items()
        for row in rows
    }

    reports_df = frame(
        spark,
        add_position_noise(
            row for rows in reports_by_aircraft.values() for row in rows
        ),
    )
    split_rows = collect_records(split_shared_addresses(reports_df))
    assert len(split_rows) == len(aircraft_by_key)
    assignments = {
        (aircraft_by_key[row["icao24"], row["time_position"]], row["track_id"])
        for row in split_rows
    }
    assert (
        len(assignments)
        == len({track_id for _, track_id in assignments})
        == len(reports_by_aircraft)
    )
    assert {row["icao24"] for row in split_rows if row["is_shared"]} == {"000000"}


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_split_preserves_track_continuity_and_separates_short_tracks(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    callsign_change = simulate_flight("000000", 0.1, 0, 0, 90)
    inbound = simulate_flight("000000", 0.2, 30, 30, 0, callsign="IN")
    for row in callsign_change[20:]:
        row |= {"callsign": "RENAMED "}
    parking_position = inbound[-1]["latitude"] + 0.015, inbound[-1]["longitude"]
    outbound = simulate_flight("000000", 5400.2, *parking_position, 180, callsign="OUT")
    for row in (inbound[-1], outbound[0]):
        row |= {"on_ground": True}
    signal_gap = simulate_flight("000000", 0.3, -30, 60, 45)
    del signal_gap[10:25]
    reports_by_aircraft = {
        "changes its callsign": callsign_change,
        "turns round": inbound + outbound,
        "loses its signal": signal_gap,
        **{
            f"meanwhile {n}": simulate_flight(
                "000000", 700 + 9 * n, 60, -40 * n, 0, count=3
            )
            for n in range(4)
        },
        "host": simulate_flight("abc123", 0, 10, 10, 90),
        "brief visitor": simulate_flight("abc123", 630, -50, 100, 0, count=3),
    }
    aircraft_by_key = {
        (row["icao24"], row["time_position"]): name
        for name, rows in reports_by_aircraft.items()
        for row in rows
    }
    split_rows = collect_records(
        split_shared_addresses(
            frame(spark, add_position_noise(chain(*reports_by_aircraft.values())))
        )
    )
    assignments = {
        (aircraft_by_key[row["icao24"], row["time_position"]], row["track_id"])
        for row in split_rows
    }
    assert (
        len(assignments)
        == len({track_id for _, track_id in assignments})
        == len(reports_by_aircraft)
    )
    assert len(split_rows) == len(aircraft_by_key) and all(
        row["is_shared"] for row in split_rows
    )


def test_split_mostly_recovers_known_aircraft_merged_under_one_address(spark, datasets):
    jitter_expr = (
        "timestamp_micros(unix_micros(time_position) + pmod(hash(icao24), 9973))"
    )
    reports_df = read_reports(spark, datasets["sf0.01"]).where("icao24 <> '000000'")
    reports_df = reports_df.withColumn("time_position", expr(jitter_expr))
    split_df = split_shared_addresses(reports_df.withColumn("icao24", lit("000000")))
    icao24_by_time = dict(values(reports_df, "time_position", "icao24"))
    counts_by_track = defaultdict(Counter)
    for time, track_id in values(split_df, "time_position", "track_id"):
        counts_by_track[track_id][icao24_by_time[time]] += 1
    assert sum(max(counts.values()) for counts in counts_by_track.values()) > 0.9 * len(
        icao24_by_time
    )
    assert sum(counts.total() > 2 for counts in counts_by_track.values()) < 1.3 * len(
        set(icao24_by_time.values())
    )


def test_split_tracks_are_long_with_few_position_jumps(spark, datasets):
    split_table = queries.shared_address_split(spark, datasets["sf0.01"]).toArrow()
    assert split_table.num_rows == read_reports(spark, datasets["sf0.01"]).count()
    shared_df = spark.createDataFrame(split_table).where("is_shared")
    by_track_df = shared_df.withColumn("icao24", shared_df.track_id)
    assert (
        position_jumps(by_track_df).count() < 0.01 * position_jumps(shared_df).count()
    )
    track_sizes = Counter(values(shared_df, "track_id")).values()
    assert sum(size for size in track_sizes if size >= 10) > 0.9 * sum(track_sizes)


def test_learns_corridors_per_route_and_flags_off_corridor_flights(spark):
    def make_flight(icao24, start, deviation, north=0.0):
        """Return reports from longitude 0 to 10, deviating by up to `deviation` degrees of latitude."""
        return [
            make_report(
                icao24,
                start + 60 * minute,
                longitude=minute / 4,
                latitude=north * minute / 40
                + deviation * math.sin(math.pi * minute / 40),
                on_ground=minute in (0, 40),
            )
            for minute in range(41)
        ]

    flights = [
        *(make_flight("northern", 7200 * n, 1.5 + 0.03 * n) for n in range(6)),
        *(make_flight(f"southern{n}", 0, -1.5 - 0.03 * n) for n in range(4)),
        make_flight("stray", 0, 4.0),
        make_flight("only one on its route", 0, 0.0, north=5.0),
        *(
            make_flight("widely scattered", 7200 * n, 0.1 * n - 0.8, north=-5.0)
            for n in range(17)
        ),
    ]
    reports_df = frame(
        spark, add_position_noise((row for rows in flights for row in rows), metres=500)
    )
    airport_positions = {"A": (0, 0), "B": (0, 10), "C": (5, 10), "D": (-5, 10)}
    airports_df = frame(
        spark,
        (airport(code, *position) for code, position in airport_positions.items()),
        AIRPORT,
    )

    config = CorridorConfig()
    flights_df = extract_flights(reports_df, airports_df)
    profiles_df = config.profiles(reports_df, flights_df, airports_df)
    corridors_df = config.learn(profiles_df)
    assignments = values(
        config.assign(flights_df, profiles_df, corridors_df),
        "icao24",
        "corridor",
        "is_stray",
    )
    assert assignments == [
        *[("northern", 1, False)] * 6,
        ("only one on its route", None, None),
        *((f"southern{n}", 2, False) for n in range(4)),
        ("stray", 1, True),
        *[("widely scattered", 1, False)] * 17,
    ]
    peak_offsets = values(
        corridors_df.where("destination = 'B' AND station = 4"), "corridor", "centre_km"
    )
    assert peak_offsets == [
        (1, pytest.approx(-172, abs=10)),
        (2, pytest.approx(169, abs=10)),
    ]


@pytest.fixture(scope="module")
def tampered(spark, datasets, tmp_path_factory):
    """Inject detours and outliers into a dataset copy; return its path and the keys of each."""
    source_dir = datasets["sf0.01"]
    output_dir = tmp_path_factory.mktemp("tampered")
    table = pq.read_table(f"{source_dir}/stored_states.parquet")
    reports_pdf = table.to_pandas()
    in_corridor_df = queries.route_clusters(spark, source_dir).where(
        "NOT is_stray AND icao24 <> '000000'"
    )
    sorted_flights = collect_records(
        in_corridor_df.orderBy("corridor_flights", "departure_ts", "icao24")
    )
    detour_flights = list(
        {
            (flight["origin"], flight["destination"]): flight
            for flight in sorted_flights
        }.values()
    )[-2:]
    for flight in detour_flights:
        start = flight["departure_ts"]
        end = flight["arrival_ts"]
        progress = (reports_pdf.time_position - start) / (end - start)
        flight_progress = progress[
            (reports_pdf.icao24 == flight["icao24"]) & progress.between(0, 1)
        ].sort_values()
        positions = reports_pdf.loc[flight_progress.index, ["latitude", "longitude"]]
        north, east = positions.values[-1] - positions.values[0]
        deviation = 0.3 * np.sin(np.pi * flight_progress) ** 2
        reports_pdf.loc[flight_progress.index, positions.columns] += np.outer(
            deviation, [-east, north]
        )
    is_eligible = ~reports_pdf.icao24.isin(
        ["000000", *(flight["icao24"] for flight in detour_flights)]
    )
    tracks = reports_pdf[is_eligible & (reports_pdf.callsign.str.strip() > "")].groupby(
        ["icao24", "callsign"]
    )
    outlier_index = tracks.nth(10).index[::5]
    reports_pdf.loc[outlier_index, "latitude"] += 0.5
    for name in ("latitude", "longitude"):
        table = table.set_column(
            table.column_names.index(name), name, pa.array(reports_pdf[name])
        )
    pq.write_table(table, output_dir / "stored_states.parquet")
    pq.write_table(
        pq.read_table(f"{source_dir}/airports.parquet"), output_dir / "airports.parquet"
    )
    return (
        str(output_dir),
        {
            (flight["icao24"], offset(flight["departure_ts"]))
            for flight in detour_flights
        },
        set(
            zip(
                reports_pdf.icao24[outlier_index],
                map(offset, reports_pdf.time_position[outlier_index]),
                strict=True,
            )
        ),
    )


def test_injected_detours_are_flagged(spark, tampered):
    data_dir, detour_keys, _ = tampered
    flights_df = queries.route_clusters(spark, data_dir)
    classified_flights = values(
        flights_df.dropna(), "icao24", "departure_ts", "is_stray"
    )
    flagged_keys = {row[:2] for row in classified_flights if row[2]}
    assert len(detour_keys) == 2 and detour_keys <= flagged_keys
    assert len(flagged_keys - detour_keys) < 0.1 * len(classified_flights)


def test_historical_flights_increase_classification_coverage(spark, datasets):
    without_history, with_history = (
        {
            row[:2]: row[2]
            for row in values(flights_df, "icao24", "departure_ts", "is_stray")
        }
        for query in (queries.route_clusters, queries.airway_strays)
        for flights_df in [query(spark, datasets["sf0.01"])]
    )
    unclassified_counts = [
        sum(result.get(key) is None for key in without_history)
        for result in (without_history, with_history)
    ]
    assert unclassified_counts[1] < unclassified_counts[0]
    flags = [flag for flag in with_history.values() if flag is not None]
    assert 0 < statistics.mean(flags) < 0.15


def test_injected_outliers_are_rejected(spark, tampered):
    data_dir, _, outlier_keys = tampered
    smoothed_df = queries.track_smoothing(spark, data_dir)
    flagged_keys = set(
        values(smoothed_df.where("is_glitch"), "icao24", "time_position")
    )
    assert len(outlier_keys) > 10 and outlier_keys <= flagged_keys
    assert len(flagged_keys - outlier_keys) < 0.005 * smoothed_df.count()


@pytest.mark.parametrize(
    "name", ["route_clusters", "route_corridors", "track_smoothing"]
)
def test_large_table_plan_matches_default_plan(spark, tampered, request, name):
    expected = getattr(queries, name)(spark, tampered[0]).toArrow()
    assert expected.num_rows > 0
    request.getfixturevalue("tight_limits")
    assert_same_rows(getattr(queries, name)(spark, tampered[0]), expected)
