"""Tests for the aircraft proximity join: shuffle size, grid cell boundaries and edge cases."""

import math
import random
from itertools import combinations, product

import pytest

from airtrace.airspace.encounters import find_close_pairs
from airtrace.operators.proximity import Proximity
from airtrace.session import session_settings
from tests.rows import frame, make_report, values
from tests.shuffles import counting_shuffles


def test_join_shuffles_fewer_than_two_rows_per_position(spark):
    rng = random.Random(3)
    reports = [
        make_report(
            f"a{i}",
            0,
            latitude=rng.uniform(-80, 80),
            longitude=rng.uniform(-180, 180),
            baro_altitude=rng.uniform(3000, 13000),
        )
        for i in range(2000)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = find_close_pairs(frame(spark, reports))
        with counting_shuffles(spark) as shuffle_metrics:
            pairs_df.collect()
    assert len(reports) <= shuffle_metrics.rows < 2 * len(reports)


@pytest.mark.parametrize("crowd", [2000, 5], ids=["whole cells", "split cells"])
def test_points_near_corner_of_sixteen_cells_are_paired_exactly_once(spark, crowd):
    axis_offsets = (-4.0, -1.0, 0.0, 2.5)
    positions = list(
        product(axis_offsets, axis_offsets, axis_offsets, (-300.0, -100.0, 0.0, 150.0))
    )
    points_df = spark.createDataFrame(
        [(0, point_id, *position) for point_id, position in enumerate(positions)],
        "scope int, id int, x double, y double, z double, altitude double",
    )
    pairs_df = Proximity(4.9, 300, ("scope",), crowd).pairs(points_df, "id")
    actual_df = pairs_df.selectExpr(
        "least(a.id, b.id) AS a", "greatest(a.id, b.id) AS b"
    )
    assert values(actual_df, "a", "b") == [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(enumerate(positions), 2)
        if math.dist(a[:3], b[:3]) < 4.9 and abs(a[3] - b[3]) < 300
    ]


def test_handles_null_icao24_duplicates_and_invalid_positions(spark):
    reports = [
        *[make_report("a", 0), make_report("b", 0)] * 2,
        make_report("no place", 0, latitude=None),
        make_report("no number", 0, longitude=math.nan),
        make_report("no time", 0, time_position=None),
        make_report("no flag", 0, on_ground=None),
        *(
            make_report(f"at {altitude}", 0, baro_altitude=altitude)
            for altitude in (None, math.nan, math.inf)
        ),
        make_report("c", 60),
        make_report(None, 60, longitude=10.01),
    ]
    pairs = values(
        find_close_pairs(frame(spark, reports)), "window_start", "icao24_a", "icao24_b"
    )
    assert pairs == [(0, "a", "b"), (60, "c", "c")]
    assert find_close_pairs(frame(spark, [])).isEmpty()
