"""Test the generic operators against brute-force implementations on random and skewed input."""

import math
import random
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations, pairwise

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airtrace.airspace.airports import with_nearest_airport
from airtrace.airspace.encounters import (
    DEFAULT_PROXIMITY,
    find_close_groups,
    find_close_pairs,
)
from airtrace.functions.time import DAY
from airtrace.operators import proximity
from airtrace.operators.components import connected_components
from airtrace.operators.joins import lookup_join, prefilter_by_keys
from airtrace.operators.keyed import build_change_feed, find_changed_partitions
from airtrace.operators.medians import histogram_medians
from airtrace.operators.pagerank import page_rank
from airtrace.operators.skew import find_skewed_keys, split_crowded_keys
from airtrace.operators.windows import time_windows, explode_time_range
from airtrace.schemas import AIRPORT, DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from airtrace.session import get_shuffle_partitions
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.rows import airport, at, frame, make_report, values

# Each example runs a Spark job, so limit the number of examples and disable shrinking.
FEW_EXAMPLES_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def create_df_from_tuples(spark, rows, **columns):
    return frame(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), struct(**columns)
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows: 1,005 have key 0 and some have a null key."""
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 400, 7)) AS key", "id"
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(spark, lopsided, how):
    lookup_df = create_df_from_tuples(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], key=INT, name=STRING
    )
    assert_same_rows(
        lookup_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_only_skewed_keys_are_salted(spark, lopsided):
    salted_df, replicated_df = split_crowded_keys(
        lopsided, spark.range(3).toDF("key"), ["key"], 100
    )
    assert max(values(salted_df.groupBy("key", "_part").count(), "count")) < 150
    assert Counter(values(replicated_df, "key")) == {
        0: math.ceil(1005 / 100),
        1: 1,
        2: 1,
    }


def test_skewed_key_count_is_bounded_with_many_large_keys(spark):
    df = spark.range(100_000).selectExpr("IF(id % 3 = 0, -1, floor(sqrt(id))) AS key")
    skewed_keys = find_skewed_keys(df, ["key"], above=1)
    over_limit_df = df.groupBy("key").count().filter(f"count > {skewed_keys.limit}")
    assert (
        skewed_keys.table.count()
        == over_limit_df.count()
        <= 4 * get_shuffle_partitions(spark)
    )
    assert skewed_keys.limit <= df.count() / (4 * get_shuffle_partitions(spark))


@pytest.mark.usefixtures("tight_limits")
def test_prefilter_is_skipped_with_too_many_keys(spark, lopsided):
    assert set(
        values(prefilter_by_keys(lopsided, spark.range(2).toDF("key")), "key")
    ) == {0, 1}
    assert prefilter_by_keys(lopsided, spark.range(3).toDF("key")) is lopsided


@pytest.mark.parametrize("task_edges", [1000, 2], ids=["in a task", "with joins"])
def test_connected_components_of_chain_star_and_random_graphs(spark, task_edges):
    rng = random.Random(5)
    graphs = {
        "chain": list(pairwise(rng.sample(range(120), 120))),
        "star": [(0, leaf) for leaf in range(100)],
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(80)] * 2,
    }
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    labels_df = connected_components(
        create_df_from_tuples(spark, edge_rows, graph=STRING, a=LONG, b=LONG),
        ["graph"],
        task_edges,
    )
    members = defaultdict(list)
    for name, component, node in values(labels_df, "graph", "component", "node"):
        members[name, component].append(node)
    for name, edges in graphs.items():
        actual = [nodes for (graph, _), nodes in members.items() if graph == name]
        assert sorted(actual) == sorted(map(sorted, brute_force.components(edges)))


@pytest.mark.parametrize("task_edges", [1000, 2], ids=["in a task", "with joins"])
def test_page_rank_converges_to_fixed_point(spark, task_edges):
    nodes = ["hub", "spoke", "dead end", "unconnected"]
    edges = [("hub", "spoke", 3), ("hub", "dead end", 1), ("spoke", "hub", 2)]
    scores_df = page_rank(
        create_df_from_tuples(spark, zip(nodes), node=STRING),
        create_df_from_tuples(spark, edges, source=STRING, target=STRING, weight=LONG),
        task_edges=task_edges,
    )
    expected = brute_force.page_rank(nodes, edges)
    assert dict(values(scores_df, "node", "score")) == pytest.approx(
        expected, abs=1e-11
    )


@FEW_EXAMPLES_SETTINGS
@given(
    st.lists(
        st.lists(
            st.floats(-1e300, 1e300) | st.sampled_from([0.0, 1.0, 1.001]), min_size=1
        ),
        min_size=10,
    )
)
def test_histogram_medians_are_exact(spark, groups):
    histogram = [
        (n, *entry)
        for n, group in enumerate(groups)
        for entry in Counter(group).items()
    ]
    df = create_df_from_tuples(spark, histogram, key=LONG, value=DOUBLE, count=LONG)
    actual = values(histogram_medians(df, "key", "median"), "key", "median")
    assert dict(actual) == pytest.approx(
        dict(enumerate(map(statistics.median, groups))), rel=1e-15
    )


VERSIONS = st.dictionaries(
    st.integers(0, 12), st.none() | st.integers(0, 1), min_size=4
)


@FEW_EXAMPLES_SETTINGS
@given(before=VERSIONS, after=VERSIONS)
def test_applying_change_feed_to_old_version_yields_new_version(spark, before, after):
    old_df, new_df = (
        create_df_from_tuples(spark, rows.items(), key=LONG, value=LONG)
        for rows in (before, after)
    )
    changes = values(
        build_change_feed(old_df, new_df, ["key"]), "key", "value", "change_type"
    )
    removed = {row[:2] for row in changes if row[2] in ("delete", "update_preimage")}
    added = {row[:2] for row in changes if row[2] in ("insert", "update_postimage")}
    assert (before.items() - removed) | added == after.items()
    assert len(changes) == len(before.items() ^ after.items())


def test_find_changed_partitions_compares_rows_as_multisets(spark):
    versions = {
        "reordered": ([(1, None), (2, 3)], [(2, 3), (1, None)]),
        "added": ([], [(1, 2)]),
        "removed": ([(1, 2)], []),
        "repeated": ([(1, 2)], [(1, 2)] * 3),
        "other twins": ([(1, 2)] * 2, [(3, 4)] * 2),
        "swapped between rows": ([(1, 2), (3, 4)], [(1, 4), (3, 2)]),
        "moved to an empty column": ([(1, None)], [(None, 1)]),
        None: ([(1, 2)], [(1, 3)]),
    }
    version_rows = (
        [(name, *row) for name in versions for row in versions[name][n]] for n in (0, 1)
    )
    old_df, new_df = (
        create_df_from_tuples(spark, rows, name=STRING, a=LONG, b=LONG)
        for rows in version_rows
    )
    changed_partitions = values(
        find_changed_partitions(old_df, new_df, col("name")), "name"
    )
    assert Counter(changed_partitions) == Counter(versions.keys() - {"reordered"})


def test_explode_time_range_covers_range_spanning_multiple_blocks(spark):
    ranges_df = create_df_from_tuples(
        spark, [(at(-0.5), at(15 * DAY)), (at(1), at(59))], a=TIMESTAMP, b=TIMESTAMP
    )
    timestamps_df = explode_time_range(ranges_df, "a", "b", 60, "instant")
    assert values(timestamps_df, "instant") == list(range(0, 15 * DAY + 1, 60))


def test_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        time_windows(
            frame(spark, []), "time_position", [], {"n": ("count", "*")}, 90, 60
        )


def generate_nearby_position(rng, latitude, longitude, degrees):
    """Return a random position within `degrees` of a centre, at any longitude if it is a pole."""
    lon_offset = (
        rng.uniform(-180, 180)
        if abs(latitude) == 90
        else rng.uniform(-degrees, degrees)
    )
    new_lat = latitude + rng.uniform(-degrees, degrees)
    return {
        "latitude": max(-90, min(90, new_lat)),
        "longitude": (longitude + lon_offset + 180) % 360 - 180,
    }


@pytest.mark.parametrize("crowd", [2000, 5], ids=["whole cells", "split cells"])
def test_close_pairs_and_groups_at_poles_and_across_antimeridian(spark, crowd):
    rng = random.Random(11)
    clusters = [
        (90, 0, 0.2),
        (-90, 0, 0.2),
        (0, 180, 0.2),
        (70, -180, 0.2),
        (45, 45, 0.01),
    ]
    reports = [
        make_report(
            f"a{n:03}", 0, baro_altitude=rng.randrange(3000, 3900, 100), **position
        )
        for n, position in enumerate(
            generate_nearby_position(rng, *cluster) for cluster in clusters * 70
        )
    ]
    expected = {
        (a["icao24"], b["icao24"]): distance
        for a, b in combinations(reports, 2)
        if abs(a["baro_altitude"] - b["baro_altitude"]) < 300
        and (distance := brute_force.distance_km(a, b)) < 5
    }
    reports_df = frame(spark, reports)
    config = replace(DEFAULT_PROXIMITY, crowd=crowd)

    pairs = values(
        find_close_pairs(reports_df, config), "icao24_a", "icao24_b", "distance_km"
    )
    assert [pair[:2] for pair in pairs] == list(expected)
    assert [pair[2] for pair in pairs] == pytest.approx(
        list(expected.values()), abs=1e-6
    )
    assert values(
        find_close_groups(reports_df, config), "icao24", "group_id", "group_size"
    ) == sorted(
        (icao24, min(group), len(group))
        for group in brute_force.components(expected)
        for icao24 in group
    )


def test_nearest_airport_matches_brute_force_worldwide(spark):
    rng = random.Random(13)
    regions = [(0, 0, 180), (0, 90, 90), (88, 0, 2), (-20, 180, 3), (50, 8, 1)]
    airports = [
        airport(f"P{n}", **generate_nearby_position(rng, *r))
        for n, r in enumerate(regions[1:] * 10)
    ]
    reports = [
        make_report("a", n, **generate_nearby_position(rng, *r))
        for n, r in enumerate(regions * 300)
    ]
    enriched_df = with_nearest_airport(
        frame(spark, reports), frame(spark, airports, AIRPORT)
    )
    expected = [
        min(brute_force.distance_km(row, candidate) for candidate in airports)
        for row in reports
    ]
    actual = [
        distance for _, distance in values(enriched_df, "time_position", "distance_km")
    ]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_nearest_airport_is_null_without_airports(spark):
    enriched_df = with_nearest_airport(
        frame(spark, [make_report("a", 0)]), frame(spark, [], AIRPORT)
    )
    assert values(enriched_df, "icao24", "airport", "distance_km") == [
        ("a", None, None)
    ]


def test_dense_block_comparison_is_split_across_tasks(spark, monkeypatch):
    salts = []

    def spy_split_crowded_keys(salted_df, replicated_df, on, rows_per_part):
        salted_df, replicated_df = split_crowded_keys(
            salted_df, replicated_df, on, rows_per_part
        )
        if "smaller" in on:
            salts.extend(set(values(salted_df, "_part")))
        return salted_df, replicated_df

    monkeypatch.setattr(proximity, "split_crowded_keys", spy_split_crowded_keys)
    # Two dense clusters; only the last point of the first is within range of the second.
    x_expr = "double(IF(id < 99, 0.1, IF(id = 99, 2, 5.6))) AS x"
    points_df = spark.range(200).selectExpr(
        "id", "0 AS scope", x_expr, "0D y", "0D z", "0D altitude"
    )
    groups_df = proximity.Proximity(5, 300, ("scope",), crowd=10).groups(
        points_df, "id"
    )
    assert values(groups_df, "group_size") == [200] * 200
    assert len(salts) == 10
