"""Separate the tracks of airframes that share a transponder address.

For every address with at least one position jump, reports are linked into chains. Most reports
unambiguously continue the previous one with the same callsign. The remaining chain endpoints are
matched in progressively wider searches: each tail (last report of a chain) selects the most likely
later head (first report) by dead reckoning, and each head accepts its lowest-cost candidate.
Candidates come from grid joins rather than a cross join, so a heavily skewed key such as a
factory-default address is distributed across the cluster.

A report is *confirmed* if it is consistent with two others; a glitch is consistent with none. An
address is shared if its position jumps even between the confirmed reports of two tracks.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, left, lit

from airtrace.functions.geo import AXES
from airtrace.functions.time import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from airtrace.operators.components import connected_components
from airtrace.operators.joins import lookup_join
from airtrace.operators.keyed import first_per_key
from airtrace.operators.proximity import Proximity
from airtrace.operators.timeline import Timeline
from airtrace.session import materialize, materialize_as_files
from airtrace.tracks.alerts import position_jumps
from airtrace.tracks.reckoning import DEFAULT_MOTION, MotionModel

_MIN_CONFIRMING_REPORTS = 3

# Reports are projected to each whole minute within this many seconds and compared at those times.
_PROJECTION_SECONDS = 90
_PROXIMITY_GRID = Proximity(km=3, metres=2000, scope=("icao24", "instant"))
_CALLSIGN_SCOPE = (*_PROXIMITY_GRID.scope, "name")

# Reports closer in time than this come from the same poll, and therefore from different airframes.
_MIN_STEP_SECONDS = 5

# Longest signal gap across which a matching callsign can justify a link.
_MAX_STEP_SECONDS = HOUR

# A step skips the search if dead reckoning confirms it with at most this standard deviation.
_UNAMBIGUOUS_KM = 0.5

# Without a matching callsign, dead reckoning is inconclusive above this standard deviation. The
# uncertainty reaches that level after twice _MAX_UNCERTAINTY_SECONDS.
_MAX_UNCERTAINTY_KM = 3
_MAX_UNCERTAINTY_SECONDS = 4 * MINUTE

# An aircraft last seen at or below this speed (m/s) may reappear nearby after a turnaround.
_LANDING_SPEED = 110
_TURNAROUND_KM = 10
_MIN_TURNAROUND_SECONDS = 10 * MINUTE
_TYPICAL_TURNAROUND_SECONDS = 45 * MINUTE

_SAME_SQUAWK = "coalesce(a.squawk = b.squawk, true)"
_HAS_CALLSIGN_OR_LOW_VARIANCE = (
    f"name <> '' OR ({_SAME_SQUAWK} AND miss.variance <= {_MAX_UNCERTAINTY_KM**2})"
)


def split_shared_addresses(
    reports: DataFrame, motion: MotionModel = DEFAULT_MOTION
) -> DataFrame:
    """Label each report with `is_shared` and the `track_id` of its most likely airframe.

    An unshared address forms one track whose ID is the address. For a shared address, each track
    ID also includes the timestamp of its first report in microseconds. These tracks continue
    across callsign changes and turnarounds, and each glitch forms its own track.
    """
    jump_addresses = (
        position_jumps(reports, max_speed=motion.max_speed).select("icao24").distinct()
    )
    candidate_reports = lookup_join(
        reports, materialize(jump_addresses), ["icao24"], "left_semi"
    )
    is_slow = f"(on_ground OR velocity <= {_LANDING_SPEED}) IS TRUE AS is_slow"
    fixes = materialize(
        motion.with_fix(candidate_reports, "squawk", is_slow).selectExpr(
            "icao24", "coalesce(trim(callsign), '') AS name", "fix.clock", "fix"
        )
    )
    tracks = _assign_tracks(fixes, _build_links(fixes, motion))
    shared_addresses = materialize(_find_shared_addresses(tracks, motion)).withColumn(
        "is_shared", lit(True)
    )
    flagged_reports = lookup_join(reports, shared_addresses, ["icao24"], "left").fillna(
        False, ["is_shared"]
    )

    track_starts = tracks.selectExpr(
        "icao24", "timestamp_micros(clock) AS time_position", "start"
    )
    shared_reports = flagged_reports.filter("is_shared").join(
        track_starts, ["icao24", "time_position"]
    )
    return shared_reports.unionByName(
        flagged_reports.filter("NOT is_shared"), allowMissingColumns=True
    ).selectExpr(
        "icao24",
        "time_position",
        "callsign",
        "longitude",
        "latitude",
        "baro_altitude",
        "is_shared",
        "concat_ws('-', icao24, string(start)) AS track_id",
    )


def _assign_tracks(fixes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each fix with the `start` timestamp and `size` of its track."""
    components = materialize(connected_components(links, ["icao24"]))
    component_stats = components.groupBy("icao24", "component").agg(
        F.min("node").alias("start"), count("*").alias("size")
    )
    track_labels = components.join(
        component_stats, ["icao24", "component"]
    ).withColumnRenamed("node", "clock")
    return materialize(
        fixes.join(track_labels, ["icao24", "clock"], "left").selectExpr(
            "icao24",
            "clock",
            "fix",
            "coalesce(start, clock) AS start",
            "coalesce(size, 1) AS size",
        )
    )


def _find_shared_addresses(tracks: DataFrame, motion: MotionModel) -> DataFrame:
    confirmed = tracks.filter(f"size >= {_MIN_CONFIRMING_REPORTS}")
    steps = Timeline(("icao24",), "clock").with_previous(confirmed, ["fix", "start"])
    is_jump = (
        f"start <> previous_start AND NOT {motion.is_reachable('previous_fix', 'fix')}"
    )
    return steps.filter(is_jump).select("icao24").distinct()


def _build_links(fixes: DataFrame, motion: MotionModel) -> DataFrame:
    """Return links between timestamps `a` and `b` of reports likely sent by the same airframe."""
    steps = _link_unambiguous_steps(fixes, motion)
    links = steps.filter("NOT is_head").selectExpr(
        "icao24", "continues AS a", "clock AS b"
    )
    endpoints = steps.filter("is_head OR is_tail").drop("continues")
    for find_candidates in (_find_nearby_pairs, _find_signal_loss_pairs):
        links, endpoints = _match_endpoints(find_candidates, links, endpoints, motion)
    orphan_links = materialize(
        _link_orphan_chains(endpoints.filter("is_head AND name = ''"), fixes, motion)
    )
    links = links.unionByName(orphan_links)
    endpoints = _get_unmatched_endpoints(
        endpoints, orphan_links.withColumn("b", col("a"))
    )
    # Several aircraft may be parked at one airport, so rejected candidates get a second pass.
    for find_candidates in (
        _find_callsign_change_pairs,
        _find_same_airline_turnarounds,
        _find_same_airline_turnarounds,
        _find_unambiguous_turnarounds,
    ):
        links, endpoints = _match_endpoints(find_candidates, links, endpoints, motion)
    return links


def _match_endpoints(
    find_candidates: Callable[..., DataFrame],
    links: DataFrame,
    endpoints: DataFrame,
    motion: MotionModel,
) -> tuple[DataFrame, DataFrame]:
    """Link the best pairs from `find_candidates`; return all links and the unmatched endpoints."""
    candidates = find_candidates(
        endpoints.filter("is_tail"), endpoints.filter("is_head"), motion
    )
    best_per_tail = first_per_key(candidates, ["icao24", "a"], ["cost", "b"])
    matches = materialize(
        first_per_key(best_per_tail, ["icao24", "b"], ["cost", "a"]).drop("cost")
    )
    if matches.isEmpty():
        return links, endpoints
    return links.unionByName(matches), _get_unmatched_endpoints(endpoints, matches)


def _link_unambiguous_steps(fixes: DataFrame, motion: MotionModel) -> DataFrame:
    """Add each fix's unambiguous predecessor timestamp (`continues`) and flag chain endpoints."""
    timeline = Timeline(("icao24", "name"), "clock")
    window = timeline.in_slice
    is_consistent = f"""CASE previous.squawk = fix.squawk WHEN false THEN false
        WHEN true THEN {motion.is_possible("miss")} ELSE {motion.agrees("miss")} END"""
    is_unambiguous = f"miss.seconds >= {_MIN_STEP_SECONDS} AND miss.variance <= {_UNAMBIGUOUS_KM**2} AND {is_consistent}"
    return materialize(
        timeline.sliced(fixes, before=1, after=1)
        .selectExpr("*", f"lag(fix) OVER ({window}) AS previous")
        .selectExpr("*", f"{motion.miss('previous', 'fix')} AS miss")
        .selectExpr("*", f"IF({is_unambiguous}, previous.clock, NULL) AS continues")
        .selectExpr("*", f"lead(continues) OVER ({window}) IS NULL AS is_tail")
        .filter("_own")
        .selectExpr(
            *fixes.columns, "continues", "continues IS NULL AS is_head", "is_tail"
        )
    )


def _get_unmatched_endpoints(endpoints: DataFrame, links: DataFrame) -> DataFrame:
    matched_endpoints = links.selectExpr(
        "icao24",
        "stack(2, a, true, false, b, false, true) AS (clock, is_head, is_tail)",
    )
    return materialize_as_files(
        endpoints.unionByName(matched_endpoints, allowMissingColumns=True)
        .groupBy("icao24", "clock")
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("name", "fix", "is_head", "is_tail")
            )
        )
        .filter("is_head OR is_tail")
    )


def _find_nearby_pairs(
    tails: DataFrame, heads: DataFrame, motion: MotionModel
) -> DataFrame:
    """Pair same-callsign endpoints a few minutes apart whose projected paths meet."""
    grid = replace(_PROXIMITY_GRID, scope=_CALLSIGN_SCOPE)
    return _score_plausible_pairs(
        _find_ordered_pairs(grid, _project_fixes(tails), _project_fixes(heads)), motion
    )


def _find_signal_loss_pairs(
    tails: DataFrame, heads: DataFrame, motion: MotionModel
) -> DataFrame:
    """All ends with the same callsign that an aircraft could have flown between."""
    grid = replace(
        _PROXIMITY_GRID,
        km=motion.max_speed * _MAX_STEP_SECONDS / 1000,
        scope=_CALLSIGN_SCOPE,
    )
    with_callsign = (endpoints.filter("name <> ''") for endpoints in (tails, heads))
    return _score_plausible_pairs(
        _find_ordered_pairs(
            grid, *_bucket_endpoints_by_time(*with_callsign, _MAX_STEP_SECONDS)
        ),
        motion,
    )


def _find_callsign_change_pairs(
    tails: DataFrame, heads: DataFrame, motion: MotionModel
) -> DataFrame:
    """Pair endpoints whose projected paths meet, even if their callsigns or squawks differ."""
    grid = replace(_PROXIMITY_GRID, km=motion.gate * _MAX_UNCERTAINTY_KM)
    pairs = _find_ordered_pairs(
        grid,
        *(
            _project_fixes(endpoints, _MAX_UNCERTAINTY_SECONDS)
            for endpoints in (tails, heads)
        ),
    )
    is_conclusive = f"miss.variance <= {_MAX_UNCERTAINTY_KM**2} AND ({_SAME_SQUAWK} OR {motion.agrees('miss')})"
    return _score_plausible_pairs(pairs, motion, is_conclusive)


def _find_same_airline_turnarounds(
    tails: DataFrame, heads: DataFrame, motion: MotionModel
) -> DataFrame:
    """Find turnarounds of up to a day between callsigns with the same airline prefix."""
    by_airline = (
        endpoints.withColumn("name", left("name", lit(3)))
        for endpoints in (tails, heads)
    )
    return _find_turnarounds(*by_airline, _CALLSIGN_SCOPE, DAY)


def _find_unambiguous_turnarounds(
    tails: DataFrame, heads: DataFrame, motion: MotionModel
) -> DataFrame:
    """Find short turnarounds between any callsigns where neither endpoint has another candidate."""
    candidate_count_expr = " * ".join(
        f"count(*) OVER (PARTITION BY icao24, {side})" for side in ("a", "b")
    )
    pairs = _find_turnarounds(tails, heads, _PROXIMITY_GRID.scope, 2 * HOUR)
    return (
        pairs.withColumn("choices", expr(candidate_count_expr))
        .filter("choices = 1")
        .drop("choices")
    )


def _find_turnarounds(
    tails: DataFrame, heads: DataFrame, scope: tuple, max_gap_seconds: int
) -> DataFrame:
    """Pair nearby slow endpoints up to `max_gap_seconds` apart, favouring typical turnarounds."""
    slow_endpoints = (endpoints.filter("fix.is_slow") for endpoints in (tails, heads))
    pairs = _find_ordered_pairs(
        replace(_PROXIMITY_GRID, km=_TURNAROUND_KM, scope=scope),
        *_bucket_endpoints_by_time(*slow_endpoints, max_gap_seconds),
    )
    return (
        pairs.withColumn("pause", expr(f"(b.clock - a.clock) / {MICROS_PER_SECOND}"))
        .filter(f"pause BETWEEN {_MIN_TURNAROUND_SECONDS} AND {max_gap_seconds}")
        .withColumn("cost", expr(f"abs(ln(pause / {_TYPICAL_TURNAROUND_SECONDS}))"))
        .selectExpr("icao24", "a.clock AS a", "b.clock AS b", "cost")
    )


def _link_orphan_chains(
    orphans: DataFrame, fixes: DataFrame, motion: MotionModel
) -> DataFrame:
    """Link the head of each chain without a callsign to the best-matching report that has one.

    Only the chain's first report is linked, so it cannot merge two chains that have callsigns.
    """
    nearby_pairs = _PROXIMITY_GRID.join(
        _project_fixes(orphans), _project_fixes(fixes.filter("name <> ''"))
    )
    candidates = nearby_pairs.selectExpr("icao24", "a.name", "a.fix AS a", "b.fix AS b")
    best_matches = first_per_key(
        _score_plausible_pairs(candidates, motion), ["icao24", "a"], ["cost", "b"]
    )
    return best_matches.drop("cost")


def _find_ordered_pairs(
    grid: Proximity, tails: DataFrame, heads: DataFrame
) -> DataFrame:
    pairs = grid.join(tails, heads).selectExpr(*grid.scope, "a.fix AS a", "b.fix AS b")
    return pairs.filter("a.clock < b.clock")


def _project_fixes(
    fixes: DataFrame, horizon_seconds: int = _PROJECTION_SECONDS
) -> DataFrame:
    """Project each fix at its own velocity to every whole minute within `horizon_seconds`."""
    step_micros = MINUTE * MICROS_PER_SECOND
    horizon_micros = horizon_seconds * MICROS_PER_SECOND
    instants_expr = f"sequence(clock - {horizon_micros} + pmod({horizon_micros} - clock, {step_micros}), clock + {horizon_micros}, {step_micros})"
    projected_coords = (
        f"fix.{axis} + coalesce(fix.v{axis}, 0) * (instant - clock) / {MICROS_PER_SECOND} AS {axis}"
        for axis in AXES
    )
    # Altitude is missing or wrong too often to be used for filtering candidates.
    exploded = fixes.selectExpr("*", f"explode({instants_expr}) AS instant")
    return exploded.selectExpr("*", *projected_coords, "0D AS altitude")


def _bucket_endpoints_by_time(
    tails: DataFrame, heads: DataFrame, bucket_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket endpoints so a tail shares an `instant` with heads up to `bucket_seconds` later."""
    position_cols = [*(f"fix.{axis}" for axis in AXES), "0D AS altitude"]
    bucket = f"clock DIV {bucket_seconds * MICROS_PER_SECOND}"
    return (
        tails.selectExpr(
            "*", *position_cols, f"explode(array({bucket}, {bucket} + 1)) AS instant"
        ),
        heads.selectExpr("*", *position_cols, f"{bucket} AS instant"),
    )


def _score_plausible_pairs(
    pairs: DataFrame,
    motion: MotionModel,
    is_conclusive: str = _HAS_CALLSIGN_OR_LOW_VARIANCE,
) -> DataFrame:
    """Return the timestamps and `cost` of the fix pairs that one airframe could have sent.

    The cost is the negative log-likelihood of the dead-reckoning residual under a heavy-tailed
    distribution. It also increases with the time gap, since most polls return a report.
    """
    cost = (
        f"log1p(pow({motion.surprise('miss')}, 2)) + ln(miss.variance) / 2 + 8 * ln(miss.seconds)"
        f" + IF({_SAME_SQUAWK}, 0, {motion.gate**2 / 2})"
    )
    return (
        pairs.selectExpr("*", f"{motion.miss('a', 'b')} AS miss")
        .filter(f"miss.seconds BETWEEN {_MIN_STEP_SECONDS} AND {_MAX_STEP_SECONDS}")
        .filter(f"{motion.is_possible('miss')} AND {motion.is_reachable('a', 'b')}")
        .filter(is_conclusive)
        .selectExpr("icao24", "a.clock AS a", "b.clock AS b", f"{cost} AS cost")
    )
