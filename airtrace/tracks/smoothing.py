"""Estimate an aircraft's true path from noisy reports and reject glitches.

Each neighbouring report on the track casts a vote: a dead-reckoning prediction of the aircraft's
position at the report's timestamp. A report contradicted by most votes is untrusted, and it is a
glitch if the trusted neighbours also contradict it. The estimate is the inverse-variance weighted
mean of the accepted votes. Unlike a Kalman filter, this needs only a small window around each
report, so tracks of any length can be split into slices without changing the result.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from airtrace.functions.geo import AXES, great_circle_km
from airtrace.functions.time import MICROS_PER_SECOND, MINUTE
from airtrace.tracks.ordering import BY_TRACK, TRACK_KEY
from airtrace.tracks.reckoning import DEFAULT_MOTION, MotionModel


class _Neighbour(NamedTuple):
    """The report `distance` rows away, accessed with the `lag` or `lead` window function."""

    function: str
    distance: int

    @property
    def vote(self) -> str:
        """Name of the column holding the residual between this neighbour's vote and the report."""
        return f"{self.function}_{self.distance}"

    @property
    def sign(self) -> int:
        """Sign of the residual. It is computed forwards in time, so `lead` negates it."""
        return 1 if self.function == "lag" else -1

    def its(self, column: str) -> str:
        return f"{self.function}({column}, {self.distance}) OVER ({BY_TRACK.in_slice})"


def smooth(
    reports: DataFrame,
    neighbours: int = 2,
    max_gap: int = 5 * MINUTE,
    motion: MotionModel = DEFAULT_MOTION,
) -> DataFrame:
    """Return each report with its smoothed position, reported position and glitch flag.

    Uses up to `neighbours` reports on either side, provided they are within `max_gap` seconds. A
    report with no such neighbours keeps its position.
    """
    preceding, following = (
        [_Neighbour(func, n + 1) for n in range(neighbours)] for func in ("lag", "lead")
    )
    # Double the overlap, because whether a neighbour is trusted depends on its own neighbours.
    fixes = motion.with_fix(
        BY_TRACK.sliced(reports, before=2 * neighbours, after=2 * neighbours)
    )
    votes_df = _with_votes(fixes, preceding, following, max_gap, motion)
    flagged_df = _with_glitch_flag(votes_df, preceding + following, motion)
    correction = great_circle_km(
        "latitude", "longitude", "smoothed_latitude", "smoothed_longitude"
    )
    return (
        _with_estimate(flagged_df, preceding + following, motion)
        .selectExpr(
            *TRACK_KEY,
            "time_position",
            "degrees(atan2(y, x)) AS smoothed_longitude",
            "degrees(atan2(z, hypot(x, y))) AS smoothed_latitude",
            "longitude",
            "latitude",
            "is_glitch",
        )
        .withColumn("correction_km", correction)
    )


def _with_votes(
    fixes: DataFrame,
    preceding: Sequence[_Neighbour],
    following: Sequence[_Neighbour],
    max_gap: int,
    motion: MotionModel,
) -> DataFrame:
    def build_vote_expr(neighbour: _Neighbour) -> str:
        neighbour_fix = f"{neighbour.vote}_fix"
        is_within_gap = (
            f"fix.clock - {neighbour_fix}.clock <= {max_gap * MICROS_PER_SECOND}"
        )
        return f"IF({is_within_gap}, {motion.miss(neighbour_fix, 'fix')}, NULL) AS {neighbour.vote}"

    # A later report's vote is the inverse of this report's vote on it, so reuse that via `lead`.
    lead_votes = (
        f"{lead.its(lag.vote)} AS {lead.vote}"
        for lag, lead in zip(preceding, following, strict=True)
    )
    return (
        fixes.selectExpr(
            "*",
            *(
                f"{neighbour.its('fix')} AS {neighbour.vote}_fix"
                for neighbour in preceding
            ),
        )
        .selectExpr("*", *map(build_vote_expr, preceding))
        .selectExpr("*", *lead_votes)
    )


def _with_glitch_flag(
    votes_df: DataFrame, neighbours: Sequence[_Neighbour], motion: MotionModel
) -> DataFrame:
    """Add `is_glitch`, scoring each vote 1 if it supports the report and -1 if it conflicts."""
    verdicts = (
        f"2 * int({motion.is_possible(n.vote)}) - 1 AS {n.vote}_verdict"
        for n in neighbours
    )
    total_score = _null_safe_sum(f"{n.vote}_verdict" for n in neighbours)
    trusted_score = _null_safe_sum(
        f"{n.vote}_verdict * int({n.vote}_trusted)" for n in neighbours
    )
    return (
        votes_df.selectExpr("*", *verdicts)
        .selectExpr("*", f"{total_score} >= 0 AS is_trusted")
        .selectExpr(
            "*", *(f"{n.its('is_trusted')} AS {n.vote}_trusted" for n in neighbours)
        )
        .filter("_own")
        .selectExpr("*", f"NOT is_trusted AND {trusted_score} <= -2 AS is_glitch")
    )


def _with_estimate(
    flagged_df: DataFrame, neighbours: Sequence[_Neighbour], motion: MotionModel
) -> DataFrame:
    """Estimate x, y and z from trusted votes for a glitch, else the report and agreeing votes."""

    def build_weight_expr(vote: str) -> str:
        is_included = f"IF(is_glitch, {vote}_trusted, {motion.agrees(vote)})"
        return f"int({is_included}) / {vote}.variance AS {vote}_weight"

    def build_estimate_expr(axis: str) -> str:
        weighted_residual = _null_safe_sum(
            f"{n.sign} * {n.vote}_weight * {n.vote}.{axis}" for n in neighbours
        )
        return f"fix.{axis} + {weighted_residual} / all_weights AS {axis}"

    report_weight = f"int(NOT is_glitch) / {motion.position_variance}"
    neighbour_weight = _null_safe_sum(f"{n.vote}_weight" for n in neighbours)
    return (
        flagged_df.selectExpr("*", *(build_weight_expr(n.vote) for n in neighbours))
        .selectExpr("*", f"{report_weight} + {neighbour_weight} AS all_weights")
        .selectExpr("*", *map(build_estimate_expr, AXES))
    )


def _null_safe_sum(terms: Iterable[str]) -> str:
    """Build a SQL expression that sums `terms`, treating nulls as zero."""
    return f"({' + '.join(f'coalesce({term}, 0)' for term in terms)})"
