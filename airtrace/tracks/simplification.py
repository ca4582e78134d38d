"""Simplify tracks with the Douglas-Peucker algorithm, using time-synchronised distance.

A report's deviation is its distance, in degrees, from the position at the same timestamp obtained
by linear interpolation between the retained reports on either side.

Oversized tracks are processed in slices. Each slice runs the recursion on its own reports plus
those proposed by other slices, and proposes the split points of any segment that extends beyond
the slice. Once no new points are proposed, the result is exact: a segment's farthest report is
also the farthest in its own slice, so every other slice has received and selected it too. This
converges in a few passes even when the recursion is a thousand levels deep, as it is for a shared
address.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, max_by, min_by, struct

from airtrace.operators.groups import get_max_kernel_rows, map_sorted_groups
from airtrace.operators.joins import lookup_join
from airtrace.session import materialize, get_shuffle_partitions
from airtrace.tracks.ordering import BY_TRACK, TRACK_KEY, filter_track_reports

_COLUMNS = (*TRACK_KEY, "time_position", "longitude", "latitude", "baro_altitude")
_SLICE_KEY = (*TRACK_KEY, "_slice")


def simplify(reports: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Simplify each track so that no dropped report deviates by more than `tolerance`."""
    points = filter_track_reports(reports).selectExpr(*_COLUMNS, "true AS _own")
    points, is_sliced = BY_TRACK.cut(
        points, above=get_max_kernel_rows(reports.sparkSession)
    )
    if is_sliced:
        sliced_points = materialize(points.filter("_slice IS NOT NULL"))
        points = points.unionByName(_compute_stable_proposals(sliced_points, tolerance))
    return _simplify_slices(points, tolerance, proposals_only=False).select(*_COLUMNS)


def _compute_stable_proposals(points: DataFrame, tolerance: float) -> DataFrame:
    """Return the reports that each slice needs from the other slices of its track."""
    row_struct = struct(*points.columns)
    endpoints = array(min_by(row_struct, "_clock"), max_by(row_struct, "_clock"))
    slices = materialize(points.groupBy(*_SLICE_KEY).agg(endpoints.alias("ends")))

    def replicate_to_other_slices(proposals: DataFrame) -> DataFrame:
        source_rows = proposals.withColumnRenamed("_slice", "home").withColumn(
            "_own", lit(False)
        )
        replicas = lookup_join(source_rows, slices.select(*_SLICE_KEY), TRACK_KEY)
        return replicas.filter("home <> _slice").drop("home")

    proposals, previous_count = slices.select(inline("ends")).distinct(), 0
    while (count := proposals.count()) > previous_count:
        new_proposals = _simplify_slices(
            points.unionByName(replicate_to_other_slices(proposals)),
            tolerance,
            proposals_only=True,
        )
        proposals, previous_count = (
            materialize(proposals.unionByName(new_proposals).distinct()),
            count,
        )
    return replicate_to_other_slices(proposals)


def _simplify_slices(
    points: DataFrame, tolerance: float, proposals_only: bool
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    repartitioned = points.repartition(
        get_shuffle_partitions(points.sparkSession), *_SLICE_KEY
    )
    options = {"tolerance": tolerance, "proposals_only": proposals_only}
    return map_sorted_groups(
        repartitioned, _SLICE_KEY, "_clock", _simplify_kernel, points.schema, **options
    )


def _simplify_kernel(
    points: pa.Table, group_starts: np.ndarray, tolerance: float, proposals_only: bool
) -> pa.Table:
    """Simplify all slices in a batch together, one recursion level at a time."""
    timestamps = points["_clock"].to_numpy()
    coordinates = [points[column].to_numpy() for column in ("longitude", "latitude")]
    is_owned = points["_own"].to_numpy()
    owned_cumsum = np.cumsum(is_owned)
    starts = group_starts
    ends = np.append(group_starts[1:], len(points)) - 1
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[starts] = keep_mask[ends] = True

    while True:
        is_active = (ends > starts + 1) & (
            owned_cumsum[ends - 1] > owned_cumsum[starts]
        )
        if proposals_only:
            is_active &= ~(is_owned[starts] & is_owned[ends])
        if not is_active.any():
            return points.filter(keep_mask & is_owned)
        starts, ends = starts[is_active], ends[is_active]
        farthest_indices, deviation = _find_farthest_points(
            starts, ends, timestamps, coordinates
        )
        should_split = deviation > tolerance
        split_indices = farthest_indices[should_split]
        keep_mask[split_indices] = True
        starts = np.append(starts[should_split], split_indices)
        ends = np.append(split_indices, ends[should_split])


def _find_farthest_points(
    starts: np.ndarray,
    ends: np.ndarray,
    timestamps: np.ndarray,
    coordinates: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and deviation of each segment's farthest report (the earliest on ties)."""
    sizes = ends - starts - 1
    offsets = np.cumsum(sizes) - sizes
    interior_indices = np.arange(sizes.sum()) + np.repeat(starts + 1 - offsets, sizes)
    time_fraction = (
        timestamps[interior_indices] - np.repeat(timestamps[starts], sizes)
    ) / np.repeat(timestamps[ends] - timestamps[starts], sizes)
    squared_distances = np.zeros(len(interior_indices))
    for axis in coordinates:
        residual = time_fraction * np.repeat(axis[ends] - axis[starts], sizes)
        residual += np.repeat(axis[starts], sizes)
        residual -= axis[interior_indices]
        squared_distances += residual**2

    max_squared = np.maximum.reduceat(squared_distances, offsets)
    max_indices = np.flatnonzero(squared_distances == np.repeat(max_squared, sizes))
    return interior_indices[
        max_indices[np.searchsorted(max_indices, offsets)]
    ], np.sqrt(max_squared)
