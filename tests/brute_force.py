"""Brute-force reference implementations for verifying the distributed algorithms."""

import math
from collections.abc import Hashable, Iterable

import numpy as np


def distance_km(a: dict, b: dict) -> float:
    """Return the great-circle distance between two rows' positions, in kilometres."""
    u, v = _unit_vector(a), _unit_vector(b)
    return 6371 * 2 * math.atan2(math.dist(u, v), math.dist(u, [-coord for coord in v]))


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    groups: set[frozenset] = set()
    for edge in edges:
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def page_rank(nodes: list, edges: Iterable[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by solving its linear system. Edges are (source, target, weight)."""
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
    )
    return dict(zip(nodes, scores, strict=True))


def simplify_track(track: list[tuple[float, float, float]], tolerance: float) -> list:
    """Apply recursive Douglas-Peucker to time-ordered (seconds, longitude, latitude) points."""
    if len(track) < 3:
        return track
    start = np.array(track[0])
    delta = np.subtract(track[-1], track[0])
    deviations = [
        math.dist(point[1:], (start + delta * (point[0] - start[0]) / delta[0])[1:])
        for point in track[1:-1]
    ]
    if max(deviations) <= tolerance:
        return [track[0], track[-1]]
    split_index = 1 + deviations.index(max(deviations))
    return (
        simplify_track(track[: split_index + 1], tolerance)
        + simplify_track(track[split_index:], tolerance)[1:]
    )


def _unit_vector(row: dict) -> list[float]:
    lat = math.radians(row["latitude"])
    lon = math.radians(row["longitude"])
    return [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
