"""Spatial joins of reports to airports, without shuffling the reports."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from airtrace.airspace.grid import CELL_COLUMNS, Grid
from airtrace.functions.geo import AXES, EARTH_RADIUS_KM, chord_to_arc, to_ecef
from airtrace.session import materialize

_BBOX_GRID = Grid(0.25)
_BBOX_STRUCT = "struct(airport, min_lat, max_lat, min_lon, max_lon)"
_IN_BBOX = "latitude BETWEEN box.min_lat AND box.max_lat AND longitude BETWEEN box.min_lon AND box.max_lon"

# Cell size in degrees for each level of the nearest-airport search, from coarse to fine.
_SEARCH_CELL_DEGREES = (32, 8, 2)


def join_airport_boxes(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Join each report to every `airport` whose bounding box contains it, boundary included."""
    index = _BBOX_GRID.cover(airports).selectExpr(
        *CELL_COLUMNS, f"{_BBOX_STRUCT} AS box"
    )
    return (
        _BBOX_GRID.look_up(reports, index)
        .filter(_IN_BBOX)
        .select("*", "box.airport")
        .drop("box")
    )


def with_airport(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `airport`: the smallest code whose bounding box contains the report, or null."""
    index = (
        _BBOX_GRID.cover(airports)
        .groupBy(*CELL_COLUMNS)
        .agg(expr(f"sort_array(collect_list({_BBOX_STRUCT})) AS boxes"))
    )
    return _BBOX_GRID.look_up(reports, index, "left", weight="size(boxes)").selectExpr(
        "* EXCEPT (boxes)",
        f"get(filter(boxes, box -> {_IN_BBOX}), 0).airport AS airport",
    )


def with_nearest_airport(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the nearest `airport` at any range and its `distance_km`; ties go to the lowest code."""
    index = materialize(_nearest_candidates_per_cell(airports))
    distances = f"transform(sites, site -> ({_squared_chord_sql('site.')} AS squared, site.airport))"
    return (
        Grid(_SEARCH_CELL_DEGREES[-1])
        .look_up(reports.withColumns(to_ecef()), index, "left", weight="size(sites)")
        .selectExpr(*reports.columns, f"array_min({distances}) AS nearest")
        .select(
            "*",
            "nearest.airport",
            chord_to_arc("sqrt(nearest.squared)").alias("distance_km"),
        )
        .drop("nearest")
    )


def _nearest_candidates_per_cell(airports: DataFrame) -> DataFrame:
    """Return, for every grid cell, the `sites` that could be nearest to some point in it.

    Each finer level refines the candidates left by the previous one. The data is partitioned by
    the coarsest cells (`region`), so all levels share a single shuffle.
    """
    sites = airports.withColumns(to_ecef()).selectExpr(
        "struct(airport, x, y, z) AS site"
    )
    global_bounds = [
        "-90 AS min_lat",
        "90 AS max_lat",
        "-180 AS min_lon",
        "180 AS max_lon",
    ]
    coarsest_grid = Grid(_SEARCH_CELL_DEGREES[0])
    candidates = _prune_candidates(
        coarsest_grid.cover(sites.selectExpr("site", *global_bounds))
        .selectExpr("site", *CELL_COLUMNS, "hash(_row, _column) AS region")
        .repartition("region"),
        coarsest_grid,
    )
    for parent_size, size in pairwise(_SEARCH_CELL_DEGREES):
        splits = parent_size // size
        for column, limit in zip(CELL_COLUMNS, (90, 180), strict=True):
            children = (
                f"explode(sequence({column} * {splits}, ({column} + 1) * {splits} - 1))"
            )
            in_bounds = f"{column} BETWEEN {-limit // size} AND {limit // size}"
            candidates = candidates.withColumn(column, expr(children)).filter(in_bounds)
        candidates = _prune_candidates(candidates, Grid(size))
    per_cell = candidates.groupBy("region", *CELL_COLUMNS).agg(
        collect_list("site").alias("sites")
    )
    return per_cell.drop("region")


def _prune_candidates(candidates: DataFrame, grid: Grid) -> DataFrame:
    """Drop sites that are farther than the site nearest a cell's centre from all of that cell.

    This holds when the plane bisecting the two sites is more than one cell radius from the centre.
    The radius is measured at the cell edge closest to the equator, where the cell is widest.
    """
    centre_lat = grid.start_of("_row + 0.5D")
    max_lon_scale = f"cos(radians(abs({centre_lat}) - {grid.degrees / 2}D))"
    radius = f"{math.radians(grid.degrees / 2) * EARTH_RADIUS_KM}D * hypot(1, {max_lon_scale})"
    nearest_site = (
        "first(site) OVER (PARTITION BY region, _row, _column ORDER BY squared)"
    )
    return (
        candidates.withColumns(to_ecef(centre_lat, grid.start_of("_column + 0.5D")))
        .selectExpr("*", f"{_squared_chord_sql('site.')} AS squared")
        .selectExpr("*", f"{nearest_site} AS favourite")
        .filter(
            f"squared - ({_squared_chord_sql('favourite.')})"
            f" <= 2 * {radius} * sqrt({_squared_chord_sql('site.', 'favourite.')})"
        )
        .select("site", *CELL_COLUMNS, "region")
    )


def _squared_chord_sql(prefix_a: str, prefix_b: str = "") -> str:
    """Build SQL for the squared chord length between two prefixed sets of x, y and z columns.

    It sorts in the same order as the great-circle distance.
    """
    return " + ".join(f"pow({prefix_a}{axis} - {prefix_b}{axis}, 2)" for axis in AXES)
