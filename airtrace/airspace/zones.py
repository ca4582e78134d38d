"""Point-in-polygon joins of reports to airport zones, without shuffling the reports.

Edges are straight in the longitude-latitude plane, and zones include their boundary. Containment
uses ray casting: a point is inside if an eastward ray from it crosses an odd number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtrace.airspace.grid import CELL_COLUMNS, Grid
from airtrace.session import materialize

# The grid uses coarser cells when the zones are large, such as whole airspace sectors.
_MIN_CELL_DEGREES = 0.125

# Edges run from south to north. This is positive if the report is to the west of an edge's line.
_EDGE_CROSS_PRODUCT = """(edge.north.lon - edge.south.lon) * (latitude - edge.south.lat)
    - (edge.north.lat - edge.south.lat) * (longitude - edge.south.lon)"""
_RAY_CROSSES_EDGE = f"latitude >= edge.south.lat AND latitude < edge.north.lat AND {_EDGE_CROSS_PRODUCT} > 0"
_ON_EDGE = f"""latitude BETWEEN edge.south.lat AND edge.north.lat
    AND longitude BETWEEN least(edge.south.lon, edge.north.lon)
        AND greatest(edge.south.lon, edge.north.lon)
    AND {_EDGE_CROSS_PRODUCT} = 0"""
_INSIDE_POLYGON = (
    f"aggregate(zone.edges, false, (odd, edge) -> odd <> ({_RAY_CROSSES_EDGE}))"
)
_IN_ZONE = (
    f"zone.edges IS NULL OR {_INSIDE_POLYGON} OR exists(zone.edges, edge -> {_ON_EDGE})"
)
_EDGE_TEST_COST = "coalesce(array_size(zone.edges), 1)"


def join_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each report to every zone that contains it, adding `zone_id` and `airport`."""
    grid, index = _build_zone_index(zones)
    return (
        grid.look_up(reports, materialize(index), weight=_EDGE_TEST_COST)
        .filter(_IN_ZONE)
        .selectExpr("* EXCEPT (zone)", "zone.zone_id", "zone.airport")
    )


def with_zone(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the `zone_id` and `airport` of the containing zone with the lowest priority, then id."""
    grid, entries = _build_zone_index(zones)
    index = entries.groupBy(*CELL_COLUMNS).agg(
        expr("sort_array(collect_list(zone)) AS zones"),
        expr(f"sum({_EDGE_TEST_COST}) AS _edges"),
    )
    return (
        grid.look_up(reports, materialize(index), "left", weight="_edges")
        .selectExpr(
            *reports.columns, f"get(filter(zones, zone -> {_IN_ZONE}), 0) AS strongest"
        )
        .selectExpr("* EXCEPT (strongest)", "strongest.zone_id", "strongest.airport")
    )


def _build_zone_index(zones: DataFrame) -> tuple[Grid, DataFrame]:
    """Return a grid and an index with one row per zone and cell that the zone may overlap.

    Each row keeps only the edges that a ray from its cell can cross. A cell with no nearby edge is
    classified by its corner: it is dropped if the corner is outside the zone, and gets null edges
    if the corner is inside.
    """
    vertices = "transform(ring, corner -> (corner.lat AS lat, corner.lon AS lon))"
    edges = """zip_with(corners, concat(slice(corners, 2, size(corners)), slice(corners, 1, 1)),
        (a, b) -> (least(a, b) AS south, greatest(a, b) AS north))"""
    bounds = [
        f"array_{agg}(ring.{axis}) AS {agg}_{axis}"
        for axis in ("lat", "lon")
        for agg in ("min", "max")
    ]
    polygons = zones.selectExpr("*", f"{vertices} AS corners").selectExpr(
        "zone_id", "airport", "priority", f"{edges} AS edges", *bounds
    )
    grid = Grid.fitting(polygons, _MIN_CELL_DEGREES)
    candidate_edges = f"""filter(edges, edge -> edge.north.lat >= latitude
        AND edge.south.lat < latitude + {grid.degrees}D
        AND greatest(edge.south.lon, edge.north.lon) >= longitude)"""
    is_border = f"""exists(zone.edges,
        edge -> least(edge.south.lon, edge.north.lon) < longitude + {grid.degrees}D)"""
    cell_corner = [
        f"{grid.start_of('_row')} AS latitude",
        f"{grid.start_of('_column')} AS longitude",
    ]
    entry = (
        "struct(priority, zone_id, airport, IF(is_border, zone.edges, NULL) AS edges)"
    )
    return grid, (
        grid.cover(polygons)
        .selectExpr("*", *cell_corner)
        .selectExpr("*", f"struct({candidate_edges} AS edges) AS zone")
        .selectExpr("*", f"{is_border} AS is_border", f"{_INSIDE_POLYGON} AS is_inside")
        # Use explode: a filter would be pushed below the projections and recompute the edges.
        .selectExpr(
            *CELL_COLUMNS,
            f"explode(IF(is_border OR is_inside, array({entry}), NULL)) AS zone",
        )
    )
