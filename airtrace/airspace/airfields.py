"""Airfield discovery by clustering on-ground position reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr

from airtrace.airspace.airports import with_airport
from airtrace.operators.components import connected_components
from airtrace.operators.joins import lookup_join
from airtrace.session import materialize


def discover_airfields(
    reports: DataFrame, airports: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return one row per connected component of grid cells with on-ground reports.

    Diagonal cells count as adjacent, and each component is identified by its smallest cell.
    `airport` is null if no airport bounding box contains any of the component's reports, which
    indicates an airfield missing from `airports`.
    """
    # Encode each cell as one integer, ordered by latitude and then longitude. Rows are padded
    # beyond 360 degrees so the last cell of a row is never adjacent to the first cell of the next.
    width = 400 * cells_per_degree
    cell_id = (
        f"floor(latitude * {cells_per_degree}) * {width}"
        f" + floor(longitude * {cells_per_degree}) + {width // 2}"
    )
    bounds = {
        "min_lat": (F.min, "latitude"),
        "max_lat": (F.max, "latitude"),
        "min_lon": (F.min, "longitude"),
        "max_lon": (F.max, "longitude"),
    }
    cell_stats = materialize(
        with_airport(reports.filter("on_ground"), airports)
        .groupBy(expr(f"{cell_id} AS cell"), "icao24", "airport")
        .agg(
            count("*").alias("report_count"),
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in bounds.items()
            ),
        )
    )

    cells = cell_stats.select("cell").distinct()
    forward_neighbours = (
        f"array(cell + 1, cell + {width - 1}, cell + {width}, cell + {width + 1})"
    )
    edges = cells.selectExpr("cell AS a", f"explode({forward_neighbours}) AS b").join(
        cells.selectExpr("cell AS b"), "b", "left_semi"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "cell")
    )

    return (
        lookup_join(cell_stats, components, ["cell"], "left")
        .groupBy(coalesce("component", "cell"))
        .agg(
            F.min("cell").alias("first_cell"),
            count_distinct("cell").alias("cell_count"),
            F.sum("report_count").alias("report_count"),
            count_distinct("icao24").alias("aircraft_count"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in bounds.items()),
            F.min("airport").alias("airport"),
        )
        .selectExpr(
            f"int(floor(first_cell / {width})) AS lat_cell",
            f"int(pmod(first_cell, {width}) - {width // 2}) AS lon_cell",
            "cell_count",
            "report_count",
            "aircraft_count",
            *bounds,
            "airport",
        )
    )
