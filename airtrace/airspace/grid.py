"""A latitude-longitude grid index that turns spatial containment into an equi-join on cells."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from airtrace.operators.joins import lookup_join

CELL_COLUMNS = ["_row", "_column"]


@dataclass(frozen=True)
class Grid:
    """A grid of square cells. A power-of-two size keeps cell boundaries exact in floating point."""

    degrees: float

    @classmethod
    def fitting(
        cls, shapes: DataFrame, min_degrees: float, max_cells: int = 50_000
    ) -> Self:
        """Return the finest grid on which the total bounding-box area is within `max_cells`."""
        area = shapes.selectExpr(
            "sum((max_lat - min_lat) * (max_lon - min_lon))"
        ).first()[0]
        return cls(
            2.0
            ** math.ceil(
                math.log2(max(min_degrees, math.sqrt((area or 0) / max_cells)))
            )
        )

    def index_of(self, coordinate: str) -> str:
        return f"int(floor(({coordinate}) / {self.degrees}D))"

    def start_of(self, index: str) -> str:
        return f"(({index}) * {self.degrees}D)"

    def cover(self, shapes: DataFrame) -> DataFrame:
        """Explode each shape into the cells its bounding box (`min_lat` to `max_lon`) touches."""
        for axis, limit, column in (("lat", 90, "_row"), ("lon", 180, "_column")):
            low = f"greatest(min_{axis}, -{limit})"
            high = f"least(max_{axis}, {limit})"
            cells = f"explode(sequence({self.index_of(low)}, {self.index_of(high)})) AS {column}"
            shapes = shapes.filter(f"{low} <= {high}").selectExpr("*", cells)
        return shapes

    def look_up(
        self,
        reports: DataFrame,
        index: DataFrame,
        how: str = "inner",
        weight: str = "1",
    ) -> DataFrame:
        """Join each report to the rows of `index` for its cell."""
        with_cells = reports.selectExpr(
            "*",
            f"{self.index_of('latitude')} AS _row",
            f"{self.index_of('longitude')} AS _column",
        )
        return lookup_join(with_cells, index, CELL_COLUMNS, how, weight).drop(
            *CELL_COLUMNS
        )
