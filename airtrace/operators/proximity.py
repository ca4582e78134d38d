"""Spatial joins and clustering of airborne points, using a grid index to avoid a cross join.

Points have Earth-centred `x`, `y` and `z` in kilometres and an `altitude` in metres.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from airtrace.functions.geo import AXES, chord_km, arc_to_chord
from airtrace.operators.components import connected_components
from airtrace.operators.skew import split_crowded_keys
from airtrace.session import materialize

_DIMENSIONS = (*AXES, "altitude")
_CELL = [f"_cell_{dimension}" for dimension in _DIMENSIONS]

# Blocks per cell. Powers of two, so that rounding can't split a block across two cells.
_BLOCKS_PER_CELL = {"x": 8, "y": 8, "z": 8, "altitude": 2}

# Cell width for the self-join, in search radii. Wider cells replicate fewer boundary points to
# adjacent cells, but give each point more candidates. At ten, the replication factor is about 1.5.
_RADII_PER_CELL = 10

# Prefixes of the columns that hold a shape's minimum and maximum coordinates.
_POINT_PREFIXES = ("", "")
_BOX_PREFIXES = ("min_", "max_")


@dataclass(frozen=True)
class Proximity:
    """Match points that are less than `km` apart horizontally and less than `metres` vertically.

    Only points with equal `scope` columns are compared. A grid cell with more than `crowd`
    points is treated as skewed and salted across tasks.
    """

    km: float
    metres: float
    scope: tuple[str, ...]
    crowd: int = 2_000

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join left points to nearby right points; return the scope and structs `a` and `b`."""
        return self._candidates(left, right, _POINT_PREFIXES, self._cell_sizes).filter(
            self._near("a", "b")
        )

    def pairs(self, points: DataFrame, name: str) -> DataFrame:
        """Self-join `points` as in `join`, returning each pair once. `name` is the ID column."""
        sizes = {d: radius * _RADII_PER_CELL for d, radius in self._reach.items()}
        return self._candidate_pairs(points, name, _POINT_PREFIXES, sizes).filter(
            self._near("a", "b")
        )

    def groups(self, points: DataFrame, name: str) -> DataFrame:
        """Cluster the points that have a neighbour, returning their `group_id` and `group_size`.

        A group is a connected component of nearby points; its ID is the minimum of column `name`.
        Point pairs are never materialized. Space is divided into blocks small enough that all
        points in a block are neighbours, so one matching pair is enough to connect two blocks.
        """
        block_coords = ", ".join(
            f"floor({d} / {size!r}D)" for d, size in self._block_sizes.items()
        )
        block_points = materialize(
            points.selectExpr(
                *self.scope,
                name,
                *_DIMENSIONS,
                f"concat_ws(' ', {block_coords}) AS block",
            )
        )
        block_key = [*self.scope, "block"]
        blocks = materialize(
            block_points.groupBy(*block_key).agg(
                count("*").alias("size"),
                F.min(struct(name, *_DIMENSIONS)).alias("first"),
                *(
                    expr(f"{f}({d}) AS {f}_{d}")
                    for d in _DIMENSIONS
                    for f in ("min", "max")
                ),
            )
        )
        components = connected_components(
            self._block_links(blocks, block_points, name), self.scope
        )
        grouped_blocks = materialize(
            blocks.join(
                components.withColumnRenamed("node", "block"), block_key, "left"
            )
            .filter("component IS NOT NULL OR size > 1")
            .selectExpr(
                *block_key,
                "size",
                f"first.{name}",
                "coalesce(component, block) AS component",
            )
        )
        group_stats = grouped_blocks.groupBy(*self.scope, "component").agg(
            F.min(name).alias("group_id"), F.sum("size").alias("group_size")
        )
        labelled_blocks = grouped_blocks.drop(name).join(
            group_stats, [*self.scope, "component"]
        )
        return block_points.join(labelled_blocks, block_key).select(
            *self.scope, name, "group_id", "group_size"
        )

    @property
    def _reach(self) -> dict[str, float]:
        return {
            **dict.fromkeys(AXES, arc_to_chord(self.km)),
            "altitude": float(self.metres),
        }

    @property
    def _block_sizes(self) -> dict[str, float]:
        return {
            d: radius / math.sqrt(3) if d in AXES else radius
            for d, radius in self._reach.items()
        }

    @property
    def _cell_sizes(self) -> dict[str, float]:
        return {d: size * _BLOCKS_PER_CELL[d] for d, size in self._block_sizes.items()}

    def _near(self, a: str, b: str) -> Column:
        within_altitude = expr(f"abs({a}.altitude - {b}.altitude) < {self.metres}")
        return within_altitude & (chord_km(a, b) < arc_to_chord(self.km))

    def _candidate_pairs(
        self,
        shapes: DataFrame,
        name: str,
        bound_prefixes: tuple[str, str],
        sizes: Mapping[str, float],
    ) -> DataFrame:
        min_x = f"{bound_prefixes[0]}x"
        is_ordered = (
            f"a.{min_x} < b.{min_x} OR (a.{min_x} = b.{min_x} AND a.{name} < b.{name})"
        )
        return self._candidates(
            shapes, shapes, bound_prefixes, sizes, forward_only=True
        ).filter(is_ordered)

    def _candidates(
        self,
        left: DataFrame,
        right: DataFrame,
        bound_prefixes: tuple[str, str],
        sizes: Mapping[str, float],
        forward_only: bool = False,
    ) -> DataFrame:
        """Join each left shape `a` to the right shapes `b` in the cells within its search radius.

        Left shapes are expanded in both directions, and each right shape must lie in one cell.
        With `forward_only`, both sides are expanded only towards larger coordinates, and a pair is
        kept only in its first shared cell. Both sides of a self-join are then identical and can
        reuse one shuffle.
        """
        min_prefix, max_prefix = bound_prefixes

        def explode_cells(side: str, dimension: str) -> str:
            radius = self._reach[dimension]
            size = sizes[dimension]
            lower_margin = 0.0 if forward_only else radius
            first_cell = f"floor(({side}.{min_prefix}{dimension} - {lower_margin!r}D) / {size!r}D)"
            last_cell = (
                f"floor(({side}.{max_prefix}{dimension} + {radius!r}D) / {size!r}D)"
            )
            return f"explode(sequence({first_cell}, {last_cell})) AS _cell_{dimension}"

        left_cells = self._packed(left, "a")
        right_cells = self._packed(right, "b")
        is_first_shared_cell = lit(True)
        for dimension, size in sizes.items():
            min_col = f"{min_prefix}{dimension}"
            cell_col = f"_cell_{dimension}"
            left_cells = left_cells.selectExpr("*", explode_cells("a", dimension))
            if forward_only:
                right_cells = right_cells.selectExpr("*", explode_cells("b", dimension))
                first_shared_cell = (
                    f"floor(greatest(a.{min_col}, b.{min_col}) / {size!r}D)"
                )
                is_first_shared_cell &= expr(f"{cell_col} = {first_shared_cell}")
            else:
                right_cells = right_cells.selectExpr(
                    "*", f"floor(b.{min_col} / {size!r}D) AS {cell_col}"
                )
        join_keys = [*self.scope, *_CELL]
        right_cells, left_cells = split_crowded_keys(
            right_cells, left_cells, join_keys, self.crowd
        )
        candidates = left_cells.join(right_cells, [*join_keys, "_part"])
        return candidates.filter(is_first_shared_cell).select(*self.scope, "a", "b")

    def _packed(self, rows: DataFrame, name: str) -> DataFrame:
        fields = [column for column in rows.columns if column not in self.scope]
        return rows.selectExpr(*self.scope, f"struct({', '.join(fields)}) AS {name}")

    def _block_links(
        self, blocks: DataFrame, block_points: DataFrame, name: str
    ) -> DataFrame:
        """Return the edges (`a`, `b`) between blocks that share a pair of nearby points."""
        gaps = {
            d: f"greatest(a.min_{d} - b.max_{d}, b.min_{d} - a.max_{d}, 0)"
            for d in _DIMENSIONS
        }
        squared_gap = " + ".join(f"pow({gaps[axis]}, 2)" for axis in AXES)
        candidates = materialize(
            self._candidate_pairs(blocks, "block", _BOX_PREFIXES, self._cell_sizes)
            .filter(
                f"sqrt({squared_gap}) < {self.km} AND {gaps['altitude']} < {self.metres}"
            )
            .withColumn("certain", self._near("a.first", "b.first"))
            .selectExpr(
                *self.scope,
                "IF(a.size < b.size, b.block, a.block) AS larger",
                "IF(a.size < b.size, a.block, b.block) AS smaller",
                "certain",
            )
        )

        # The semi-join streams the larger block's points, and each stops at its first match.
        def select_points(block_col: str, side: str) -> DataFrame:
            point_struct = f"struct({name}, {', '.join(_DIMENSIONS)}) AS {side}"
            return block_points.selectExpr(
                *self.scope, f"block AS {block_col}", point_struct
            )

        probe_side = candidates.filter("NOT certain").join(
            select_points("larger", "a"), [*self.scope, "larger"]
        )
        join_keys = [*self.scope, "smaller"]
        build_side = select_points("smaller", "b")
        probe_side, build_side = split_crowded_keys(
            probe_side, build_side, join_keys, self.crowd
        )
        same_block = _equi_join_condition("seekers", "partners", [*join_keys, "_part"])
        matches = probe_side.alias("seekers").join(
            build_side.alias("partners"), same_block & self._near("a", "b"), "left_semi"
        )
        edge_cols = [*self.scope, "larger AS a", "smaller AS b"]
        known_edges = candidates.filter("certain").selectExpr(*edge_cols)
        return known_edges.unionByName(matches.selectExpr(*edge_cols).distinct())


def _equi_join_condition(left: str, right: str, columns: Sequence[str]) -> Column:
    return expr(
        " AND ".join(f"{left}.{column} = {right}.{column}" for column in columns)
    )
