"""Time-ordered window functions per key that avoid sorting a skewed key in a single task.

A plain window per aircraft fails on real feeds, where a factory-default address can account for a
large share of all reports. A `Timeline` first counts rows per key. Normal keys use a plain window,
and skewed keys are split into time slices that each fit in a task. State from other slices is
passed in as a few extra rows, so results do not depend on the slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from airtrace.functions.time import MICROS_PER_SECOND
from airtrace.operators.keyed import top_n_per_key
from airtrace.operators.skew import find_skewed_keys
from airtrace.session import task_rows

Direction = Literal["ASC", "DESC"]

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys` and ordered by `clock`, then by the tiebreakers in `ties`.

    `clock` is an integer SQL expression, and the ordering must be unique within a key. Arguments
    in seconds assume that `clock` is in microseconds. For data known to be sparse, such as one row
    per poll, set `slice_length` (in clock units) to skip skew detection and slice all keys evenly.

    Results retain the `_clock` and `_slice` columns; `_slice` is null for keys that are not split.
    """

    keys: tuple[str, ...]
    clock: str = "unix_micros(time_position)"
    ties: tuple[str, ...] = ()
    slice_length: int | None = None

    @property
    def in_slice(self) -> str:
        """The SQL window specification for one slice of one key."""
        return self._window("_slice")

    def cut(self, df: DataFrame, above: int | None = None) -> tuple[DataFrame, bool]:
        """Add `_clock` and `_slice` (the slice start), and also return whether any key was split.

        A skewed key is split into equal intervals. Intervals that remain skewed because of bursty
        data are split again. `above` overrides the row count threshold for splitting a key.
        """
        df = df.withColumns(
            {"_clock": expr(self.clock), "_slice": expr("bigint(NULL)")}
        )
        if self.slice_length:
            slice_start = expr(f"_clock - pmod(_clock, {self.slice_length})")
            return df.withColumn("_slice", slice_start), True

        clock_bounds = (F.min("_clock").alias("_low"), F.max("_clock").alias("_high"))
        slice_key = (*self.keys, "_slice")
        threshold = above or task_rows(df.sparkSession)
        unchecked_df, is_split = df, False
        while skewed_keys := find_skewed_keys(
            unchecked_df, slice_key, threshold, *clock_bounds, having="_low < _high"
        ):
            threshold = skewed_keys.limit
            # Target half the threshold per interval so that another split is rarely needed.
            interval = f"(_high - _low) DIV ceil(2 * _size / {threshold}) + 1"
            slice_start = f"greatest(_slice, _clock - pmod(_clock - _low, {interval}))"
            df = skewed_keys.mark(df, "_slice", slice_start)
            unchecked_df = df.filter("_slice IS NOT NULL")
            is_split = True
        return df, is_split

    def sliced(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Slice `df`, padding each slice with `before` preceding and `after` following rows.

        Compute window functions over `in_slice`, then filter on `_own` to drop the overlap rows.
        """
        sliced_df, is_split = self.cut(df)
        result_df = sliced_df.withColumn("_own", lit(True))
        for num_rows, direction in ((before, "DESC"), (after, "ASC")):
            if is_split and num_rows:
                overlap_df = self._lent(sliced_df, num_rows, direction)
                result_df = result_df.unionByName(
                    overlap_df.withColumn("_own", lit(False))
                )
        return result_df

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], within: int | None = None
    ) -> DataFrame:
        """Add `previous_NAME` from the previous row, or null if there is none `within` seconds."""
        return self._with_neighbour(
            self.sliced(df, before=1), columns, "lag", "previous", within
        )

    def with_next(
        self, df: DataFrame, columns: Sequence[str], within: int | None = None
    ) -> DataFrame:
        """Add `next_NAME` from the next row, or null if there is none `within` seconds."""
        return self._with_neighbour(
            self.sliced(df, after=1), columns, "lead", "next", within
        )

    def with_earlier_max(
        self, df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the running maximum of `column`, excluding the current row."""
        sliced_df, is_split = self.cut(df)
        if is_split:
            carry_df = self._carried(sliced_df, "max", [column], "ASC")
            sliced_df = sliced_df.unionByName(carry_df, allowMissingColumns=True)
        running_max = f"max({column}) OVER ({self.in_slice} {_PRECEDING_ROWS_FRAME}) AS {output_col}"
        return sliced_df.selectExpr("*", running_max).filter("_clock IS NOT NULL")

    def with_trailing_sums(
        self, df: DataFrame, values: Mapping[str, str], seconds: int
    ) -> DataFrame:
        """Add rolling sums of `values` over earlier rows in the last `seconds`, or 0 if none.

        A sliding frame would recompute every window, which is quadratic for a hot key. Instead,
        time is divided into blocks of the window length. Each window is then a suffix of the
        previous block plus a prefix of the current one, and both are running sums.
        """
        block_length = seconds * MICROS_PER_SECOND
        offset = f"pmod({self.clock}, {block_length})"
        block_timeline = Timeline((*self.keys, "_block"), clock=offset)
        prefix_cols, suffix_cols = (
            [f"_{part}_{name}" for name in values] for part in ("beginning", "end")
        )
        sliced_df, is_split = block_timeline.cut(
            df.selectExpr("*", "explode(array(true, false)) AS _own").selectExpr(
                "*",
                f"({self.clock} - {offset}) DIV {block_length} + IF(_own, 0, 1) AS _block",
                *(
                    f"IF(_own, {value}, NULL) AS _beginning_{n}"
                    for n, value in values.items()
                ),
                *(
                    f"IF(_own, NULL, {value}) AS _end_{n}"
                    for n, value in values.items()
                ),
            )
        )
        if is_split:
            prefix_carry_df = block_timeline._carried(
                sliced_df, "sum", prefix_cols, "ASC"
            )
            suffix_carry_df = block_timeline._carried(
                sliced_df, "sum", suffix_cols, "DESC"
            )
            for carry_df in (prefix_carry_df, suffix_carry_df):
                sliced_df = sliced_df.unionByName(carry_df, allowMissingColumns=True)

        suffix_window = block_timeline._window(
            "_slice", order="_clock DESC NULLS FIRST"
        )
        prefix_window = f"{block_timeline.in_slice} {_PRECEDING_ROWS_FRAME}"
        sum_exprs = (
            f"coalesce(_end_{n}, 0) + coalesce(sum(_beginning_{n}) OVER ({prefix_window}), 0) AS {n}"
            for n in values
        )
        return (
            sliced_df.withColumns(
                {col: expr(f"sum({col}) OVER ({suffix_window})") for col in suffix_cols}
            )
            .filter("_own IS NOT FALSE")
            .selectExpr("*", *sum_exprs)
            .filter("_own")
            .select(*df.drop("_clock", "_slice").columns, *values)
        )

    def runs(
        self,
        df: DataFrame,
        measures: Mapping[str, tuple[str, str]],
        label: str = "true",
        max_gap: int | None = None,
    ) -> DataFrame:
        """Sessionize consecutive rows with the same `label` (a SQL expression) and aggregate them.

        A row with a null label belongs to no session. Such a row, or a gap of more than `max_gap`
        seconds, ends the current session. `measures` maps output names to an aggregate function
        (`sum`, `min` or `max`) and its argument. The result has the keys, `label` and the measures.
        Input already sliced by this timeline is not shuffled again.
        """
        window = self.in_slice
        is_boundary_row = f"lag(_clock) OVER ({window}) IS NULL OR lead(_clock) OVER ({window}) IS NULL"
        partial_sessions_df = (
            (df if "_slice" in df.columns else self.cut(df)[0])
            .selectExpr("*", f"{label} AS label")
            .selectExpr(
                "*",
                f"{_continues_session_expr(window, '_clock', '_clock', max_gap)} AS _continues",
                f"_slice IS NOT NULL AND ({is_boundary_row}) AS _at_cut",
            )
            .filter("label IS NOT NULL OR _at_cut")
            .selectExpr("*", f"{_session_number_expr(window)} AS _piece")
            .groupBy(*self.keys, "_slice", "_piece", "label")
            .agg(
                expr("min(_clock) AS _first"),
                expr("max(_clock) AS _last"),
                expr("IF(bool_or(_at_cut), NULL, _slice) AS _lane"),
                *(
                    expr(f"{func}({arg}) AS {name}")
                    for name, (func, arg) in measures.items()
                ),
            )
        )
        # Partial sessions at a slice boundary (at most two per slice) share the null `_lane`
        # partition. Only these can be merged, each with the last one of the previous slice.
        window = self._window("_lane", order="_first")
        crosses_boundary = f"lag(_slice) OVER ({window}) < _slice"
        continues_session = _continues_session_expr(window, "_first", "_last", max_gap)
        return (
            partial_sessions_df.selectExpr(
                "*", f"{crosses_boundary} AND {continues_session} AS _continues"
            )
            .filter("label IS NOT NULL")
            .selectExpr("*", f"{_session_number_expr(window)} AS _run")
            .groupBy(*self.keys, "_lane", "_run", "label")
            .agg(
                *(
                    expr(f"{func}({name}) AS {name}")
                    for name, (func, _) in measures.items()
                )
            )
            .drop("_lane", "_run")
        )

    def _lent(
        self, sliced_df: DataFrame, num_rows: int, direction: Direction
    ) -> DataFrame:
        """Copy each slice's first `num_rows` rows to the slices ending within that many rows."""
        order = [f"{term} {direction}" for term in ("_clock", *self.ties)]
        split_keys_df = sliced_df.filter("_slice IS NOT NULL")
        overlap_window = (
            f"{self._window(order=', '.join(order))} ROWS {num_rows} PRECEDING"
        )
        return (
            top_n_per_key(
                split_keys_df, [*self.keys, "_slice"], order, num_rows, "_rank"
            )
            .selectExpr(
                "*", f"collect_set(_slice) OVER ({overlap_window}) AS _borrowers"
            )
            .withColumn("_slice", expr("explode(array_remove(_borrowers, _slice))"))
            .drop("_rank", "_borrowers")
        )

    def _carried(
        self,
        sliced_df: DataFrame,
        func: str,
        columns: Sequence[str],
        direction: Direction,
    ) -> DataFrame:
        """Return one carry-over row per slice that aggregates the key's preceding slices.

        The row has no `_clock` value, so it sorts first within its slice.
        """
        preceding_window = (
            f"{self._window(order=f'_slice {direction}')} {_PRECEDING_ROWS_FRAME}"
        )
        return (
            sliced_df.filter("_slice IS NOT NULL")
            .groupBy(*self.keys, "_slice")
            .agg(*(expr(f"{func}({name}) AS {name}") for name in columns))
            .withColumns(
                {
                    name: expr(f"{func}({name}) OVER ({preceding_window})")
                    for name in columns
                }
            )
        )

    def _with_neighbour(
        self,
        sliced_df: DataFrame,
        columns: Sequence[str],
        offset_func: str,
        prefix: str,
        within: int | None,
    ) -> DataFrame:
        def offset_expr(column: str) -> str:
            return f"{offset_func}({column}) OVER ({self.in_slice})"

        is_within_gap = "true"
        if within is not None:
            is_within_gap = (
                f"abs(_clock - {offset_expr('_clock')}) <= {within * MICROS_PER_SECOND}"
            )
        new_cols = (
            f"IF({is_within_gap}, {offset_expr(name)}, NULL) AS {prefix}_{name}"
            for name in columns
        )
        return sliced_df.selectExpr("*", *new_cols).filter("_own").drop("_own")

    def _window(self, *extra_keys: str, order: str | None = None) -> str:
        partition_cols = ", ".join((*self.keys, *extra_keys))
        order_clause = f"ORDER BY {order or ', '.join(('_clock', *self.ties))}"
        return (
            f"PARTITION BY {partition_cols} {order_clause}"
            if partition_cols
            else order_clause
        )


def _continues_session_expr(
    window: str, start_col: str, end_col: str, max_gap: int | None
) -> str:
    same_label = f"lag(label) OVER ({window}) = label"
    if max_gap is None:
        return same_label
    return f"{same_label} AND {start_col} - lag({end_col}) OVER ({window}) <= {max_gap * MICROS_PER_SECOND}"


def _session_number_expr(window: str) -> str:
    return f"sum(IF(_continues, 0, 1)) OVER ({window} ROWS UNBOUNDED PRECEDING)"
