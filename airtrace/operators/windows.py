"""Regular time grids, tumbling windows and pane-based sliding windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_seconds, unix_seconds, window

from airtrace.functions.time import ceil_time, floor_time, shift_time

# Maps each output name to its aggregate function (avg, max, min, sum or count) and argument.
Measures = Mapping[str, tuple[str, str]]

_INSTANTS_PER_BLOCK = 10_000


def time_windows(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    measures: Measures,
    length: int,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned window of `length` seconds.

    The result has `window_start`, `window_end`, the keys and the measures. Without `slide`, the
    windows are tumbling and `df` may be a streaming DataFrame.
    """
    if slide not in (None, length):
        return _sliding_windows(df, time_col, keys, measures, length, slide)
    return (
        df.groupBy(window(time_col, f"{length} seconds"), *keys)
        .agg(
            *(
                expr(f"{func}({arg}) AS {name}")
                for name, (func, arg) in measures.items()
            )
        )
        .selectExpr(
            "window.start AS window_start", "window.end AS window_end", *keys, *measures
        )
    )


def _sliding_windows(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    measures: Measures,
    length: int,
    slide: int,
) -> DataFrame:
    """Pre-aggregate into panes of `slide` seconds so that only panes are exploded into windows."""
    if length % slide:
        raise ValueError("A window's length must be a multiple of its slide")
    pane_aggs, window_aggs = [], []
    for name, (func, arg) in measures.items():
        if func == "avg":
            pane_aggs += [f"sum({arg}) AS {name}_sum", f"count({arg}) AS {name}_count"]
            window_aggs.append(
                f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}"
            )
        else:
            pane_aggs.append(f"{func}({arg}) AS {name}")
            window_aggs.append(
                f"{'sum' if func == 'count' else func}({name}) AS {name}"
            )
    return (
        df.groupBy(floor_time(time_col, slide).alias("pane"), *keys)
        .agg(*map(expr, pane_aggs))
        .selectExpr("*", f"explode(sequence(0, {length - slide}, {slide})) AS lead_in")
        .groupBy(shift_time("pane", "-lead_in").alias("window_start"), *keys)
        .agg(*map(expr, window_aggs))
        .withColumn("window_end", shift_time("window_start", length))
        .selectExpr("window_start", "window_end", *keys, *measures)
    )


def explode_time_range(
    df: DataFrame, start_col: str, end_col: str, step: int, output_col: str
) -> DataFrame:
    """Repeat each row for every multiple of `step` seconds in [`start_col`, `end_col`].

    Long ranges are split into blocks, which are repartitioned across the cluster before exploding.
    """
    block_seconds = step * _INSTANTS_PER_BLOCK
    bounds = {
        "_from": unix_seconds(ceil_time(start_col, step)),
        "_to": unix_seconds(end_col),
    }
    return (
        df.withColumns(bounds)
        .filter("_from <= _to")
        .withColumn("_from", expr(f"explode(sequence(_from, _to, {block_seconds}))"))
        .repartition(*df.columns, "_from")
        .withColumn("_to", expr(f"least(_from + {block_seconds - 1}, _to)"))
        .selectExpr("*", f"explode(sequence(_from, _to, {step})) AS _at")
        .withColumn(output_col, timestamp_seconds("_at"))
        .drop("_from", "_to", "_at")
    )
