"""Fit corpus-specific lower bounds on the compression ratio as a function of text length.

The default bands must accept any kind of prose, so they also accept texts padded with markup or
filler. Those are outliers only relative to their own corpus. A single pass builds a histogram of
all texts and chunks by length and ratio, and the floors are fitted on it. The size of the histogram
doesn't grow with the row count.

Every length bin has equal weight, regardless of how many texts it contains. A cluster of duplicates
falls into one or two bins, so it can't skew a band even if it makes up most of the corpus. Only
lower bounds are fitted: if most texts of some length are repetitive, normal prose of that length
must not be flagged as an outlier.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, ln, log2

from airtrace.llm.arrays import (
    apply_kernel,
    lengths_to_offsets,
    row_indices,
    to_utf8_bytes,
)
from airtrace.llm.compression_bands import (
    Floors,
    QualityRules,
    character_widths,
    cut,
    compression_ratios,
    sizes,
)

_STEPS_PER_DOUBLING = 16
_RATIO_RESOLUTION = 0.004
# Each floor is fitted on a window from half to twice its length, widened if necessary to include
# this many non-empty length bins (steps).
_MIN_STEPS = 12


@dataclass(frozen=True)
class OutlierTolerance:
    """How far a ratio may fall below the expected ratio, on a log scale.

    The tolerance is `deviations` times the median absolute deviation (MAD), with a minimum of
    `at_least`.
    """

    deviations: float = 5.0
    at_least: float = 0.08

    def floor(self, expected_log_ratio: float, bin_mads: list[float]) -> float:
        """Return the minimum ratio, given the expected log ratio and each bin's MAD from it."""
        return float(
            np.exp(
                expected_log_ratio
                - max(self.deviations * np.median(bin_mads), self.at_least)
            )
        )


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tolerance: OutlierTolerance = OutlierTolerance(),
) -> QualityRules:
    """Return `rules` with floors fitted per character width on all texts and chunks in `docs`.

    Null and empty texts are excluded, as are those outside the default bands. Duplicate rows count
    like any other duplicate text, and extra columns are ignored. The floors apply at every length.
    A width falls back to the default bands only if it has too few length bins overall, which is
    true of every width when the input is empty.
    """
    histogram = ratio_histogram(docs, rules).toArrow().to_pandas().dropna()
    floors, chunk_floors = {}, {}
    for width, rows in histogram.groupby("width"):
        if fitted := _fit_length_floors(rows, tolerance):
            floors[int(width)] = fitted
        if fitted := _fit_chunk_floors(rows, tolerance, rules.chunk_bytes):
            chunk_floors[int(width)] = fitted
    return replace(rules, floors=floors, chunk_floors=chunk_floors)


def ratio_histogram(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Count texts (`count`) and chunks (`n_chunks`) by `width`, `step` and rounded `log_ratio`.

    `width` is the character width. `step` is the length bin of the whole text, also used for its
    chunks, and is null for an empty text. The ratio is null outside the default bands. A text
    shorter than one chunk is counted only as a text.
    """
    metrics_schema = (
        "array<struct<is_chunk boolean, width long, n_bytes long, ratio double>>"
    )
    metrics = apply_kernel(
        partial(_measure_texts, rules), to_utf8_bytes("text"), metrics_schema
    )
    step = F.round(log2("n_bytes") * _STEPS_PER_DOUBLING).cast("int")
    log_ratio = F.round(ln("ratio") / _RATIO_RESOLUTION) * _RATIO_RESOLUTION
    return (
        docs.select(inline(metrics))
        .groupBy("width", step.alias("step"), log_ratio.alias("log_ratio"))
        .agg(
            expr("count_if(NOT is_chunk) AS count"),
            expr("count_if(is_chunk) AS n_chunks"),
        )
    )


def _measure_texts(rules: QualityRules, texts: pa.Array) -> pa.Array:
    """Return one list per text, with metrics for the whole text and each full-size chunk."""
    chunks, chunk_offsets = cut(texts, rules.chunk_bytes)
    is_full = sizes(chunks) == rules.chunk_bytes
    texts_and_chunks = pa.concat_arrays([texts, chunks.filter(is_full)])
    text_indices = np.concatenate(
        [np.arange(len(texts)), row_indices(chunk_offsets)[is_full]]
    )
    ratio, (min_ratio, max_ratio) = compression_ratios(texts_and_chunks), rules.limits(
        sizes(texts_and_chunks)
    )
    columns = {
        "is_chunk": np.arange(len(texts_and_chunks)) >= len(texts),
        "width": character_widths(texts_and_chunks),
        "n_bytes": sizes(texts)[text_indices],
        "ratio": pa.array(ratio, mask=(ratio < min_ratio) | (ratio > max_ratio)),
    }
    by_text = (
        pa.record_batch(columns)
        .to_struct_array()
        .take(np.argsort(text_indices, kind="stable"))
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices)), by_text
    )


def _fit_length_floors(histogram: pd.DataFrame, tolerance: OutlierTolerance) -> Floors:
    """Fit a floor for each non-empty length bin, excluding the sparse tail of the longest texts.

    Texts in the tail could determine their own threshold, so they are instead split into segments
    and checked against the last floor.
    """
    by_step = _group_by_step(histogram, "count")
    steps = np.array(list(by_step))
    if len(steps) < _MIN_STEPS:
        return ()
    medians = np.array(
        [_weighted_median(*distribution) for distribution in by_step.values()]
    )
    radii = np.sort(np.abs(steps[:, None] - steps))[:, _MIN_STEPS - 1]
    should_fit = steps <= max([np.median(steps), *steps[radii <= _STEPS_PER_DOUBLING]])
    floors = []
    for step, radius in zip(steps[should_fit], radii[should_fit], strict=True):
        in_window = np.abs(steps - step) <= max(radius, _STEPS_PER_DOUBLING)
        intercept, slope = _fit_robust_line(steps[in_window] - step, medians[in_window])
        bin_mads = [
            _weighted_median(
                np.abs(values - intercept - slope * (neighbour_step - step)), counts
            )
            for neighbour_step in steps[in_window]
            for values, counts in [by_step[neighbour_step]]
        ]
        length = round(2 ** (step / _STEPS_PER_DOUBLING))
        floors.append((length, tolerance.floor(intercept, bin_mads)))
    return tuple(floors)


def _fit_chunk_floors(
    histogram: pd.DataFrame, tolerance: OutlierTolerance, chunk_bytes: int
) -> Floors:
    """Fit one floor for all chunks, weighting length bins equally so long texts can't dominate."""
    distributions = _group_by_step(histogram, "n_chunks").values()
    if len(distributions) < _MIN_STEPS:
        return ()
    expected_log_ratio = np.median(
        [_weighted_median(values, counts) for values, counts in distributions]
    )
    bin_mads = [
        _weighted_median(np.abs(values - expected_log_ratio), counts)
        for values, counts in distributions
    ]
    return ((chunk_bytes, tolerance.floor(expected_log_ratio, bin_mads)),)


def _group_by_step(
    histogram: pd.DataFrame, count_col: str
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    return {
        step: (rows["log_ratio"].to_numpy(), rows[count_col].to_numpy())
        for step, rows in histogram[histogram[count_col] > 0].groupby("step")
    }


def _fit_robust_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the intercept and slope from repeated median regression (Siegel, 1982).

    Tolerates just under 50% outliers.
    """
    dx = (x[:, None] - x).astype(float)
    np.fill_diagonal(dx, np.nan)
    slope = np.median(np.nanmedian((y[:, None] - y) / dx, axis=1))
    return np.median(y - slope * x), slope


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order[np.searchsorted(np.cumsum(counts[order]), counts.sum() / 2)]]
