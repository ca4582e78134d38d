"""Filter out repetitive and incompressible texts by their zstandard compression ratio.

The compression ratio of prose lies in a band that decreases with length. Texts below the band are
repetitive, and texts above it are noise, such as Base64. Fixed-size chunks are checked too, because
a text that is half repetition and half noise can have a normal overall ratio. `band_fitting`
tightens the bands for a specific corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from airtrace.llm.arrays import (
    apply_kernel,
    as_list,
    lengths_to_offsets,
    flatten,
    positions_in_row,
    row_indices,
    row_sums,
    to_utf8_bytes,
)
from airtrace.llm.text_statistics import (
    STATISTICS,
    repeated_line_bytes,
    text_statistics,
)

Bands = tuple[tuple[int, float, float], ...]
Floors = tuple[tuple[int, float], ...]

# (length in bytes, minimum ratio, maximum ratio) for prose of that length.
PROSE_BANDS = (
    (64, 0.45, 1.00),
    (256, 0.33, 0.88),
    (1024, 0.25, 0.76),
    (4096, 0.20, 0.70),
    (16384, 0.16, 0.65),
    (65536, 0.13, 0.62),
    (1048576, 0.10, 0.60),
)

# The frame header and first block header are fixed overhead, so they are excluded from the ratio.
_HEADER_BYTES = 9
_VERDICT_SCHEMA = (
    f"{', '.join(f'{name} long' for name in STATISTICS)}, base_failed boolean, kept boolean, "
    "reason string, ratio double, n_chunks long, n_repetitive_chunks long, "
    "n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Compression ratio `bands` and thresholds for the two base rules on word counts.

    Limits are interpolated between the lengths in `bands` and clamped outside that range. A text
    fails if more than `max_bad_chunk_percent` of its chunks are outside their band.

    `floors` maps a character width to additional lower bounds by length, which whole texts of that
    width must also meet. A text longer than the last length is split into segments of that length,
    which must meet the last floor on average. Floors don't penalise repeated lines, such as a
    header repeated as a footer. `chunk_floors` applies the same check to each chunk.
    """

    bands: Bands = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 30
    min_words: int = 50
    max_repeated_word_percent: int = 50
    floors: Mapping[int, Floors] = field(default_factory=dict)
    chunk_floors: Mapping[int, Floors] = field(default_factory=dict)

    def limits(self, n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _interpolate_limits(self.bands, n_bytes)


def quality_verdict(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return the `evaluate_documents` result columns for a text as a struct."""
    return apply_kernel(
        partial(_evaluate_batch, rules), to_utf8_bytes(text), _VERDICT_SCHEMA
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, text statistics, compression metrics and a `kept` flag for each row.

    `base_failed` flags texts with too few words or too many repeated words. `reason` is the first
    rule that failed, or null if the text is kept. Limits are inclusive. All chunks are checked,
    regardless of text length; the last chunk overlaps the previous one so that it is full-size.
    A null or empty text has counts of 0 and a ratio of 1, and fails the minimum word count.
    Duplicate rows are preserved, extra columns are ignored, and empty input gives an empty result.
    No shuffle is required.
    """
    return docs.select("doc_id", quality_verdict("text", rules).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_prose(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass all rules, preserving all columns."""
    return docs.filter(quality_verdict("text", rules)["kept"])


def compression_ratios(texts: pa.Array) -> np.ndarray:
    """Return compressed size divided by original size for each text, or 1 for an empty text."""
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    lengths = sizes(texts)
    compressed_sizes = (
        np.array([len(compress(text)) for text in as_list(texts)]) - _HEADER_BYTES
    )
    return np.divide(
        compressed_sizes, lengths, out=np.ones(len(lengths)), where=lengths > 0
    )


def sizes(texts: pa.Array) -> np.ndarray:
    return np.diff(flatten(texts)[1])


def character_widths(texts: pa.Array) -> np.ndarray:
    """Return each text's rounded bytes per character.

    This distinguishes writing systems that compress differently.
    """
    # Skip UTF-8 validation, since a chunk may start or end in the middle of a character.
    n_characters = pc.utf8_length(texts.cast("string", safe=False)).to_numpy()
    n_bytes = pc.binary_length(texts).to_numpy()
    return np.rint(n_bytes / np.maximum(n_characters, 1)).astype(np.int64)


def cut(texts: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks of `chunk_bytes`, returning the chunks and per-text offsets."""
    data, offsets = flatten(texts)
    chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // chunk_bytes))
    rows = row_indices(chunk_offsets)
    ends = np.minimum(
        offsets[rows] + (positions_in_row(chunk_offsets) + 1) * chunk_bytes,
        offsets[rows + 1],
    )
    spans = zip(
        np.maximum(ends - chunk_bytes, offsets[rows]).tolist(),
        ends.tolist(),
        strict=True,
    )
    return (
        pa.array([data[start:end].tobytes() for start, end in spans], texts.type),
        chunk_offsets,
    )


def _evaluate_batch(rules: QualityRules, texts: pa.Array) -> pa.Array:
    stats = text_statistics(texts)
    ratio, (min_ratio, max_ratio) = compression_ratios(texts), rules.limits(
        sizes(texts)
    )
    chunks, chunk_offsets = cut(texts, rules.chunk_bytes)
    chunk_ratios, (chunk_min, chunk_max) = compression_ratios(chunks), rules.limits(
        sizes(chunks)
    )
    is_below = (chunk_ratios < chunk_min) | _is_below_floor(
        chunks, chunk_ratios, rules.chunk_floors
    )
    n_below, n_above = (
        row_sums(flags, chunk_offsets) for flags in (is_below, chunk_ratios > chunk_max)
    )
    n_chunks = np.diff(chunk_offsets)
    n_words = stats["n_words"]
    n_repeated = stats["n_repeat_words"]
    violations = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeated > rules.max_repeated_word_percent * n_words,
        "repetitive": (ratio < min_ratio) | _is_below_floor(texts, ratio, rules.floors),
        "incompressible": ratio > max_ratio,
        "bad_chunks": 100 * (n_below + n_above)
        > rules.max_bad_chunk_percent * n_chunks,
    }
    reason = np.select(list(violations.values()), list(violations), "")
    columns = {
        **stats,
        "base_failed": violations["few_words"] | violations["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
        "ratio": ratio,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
    }
    return pa.record_batch(columns).to_struct_array()


def _is_below_floor(
    texts: pa.Array, ratio: np.ndarray, floors_by_width: Mapping[int, Floors]
) -> np.ndarray:
    is_below = np.zeros(len(texts), bool)
    widths = character_widths(texts)
    for width, floors in floors_by_width.items():
        max_length = floors[-1][0]
        in_range = sizes(texts) <= max_length
        if (mask := (widths == width) & in_range).any():
            is_below[mask] = _floor_margins(texts.filter(mask), ratio[mask], floors) < 0
        # The trend beyond the last floor is unknown, so split longer texts instead of extrapolating.
        if (mask := (widths == width) & ~in_range).any():
            segments, offsets = cut(texts.filter(mask), max_length)
            is_below[mask] = (
                np.add.reduceat(
                    _floor_margins(segments, compression_ratios(segments), floors),
                    offsets[:-1],
                )
                < 0
            )
    return is_below


def _floor_margins(texts: pa.Array, ratio: np.ndarray, floors: Floors) -> np.ndarray:
    """Return each `ratio` minus its text's floor, with the floor adjusted for repeated lines."""
    n_bytes = sizes(texts)
    n_deduplicated_bytes = n_bytes - repeated_line_bytes(texts)
    return ratio - _interpolate_limits(floors, n_deduplicated_bytes)[
        0
    ] * n_deduplicated_bytes / np.maximum(n_bytes, 1)


def _interpolate_limits(
    bands: Bands | Floors, n_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths, *limits = np.array(bands).T
    log_sizes = np.log(np.maximum(n_bytes, 1))
    log_band_lengths = np.log(lengths)
    return tuple(np.interp(log_sizes, log_band_lengths, limit) for limit in limits)
