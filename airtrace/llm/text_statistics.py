"""Word, symbol and repetition counts for texts."""

import numpy as np
import pyarrow as pa

from airtrace.llm.arrays import flatten, row_indices, row_sums
from airtrace.llm.words import WHITE_SPACE, TokenizedTexts, split_words

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text. Words are whitespace-delimited and case-sensitive.

    `word_chars` counts the code points in words, and `n_symbols` counts occurrences of `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    the words covered by repeated word trigrams, including the first occurrence.
    """
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    n_excluded_bytes = _count_bytes(texts, WHITE_SPACE + _CONTINUATION_BYTES)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(flatten(texts)[1]) - n_excluded_bytes,
        "n_symbols": _count_bytes(texts, SYMBOLS),
        "n_dup_lines": row_sums(_is_duplicate_line(lines), lines.bounds),
        "n_repeat_words": _count_repeated_words(words),
    }


def repeated_line_bytes(texts: pa.Array) -> np.ndarray:
    """Return the total bytes of the lines counted by `n_dup_lines`, including one newline each."""
    lines = split_words(texts, b"\n")
    line_sizes = np.diff(flatten(lines.spellings)[1]) + 1
    return row_sums(line_sizes[lines.codes] * _is_duplicate_line(lines), lines.bounds)


def _count_bytes(strings: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = flatten(strings)
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    return row_sums(
        np.frombuffer(data.tobytes().translate(lookup_table), np.uint8), offsets
    )


def _is_duplicate_line(lines: TokenizedTexts) -> np.ndarray:
    n_whitespace = _count_bytes(lines.spellings, WHITE_SPACE)
    has_word = n_whitespace < np.diff(flatten(lines.spellings)[1])
    is_duplicate = has_word[lines.codes]
    _, first_idx = np.unique(
        row_indices(lines.bounds) << 32 | lines.codes, return_index=True
    )
    is_duplicate[first_idx] = False
    return is_duplicate


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    rows = row_indices(words.bounds)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    ngram_ids = rows[starts]
    # Extend the n-grams one word at a time, keeping only those that repeat within their text.
    for i in range(3):
        encoded = pa.array(
            ngram_ids << 32 | words.codes[starts + i]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(rows), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return row_sums(is_covered, words.bounds)
