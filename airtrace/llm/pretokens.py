"""Shared utilities for byte-level BPE tokenizers: pre-tokenization and pair rank lookup."""

import os
from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from airtrace.llm.arrays import flatten, iter_slices, unflatten
from airtrace.llm.words import TokenizedTexts

# The pre-tokenization regex of GPT-2-style tokenizers, and the contractions it keeps intact.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

NO_RANK = 2**31 - 1
NO_SYMBOL = 2**31 - 1

# Bytes of text per batch. Each distinct pre-token is merged only once per batch.
BATCH_BYTES = 16 << 20
# Bytes of distinct pre-tokens merged at a time, sized to keep their arrays in the CPU cache.
MERGE_BYTES = 64 << 10

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PreTokenizer:
    """Vectorized implementation of `SPLIT_PATTERN` that splits a batch by character class."""

    def __init__(self, char_classes: np.ndarray):
        self._classes = char_classes

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        """Split one or more texts into pre-tokens."""
        data, offsets = flatten(texts)
        starts = np.concatenate(
            [
                self._byte_starts(texts[rows]) + offsets[rows.start]
                for rows in iter_slices(texts)
            ]
        )
        encoded = unflatten(data, np.append(starts, len(data))).dictionary_encode()
        return TokenizedTexts(
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
            encoded.dictionary,
        )

    def _byte_starts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten(texts)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
        return char_offsets[
            np.flatnonzero(self._starts(code_points, is_text_boundary)[:-1])
        ]

    def _starts(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._classes[code_points]
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word. If it is a space, it prefixes it.
        is_space = char_classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for i in range(1, len(contraction)):
                matches = matches[~is_text_boundary[matches + i]]
                matches = matches[code_points[matches + i] == contraction[i]]
            is_start[matches + 1] = False
            is_start[matches + len(contraction)] = True
        return is_start


@cache
def unicode_splitter() -> PreTokenizer:
    """Build a pre-tokenizer with a character class table covering every code point.

    Letter categories vary between Unicode versions, so the table comes from tiktoken's own regex
    engine: with a single-byte vocabulary, encoding returns only the text that a pattern matches.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            list(map(ord, bytes(matcher.encode_ordinary(all_chars)).decode()))
        ] = class_id
    return PreTokenizer(char_classes)


class PairRanks:
    """Hash table from symbol pairs to merge ranks, with vectorized lookups."""

    def __init__(self, ranks: Mapping[tuple[int, int], int]):
        self._bits = len(ranks).bit_length() + 2
        keys = self._key(*np.array(list(ranks), np.int64).reshape(-1, 2).T)
        order = np.argsort(self._home(keys))
        # Linear probing: each key takes its home slot or, on collision, follows the previous key.
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys[order]) - indices) + indices
        self._keys = np.full(max(2**self._bits, slots.max(initial=0)) + 2, -1, np.int64)
        self._ranks = np.full(len(self._keys), NO_RANK, np.int32)
        self._keys[slots] = keys[order]
        self._ranks[slots] = np.fromiter(ranks.values(), np.int32)[order]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `NO_RANK` if it has no merge rule."""
        keys = self._key(left, right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] += 1
        return self._ranks[slots].reshape(left.shape)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> (64 - self._bits)).view(np.int64)
