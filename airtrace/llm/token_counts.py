"""Byte-level BPE token counting, with merges vectorized across all pre-tokens in a batch."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from airtrace.llm.arrays import (
    apply_kernel,
    lengths_to_offsets,
    flatten,
    row_sums,
    iter_slices,
    to_utf8_bytes,
)
from airtrace.llm.pretokens import (
    BATCH_BYTES,
    MERGE_BYTES,
    NO_RANK,
    NO_SYMBOL,
    PairRanks,
    PreTokenizer,
    unicode_splitter,
)


@dataclass(frozen=True)
class MergeRules:
    """BPE model: the symbol id of each byte, the pair ranks, and the merged symbol id per rank."""

    byte_symbols: np.ndarray
    ranks: PairRanks
    products: np.ndarray
    special_tokens: tuple[bytes, ...] = ()


def load_merge_rules(path: str) -> MergeRules:
    """Load a byte-level BPE model in the JSON format of the `tokenizers` library.

    Raises `ValueError` for a model with steps that would change the counts, such as a normalizer.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    merges = [
        pair.split() if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        token_ranks.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError(
            "A merge outranks one that makes its parts, so it can't be done in step"
        )
    return MergeRules(
        np.array([vocab[char] for char in _byte_alphabet()], np.int32),
        PairRanks({(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}),
        np.array([vocab[left + right] for left, right in merges], np.int32),
        tuple(token["content"].encode() for token in config["added_tokens"]),
    )


def token_count(text: Column | str, rules: MergeRules) -> Column:
    """Return the number of tokens in `text`. Each literal special token counts as one."""
    return apply_kernel(
        TokenCounter(rules, unicode_splitter()),
        to_utf8_bytes(text),
        "long",
        BATCH_BYTES,
    )


def count_tokens(docs: DataFrame, rules: MergeRules) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` per row, in one pass without a shuffle.

    No tokens are added and texts are never truncated. Both counts are 0 for null or empty text.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        token_count("text", rules).alias("n_tokens"),
    )


class TokenCounter:
    """Arrow batch kernel that implements `token_count`."""

    def __init__(self, rules: MergeRules, pre_tokenizer: PreTokenizer):
        self._split = pre_tokenizer
        self._rules = rules
        longest_first = sorted(rules.special_tokens, key=len, reverse=True)
        self._special = b"|".join(map(re.escape, longest_first))

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._special:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(texts, self._special)
        offsets = segments.offsets.to_numpy()
        return pa.array(
            row_sums(self._count_ordinary(segments.values) + 1, offsets) - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens = self._split(texts)
        counts = np.zeros(len(pretokens.spellings), np.int32)
        for rows in iter_slices(pretokens.spellings, MERGE_BYTES):
            counts[rows] = count_merged_symbols(self._rules, pretokens.spellings[rows])
        return row_sums(counts[pretokens.codes], pretokens.bounds)


def count_merged_symbols(rules: MergeRules, pretokens: pa.Array) -> np.ndarray:
    """Return the number of symbols in each pre-token after applying all BPE merges.

    Pre-tokens are stored in one ragged array, each terminated by `NO_SYMBOL`. In each iteration,
    every pre-token merges all occurrences of its own lowest-ranked pair. Pre-tokens with no
    mergeable pair are dropped from the working set.
    """
    data, offsets = flatten(pretokens)
    symbols = np.insert(rules.byte_symbols[data], offsets[1:], NO_SYMBOL)
    ranks = np.append(rules.ranks(symbols[:-1], symbols[1:]), np.int32(NO_RANK))
    counts = np.diff(offsets)
    rows = np.arange(len(pretokens))
    while len(rows):
        lengths = counts[rows] + 1
        starts = lengths_to_offsets(lengths)
        min_ranks = np.minimum.reduceat(ranks, starts[:-1])
        target_ranks = np.repeat(min_ranks, lengths)
        keep_mask = target_ranks != NO_RANK
        merge_pos = _drop_overlapping_merges(
            np.flatnonzero((ranks == target_ranks) & keep_mask)
        )
        counts[rows] -= np.diff(np.searchsorted(merge_pos, starts))
        symbols[merge_pos] = rules.products[ranks[merge_pos]]
        ranks[merge_pos] = -1
        keep_mask[merge_pos + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        rows = rows[min_ranks != NO_RANK]
        new_symbol_pos = np.flatnonzero(ranks < 0)
        changed_pos = np.concatenate([new_symbol_pos - 1, new_symbol_pos])
        ranks[changed_pos] = rules.ranks(symbols[changed_pos], symbols[changed_pos + 1])
    return counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge position in a run such as `aaaaa`, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next code point from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE models are supported")
