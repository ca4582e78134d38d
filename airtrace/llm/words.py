"""Vectorized word tokenization for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from airtrace.llm.arrays import as_list, lengths_to_offsets, flatten, unflatten

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: a ragged array of `codes` indexing the `spellings` vocabulary."""

    codes: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Tokenize texts into words, defined as maximal runs of bytes not in `separators`."""
    data, text_offsets = flatten(texts)
    lookup_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = unflatten(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        encoded.dictionary,
    )


def concat_words(batches: Sequence[TokenizedTexts]) -> TokenizedTexts:
    """Concatenate batches and merge their vocabularies, as if they were tokenized together."""
    encoded = pa.concat_arrays(
        [batch.spellings for batch in batches]
    ).dictionary_encode()
    vocab_offsets = lengths_to_offsets([len(batch.spellings) for batch in batches])[:-1]
    new_codes = encoded.indices.to_numpy()
    codes = [
        new_codes[offset:][batch.codes]
        for offset, batch in zip(vocab_offsets, batches, strict=True)
    ]
    lengths = np.concatenate([np.diff(batch.bounds) for batch in batches])
    return TokenizedTexts(
        np.concatenate(codes), lengths_to_offsets(lengths), encoded.dictionary
    )


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    data, offsets = flatten(texts)
    return unflatten(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings)), np.uint64, len(strings)
    )
