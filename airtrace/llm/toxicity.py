"""Toxicity classification by compression distance.

Two zstandard dictionaries are trained, one on toxic text and one on non-toxic text, and every
window of a document is compressed with each. A window's *margin* is the number of bytes that the
toxic dictionary saves. Margins that reach a calibrated threshold count toward the document's score.

A toxic document consists mostly of non-toxic words, so in dictionaries trained on whole documents
noise would outweigh the few discriminative words. Three techniques strengthen the signal:

- The toxic dictionary is trained on the words in toxic texts that are significantly associated
  with the label, and the non-toxic one on similarly spelled words in non-toxic texts.
- Toxic compression also uses the non-toxic dictionary, so harmless words cost the same either way.
- Each word is followed by a checksum, so a whole-word match saves more than a substring match.
"""

from dataclasses import dataclass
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
    iter_slices,
    unflatten,
    to_utf8_bytes,
)
from airtrace.llm.examples import TrainingExamples, SampleSize, collect_examples
from airtrace.llm.words import TokenizedTexts, concat_words, hash_strings, split_words

TOXICITY_THRESHOLD = 0.5

WINDOW_WORDS = 16
DICTIONARY_BYTES = 16 << 10

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN\p{So}]"
_NGRAM_BYTES = (5, 7)
# Minimum ratio of a marker word's frequency in toxic text to its frequency in non-toxic text.
_MIN_LIFT = 15
_CALIBRATION_FOLDS = 4
_CANDIDATE_MARGINS = range(1, 11)
# zstandard doesn't search the last eight bytes for matches, and skips compression for small gains.
_PADDING = b" " + b"\1" * 24


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw contents of the toxic and non-toxic (`ordinary`) dictionaries."""

    toxic: bytes = b""
    ordinary: bytes = b""

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin of every window as a ragged array of values and per-text offsets."""
        windows, offsets = _build_windows(_tokenize(texts))
        windows = as_list(pc.binary_join_element_wise(windows, _PADDING, b""))
        baseline_sizes = _compressed_sizes(windows, self.ordinary)
        return (
            baseline_sizes - _compressed_sizes(windows, self.toxic + self.ordinary),
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, a margin threshold (`least_margin`) and logistic regression coefficients."""

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    least_margin: int = 1
    coefficients: tuple[float, ...] = (-30.0, 0.0, 0.0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        margins, offsets = self.dictionaries.margins(texts)
        scores = _sigmoid(
            _calibration_features(margins, offsets, self.least_margin)
            @ self.coefficients
        )
        return pa.array(np.where(np.diff(offsets) > 0, scores, 0.0))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> ToxicityModel:
    """Fit a model on up to `sample_size` of the documents in `labels` (`doc_id`, `label`).

    Label 1 means toxic. Unless both classes have examples, the model classifies nothing as toxic.
    """
    return fit_examples(collect_examples(docs, labels, sample_size))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a column with the probability that `text` is toxic."""
    return apply_kernel(model, to_utf8_bytes(text), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the `doc_id` and toxicity `score` of each row, in one pass without a shuffle.

    Long texts are scored in full. Null texts and texts without words score 0, and identical texts
    get the same score. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    return docs.select("doc_id", toxicity("text", model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return docs.filter(toxicity("text", model) < threshold)


def fit_examples(examples: TrainingExamples) -> ToxicityModel:
    """Train the dictionaries and calibrate the scores on out-of-fold margins."""
    if len(np.unique(examples.labels)) < 2:
        return ToxicityModel()
    folds = hash_strings(examples.texts) % _CALIBRATION_FOLDS
    words = concat_words(
        [_tokenize(examples.texts[rows]) for rows in iter_slices(examples.texts)]
    )
    train = partial(
        _train_dictionaries, words, [_Grams.of(words, size) for size in _NGRAM_BYTES]
    )
    margins, lengths = [], []
    for fold in np.unique(folds):
        dictionaries = train(np.where(folds == fold, -1, examples.labels))
        held_out = examples.texts.filter(folds == fold)
        for rows in iter_slices(held_out):
            batch_margins, offsets = dictionaries.margins(held_out[rows])
            margins.append(batch_margins)
            lengths.append(np.diff(offsets))
    margins, offsets = np.concatenate(margins), lengths_to_offsets(
        np.concatenate(lengths)
    )
    order = np.argsort(folds, kind="stable")
    labels = examples.labels[order]
    weights = examples.weights[order] / examples.weights.mean()
    _, coefficients, min_margin = min(
        (
            *_fit_logistic(
                _calibration_features(margins, offsets, candidate), labels, weights
            ),
            candidate,
        )
        for candidate in _CANDIDATE_MARGINS
    )
    return ToxicityModel(train(examples.labels), min_margin, coefficients)


@dataclass(frozen=True)
class _Grams:
    """Byte n-grams of space-padded words, with their IDs (`numbers`) and word indices (`owners`)."""

    numbers: np.ndarray
    owners: np.ndarray
    n_words: int

    @classmethod
    def of(cls, words: TokenizedTexts, size: int) -> "_Grams":
        data, word_offsets = flatten(
            pc.binary_join_element_wise(b" ", words.spellings, b" ", b"")
        )
        word_indices = row_indices(word_offsets).astype(np.int32)
        starts = np.flatnonzero(
            word_indices[: 1 - size] == word_indices[size - 1 :]
        ).astype(np.int32)
        packed_ngrams = np.zeros(len(starts), np.int64)
        for i in range(size):
            packed_ngrams <<= 8
            packed_ngrams |= data[i:][starts]
        ngram_ids = (
            pc.rank(pa.array(packed_ngrams), tiebreaker="dense")
            .cast("int32")
            .to_numpy()
            - 1
        )
        return cls(ngram_ids, word_indices[starts], len(words.spellings))

    def totals(self, word_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.numbers, word_weights.astype(float)[self.owners])

    def words_with(self, ngram_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.owners[ngram_mask[self.numbers]], minlength=self.n_words)
            > 0
        )


def _train_dictionaries(
    words: TokenizedTexts, ngrams_by_size: list[_Grams], labels: np.ndarray
) -> CompressionDictionaries:
    """Train both dictionaries on the texts labeled 0 or 1, ignoring any other label.

    A word is a *marker* if it, or one of its byte n-grams, is associated with the toxic label.
    """
    in_non_toxic, in_toxic = (
        np.repeat(labels == label, np.diff(words.bounds)) for label in (0, 1)
    )
    if not (in_toxic.any() and in_non_toxic.any()):
        return CompressionDictionaries()
    toxic_counts = _count_distinct_contexts(words, in_toxic)
    non_toxic_counts = _count_distinct_contexts(words, in_non_toxic)
    toxic_prior = toxic_counts.sum() / (toxic_counts.sum() + non_toxic_counts.sum())
    is_marker = _is_significantly_toxic(toxic_counts, non_toxic_counts, toxic_prior)
    for ngrams in ngrams_by_size:
        is_toxic_ngram = _is_significantly_toxic(
            ngrams.totals(toxic_counts), ngrams.totals(non_toxic_counts), toxic_prior
        )
        is_marker |= ngrams.words_with(is_toxic_ngram) & _has_high_lift(
            toxic_counts, non_toxic_counts, toxic_prior
        )
    resembles_marker = np.any(
        [ngrams.words_with(ngrams.totals(is_marker) > 0) for ngrams in ngrams_by_size],
        axis=0,
    )
    return CompressionDictionaries(
        _train_dictionary(words, in_toxic & is_marker[words.codes]),
        _train_dictionary(
            words, in_non_toxic & (resembles_marker & ~is_marker)[words.codes]
        ),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast("string")), _NON_ASCII_SEPARATORS, " "
    )
    return split_words(normalized.cast("binary"), _SEPARATORS)


def _build_windows(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Return tumbling windows of `WINDOW_WORDS` words with checksums, and per-text offsets."""
    hashes = hash_strings(words.spellings).astype("<u4")
    checksums = unflatten(hashes, np.arange(len(hashes) + 1))
    encoded_words = pc.binary_join_element_wise(b" ", words.spellings, checksums, b"")
    data, word_offsets = flatten(encoded_words.take(words.codes))
    offsets = lengths_to_offsets(-(-np.diff(words.bounds) // WINDOW_WORDS))
    window_starts = (
        words.bounds[row_indices(offsets)] + positions_in_row(offsets) * WINDOW_WORDS
    )
    return unflatten(data, np.append(word_offsets[window_starts], len(data))), offsets


def _compressed_sizes(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    # Raw-content dictionaries use the same entropy tables, so they differ only in their matches.
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + dict_content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        search_log=3,
        hash_log=16,
        chain_log=16,
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _train_dictionary(words: TokenizedTexts, mask: np.ndarray) -> bytes:
    """Train a dictionary on the word occurrences in `mask`. Content that fits is used as is."""
    codes = words.codes[mask]
    samples = as_list(
        _build_windows(
            TokenizedTexts(codes, np.array([0, len(codes)]), words.spellings)
        )[0]
    )
    content = b"".join(samples)
    if len(content) <= DICTIONARY_BYTES or len(samples) < 16:
        return content[:DICTIONARY_BYTES]
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=8, split_point=1
    )
    return dictionary.as_bytes()


def _count_distinct_contexts(words: TokenizedTexts, mask: np.ndarray) -> np.ndarray:
    """Count each word's distinct preceding words. Unlike raw frequency, this resists duplicates."""
    vocab_size = len(words.spellings)
    bigrams = (
        words.codes[mask].astype(np.int64) * vocab_size + np.roll(words.codes, 1)[mask]
    )
    bigrams.sort()
    distinct_bigrams = bigrams[np.append(True, bigrams[1:] != bigrams[:-1])]
    return np.diff(
        np.searchsorted(distinct_bigrams, np.arange(vocab_size + 1) * vocab_size)
    )


def _has_high_lift(
    toxic_counts: np.ndarray, non_toxic_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    return toxic_counts / toxic_prior > _MIN_LIFT * non_toxic_counts / (1 - toxic_prior)


def _is_significantly_toxic(
    toxic_counts: np.ndarray, non_toxic_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return a mask of the terms that are significantly overrepresented in toxic text.

    `toxic_prior` is the toxic fraction of all text. By the Chernoff bound, fewer than one of the
    terms that are at least as frequent is expected to be this skewed by chance.
    """
    total = np.maximum(toxic_counts + non_toxic_counts, 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (total * prior))
        for count, prior in (
            (toxic_counts, toxic_prior),
            (non_toxic_counts, 1 - toxic_prior),
        )
    )
    frequency_rank = len(total) - np.searchsorted(np.sort(total), total)
    return _has_high_lift(toxic_counts, non_toxic_counts, toxic_prior) & (
        log_likelihood_ratio > np.log(frequency_rank)
    )


def _calibration_features(
    margins: np.ndarray, offsets: np.ndarray, min_margin: int
) -> np.ndarray:
    """Build per-text features: an intercept, log bytes saved and log length.

    Length is included because longer texts save more bytes by chance.
    """
    bytes_saved = row_sums(np.where(margins >= min_margin, margins, 0), offsets)
    n_windows = np.where(bytes_saved > 0, np.diff(offsets), 0)
    return np.column_stack(
        [np.ones(len(bytes_saved)), np.log1p(bytes_saved), np.log1p(n_windows)]
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.5,
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with damped Newton steps; return its loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    ridge = l2_penalty * np.eye(len(coefficients))
    for _ in range(60):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - labels)) + ridge @ coefficients
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    logits = features @ coefficients
    loss = weights @ (np.logaddexp(0, logits) - labels * logits)
    return float(loss), tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
