"""Text quality scoring with weighted k-nearest neighbours in a latent semantic (LSA) space.

Each text is a bag of three kinds of hashed terms: words, word-shape bigrams (`Aa a,`), and word
lengths combined with a flag for whether the word repeats the previous one. The last two transfer
across languages. Terms are weighted by inverse document frequency (IDF) and projected onto the
leading singular vectors of the labelled sample.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from airtrace.llm.arrays import (
    apply_kernel,
    flatten,
    row_indices,
    mix64,
    iter_slices,
    to_utf8_bytes,
)
from airtrace.llm.examples import TrainingExamples, SampleSize, collect_examples
from airtrace.llm.words import hash_strings, lower_case, split_words

QUALITY_THRESHOLD = 0.7

_WORD_SLOTS = 512
_SHAPE_SLOTS = 480
_LENGTH_SLOTS = 32
_TERM_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS + _LENGTH_SLOTS
# Rows per matrix product when computing cosine similarities against all labelled vectors.
_BLOCK_ROWS = 128
# Votes are weighted by cosine similarity to this power, so a neighbour at 0.8 has about a sixth
# of the weight of an exact match.
_VOTE_WEIGHT_SHARPNESS = 8
# Character classes that define a word's shape. All other bytes form one additional class.
_SHAPE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"'\"()-",
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model with a term-to-latent `projection` and labelled training `vectors`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int

    def __call__(self, texts: pa.Array) -> pa.Array:
        terms = term_vectors(texts)
        latent = _l2_normalize(terms @ self.projection)
        block_starts = range(0, len(latent), _BLOCK_ROWS)
        scores = np.concatenate(
            [self._vote(latent[i : i + _BLOCK_ROWS]) for i in block_starts]
        )
        return pa.array(np.where(terms.any(axis=1), scores, 0.0))

    def _vote(self, block: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(block))
        cosines = _quantize(block) @ self.vectors.T
        kth = max(0, len(self.labels) - self.neighbours)
        cutoff = np.partition(cosines, kth, axis=1)[:, kth, None]
        rows, neighbour_idx = np.divmod(
            np.flatnonzero(cosines >= cutoff), len(self.labels)
        )
        similarities = np.maximum(cosines[rows, neighbour_idx], 0).astype(np.float64)
        votes = similarities**_VOTE_WEIGHT_SHARPNESS * self.weights[neighbour_idx]
        total_votes = np.bincount(rows, votes, len(block))
        positive_votes = np.bincount(
            rows, votes * self.labels[neighbour_idx], len(block)
        )
        prior = np.full(len(block), np.average(self.labels, weights=self.weights))
        return np.divide(positive_votes, total_votes, out=prior, where=total_votes > 0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = SampleSize(),
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on at most `sample_size` of the documents in `labels` (`doc_id`, `label`).

    Label 1 means high quality. The sample size also bounds the broadcast used for scoring, which
    holds one vector per example. With no training examples, every text with words scores 1.
    """
    return fit_examples(
        collect_examples(docs, labels, sample_size), dimensions, neighbours
    )


def quality(spark: SparkSession, text: Column | str, model: QualityModel) -> Column:
    """Return the weighted fraction of positive labels among a text's nearest neighbours."""
    broadcast_vectors = spark.sparkContext.broadcast(model.vectors)
    kernel = partial(
        _score_batch, replace(model, vectors=model.vectors[:0]), broadcast_vectors
    )
    return apply_kernel(kernel, to_utf8_bytes(text), "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row, in one pass without a shuffle.

    Texts are never truncated. Null texts and texts without words score 0; a text that resembles
    no training example gets the positive class prior. Examples tied with the k-th neighbour also
    vote. Duplicate rows are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    return docs.select(
        "doc_id", quality(docs.sparkSession, "text", model).alias("score")
    )


def keep_good(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least `min_score`, preserving all columns."""
    return docs.filter(quality(docs.sparkSession, "text", model) >= min_score)


def fit_examples(
    examples: TrainingExamples, dimensions: int, neighbours: int
) -> QualityModel:
    blocks = [np.zeros((0, _TERM_SLOTS), np.float32)] + [
        term_vectors(examples.texts[rows]).astype(np.float32)
        for rows in iter_slices(examples.texts)
    ]
    has_words = np.concatenate([terms.any(axis=1) for terms in blocks])
    doc_freq = sum(np.count_nonzero(terms, axis=0) for terms in blocks)
    idf = 1 + np.log((1 + has_words.sum()) / (1 + doc_freq))
    tfidf_blocks = (_l2_normalize(terms * idf) for terms in blocks)
    _, eigenvectors = np.linalg.eigh(sum(terms.T @ terms for terms in tfidf_blocks))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, has_words.sum())]
    )
    vectors = np.concatenate(
        [_quantize(_l2_normalize(terms @ projection)) for terms in blocks]
    )
    training_data = (
        values[has_words] for values in (vectors, examples.labels, examples.weights)
    )
    return QualityModel(projection, *training_data, neighbours)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return each text's square-root term frequencies, with unit L2 norm per kind of term."""
    words = split_words(texts)
    rows = row_indices(words.bounds)
    codes = words.codes
    has_previous = np.diff(rows, prepend=-1) == 0
    word_slots = (hash_strings(lower_case(words.spellings)) % _WORD_SLOTS).astype(
        np.int64
    )
    shapes = _shapes(words.spellings)[codes]
    shape_bigrams = shapes << 8 | np.where(has_previous, np.roll(shapes, 1), shapes)
    bigram_slots = (mix64(np.arange(2**16, dtype=np.uint64)) % _SHAPE_SLOTS).astype(
        np.int64
    )
    lengths = (
        np.minimum(pc.binary_length(words.spellings).to_numpy(), _LENGTH_SLOTS // 2) - 1
    )
    is_repeat = has_previous & (codes == np.roll(codes, 1))
    feature_groups = (
        (word_slots[codes], _WORD_SLOTS),
        (bigram_slots[shape_bigrams], _SHAPE_SLOTS),
        (2 * lengths[codes] + is_repeat, _LENGTH_SLOTS),
    )
    counts = [
        np.bincount(rows * n_slots + slots, minlength=len(texts) * n_slots).reshape(
            -1, n_slots
        )
        for slots, n_slots in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(np.diff(words.bounds), 1)[:, None])


def _shapes(words: pa.Array) -> np.ndarray:
    """Return a bitmask of the character classes present in each word."""
    class_bits = np.full(256, 1 << len(_SHAPE_CLASSES))
    for class_idx, class_bytes in enumerate(_SHAPE_CLASSES):
        class_bits[list(class_bytes)] = 1 << class_idx
    data, offsets = flatten(words)
    return np.bitwise_or.reduceat(class_bits[data], offsets[:-1])


def _score_batch(model: QualityModel, vectors: Broadcast, texts: pa.Array) -> pa.Array:
    return replace(model, vectors=vectors.value)(texts)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-11 so that float32 dot products have no rounding error.

    This makes a text's neighbours independent of the CPU and of the other texts in its batch.
    """
    return (np.round(unit_vectors * 2**11) / 2**11).astype(np.float32)
