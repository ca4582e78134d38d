"""Tests for the quality and toxicity classifiers: held-out accuracy, edge cases and training data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtrace.llm import queries
from airtrace.llm.examples import SampleSize, collect_examples
from airtrace.llm.neighbour_quality import (
    fit_quality,
    keep_good,
    score_quality,
    term_vectors,
)
from airtrace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    sort_rows,
    documents,
    insulting,
    junk,
    labels,
    edge_case_rows,
    prose,
)

# Each entry is (query, label column, number of folds, held-out fold).
QUERIES = [
    (queries.neighbour_quality, "quality", 4, 2),
    (queries.compression_toxicity, "toxic", 5, 0),
]


def make_training_set(spark, make_minority_text, minority_label):
    """Create 300 documents and their labels, with every fifth document in the minority class."""
    doc_rows = (
        (n, prose(n) if n % 5 else make_minority_text(n)) for n in range(1000, 1300)
    )
    label_rows = (
        (n, 1 - minority_label if n % 5 else minority_label) for n in range(1000, 1300)
    )
    return documents(spark, doc_rows), labels(spark, label_rows)


def score_texts(model, texts):
    return model(pa.array([text.encode() for text in texts])).to_numpy()


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(*make_training_set(spark, junk, 0))


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(*make_training_set(spark, insulting, 1))


def test_quality_model_separates_unseen_junk_from_prose(quality):
    assert score_texts(quality, [prose(n, 20 + 9 * n) for n in range(100)]).min() >= 0.7
    assert score_texts(quality, map(junk, range(100))).max() < 0.7


def test_quality_score_is_weighted_vote_of_nearest_neighbours(spark):
    docs, _ = make_training_set(spark, junk, 0)
    model = fit_quality(
        docs, labels(spark, ((n, n % 2) for n in range(1000, 1300))), neighbours=5
    )
    texts = [prose(seed) for seed in range(200)]
    latent = (
        term_vectors(pa.array([text.encode() for text in texts])) @ model.projection
    )
    latent = np.round(latent / np.linalg.norm(latent, axis=1)[:, None] * 2048) / 2048
    for vector, score in zip(latent, score_texts(model, texts), strict=True):
        cosines = model.vectors.astype(float) @ vector
        weights = np.where(cosines >= sorted(cosines)[-5], cosines**8, 0)
        assert score == pytest.approx(weights @ model.labels / weights.sum())


def test_toxicity_model_separates_unseen_insults_from_prose(toxicity):
    assert score_texts(toxicity, [prose(n, 20 + 9 * n) for n in range(100)]).max() < 0.5
    assert score_texts(toxicity, map(insulting, range(100))).min() >= 0.5


def test_detects_insults_regardless_of_case_punctuation_or_position(toxicity):
    texts = [
        f"{prose(1)} «BLORGISH»!! Snerk, (drubbins)",
        f"{prose(2, 20_000)} {insulting(3)}",
    ]
    assert score_texts(toxicity, texts).min() >= 0.5


def test_scores_and_filters_edge_case_rows(spark, quality, toxicity):
    docs = documents(spark, edge_case_rows())
    for model, score_fn, filter_fn, should_keep in (
        (quality, score_quality, keep_good, lambda score: score >= 0.7),
        (toxicity, score_toxicity, drop_toxic, lambda score: score < 0.5),
    ):
        expected = [
            (i, float(score_texts(model, [text or ""])[0]))
            for i, text in edge_case_rows()
        ]
        assert expected[:3] == [(1, 0), (2, 0), (3, 0)]
        assert all(0 <= score <= 1 for _, score in expected)
        assert sort_rows(score_fn(docs, model)) == sort_rows(expected)
        filtered_df = filter_fn(docs, model)
        assert filtered_df.schema == docs.schema
        assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
            (i,) for i, score in expected if should_keep(score)
        )
        assert sort_rows(score_fn(documents(spark, []), model)) == []


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["no rows", "no labels"])
def test_models_without_training_examples_reject_nothing(spark, rows):
    training_set = documents(spark, rows), labels(
        spark, [(None, 1), (4, None), (77, 0)]
    )
    assert score_texts(fit_quality(*training_set), [junk(1)]) == [1]
    assert score_texts(fit_toxicity(*training_set), [insulting(1)]) < 0.001


def test_fits_models_on_edge_case_rows(spark):
    training_set = documents(spark, edge_case_rows()), labels(
        spark, ((n, n % 2) for n in range(10))
    )
    for model in (fit_quality(*training_set), fit_toxicity(*training_set)):
        assert all(
            0 <= score <= 1 for score in score_texts(model, [prose(1), "", "one"])
        )


def test_deduplicates_examples_and_drops_conflicting_or_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, 7), (4, 0), (None, 1)]
    )
    examples = collect_examples(docs, labels_df, SampleSize())
    actual = zip(examples.texts.to_pylist(), examples.labels.tolist(), strict=True)
    assert sorted(actual) == [(b"", 0), (b"a", 1)]


def test_sample_respects_size_limits_regardless_of_partitioning(spark):
    rows = [(doc_id, f"{doc_id:010d}" * (1 + doc_id % 2)) for doc_id in range(200)]
    labels_df = labels(spark, ((n, n % 2) for n in range(200)))
    size = SampleSize(20, text_bytes=200)
    sample, repartitioned_sample = (
        collect_examples(documents(spark, rows, n), labels_df, size) for n in (1, 7)
    )
    assert sample.texts == repartitioned_sample.texts
    assert np.bincount(sample.labels).tolist() == [20, 10]
    assert np.bincount(sample.labels, sample.weights).tolist() == [100, 100]


@pytest.mark.parametrize(("query", "label", "folds", "fold"), QUERIES)
def test_held_out_f1_score_exceeds_threshold(
    spark, datasets, query, label, folds, fold
):
    data_dir = datasets["sf0.1"]
    predictions = query(spark, data_dir).toPandas()
    assert (
        len(predictions) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    )
    fold_ids = predictions.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds
    )
    assert predictions.held_out.equals(fold_ids == fold)
    test_set = predictions[predictions.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    for class_label in (0, 1):
        y_true = test_set[label] == class_label
        y_pred = test_set.predicted == class_label
        assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.94


@pytest.mark.parametrize(("query", "label", "folds", "fold"), QUERIES)
def test_held_out_labels_do_not_leak_into_scores(
    spark, corpus, tmp_path, query, label, folds, fold
):
    labels_pdf = pq.read_table(f"{corpus}/labels.parquet").to_pandas()
    held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    labels_pdf.loc[held_out, label] = 1 - labels_pdf[label]
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{corpus}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert sort_rows(query(spark, str(tmp_path))) == sort_rows(query(spark, corpus))
