"""Tests for the corpus pipeline: per-stage filtering, edge-case input and resuming a run."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    sort_rows,
    make_document_table,
    replace_random_words,
    insulting,
    junk,
    edge_case_rows,
    prose,
)

TEXT_GENERATORS = (prose, prose, prose, junk, insulting)
LABELLED_ROWS = [
    (doc_id, TEXT_GENERATORS[doc_id % 5](doc_id)) for doc_id in range(1000, 1400)
]
CLEAN_DOC_IDS = {*(doc_id for doc_id, _ in LABELLED_ROWS if doc_id % 5 < 3), 2000}
TOXIC_DOC_IDS = {*(doc_id for doc_id, _ in LABELLED_ROWS if doc_id % 5 == 4), 2004}
DUPLICATE_DOC_IDS = {2001, 2002}
UNLABELLED_ROWS = [
    (2000, prose(2000, 300)),
    (2001, prose(2000, 300)),
    (2002, replace_random_words(prose(2000, 300), 0, ["ka", "lo"])),
    (2003, junk(2003)),
    (2004, insulting(2004)),
]


def write_corpus(corpus_dir, rows, labelled_rows):
    doc_ids = [doc_id for doc_id, _ in labelled_rows]
    quality = [doc_id % 5 != 3 for doc_id in doc_ids]
    toxic = [doc_id in TOXIC_DOC_IDS for doc_id in doc_ids]
    label_columns = {"doc_id": doc_ids, "quality": quality, "toxic": toxic}
    label_columns = {
        name: pa.array(map(int, values), pa.int64())
        for name, values in label_columns.items()
    }
    pq.write_table(make_document_table(rows), corpus_dir / "documents.parquet")
    pq.write_table(pa.table(label_columns), corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline into `<corpus_dir>/output` and return the corpus directory and batches."""
    rows = LABELLED_ROWS + UNLABELLED_ROWS + edge_case_rows()
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows, LABELLED_ROWS)
    return corpus_dir, corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/output")


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", CLEAN_DOC_IDS | TOXIC_DOC_IDS | DUPLICATE_DOC_IDS),
        ("toxicity", CLEAN_DOC_IDS | DUPLICATE_DOC_IDS),
        ("near_duplicates", CLEAN_DOC_IDS),
    ],
)
def test_each_filter_stage_keeps_expected_documents(spark, finished, name, expected):
    stage_df = spark.read.parquet(f"{finished[0]}/output/{name}")
    assert (
        stage_df.schema == spark.read.parquet(f"{finished[0]}/documents.parquet").schema
    )
    doc_ids_df = stage_df.filter("doc_id BETWEEN 1000 AND 3000").select("doc_id")
    assert sort_rows(doc_ids_df) == sort_rows(zip(expected))


def test_batches_remaining_documents_and_deduplicates_edge_case_rows(spark, finished):
    corpus_dir, batches = finished
    deduplicated_df = spark.read.parquet(f"{corpus_dir}/output/near_duplicates")
    assert sort_rows(batches.filter("segment = 0").select("doc_id")) == sort_rows(
        deduplicated_df.select("doc_id")
    )
    edge_case_df = deduplicated_df.filter(
        "doc_id IS NULL OR doc_id IN (1, 2, 3, 9)"
    ).select("doc_id", "text")
    assert sort_rows(edge_case_df) == sort_rows(
        [(9, prose(9)), (9, prose(10)), (None, prose(11))]
    )


def test_rerun_skips_completed_stages(spark, finished):
    corpus_dir, batches = finished
    first_run_files = sorted(batches.inputFiles())
    assert (
        sorted(
            corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/output").inputFiles()
        )
        == first_run_files
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert sort_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
