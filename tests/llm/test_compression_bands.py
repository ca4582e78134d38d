"""Tests for compression-band filtering, and for text statistics against Python and SQL references."""

import base64
import random
import re
from collections import Counter

import pyarrow as pa
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrace.llm import queries
from airtrace.llm.band_fitting import fit_bands, ratio_histogram
from airtrace.llm.compression_bands import (
    QualityRules,
    evaluate_documents,
    filter_prose,
)
from airtrace.llm.text_statistics import STATISTICS, text_statistics
from airtrace.statements import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import sort_rows, documents, edge_case_rows, prose

CORPUS = [(doc_id, prose(doc_id, round(100 * 1.008**doc_id))) for doc_id in range(400)]


def plain_statistics(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_base64_noise(n_bytes):
    """Generate synthetic random bytes, Base64-encoded in 76-character lines."""
    return base64.encodebytes(random.Random(0).randbytes(n_bytes)).decode()


def make_padded_prose(seed, n_words):
    """Generate synthetic prose with filler characters between the words."""
    return "#### ".join(prose(seed, n_words).split())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aab   \n\n\r\v#é 😀", max_size=80) | st.text(), min_size=1))
def test_text_statistics_match_python_reference(texts):
    actual = text_statistics(pa.array([text.encode() for text in texts]))
    assert list(zip(*actual.values(), strict=True)) == list(
        map(plain_statistics, texts)
    )


def test_each_rule_rejects_with_expected_reason(spark):
    distinct_words = [f"w{i * 7919 % 10007:x}" for i in range(100)]
    cases = [
        (None, prose(1, 50)),
        ("few_words", prose(1, 49)),
        (None, prose(2, 100_000)),
        (None, " ".join(distinct_words[:75] + distinct_words[:25])),
        ("repeated_words", " ".join(distinct_words[:74] + distinct_words[:26])),
        ("repetitive", " ".join(f"{'=' * 60}{i}" for i in range(80))),
        ("incompressible", make_base64_noise(6000)),
        ("bad_chunks", f"{make_base64_noise(6000)} {'z' * 8000}"),
        (None, f"{prose(3, 3000)} {make_base64_noise(1500)}"),
    ]
    docs = documents(spark, enumerate(text for _, text in cases))
    actual = sort_rows(evaluate_documents(docs).select("doc_id", "reason", "kept"))
    assert actual == [
        (doc_id, reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    ]
    assert filter_prose(docs).schema == docs.schema
    assert sort_rows(filter_prose(docs).select("doc_id")) == [
        (doc_id,) for doc_id, _, kept in actual if kept
    ]


def test_evaluates_edge_case_rows(spark):
    def compute_expected_metrics(text):
        data = text.encode()
        compressed_size = (
            len(zstandard.ZstdCompressor(3, write_content_size=False).compress(data))
            - 9
        )
        return (
            *plain_statistics(text),
            compressed_size / len(data) if data else 1.0,
            -(-len(data) // 1024),
        )

    result_df = evaluate_documents(documents(spark, edge_case_rows()))
    expected = (
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in edge_case_rows()
    )
    assert sort_rows(
        result_df.select("doc_id", *STATISTICS, "ratio", "n_chunks")
    ) == sort_rows(expected)
    assert sort_rows(evaluate_documents(documents(spark, []))) == []


def test_fitted_bands_reject_padding_that_default_bands_accept(spark):
    padded_rows = [(-n, make_padded_prose(n, 150 + 20 * n)) for n in range(1, 31)]
    docs = documents(spark, CORPUS + padded_rows)
    assert filter_prose(docs).count() == len(CORPUS + padded_rows)
    assert sort_rows(
        filter_prose(docs, fit_bands(docs)).select("doc_id", "text")
    ) == sort_rows(CORPUS)


def test_ratio_lower_bound_applies_to_unusually_long_texts(spark):
    sizes = (10_000, 60_000, 400_000)
    long_docs = documents(
        spark,
        [
            row
            for n in sizes
            for row in [(n, prose(n, n)), (-n, make_padded_prose(n, n))]
        ],
    )
    expected = sort_rows(row for n in sizes for row in [(n, None), (-n, "repetitive")])
    for docs in (documents(spark, CORPUS), documents(spark, CORPUS).union(long_docs)):
        assert (
            sort_rows(
                evaluate_documents(long_docs, fit_bands(docs)).select(
                    "doc_id", "reason"
                )
            )
            == expected
        )


def test_ratio_lower_bound_applies_to_unusually_short_texts(spark):
    clean_rows = [*CORPUS[250:], (-1, prose(1, 200))]
    docs = documents(spark, [*clean_rows, (-2, make_padded_prose(2, 150))])
    assert sort_rows(
        filter_prose(docs, fit_bands(docs)).select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_ratio_lower_bound_applies_to_sparse_length_distribution(spark):
    clean_rows = CORPUS[::22]
    docs = documents(
        spark,
        [
            *clean_rows,
            (-1, make_padded_prose(1, 300)),
            (-2, make_padded_prose(2, 20_000)),
        ],
    )
    assert sort_rows(
        filter_prose(docs, fit_bands(docs)).select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_fitted_chunk_bounds_reject_padding_missed_by_document_ratio(spark):
    mixed_rows = [
        (
            -n,
            f"{make_padded_prose(n, n)} {make_base64_noise(2 * n)} {prose(n + 1, 2 * n)}",
        )
        for n in (300, 20_000)
    ]
    docs = documents(spark, CORPUS + mixed_rows)
    rejected_df = evaluate_documents(docs, fit_bands(docs)).filter("NOT kept")
    assert sort_rows(rejected_df.select("doc_id", "reason")) == sort_rows(
        (n, "bad_chunks") for n, _ in mixed_rows
    )


def test_duplicates_and_very_long_texts_do_not_skew_chunk_lower_bound(spark):
    docs = documents(
        spark,
        [
            *CORPUS,
            *[(-1, make_padded_prose(1, 400))] * 1000,
            (-2, make_padded_prose(2, 400_000)),
        ],
    )
    result_df = evaluate_documents(docs, fit_bands(docs))
    assert result_df.filter("doc_id < 0 AND n_repetitive_chunks < n_chunks").isEmpty()
    assert result_df.filter("doc_id >= 0 AND n_repetitive_chunks > 0").isEmpty()


def test_duplicate_line_does_not_penalize_chunk(spark):
    header = prose(1000, 22).replace("\n", " ")
    docs = documents(
        spark, [*CORPUS, (-1, f"{header}\n{prose(1, 30)}\n{header}\n{prose(2, 150)}")]
    )
    assert filter_prose(docs, fit_bands(docs)).count() == len(CORPUS) + 1


def test_duplicates_do_not_skew_fitted_bands(spark):
    docs = documents(spark, CORPUS + [(-1, make_padded_prose(1, 400))] * 1000)
    assert sort_rows(
        filter_prose(docs, fit_bands(docs)).select("doc_id", "text")
    ) == sort_rows(CORPUS)


def test_majority_script_bands_do_not_apply_to_rare_script(spark):
    to_cyrillic = {ord("a") + offset: 0x430 + offset for offset in range(26)}
    cyrillic_rows = [
        (-n, prose(n, 100 * n).lower().translate(to_cyrillic)) for n in range(1, 9)
    ]
    docs = documents(spark, CORPUS + cyrillic_rows)
    assert filter_prose(docs, fit_bands(docs)).count() == len(CORPUS + cyrillic_rows)


def test_fitting_counts_edge_case_rows_and_is_independent_of_partitioning(spark):
    rows = CORPUS + edge_case_rows()
    assert ratio_histogram(documents(spark, rows)).groupBy().sum("count").first()[
        0
    ] == len(rows)
    assert (
        fit_bands(documents(spark, rows, 1))
        == fit_bands(documents(spark, rows, 5))
        != QualityRules()
    )
    assert (
        fit_bands(documents(spark, edge_case_rows()))
        == fit_bands(documents(spark, []))
        == QualityRules()
    )


def test_query_matches_sql_statistics_and_keeps_high_quality_documents(spark, corpus):
    result_df = queries.compression_bands(spark, corpus)
    expected = run_sql(load_statement("text_statistics"), corpus)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    high_quality_df = spark.read.parquet(f"{corpus}/labels.parquet").filter(
        "quality = 1"
    )
    assert (
        result_df.join(high_quality_df, "doc_id")
        .filter("NOT kept AND NOT base_failed")
        .isEmpty()
    )
