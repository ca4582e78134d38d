"""Tests for token counting and byte-pair encoding against the reference tokenizer libraries."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from airtrace.llm import queries
from airtrace.llm.__main__ import main
from airtrace.llm.byte_pairs import ID_TYPE, Encoder, decode, encode, encode_documents
from airtrace.llm.merge_trees import merge_pretoken
from airtrace.llm.pretokens import SPLIT_PATTERN, tokenizer_file, unicode_splitter
from airtrace.llm.token_counts import TokenCounter, count_tokens, load_merge_rules
from tests.llm.corpora import sort_rows, documents, edge_case_rows

FRAGMENTS = [
    *"''stdmla  \n\t1²é!中😀 　\x1c\0",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def as_bytes(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def packed(ids):
    return np.array(ids, ID_TYPE).tobytes()


@pytest.fixture(scope="module")
def kernels(rules, ranks):
    return TokenCounter(rules, unicode_splitter()), Encoder(ranks, unicode_splitter())


@settings(max_examples=200, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_tokenization_matches_reference_libraries(
    kernels, library_count, library_ids, texts
):
    counter, encoder = kernels
    assert counter(as_bytes(texts)).to_pylist() == list(map(library_count, texts))
    assert encoder(as_bytes(texts)).to_pylist() == [
        packed(library_ids(text)) for text in texts
    ]


def test_character_classes_match_reference_across_unicode_planes(
    kernels, library_count
):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 7)]
    text = "".join(
        f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert kernels[0](as_bytes([text])).to_pylist() == [library_count(text)]


@settings(max_examples=50, deadline=None)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    words=st.lists(
        st.text("ab", min_size=7, max_size=14), min_size=30, max_size=40, unique=True
    ),
)
def test_both_merge_tree_implementations_match_tiktoken_for_any_ranks(tokens, words):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "ab", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = reference.encode_ordinary_batch(words + tokens, num_threads=1)
    assert [merge_pretoken(word.encode(), ranks) for word in words] == expected[
        : len(words)
    ]
    encoded = Encoder(ranks, unicode_splitter())(as_bytes(words + tokens))
    assert encoded.to_pylist() == list(map(packed, expected))


def test_counts_tokens_in_edge_case_rows(spark, rules, library_count):
    expected = (
        (i, len((text or "").encode()), library_count(text))
        for i, text in edge_case_rows()
    )
    assert sort_rows(
        count_tokens(documents(spark, edge_case_rows()), rules)
    ) == sort_rows(expected)


def test_encodes_and_decodes_edge_case_rows(spark, ranks, library_ids):
    encoded_df = encode_documents(documents(spark, edge_case_rows()), ranks)
    expected = (
        (doc_id, len(ids), packed(ids), (text or "").encode())
        for doc_id, text in edge_case_rows()
        for ids in [library_ids(text)]
    )
    assert sort_rows(
        encoded_df.withColumn("decoded", decode("ids", ranks))
    ) == sort_rows(expected)


def test_empty_input_produces_no_rows(spark, rules, ranks):
    assert sort_rows(count_tokens(documents(spark, []), rules)) == []
    assert sort_rows(encode_documents(documents(spark, []), ranks)) == []


def test_invalid_utf8_is_read_as_replacement_characters(spark, ranks):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    decoded_df = docs.select(decode(encode("text", ranks), ranks))
    assert sort_rows(decoded_df) == [("a�b".encode(),)]


def test_decode_raises_on_unknown_token_id(spark, ranks):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(decode(lit(packed([len(ranks)])), ranks)).collect()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_merge_rules(tokenizer_file("word_bpe_49k.json"))


def test_token_counts_cli_matches_reference(
    spark, corpus, corpus_rows, library_count, tmp_path
):
    main(["token_counts", "--data", corpus, "--output", f"{tmp_path}/counts"])
    counts = ((i, len(text.encode()), library_count(text)) for i, text in corpus_rows)
    assert sort_rows(spark.read.parquet(f"{tmp_path}/counts")) == sort_rows(
        (*c, c[2] > 512) for c in counts
    )


def test_byte_pair_encoding_query_matches_reference(
    spark, corpus, corpus_rows, library_ids
):
    expected = (
        (
            i,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed(ids), text.encode())
            ),
        )
        for i, text in corpus_rows
        for ids in [library_ids(text)]
    )
    assert sort_rows(queries.byte_pair_encoding(spark, corpus)) == sort_rows(expected)
