"""Fixtures for the vocabularies and the reference tokenizers used to verify results."""

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from airtrace.llm.byte_pairs import load_ranks
from airtrace.llm.corpus import COUNTING_VOCABULARY, load_counting_rules
from airtrace.llm.pretokens import SPLIT_PATTERN, tokenizer_file
from airtrace.llm.queries import ENCODING_VOCABULARY


@pytest.fixture(scope="session")
def rules():
    return load_counting_rules()


@pytest.fixture(scope="session")
def ranks():
    return load_ranks(tokenizer_file(ENCODING_VOCABULARY))


@pytest.fixture(scope="session")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="session")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def corpus(datasets):
    """Return the directory of the provided test corpus."""
    return datasets["sf0.01"]


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
