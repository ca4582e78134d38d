"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from airtrace.llm import queries
from airtrace.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_sets,
    find_similarity_components,
)
from airtrace.llm.shingles import build_shingle_profiles
from airtrace.llm.token_groups import build_groups, possible_pairs
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    sort_rows,
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
)


def get_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs(sets, threshold):
    """Return the Jaccard similarity of each pair of sets that meets `threshold`, keyed by index pair."""
    pairs = combinations(
        [(index, shingles) for index, shingles in enumerate(sets) if shingles], 2
    )
    return {
        (i, j): similarity
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b)
        and (similarity := Fraction(len(a & b), len(a | b))) >= threshold
    }


def compute_expected_components(rows, config):
    """Return (doc ID, set size, component ID, component size, component label) for each row."""
    sets = [frozenset(map(hash, get_shingles(text, config.words))) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in find_similar_pairs(sets, config.fraction):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    sizes, min_doc_ids = Counter(labels), {}
    for (doc_id, _), label in zip(rows, labels, strict=True):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (doc_id, len(shingles), min_doc_ids.get(label), sizes[label], label)
        for (doc_id, _), shingles, label in zip(rows, sets, labels, strict=True)
    ]


def make_overlapping_documents():
    """Generate near-duplicate clusters and chains, shared passages, and short low-vocabulary texts."""
    rng = random.Random(1)
    passage = prose(900, 80)
    chain_words = prose(901, 400).split()
    texts = [
        *(
            replace_random_words(prose(1, 200), n, rng.choices("abc", k=n % 7))
            for n in range(90)
        ),
        *(
            replace_random_words(prose(100 + n // 3, 90), n, ["x"] * (n % 3))
            for n in range(60)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(f"{prose(200 + n, n % 25)} {passage}" for n in range(75)),
        *(" ".join(rng.choices("aAb", k=rng.randrange(40))) for _ in range(120)),
        *[prose(2)] * 40,
    ]
    rng.shuffle(texts)
    return [*edge_case_rows(), *enumerate(texts, start=100)]


def assert_expected_components(spark, rows, config):
    expected = (row[:4] for row in compute_expected_components(rows, config))
    assert sort_rows(
        find_similarity_components(documents(spark, rows), config)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85, 3), SimilarityConfig(2, 0.5)], ids=repr
)
def test_components_match_brute_force(spark, similarity):
    assert_expected_components(spark, make_overlapping_documents(), similarity)


@pytest.mark.usefixtures("tight_limits")
def test_large_corpus_plan_matches_brute_force(spark):
    assert_expected_components(
        spark, make_overlapping_documents(), SimilarityConfig(group_sets=8)
    )


def test_lists_each_edge_between_distinct_sets_once(spark):
    rows = list(enumerate(text for _, text in make_overlapping_documents()))
    edges, members = find_similar_sets(
        documents(spark, rows), SimilarityConfig(4, 0.85, group_sets=5)
    )
    sets = {
        row.set_id: get_shingles(rows[row.doc_id][1], 4) for row in members.collect()
    }
    assert (
        len(set(sets.values()))
        == len(sets)
        == len({get_shingles(text, 4) for _, text in rows})
    )
    set_ids = list(sets)
    expected = find_similar_pairs(list(sets.values()), Fraction(85, 100))
    actual = (
        (*sorted(map(set_ids.index, (a, b))), similarity)
        for a, b, similarity in edges.collect()
    )
    assert sorted(actual) == sorted(
        (*pair, float(similarity)) for pair, similarity in expected.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = enumerate(
        [
            make_text("a", 100),
            make_text("A", 85),
            make_text("b", 100),
            make_text("b", 84),
            "É",
            "é",
        ]
    )
    components_df = find_similarity_components(
        documents(spark, rows), SimilarityConfig(4, 0.85)
    )
    assert [row[2] for row in sort_rows(components_df)] == [0, 0, 2, 3, 4, 5]


def test_deduplication_keeps_one_complete_row_per_component(spark):
    rows = make_overlapping_documents()
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert deduplicated.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    deduplicated = deduplicated.collect()
    assert {row[2:] for row in deduplicated} == {tuple(COLLIDING_COLUMNS)}
    assert {row[:2] for row in deduplicated} <= set(rows)
    min_doc_ids = {
        row[4]: row[2] for row in compute_expected_components(rows, SimilarityConfig())
    }
    assert Counter(row.doc_id for row in deduplicated) == Counter(min_doc_ids.values())


def test_groups_in_same_component_are_not_candidate_pairs(spark):
    rows = [
        (doc_id, replace_random_words(prose(1, 200), doc_id, [str(doc_id)]))
        for doc_id in range(200)
    ]
    profiles = build_shingle_profiles(documents(spark, rows), 5, Fraction(4, 5))
    groups = build_groups(
        profiles.withColumn("component", lit(b"one")), Fraction(4, 5), 10
    )
    assert groups.count() == 20
    assert possible_pairs(groups).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (2, " ")]])
def test_documents_without_words_are_not_deduplicated(spark, rows):
    assert (
        sort_rows(drop_near_duplicates(documents(spark, rows)).select("doc_id", "text"))
        == rows
    )


def test_jaccard_components_query_matches_brute_force(spark, corpus, corpus_rows):
    expected = (
        row[:4]
        for row in compute_expected_components(corpus_rows, SimilarityConfig(4, 0.85))
    )
    assert sort_rows(queries.jaccard_components(spark, corpus)) == sort_rows(expected)
