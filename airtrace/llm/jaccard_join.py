"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`. The
comparison uses integer arithmetic, so pairs exactly at the threshold match. There are no false
negatives and no cap on candidates. Shingles are compared by their 64-bit hashes.

A text with fewer words than the shingle size produces one shingle, and long texts are not
truncated. A null text or one without words has no shingles and matches nothing, not even its own
duplicates. Rows with a null or duplicate `doc_id` are processed like any other. Extra columns are
ignored, and empty input gives an empty result.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from airtrace.llm.shingles import build_shingle_profiles, text_hash
from airtrace.llm.storage import materialize
from airtrace.llm.token_groups import (
    MAX_SETS_PER_GROUP,
    every_link,
    build_groups,
    likely_pairs,
    possible_pairs,
    search_group_pairs,
    spanning_links,
)
from airtrace.operators.components import connected_components
from airtrace.operators.joins import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in `words` and Jaccard `threshold`. `group_sets` only affects performance."""

    words: int = 5
    threshold: float = 0.8
    group_sets: int = MAX_SETS_PER_GROUP

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` (in rows) for each row.

    `component_id` is the smallest `doc_id` in the connected component, or null if all are null.
    """
    return _with_components(docs, config).select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("n_rows", lit(1)).alias("component_size"),
    )


def find_similar_sets(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return each matching pair of distinct shingle sets once, and a mapping from rows to sets.

    The first DataFrame has the set ids `a` and `b` and their `similarity`; the second has `doc_id`
    and `set_id`. Near-duplicates all match each other, so the output is quadratic in cluster size.
    `find_similarity_components` avoids that cost.
    """
    threshold = config.fraction
    profiles = build_shingle_profiles(docs, config.words, threshold)
    groups = build_groups(
        _with_null_component(_stage_candidate_sets(profiles)),
        threshold,
        config.group_sets,
    )
    edges = search_group_pairs(groups, possible_pairs(groups), threshold, every_link)
    return edges, profiles.select("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Null ids sort last. Ties are broken by text hash, then by the row cast to a string.
    """
    duplicate_keys = materialize(
        _with_components(docs, config)
        .filter("n_rows > 1")
        .groupBy("key", (col("key") == col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count")
    )
    rows = docs.select(_row_key(text_hash()), struct("*").alias("row"))
    retained_rows = lookup_join(
        rows, duplicate_keys.select("key"), ["key"], "left_anti"
    ).select("row.*")
    tied_keys = duplicate_keys.filter("stays").select("key")
    if tied_keys.isEmpty():
        return retained_rows
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(col("row").cast("string"))
    )
    tied_rows = lookup_join(rows, tied_keys, ["key"], "left_semi").withColumn(
        "copy", row_number
    )
    return retained_rows.union(tied_rows.filter("copy = 1").select("row.*"))


def _with_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key` with its component's minimum key (`first`) and size (`n_rows`).

    `first` and `n_rows` are null for singleton components.
    """
    profiles = build_shingle_profiles(docs, config.words, config.fraction)
    rows = profiles.select("doc_id", "n_shingles", "set_id", _row_key(col("text_hash")))
    rows = lookup_join(
        rows,
        _find_connected_components(_stage_candidate_sets(profiles), config),
        ["set_id"],
        "left",
    )
    rows = rows.withColumn("component", coalesce("component", "set_id"))
    components = (
        rows.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("key").alias("first"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return lookup_join(rows, materialize(components), ["component"], "left")


def _find_connected_components(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `component` of each `set_id` that has at least one match.

    A first pass over a small number of group pairs connects most of each cluster. Its components
    become the groups for an exhaustive second pass, which can skip comparisons within them.
    """
    threshold = config.fraction

    def find_edges(labelled_sets: DataFrame, select_pairs) -> DataFrame:
        groups = build_groups(labelled_sets, threshold, config.group_sets)
        return search_group_pairs(
            groups, select_pairs(groups), threshold, spanning_links
        ).select("a", "b")

    def compute_components(edges: DataFrame) -> DataFrame:
        return materialize(
            connected_components(edges).selectExpr("node AS set_id", "component")
        )

    initial_components = compute_components(
        find_edges(_with_null_component(sets), likely_pairs)
    )
    remaining_edges = find_edges(
        sets.join(initial_components, "set_id", "left"), possible_pairs
    )
    return compute_components(remaining_edges.union(initial_components))


def _stage_candidate_sets(profiles: DataFrame) -> DataFrame:
    candidates = profiles.filter("family IS NOT NULL").drop("doc_id", "text_hash")
    return materialize(candidates.dropDuplicates(["set_id"]))


def _with_null_component(sets: DataFrame) -> DataFrame:
    return sets.withColumn("component", lit(None).cast("binary"))


def _row_key(hashed_text: Column) -> Column:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(isnull("doc_id").alias("no_id"), doc_id, hashed_text).alias("key")
