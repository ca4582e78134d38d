"""Token-group matrix: partition similar sets into bounded groups, each with its token union.

A set's overlap with a group's union is an upper bound on its overlap with any member, so a group
is searched only for sets whose overlap with the union could reach the threshold (Li, Yu and Koudas,
"LES3: Learning-based Exact Set Similarity Search", 2021).

The matrix is sparse, and prefix filtering prunes the search. With tokens in a global order, rarest
first, two similar sets must share a token in their *prefixes*. Groups with no prefix token in
common are never joined.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airtrace.llm.arrays import (
    as_list,
    flatten,
    positions_in_row,
    row_indices,
    unflatten,
)
from airtrace.llm.shingles import SET_ID_BYTES
from airtrace.llm.storage import materialize
from airtrace.operators.groups import map_sorted_groups
from airtrace.operators.joins import lookup_join
from airtrace.operators.skew import split_crowded_keys

MAX_SETS_PER_GROUP = 128

_MAX_TOKENS_PER_GROUP = 1 << 17
_PAIRS_PER_TASK = 256
_MATMUL_BLOCK_COLUMNS = 1 << 14
_SET_ID_DTYPE = np.dtype(f"V{SET_ID_BYTES}")
_CONTENT_COLUMNS = ("set_ids", "sizes", "tokens", "membership")
_GROUPS_SCHEMA = pa.schema(
    [
        ("component", pa.binary()),
        ("n_sets", pa.int64()),
        *((name, pa.binary()) for name in _CONTENT_COLUMNS),
        *((name, pa.list_(pa.int64())) for name in ("token", "smallest", "reach")),
    ]
)
_LINKS_SCHEMA = pa.schema(
    [("a", pa.binary()), ("b", pa.binary()), ("similarity", pa.float64())]
)

# Maps two arrays of set IDs and their similarity matrix (0 for unlinked pairs) to link columns.
LinkReporter = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def build_groups(
    sets: DataFrame, threshold: Fraction, max_group_size: int = MAX_SETS_PER_GROUP
) -> DataFrame:
    """Build and materialize groups from `sets`, distinct set profiles with a nullable `component`.

    Sets are grouped by connected component if known, and by family otherwise. Groups that exceed
    `max_group_size` or the token limit are hash-partitioned into smaller groups.
    """
    group_key = coalesce("component", col("family").cast("string").cast("binary"))
    sets = sets.withColumn("kin", group_key)
    load_factor = greatest(
        count("*") / max_group_size, F.sum("n_shingles") / _MAX_TOKENS_PER_GROUP
    )
    skewed_keys = (
        sets.groupBy("kin").agg(ceil(load_factor).alias("parts")).where("parts > 1")
    )
    salted_sets = lookup_join(
        sets, materialize(skewed_keys), ["kin"], "left"
    ).withColumn("part", pmod(xxhash64("set_id"), coalesce("parts", lit(1))))
    groups = map_sorted_groups(
        salted_sets,
        ["kin", "part"],
        "set_id",
        _build_group_table,
        from_arrow_schema(_GROUPS_SCHEMA),
        threshold=threshold,
    )
    return materialize(groups.withColumn("group", monotonically_increasing_id()))


def likely_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with the lowest-numbered group for each of its prefix tokens.

    This yields few candidate pairs but finds most connections.
    """
    postings = _explode_prefix_tokens(groups).select("token", "group")
    first_groups = postings.groupBy("token").agg(
        F.min("group").alias("first"), count("*").alias("n")
    )
    matched = lookup_join(
        postings, materialize(first_groups.where("n > 1").drop("n")), ["token"]
    )
    pairs = matched.where("group <> first").selectExpr("group AS a", "first AS b")
    return pairs.distinct().union(_self_pairs(groups))


def possible_pairs(groups: DataFrame) -> DataFrame:
    """Return all group pairs that may contain a link, except those within one known component.

    Groups in a token's largest component appear on only one side of the join, which avoids a
    self-join of a large cluster of duplicates.
    """
    component_key = coalesce("component", col("group").cast("string").cast("binary"))
    postings = (
        _explode_prefix_tokens(groups)
        .withColumn("side", component_key)
        .drop("component")
    )
    shared_tokens = (
        postings.groupBy("token", "side")
        .count()
        .groupBy("token")
        .agg(
            max_by("side", struct("count", "side")).alias("largest"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    postings = materialize(
        lookup_join(postings, materialize(shared_tokens.drop("n")), ["token"])
    )
    entry = struct("group", "side", "smallest", "reach")
    all_postings, minority_postings = split_crowded_keys(
        postings.select("token", entry.alias("x")),
        postings.where("side <> largest").select("token", entry.alias("y")),
        ["token"],
        _PAIRS_PER_TASK,
    )
    pairs = (
        all_postings.join(minority_postings, ["token", "_part"])
        .where("x.side <> y.side AND x.smallest <= y.reach AND y.smallest <= x.reach")
        .selectExpr("greatest(x.group, y.group) AS a", "least(x.group, y.group) AS b")
    )
    return pairs.distinct().union(_self_pairs(groups))


def search_group_pairs(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction, reporter: LinkReporter
) -> DataFrame:
    """Query each pair's group `b` with the members of group `a`, emitting links via `reporter`."""
    joined = materialize(pairs)
    for side in ("a", "b"):
        content = groups.select(
            col("group").alias(side),
            *(col(name).alias(f"{side}_{name}") for name in _CONTENT_COLUMNS),
        )
        joined, content = split_crowded_keys(joined, content, [side], _PAIRS_PER_TASK)
        joined = joined.join(content.hint("merge"), [side, "_part"]).drop("_part")
    return joined.mapInArrow(
        partial(_search_batches, threshold, reporter), from_arrow_schema(_LINKS_SCHEMA)
    )


def every_link(
    a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows, columns = np.nonzero(similarity)
    return a[rows], b[columns], similarity[rows, columns]


def spanning_links(
    a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return at most one edge per set, preserving the connected components of the links."""
    linked = similarity > 0
    a_indices, no_root = np.arange(len(a)), len(a)
    roots, prev_roots = a_indices, None
    while not np.array_equal(roots, prev_roots):
        b_roots = np.where(linked, roots[:, None], no_root).min(axis=0)
        roots, prev_roots = (
            np.minimum(roots, np.where(linked, b_roots, no_root).min(axis=1)),
            roots,
        )
    sources = np.concatenate([a[roots != a_indices], b[b_roots != no_root]])
    targets = np.concatenate([roots[roots != a_indices], b_roots[b_roots != no_root]])
    return sources, a[targets], np.full(len(sources), np.nan)


@dataclass(frozen=True)
class _Group:
    """A group of sets: the sorted union of their shared `tokens` and a membership bitmap per set."""

    set_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    membership: np.ndarray

    @classmethod
    def read(
        cls, set_ids: bytes, sizes: bytes, tokens: bytes, membership: bytes
    ) -> "_Group":
        ids = np.frombuffer(set_ids, _SET_ID_DTYPE)
        bits = np.frombuffer(membership, np.uint8).reshape(len(ids), -1)
        return cls(
            ids, np.frombuffer(sizes, np.int64), np.frombuffer(tokens, np.int64), bits
        )

    def holds(self, columns: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.membership, axis=1)[:, columns]


def _explode_prefix_tokens(groups: DataFrame) -> DataFrame:
    return groups.select(
        "group", "component", inline(arrays_zip("token", "smallest", "reach"))
    )


def _self_pairs(groups: DataFrame) -> DataFrame:
    return groups.where("n_sets > 1 AND component IS NULL").selectExpr(
        "group AS a", "group AS b"
    )


def _build_group_table(
    sets: pa.Table, group_starts: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Build one row per group with its serialized content and prefix tokens.

    If a token is the first that two sets share, their whole overlap must come from that position
    onward, which bounds the other set's size. For each prefix token, `reach` is the largest such
    bound in the group and `smallest` is the size of the smallest member with it in its prefix.
    """
    data, offsets = flatten(sets["shared"].combine_chunks())
    tokens = data.view(np.int64)
    offsets = offsets // 8
    set_ids = as_list(sets["set_id"])
    sizes = sets["n_shingles"].to_numpy()
    numerator = threshold.numerator
    denominator = threshold.denominator
    groups = []
    for start, end in pairwise([*group_starts, len(sets)]):
        local_offsets = offsets[start : end + 1] - offsets[start]
        union, columns = np.unique(
            tokens[offsets[start] : offsets[end]], return_inverse=True
        )
        members = row_indices(local_offsets)
        membership = np.zeros((end - start, len(union)), bool)
        membership[members, columns] = True
        size = sizes[start:end][members]
        remaining = np.diff(local_offsets)[members] - positions_in_row(local_offsets)
        in_prefix = remaining * denominator >= size * numerator
        columns = columns[in_prefix]
        size = size[in_prefix]
        remaining = remaining[in_prefix]
        min_size = np.full(len(union), size.max())
        max_match_size = np.zeros(len(union), np.int64)
        np.minimum.at(min_size, columns, size)
        np.maximum.at(
            max_match_size,
            columns,
            remaining * (numerator + denominator) // numerator - size,
        )
        groups.append(
            {
                "component": sets["component"][start].as_py(),
                "n_sets": end - start,
                "set_ids": b"".join(set_ids[start:end]),
                "sizes": sizes[start:end].tobytes(),
                "tokens": union.tobytes(),
                "membership": np.packbits(membership, axis=1).tobytes(),
                "token": union[max_match_size > 0],
                "smallest": min_size[max_match_size > 0],
                "reach": max_match_size[max_match_size > 0],
            }
        )
    return pa.Table.from_pylist(groups, _GROUPS_SCHEMA)


def _search_batches(
    threshold: Fraction, reporter: LinkReporter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links, n_links = [], 0
    for batch in batches:
        queries, targets = (
            map(
                _Group.read,
                *(as_list(batch[f"{side}_{name}"]) for name in _CONTENT_COLUMNS),
            )
            for side in ("a", "b")
        )
        for query, target in zip(queries, targets, strict=True):
            candidates, similarity = _compute_similarities(query, target, threshold)
            if similarity.any():
                links.append(
                    reporter(query.set_ids[candidates], target.set_ids, similarity)
                )
                n_links += len(links[-1][0])
            if n_links > _MAX_TOKENS_PER_GROUP:
                yield _to_link_batch(links)
                links, n_links = [], 0
    if links:
        yield _to_link_batch(links)


def _compute_similarities(
    query: _Group, target: _Group, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the indices of candidate `query` members and their Jaccard similarity to `target`'s.

    Pairs below the threshold get a similarity of 0.
    """
    _, query_columns, target_columns = np.intersect1d(
        query.tokens, target.tokens, True, return_indices=True
    )
    query_bits = query.holds(query_columns)
    max_overlap = query_bits.sum(axis=1, dtype=np.int64)
    best_size = np.clip(max_overlap, target.sizes.min(), target.sizes.max())
    is_candidate = _meets_threshold(
        np.minimum(max_overlap, best_size), query.sizes + best_size, threshold
    )
    candidates = np.flatnonzero(is_candidate)
    if not len(candidates):
        return candidates, np.zeros(0)
    query_bits, target_bits = query_bits[candidates], target.holds(target_columns)
    overlap = np.zeros((len(query_bits), len(target_bits)), np.int64)
    for start in range(0, len(query_columns), _MATMUL_BLOCK_COLUMNS):
        a, b = (
            bits[:, start : start + _MATMUL_BLOCK_COLUMNS]
            for bits in (query_bits, target_bits)
        )
        overlap += (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    size_sum = query.sizes[candidates, None] + target.sizes
    linked = _meets_threshold(overlap, size_sum, threshold)
    if query.set_ids[0] == target.set_ids[0]:
        linked &= candidates[:, None] < np.arange(len(target_bits))
    return candidates, np.where(linked, overlap / (size_sum - overlap), 0.0)


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _to_link_batch(links: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, similarity = map(np.concatenate, zip(*links, strict=True))
    offsets = np.arange(len(a) + 1) * SET_ID_BYTES
    id_columns = [unflatten(ids.view(np.uint8), offsets) for ids in (a, b)]
    return pa.record_batch([*id_columns, similarity], schema=_LINKS_SCHEMA)
