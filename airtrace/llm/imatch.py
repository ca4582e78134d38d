"""I-Match fingerprints with lexicon randomisation, using only built-in Spark functions.

The *lexicon* contains terms with mid-range inverse document frequency (IDF): more frequent terms
are uninformative, and rarer ones are mostly names, numbers and typos. A text's distinct lexicon
terms are sorted and hashed, so texts that differ only in word order, repetition or non-lexicon
terms get the same hash (Chowdhury et al., 2002). The hash of a random lexicon subset is unaffected
by edits to terms outside that subset (Kołcz, Chowdhury and Alspector, 2004).

The lexicon is randomly partitioned into chains of disjoint subsets, where each subset takes half of
the terms remaining in its chain. Texts of any length therefore have some subsets small enough to be
unaffected by edits, and changing one term invalidates only one subset hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    get,
    least,
    length,
    lit,
    ln,
    lower,
    lpad,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)

from airtrace.llm.storage import materialize
from airtrace.operators.joins import lookup_join

_SEPARATOR = "-"
# Each subset is encoded in a fingerprint as two hex digits for its id, then six for its hash.
_SUBSET_BITS, _HASH_BITS = 8, 24
_TERM_BITS = 63 - _SUBSET_BITS


@dataclass(frozen=True)
class SubsetConfig:
    """The number of `chains`, the subsets per chain (`halvings`) and the random `seed`.

    If a text has fewer than `min_terms` lexicon terms, its main hash is computed from all its terms
    to avoid false matches with other such texts.
    """

    chains: int = 20
    halvings: int = 12
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.chains < 1 or not 0 < self.chains * self.halvings <= 1 << _SUBSET_BITS:
            raise ValueError(f"There must be from 1 to {1 << _SUBSET_BITS} subsets")


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.0, max_idf: float = 8.0
) -> DataFrame:
    """Materialize the term hashes (`term`) with an `idf` from `min_idf` to `max_idf`, inclusive.

    A term is a lowercased run of letters and digits. Its `idf` is ln(total rows / rows containing
    the term). Terms that occur in only one row are excluded, regardless of corpus size.
    """
    occurrences = docs.select(explode(_term_hashes()).alias("term"))
    doc_frequencies = occurrences.groupBy("term").count().filter("count > 1")
    term_idfs = doc_frequencies.select(
        "term", ln(lit(docs.count()) / col("count")).alias("idf")
    )
    return materialize(term_idfs.filter(col("idf").between(min_idf, max_idf)))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    config: SubsetConfig = SubsetConfig(),
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `key_cols`, `n_lexicon_terms` and `fingerprint` for each row.

    A fingerprint is a hyphen-separated hex string: the main hash, followed by the id and hash of
    each subset that contains terms from the text. Identical texts have identical fingerprints, and
    long texts are not truncated. Null texts and texts without terms all share one fingerprint.
    Duplicate rows are preserved, null keys are allowed, extra columns are ignored, and empty input
    gives an empty result.

    No shuffle is required if the input is already partitioned by a subset of `key_cols` and the
    lexicon can be broadcast.
    """
    key_aliases = [f"key_{index}" for index in range(len(key_cols))]
    rows = docs.select(*key_cols, _term_hashes(), spark_partition_id()).toDF(
        *key_aliases, "terms", "source"
    )
    rows = rows.withColumn("all_terms", xxhash64(sort_array("terms")))
    group_cols = ["all_terms", *key_aliases, "source"]
    terms = rows.select(*group_cols, posexplode_outer("terms").alias("place", "term"))
    is_first = coalesce("place", lit(0)) == 0
    prefixed_lexicon = lexicon.select(
        "term", _prefix_with_subset(col("term"), config).alias("kept")
    )
    doc_terms = (
        lookup_join(terms, prefixed_lexicon, ["term"], "left")
        .filter(col("kept").isNotNull() | is_first)
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_set("kept")).alias("kept"),
            count_if(is_first).alias("rows"),
        )
    )
    doc_terms = doc_terms.withColumn("bounds", _subset_bounds(col("kept")))
    main_hash = when(size("kept") >= config.min_terms, xxhash64("kept"))
    hashes = _to_hex(coalesce(main_hash, "all_terms"), 64), _subset_hashes(
        col("kept"), col("bounds")
    )
    fingerprints = doc_terms.select(
        *key_aliases, size("kept"), concat_ws(_SEPARATOR, *hashes), "rows"
    )
    with_duplicates = fingerprints.withColumn(
        "rows", explode_outer(sequence(lit(1), "rows"))
    ).drop("rows")
    return with_duplicates.toDF(*key_cols, "n_lexicon_terms", "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching hashes, over the main hash and union of subsets."""
    hashes = [split(fingerprint, _SEPARATOR) for fingerprint in (left, right)]
    subset_id_pattern = lit(f"{_SEPARATOR}.{{{_SUBSET_BITS // 4}}}")
    subset_ids = [
        regexp_extract_all(fingerprint, subset_id_pattern, 0)
        for fingerprint in (left, right)
    ]
    return size(array_intersect(*hashes)) / (1 + size(array_union(*subset_ids)))


def _term_hashes() -> Column:
    text = lower(make_valid_utf8(coalesce("text", lit(""))))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _prefix_with_subset(term: Column, config: SubsetConfig) -> Column:
    """Put the subset id in the high bits of a term hash, so that sorting groups terms by subset."""
    chain_hash, level_hash = (
        xxhash64(lit(config.seed), lit(salt), term) for salt in range(2)
    )
    trailing_zeros = length(regexp_extract(F.bin(level_hash), "0*$", 0))
    subset_id = pmod(chain_hash, config.chains) * config.halvings
    subset_id += least(trailing_zeros, lit(config.halvings - 1))
    return shiftleft(subset_id, _TERM_BITS) + shiftrightunsigned(term, 64 - _TERM_BITS)


def _subset_at(terms: Column, index: Column) -> Column:
    return shiftright(get(terms, index), _TERM_BITS)


def _subset_bounds(terms: Column) -> Column:
    """Return the start offset of each subset in the sorted `terms`, plus the final end offset."""
    return F.filter(
        sequence(lit(0), size(terms)),
        lambda index: ~_subset_at(terms, index).eqNullSafe(
            _subset_at(terms, index - 1)
        ),
    )


def _subset_hashes(terms: Column, offsets: Column) -> Column:
    """Return the id and hash of the subset starting at each offset, or null for the final one."""

    def hash_subset(start: Column, index: Column) -> Column:
        subset_terms = F.slice(terms, start + 1, get(offsets, index + 1) - start)
        subset_hash = shiftrightunsigned(xxhash64(subset_terms), 64 - _HASH_BITS)
        prefixed_hash = shiftleft(_subset_at(terms, start), _HASH_BITS) + subset_hash
        return _to_hex(prefixed_hash, _SUBSET_BITS + _HASH_BITS)

    return transform(offsets, hash_subset)


def _to_hex(value: Column, bits: int) -> Column:
    return lower(lpad(F.hex(value), bits // 4, "0"))
