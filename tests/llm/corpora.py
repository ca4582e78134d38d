"""Builders for small test corpora. All texts, insults and web pages in these tests are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' own columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "score row key count n_tokens ids term bucket digest kept component set_id _part _hash a.b"
).split()

_SYLLABLES = (
    "ka lo mi ren tu sha vor el nu dai pe gor is wun ob fle zi qua ham ty".split()
)
_VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]

TOXIC_WORDS = ("blorgish", "snerk", "drubbins", "quaxle")

Row = tuple[int | None, str | None]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic, Zipf-distributed words."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    sentences = (
        " ".join(words[start : start + 11]).capitalize()
        for start in range(0, n_words, 11)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def replace_random_words(text: str, seed: int, replacements: Iterable[str]) -> str:
    """Replace one randomly chosen word of `text` with each item in `replacements`."""
    rng, words = random.Random(seed), text.split(" ")
    for replacement in replacements:
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def junk(seed: int) -> str:
    words = prose(seed).split()
    return [
        " ".join(f"{word.upper()}?!" for word in words),
        " <> ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 3]


def insulting(seed: int) -> str:
    return replace_random_words(
        prose(seed), seed, random.Random(seed).choices(TOXIC_WORDS, k=3)
    )


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, blanks, unusual characters, very long texts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (5, "ÀÉ İstanbul ß 中文。日本語 😀 　x\x00y \x85\x1c² \U00010d4a\U000323b0!"),
        (6, "it's <|endoftext|> we'll  'RE 12 \n\n they've<|endoftext|><|endoftext|>"),
        (7, prose(7, 60_000)),
        (8, "ab" * 20_000),
        (9, prose(9)),
        (9, prose(9)),
        (9, prose(10)),
        (None, prose(9)),
        (None, prose(11)),
        (None, None),
        (-(2**63), prose(12)),
        (2**63 - 1, prose(12)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in `COLLIDING_COLUMNS`."""
    return spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)


def make_document_table(rows: Iterable[Row]) -> pa.Table:
    rows = list(rows)
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in COLLIDING_COLUMNS
            },
        }
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, for order-insensitive comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
