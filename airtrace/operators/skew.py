"""Detect and salt skewed keys, which have too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, xxhash64

from airtrace.session import get_shuffle_partitions, task_rows

# Split any key that holds more than a quarter of an average task's rows.
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class SkewedKeys:
    """A `table` of the keys that have more than `limit` rows, with their row counts in `_size`."""

    table: DataFrame
    limit: int
    key_hash: Column

    def mark(self, df: DataFrame, output_col: str, expr: str) -> DataFrame:
        """Set `output_col` to the SQL `expr`, which may reference `_size` and other aggregates.

        Those columns are null for rows whose key is not skewed.
        """
        hashed_df = df.withColumn("_hash", self.key_hash)
        joined_df = hashed_df.join(broadcast(self.table), "_hash", "left")
        return joined_df.withColumn(output_col, F.expr(expr)).drop(*self.table.columns)


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    above: int,
    *aggregates: Column,
    having: str = "true",
) -> SkewedKeys | None:
    """Count rows per key and return the skewed keys, or None if there are none.

    The threshold is `above`, unless the large keys together have enough rows to fill all tasks
    anyway. It is then raised so that there are at most four skewed keys per shuffle partition,
    regardless of data volume, which makes them safe to broadcast. Keys are identified by hash, so
    they may contain nulls.
    """
    max_keys = _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    # Cast so that the other side of a join gets the same hashes even if its key types differ.
    key_hash = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in df.select(*keys).dtypes)
    )
    largest_keys = (
        df.groupBy(key_hash.alias("_hash"))
        .agg(count("*").alias("_size"), *aggregates)
        .filter(f"_size > {above} AND {having}")
        .orderBy(desc("_size"))
        .limit(max_keys)
        .toArrow()
    )
    threshold = max(
        above, pc.sum(largest_keys["_size"], min_count=0).as_py() // max_keys
    )
    skewed_keys = largest_keys.filter(pc.field("_size") > threshold)
    if not skewed_keys.num_rows:
        return None
    return SkewedKeys(df.sparkSession.createDataFrame(skewed_keys), threshold, key_hash)


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Repartition by `keys` and a new salt column, `_part`, that splits skewed keys by `salt_cols`.

    A window or aggregation over `keys`, `_part` and any other columns needs no further shuffle.
    """
    if skewed_keys := find_skewed_keys(df, keys, task_rows(df.sparkSession)):
        num_salts = f"coalesce(ceil(_size / {skewed_keys.limit}), 1)"
        df = skewed_keys.mark(
            df, "_part", f"pmod(xxhash64({', '.join(salt_cols)}), {num_salts})"
        )
        return df.repartition(*keys, "_part")
    return df.withColumn("_part", lit(0)).repartition(*keys)


def split_crowded_keys(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Prepare a salted join by adding `_part` to both sides, for use as an extra join key.

    A skewed key's rows in `salted_df` are spread across salt values, and its rows in
    `replicated_df` are replicated to each of them. Spark's built-in skew handling is based on byte
    size, so it misses keys whose cost grows with the product of the two sides.
    """
    skewed_keys = find_skewed_keys(salted_df, on, rows_per_salt)
    if skewed_keys is None:
        return salted_df.withColumn("_part", lit(0)), replicated_df.withColumn(
            "_part", lit(0)
        )

    num_salts = f"coalesce(ceil(_size / {skewed_keys.limit}), 1)"
    # A retried task may read its rows in a different order, so the salt must not depend on order.
    row_hash = f"hash({', '.join(f'`{name}`' for name in salted_df.columns)}, spark_partition_id())"
    salted_df = skewed_keys.mark(salted_df, "_part", f"pmod({row_hash}, {num_salts})")
    replicated_df = skewed_keys.mark(
        replicated_df, "_part", f"explode(sequence(0, {num_salts} - 1))"
    )
    # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
    num_partitions = get_shuffle_partitions(salted_df.sparkSession)
    return salted_df.repartition(
        num_partitions, *on, "_part"
    ), replicated_df.repartition(num_partitions, *on, "_part")
