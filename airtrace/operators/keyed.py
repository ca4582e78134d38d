"""Key-based ranking, deduplication and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_col`.

    `order_by` holds SQL sort expressions, such as `"time_position DESC"`. Spark applies the limit
    both before and after the shuffle, so each task shuffles at most `n` rows per key.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with `row_count` and any extra aggregates."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("row_count"), *aggregates)
    return counts_df.filter("row_count > 1")


def find_changed_partitions(
    before_df: DataFrame, after_df: DataFrame, partition_col: Column
) -> DataFrame:
    """Return the values of `partition_col` whose rows differ between two versions of a table.

    Partitions are compared by a checksum: the row count and the sums of two 64-bit row hashes.
    Each task computes partial aggregates, so only those are shuffled.
    """
    # Spark's hash skips nulls, so null flags are needed to detect a value moving to a null column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in before_df.columns)
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(20)))" for seed in (1, 2)
    )
    checksum = expr(f"struct(count(*), {', '.join(hash_sums)}) AS _totals")
    old_df, new_df = (
        df.groupBy(partition_col).agg(checksum) for df in (before_df, after_df)
    )
    counts_df = (
        old_df.union(new_df).groupBy(*old_df.columns).agg(count("*").alias("_versions"))
    )
    return counts_df.filter("_versions = 1").drop("_totals", "_versions").distinct()


def build_change_feed(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two versions of a table, each with a `change_type`.

    New keys produce an `insert`, removed keys a `delete`, and updated keys an `update_preimage`
    and an `update_postimage`. Keys must be unique and non-null.
    """
    row_struct = f"struct({', '.join(before_df.columns)})"
    old_df = before_df.selectExpr(*keys, f"{row_struct} AS old")
    new_df = after_df.selectExpr(*keys, f"{row_struct} AS new")
    changed_df = old_df.join(new_df, list(keys), "full_outer").filter(
        "NOT (old <=> new)"
    )
    images_df = changed_df.selectExpr("""stack(2,
            old, IF(new IS NULL, 'delete', 'update_preimage'),
            new, IF(old IS NULL, 'insert', 'update_postimage')
        ) AS (image, change_type)""")
    return images_df.filter("image IS NOT NULL").select("image.*", "change_type")
