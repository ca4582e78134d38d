"""Join helpers that check a DataFrame's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from airtrace.operators.skew import split_crowded_keys
from airtrace.session import broadcast_rows, materialize, task_rows


def fits_broadcast(df: DataFrame, weight: str = "1") -> bool:
    """Return whether `df` is small enough to broadcast.

    For rows containing arrays, `weight` is a SQL expression for the equivalent number of flat rows.
    """
    row_count = df.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
    return row_count <= broadcast_rows(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Join a large DataFrame to a much smaller lookup table, using an inner or any left join type.

    The lookup table is broadcast if it passes the size check. Otherwise this uses a sort-merge
    join, salting skewed keys to spread them across several tasks.
    """
    if fits_broadcast(lookup_df, weight):
        return df.join(broadcast(lookup_df), list(on), how)
    df, lookup_df = split_crowded_keys(df, lookup_df, on, task_rows(df.sparkSession))
    return df.join(lookup_df.hint("merge"), [*on, "_part"], how).drop("_part")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose keys are not in `keys_df`, if a broadcast semi-join is possible.

    This is only an optimization: callers must produce the same result if non-matching rows are
    also returned. Keys are compared by hash, so the broadcast takes eight bytes per key.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes_df = materialize(keys_df.select(key_hash.alias("_hash")).distinct())
    if not fits_broadcast(hashes_df):
        return df
    return df.join(broadcast(hashes_df), key_hash == hashes_df["_hash"], "left_semi")
