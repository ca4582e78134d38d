"""Exact medians for groups that are too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Symmetric log bins: linear near zero and logarithmic further out. Values from 0 to 1,000 map to
# about 113,000 bins, which keeps both the number of bins and the size of each bin small.
_BIN_EXPR = "floor(16384 * sign(value) * log1p(abs(value)))"


def histogram_medians(histogram_df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Compute the median per `key` from a histogram with `value` and `count` columns.

    Spark's built-in `median` collects all of a group's distinct values in one buffer. This instead
    uses per-bin counts to find the bins containing the median ranks, and sorts only their values.
    """
    binned_df = histogram_df.selectExpr(key, "value", "count", f"{_BIN_EXPR} AS bin")
    median_bins_df = (
        binned_df.groupBy(key, "bin")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {key} ORDER BY bin) - count AS below",
            f"sum(count) OVER (PARTITION BY {key}) AS total",
        )
        .filter(_contains_median_rank("below"))
        .drop("count")
    )
    bin_window = f"PARTITION BY {key}, bin ORDER BY value ROWS UNBOUNDED PRECEDING"
    return (
        binned_df.join(median_bins_df, [key, "bin"])
        .selectExpr("*", f"below + sum(count) OVER ({bin_window}) - count AS smaller")
        .filter(_contains_median_rank("smaller"))
        .groupBy(key)
        .agg(expr(f"min(value) / 2 + max(value) / 2 AS {output_col}"))
    )


def _contains_median_rank(offset_col: str) -> str:
    """Build a SQL predicate: the `count` ranks after `offset_col` include a median rank."""
    return f"2 * {offset_col} <= total AND 2 * ({offset_col} + count) >= total"
