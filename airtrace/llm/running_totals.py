"""Globally ordered prefix sums that avoid shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from airtrace.llm.storage import materialize
from airtrace.session import get_shuffle_partitions


def with_prefix_sum(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return `df` with the exclusive prefix sum of `value` as `output_col`, and the grand total.

    Rows are range-partitioned, and only one subtotal per partition is collected to the driver.
    `df` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    ranged_df = df.repartitionByRange(n_partitions, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = materialize(ranged_df)
    subtotals = dict(ranged_df.groupBy("_range").agg(F.sum(value)).collect())
    *offsets, total = accumulate(
        (subtotals.get(i, 0) for i in range(n_partitions)), initial=0
    )
    offsets = spark.createDataFrame(
        pa.table(
            {"_range": pa.array(range(n_partitions), pa.int32()), "_base": offsets}
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = (
        ranged_df.repartitionById(n_partitions, "_range")
        .join(broadcast(offsets), "_range")
        .withColumn(output_col, col("_base") + F.sum(value).over(window) - value)
    )
    return result_df.drop("_range", "_base"), total
