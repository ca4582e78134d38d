"""Apply a vectorized NumPy kernel to batches of small groups."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtrace.session import task_rows

Kernel = Callable[..., pa.Table]


def get_max_kernel_rows(spark: SparkSession) -> int:
    """Return the maximum group size to pass to a kernel without splitting.

    This is higher than the limit for window functions, because splitting a kernel's work takes
    several passes.
    """
    return 8 * task_rows(spark)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    kernel: Kernel,
    schema: StructType,
    **options: object,
) -> DataFrame:
    """Call `kernel(table, group_starts, **options)` on batches of complete groups.

    Each group is sorted by `order`, and `group_starts` holds the index of its first row. Unlike
    `applyInPandas`, this avoids one Python call per group. The caller must bound the group size.
    The kernel is pickled by value, so executors don't need this package installed, and it may
    depend only on NumPy and Arrow.
    """
    for module in (__name__, kernel.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    flagged_df = rows.selectExpr(
        "*", f"row_number() OVER ({window}) = 1 AS _starts_group"
    )
    return flagged_df.mapInArrow(
        partial(_run_kernel, partial(kernel, **options)), schema
    )


def _run_kernel(
    kernel: Kernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_group(batches):
        yield from kernel(
            table.drop_columns("_starts_group"), _find_group_starts(table)
        ).to_batches()


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign batches to group boundaries so that no group spans two batches."""
    pending = []
    for batch in batches:
        group_starts = _find_group_starts(batch)
        if pending and len(group_starts):
            yield pa.Table.from_batches([*pending, batch.slice(0, group_starts[0])])
            pending, batch = [], batch.slice(group_starts[0])
        if batch.num_rows:
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _find_group_starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(rows["_starts_group"].to_numpy(zero_copy_only=False))
