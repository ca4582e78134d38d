"""Queries that run the layer transformations on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from airtrace.layers.cleaning import drop_exact_duplicates, first_arrivals, to_bronze
from airtrace.sources.datasets import read_raw


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical state vectors within each batch of raw rows."""
    return drop_exact_duplicates(read_raw(spark, data_dir))


def dedup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ingested row per aircraft and event time, typed but not range-checked."""
    return first_arrivals(to_bronze(read_raw(spark, data_dir)))
