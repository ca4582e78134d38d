"""Data quality checks and monitors, exposed as queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from airtrace.functions.time import from_epoch
from airtrace.quality import checks, events
from airtrace.schemas import REPORT, REPORT_KEY
from airtrace.sources.datasets import (
    EXPORT_NAMES,
    read_raw,
    read_reports,
    read_table,
    table_path,
)
from airtrace.sources.tables import COUNTRIES, EVENT_LOG, RAW, SILVER, Table


def country_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin countries in the raw data that are missing from the reference table."""
    countries = read_table(spark, data_dir, COUNTRIES)
    return checks.find_unknown_countries(read_raw(spark, data_dir), countries)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that would be duplicated if the raw rows were appended to silver as is."""
    incoming = (
        read_raw(spark, data_dir)
        .filter("time_position > 0")
        .withColumn("time_position", from_epoch("time_position"))
        .dropna(subset=list(REPORT_KEY))
    )
    return checks.find_key_conflicts(
        read_reports(spark, data_dir), incoming, REPORT_KEY
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw and silver Parquet files, as stored, against the declared silver schema."""

    def build_report(table: Table) -> DataFrame:
        df = spark.read.parquet(table_path(spark, data_dir, table)).drop(
            table.partition_column
        )
        return checks.schema_report(df, REPORT, EXPORT_NAMES[table])

    return build_report(RAW).unionByName(build_report(SILVER))


def dq_rule_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly failure rates per rule from the event log."""
    return events.rule_trend(read_table(spark, data_dir, EVENT_LOG))


def dq_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which a rule's failure rate exceeded 3x that of the previous 12 runs."""
    return events.find_rule_regressions(read_table(spark, data_dir, EVENT_LOG))
