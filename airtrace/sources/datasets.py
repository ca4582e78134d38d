"""Readers for datasets: directories of exported tables, each a `NAME.parquet` file or directory.

The functions in the `queries` modules take a dataset directory and never write to it. A catalog
root can be used instead.
"""

from pyspark.sql import DataFrame, SparkSession

from airtrace.schemas import RAW_STATE
from airtrace.session import new_scratch_dir
from airtrace.sources import tables
from airtrace.sources.catalog import Catalog
from airtrace.sources.landing import Landing
from airtrace.sources.tables import Table

EXPORT_NAMES = {
    tables.RAW: "raw_states",
    tables.SILVER: "stored_states",
    tables.AIRWAY_HISTORY: "airway_states",
    tables.EVENT_LOG: "event_log",
    tables.LABELS: "flight_labels",
    tables.AIRPORTS: "airports",
    tables.ZONES: "airport_zones",
    tables.COUNTRIES: "countries",
}


def export_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{EXPORT_NAMES[table]}.parquet"


def table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the table's catalog path under `data_dir`, falling back to its export path."""
    catalog = Catalog(spark, data_dir)
    return (
        catalog.newest_path(table)
        if catalog.exists(table)
        else export_path(data_dir, table)
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    df = spark.read.schema(table.schema).parquet(table_path(spark, data_dir, table))
    return df.drop(table.partition_column)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated state vectors."""
    return read_table(spark, data_dir, tables.RAW).selectExpr(*RAW_STATE.fieldNames())


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver reports."""
    return read_table(spark, data_dir, tables.SILVER)


def get_snapshot_landing(data_dir: str) -> Landing:
    return Landing(f"{data_dir}/snapshots.parquet")


def create_scratch_catalog(
    spark: SparkSession, data_dir: str, *mounted_tables: Table
) -> Catalog:
    """Create a catalog on shared storage containing only the dataset's `mounted_tables`."""
    mounts = {table: table_path(spark, data_dir, table) for table in mounted_tables}
    return Catalog(spark, new_scratch_dir(spark), mounts)
