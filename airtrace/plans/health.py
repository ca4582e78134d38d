"""Data-quality checks on the current state of a catalog's tables, whichever job wrote them."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from airtrace.layers.cleaning import usable
from airtrace.operators.keyed import find_duplicate_keys
from airtrace.quality import checks
from airtrace.quality.rules import SILVER_RULES, passes_all_rules
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.catalog import Catalog
from airtrace.sources.loads import Load
from airtrace.sources.tables import Table

CHECKED_TABLES = (
    tables.RAW,
    tables.SILVER,
    tables.CURRENT_FLIGHTS,
    tables.LAST_SEEN,
    tables.CONGESTION,
    tables.ANOMALY_FEED,
    tables.FEATURES,
)


def check_tables(catalog: Catalog, strict: bool = False) -> DataFrame:
    """Count the `violations` of each check on each existing table; log and return the counts.

    If `strict`, any violation raises `DataQualityError` after the counts are logged.
    """
    count_dfs = (
        violations.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{check_name}' AS check_name",
            "count(*) AS violations",
        ).withColumn("checked_ts", current_timestamp())
        for table in filter(catalog.exists, CHECKED_TABLES)
        for check_name, violations in _iter_check_violations(catalog, table)
    )
    results = materialize(
        reduce(DataFrame.unionByName, count_dfs, catalog.empty(tables.TABLE_CHECKS))
    )
    with Load(catalog, "check_tables") as load:
        load.append(tables.TABLE_CHECKS, results)
    if strict:
        checks.require_no_violations(
            results.filter("violations > 0"), "A table fails a check"
        )
    return results


def _iter_check_violations(
    catalog: Catalog, table: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and violating rows of each check that applies to `table`."""
    df = catalog.read(table)
    if table.key:
        yield "unique_key", find_duplicate_keys(df, table.key)
    if required_cols := [field.name for field in table.schema if not field.nullable]:
        yield "required_columns", df.filter(
            " OR ".join(f"{name} IS NULL" for name in required_cols)
        )
    if table is tables.RAW and catalog.exists(tables.COUNTRIES):
        yield "known_countries", checks.find_unknown_countries(
            df, catalog.read(tables.COUNTRIES)
        )
    if table is tables.SILVER:
        yield "ranges", df.filter(~passes_all_rules(SILVER_RULES))
    if table is tables.CONGESTION:
        yield "aligned_windows", checks.find_misaligned_windows(df)
    if table in (tables.CURRENT_FLIGHTS, tables.LAST_SEEN) and catalog.exists(
        tables.RAW
    ):
        raw_event_times = usable(catalog.read(tables.RAW)).select("time_position_ts")
        yield "freshness", checks.check_freshness(
            df.select("time_position"), raw_event_times
        )
