"""Table-level data quality checks. Pass violations to `require_no_violations` to fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from airtrace.functions.time import MINUTE, floor_time, seconds_between
from airtrace.operators.joins import lookup_join
from airtrace.operators.keyed import find_duplicate_keys
from airtrace.quality.rules import Rules, passes_all_rules

# Maximum allowed lag of the gold tables behind the feed, in seconds.
FRESHNESS_TARGET = 15 * MINUTE


class DataQualityError(ValueError):
    """Raised when a table fails a data quality check and must not be published."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with an example row if `violations` is not empty."""
    example = violations.selectExpr("min(to_json(struct(*)))").first()[0]
    if example is not None:
        raise DataQualityError(f"{message}, for example {example}")


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    require_no_violations(
        find_duplicate_keys(df, key), f"Rows repeat the key ({', '.join(key)})"
    )


def find_key_conflicts(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that would be duplicated if `incoming` were appended to `stored` as is.

    Includes each key's row count on both sides and its number of distinct incoming `batch_id`s.
    """
    combined = stored.selectExpr(
        *key, "true AS is_stored", "NULL AS batch_id"
    ).unionByName(incoming.selectExpr(*key, "false AS is_stored", "batch_id"))
    return find_duplicate_keys(
        combined,
        key,
        expr("count_if(is_stored) AS stored_count"),
        expr("count_if(NOT is_stored) AS raw_count"),
        expr("count(DISTINCT batch_id) AS batch_count"),
    ).drop("row_count")


def find_unknown_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Summarize the `origin_country` values that have no exact match in `country_name`."""
    valid_countries = countries.selectExpr("country_name AS origin_country")
    states = df.select("origin_country", "icao24", "ingest_ts").filter(
        "origin_country IS NOT NULL"
    )
    return (
        lookup_join(states, valid_countries, ["origin_country"], "left_anti")
        .groupBy("origin_country")
        .agg(
            count("*").alias("row_count"),
            count_distinct("icao24").alias("aircraft_count"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def find_misaligned_windows(windows: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Return the rows whose `window_start` is not epoch-aligned, with their `offset_seconds`."""
    return windows.filter(
        col("window_start") != floor_time("window_start", seconds)
    ).selectExpr(
        "*", f"int(pmod(unix_seconds(window_start), {seconds})) AS offset_seconds"
    )


def check_freshness(
    table: DataFrame, source: DataFrame, max_lag: int = FRESHNESS_TARGET
) -> DataFrame:
    """Return one row if the latest time in `table` lags `source` by more than `max_lag` seconds.

    Both DataFrames must have a single column of event times.
    """
    times = table.toDF("held").unionByName(
        source.toDF("arrived"), allowMissingColumns=True
    )
    latest = times.selectExpr("max(held) AS held", "max(arrived) AS arrived")
    is_stale = col("held").isNull() | (seconds_between("held", "arrived") > max_lag)
    return latest.filter("arrived IS NOT NULL").filter(is_stale)


def schema_report(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` against `schema` in a single pass, returning one row per column of either.

    `status` is the first match among missing, unexpected, wrong_type, has_nulls and ok.
    """
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = dict(df.dtypes)
    entries = []
    for name in {**expected, **actual}:
        escaped = name.replace("`", "``")
        entries.append(
            struct(
                lit(name),
                lit(expected.get(name)),
                lit(actual.get(name)),
                expr(
                    f"count(*) - count(`{escaped}`)"
                    if name in actual
                    else "bigint(NULL)"
                ),
                lit(name in expected and not schema[name].nullable),
            )
        )
    return (
        df.agg(array(*entries).alias("entries"))
        .select(lit(table_name), inline("entries"))
        .toDF(
            "table_name",
            "column_name",
            "expected_type",
            "actual_type",
            "null_count",
            "required",
        )
        .selectExpr(
            "* EXCEPT (required)",
            """CASE WHEN actual_type IS NULL THEN 'missing'
                    WHEN expected_type IS NULL THEN 'unexpected'
                    WHEN actual_type <> expected_type THEN 'wrong_type'
                    WHEN required AND null_count > 0 THEN 'has_nulls'
                    ELSE 'ok' END AS status""",
        )
    )


def validate_loads(raw: DataFrame, filter_rules: Rules, rules: Rules) -> DataFrame:
    """Per `batch_id`, count the rows that pass `filter_rules` and how many then violate `rules`."""
    is_checked = passes_all_rules(filter_rules)
    return (
        raw.groupBy("batch_id")
        .agg(
            count_if(is_checked).alias("checked_rows"),
            count_if(is_checked & ~passes_all_rules(rules)).alias("violating_rows"),
        )
        .selectExpr("*", "violating_rows = 0 AS accepted")
    )
