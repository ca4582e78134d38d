"""Named row-level validation rules, and helpers to drop, flag, count or fail on violations.

A rule is a SQL predicate or a boolean column. A row passes only if it is true, so null fails.
Everything here also supports streaming DataFrames, except `count_rule_outcomes`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    concat,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from airtrace.schemas import RULE_OUTCOMES

Rules = Mapping[str, str | Column]

BRONZE_RULES: Rules = {
    "icao24_not_null": "icao24 IS NOT NULL",
    "time_position_positive": "time_position > 0",
    "origin_country_not_null": "origin_country IS NOT NULL",
}

SILVER_RULES: Rules = {
    "longitude_range": "longitude BETWEEN -180 AND 180",
    "latitude_range": "latitude BETWEEN -90 AND 90",
    "altitude_floor": "baro_altitude IS NULL OR baro_altitude >= -1000",
    "velocity_nonneg": "velocity IS NULL OR velocity >= 0",
}


def drop_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    for rule in rules.values():
        df = df.filter(rule)
    return df


def passes_all_rules(rules: Rules) -> Column:
    """Return a non-null boolean column that is true if a row passes every rule."""
    is_valid = lit(True)
    for rule in rules.values():
        is_valid = is_valid & _passes_rule(rule)
    return is_valid


def with_failed_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `failed_rules`: the names of the rules that a row violates, or null for a valid row."""
    empty = expr("CAST(array() AS ARRAY<STRING>)")
    names = (
        when(_passes_rule(rule), empty).otherwise(lit([name]))
        for name, rule in rules.items()
    )
    return df.withColumn(
        "failed_rules", when(~passes_all_rules(rules), concat(empty, *names))
    )


def fail_on_violation(df: DataFrame, rules: Rules) -> DataFrame:
    """Add assertions to `df` that fail the query on the first violation, naming the rule.

    The check is a filter, so column pruning can't remove it. Including the partition ID in the
    message also stops Spark from pushing the filter below a join that would drop the row.
    """
    for name, rule in rules.items():
        prefix = lit(f"The rule {name} is broken by a row of partition ")
        message = concat(prefix, spark_partition_id().cast("string"))
        df = df.filter(assert_true(_passes_rule(rule), message).isNull())
    return df


def aggregate_outcomes(rules: Rules, dataset: str) -> Column:
    """Build an aggregate array with one (`dataset`, `name`, `passed`, `failed`) struct per rule."""
    outcomes = []
    for name, rule in rules.items():
        passed = count_if(_passes_rule(rule))
        outcomes.append(struct(lit(dataset), lit(name), passed, count("*") - passed))
    return array(*outcomes).cast(RULE_OUTCOMES.simpleString()).alias("expectations")


def count_rule_outcomes(
    df: DataFrame, rules: Rules, dataset: str, *group_by: str | Column
) -> DataFrame:
    """Count the `passed` and `failed` rows per rule and group in a single pass."""
    counts = df.groupBy(*group_by).agg(aggregate_outcomes(rules, dataset))
    return counts.selectExpr("*", "inline(expectations)").drop("expectations")


def _passes_rule(rule: str | Column) -> Column:
    return (
        expr(f"({rule}) <=> true") if isinstance(rule, str) else rule.eqNullSafe(True)
    )
