"""Batch jobs that record and publish data-quality results."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from airtrace.layers.cleaning import first_arrivals, to_bronze
from airtrace.quality.events import (
    Origin,
    get_outcome_events,
    build_progress_events,
    with_outcomes,
)
from airtrace.quality.rules import BRONZE_RULES, SILVER_RULES, Rules, aggregate_outcomes
from airtrace.sources import tables
from airtrace.sources.catalog import Catalog
from airtrace.sources.loads import Load
from airtrace.streaming.jobs import StreamJob, run_until_caught_up

COUNTED_LAYERS = (tables.RAW, tables.SILVER, tables.CURRENT_FLIGHTS)


def log_rule_outcomes(
    catalog: Catalog,
    bronze_rules: Rules = BRONZE_RULES,
    silver_rules: Rules = SILVER_RULES,
) -> None:
    """Log pass/fail counts per rule for the full raw table, as one bronze and one silver event."""
    raw = catalog.read(tables.RAW)
    deduplicated = first_arrivals(to_bronze(raw, bronze_rules))
    outcomes = raw.agg(aggregate_outcomes(bronze_rules, "bronze")).unionByName(
        deduplicated.agg(aggregate_outcomes(silver_rules, "silver"))
    )
    events = build_progress_events(
        outcomes, Origin(catalog.root), f"All of {tables.RAW.name}"
    )
    with Load(catalog, "log_rule_outcomes") as load:
        load.append(tables.EVENT_LOG, events)


def publish_quality_results(catalog: Catalog) -> int:
    """Append unpublished rule outcomes to the results table and return the number of rows added.

    Reads only the log files added since the last run. Falls back to publishing layer row counts
    if there is no event log.
    """
    if not catalog.exists(tables.EVENT_LOG):
        return publish_layer_counts(catalog)
    audit_cols = {"published_ts": lit(datetime.now(UTC)), "catalog": lit(catalog.root)}
    inserted_counts = []

    def write_batch(events: DataFrame, load: Load) -> None:
        results = get_outcome_events(events).withColumns(audit_cols)
        inserted_counts.append(load.insert_new(tables.DQ_RESULTS, results))

    job_name = "publish_quality_results"
    run_until_caught_up(
        catalog,
        StreamJob(
            job_name, tables.EVENT_LOG, write_batch, with_outcomes, in_any_order=True
        ),
    )
    return sum(inserted_counts)


def publish_layer_counts(catalog: Catalog) -> int:
    """Append each layer's row count, or -1 if it is missing. Raises if a layer is unreadable."""
    count_dfs = [
        catalog.read_or_empty(layer).selectExpr(
            f"'{layer.name}' AS layer",
            f"IF({catalog.exists(layer)}, count(*), -1) AS row_count",
        )
        for layer in COUNTED_LAYERS
    ]
    layer_counts = reduce(DataFrame.unionByName, count_dfs)
    timestamped_counts = layer_counts.withColumn("published_ts", current_timestamp())
    with Load(catalog, "publish_layer_counts") as load:
        return load.append(tables.LAYER_COUNTS, timestamped_counts)
