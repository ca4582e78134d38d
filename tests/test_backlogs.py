"""Tests for processing a backlog in multiple micro-batches and for incremental reads."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtrace import Catalog, cli
from airtrace.plans.governance import log_rule_outcomes, publish_quality_results
from airtrace.plans.workflow import refresh_silver
from airtrace.quality.events import Origin
from airtrace.session import BATCH_BYTES_SETTING, session_settings
from airtrace.sources import tables
from airtrace.sources.datasets import export_path
from airtrace.sources.tables import RAW, SILVER
from airtrace.statements import load_statement
from airtrace.streaming import layers, products, tracks, zones
from airtrace.streaming.jobs import run_until_caught_up
from tests.comparison import assert_same_rows, run_sql
from tests.failures import stop_before_seal
from tests.rows import (
    JFK_POSITION,
    append,
    list_data_files,
    make_raw_row,
    make_report,
    values,
)

ORIGIN = Origin("tests")
NUM_LOADS = 3
ONE_LOAD_PER_BATCH_CONF = {BATCH_BYTES_SETTING: "1"}
LOOKUP_TABLES = (tables.AIRPORTS, tables.ZONES)
ORDER_SENSITIVE_STREAMS = [
    (products.congestion_stream(), tables.CONGESTION, "closed_congestion"),
    (products.closed_features_stream(), tables.FEATURES, "closed_features"),
    (tracks.legs_stream(), tables.FLIGHT_LEGS, "closed_legs"),
    (tracks.signal_loss_stream(), tables.SIGNAL_LOSSES, "signal_losses"),
    (tracks.crossings_stream(), tables.AIRPORT_CROSSINGS, "airport_crossings"),
    (tracks.anomaly_context_stream(), tables.ANOMALY_CONTEXT, "anomaly_context"),
    (zones.zone_stream(), tables.ZONE_CONGESTION, "closed_zone_congestion"),
]


def count_micro_batches(catalog, job):
    return len(catalog.files.children(f"{catalog.job_folder(job.name)}/sources/0"))


@pytest.fixture(scope="module")
def drained(spark, datasets, tmp_path_factory):
    """Return a catalog with several multi-file silver loads, and a dataset export of that table."""
    export_dir = tmp_path_factory.mktemp("backlog")
    source_dir = datasets["sf0.01"]
    catalog = Catalog(
        spark,
        f"{export_dir}/catalog",
        {t: export_path(source_dir, t) for t in LOOKUP_TABLES},
    )
    rows = pq.read_table(
        export_path(source_dir, RAW), filters=[("time_position", ">", 0)]
    ).to_pylist()
    event_times = sorted(row["time_position"] for row in rows)
    boundaries = [
        *(event_times[len(event_times) * i // NUM_LOADS] for i in range(NUM_LOADS)),
        float("inf"),
    ]
    for start, end in pairwise(boundaries):
        append(
            catalog, RAW, (row for row in rows if start <= row["time_position"] < end)
        )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, ONE_LOAD_PER_BATCH_CONF):
        with session_settings(spark, no_coalesce_conf):
            refresh_silver(catalog)
        run_until_caught_up(catalog, *(job for job, _, _ in ORDER_SENSITIVE_STREAMS))
    assert len(list_data_files(catalog.path(SILVER))) >= 8 * NUM_LOADS
    for table in (SILVER, *LOOKUP_TABLES):
        pq.write_table(
            catalog.read(table).toArrow(), export_path(str(export_dir), table)
        )
    return catalog, export_dir


def test_each_report_is_enriched_with_its_zone_exactly_once(drained):
    catalog, export_dir = drained
    expected = run_sql(load_statement("zone_enrich"), export_dir)
    assert_same_rows(
        catalog.read(tables.ZONED_REPORTS).select(expected.column_names), expected
    )


def test_order_sensitive_streams_reject_splitting_a_load_across_batches(catalog):
    raw_streams = [
        layers.bronze_stream(ORIGIN),
        layers.dedup_stream(),
        layers.punctual_stream(),
    ]
    for job in [
        *raw_streams,
        layers.silver_stream(ORIGIN),
        *(job for job, _, _ in ORDER_SENSITIVE_STREAMS),
    ]:
        with pytest.raises(ValueError, match="between loads"):
            job.start(catalog, batch_files=1)


def test_failed_batch_is_retried_in_full_after_lowering_batch_size_limit(catalog):
    job = products.congestion_stream()
    for seconds in (0, 30):
        append(catalog, SILVER, [make_report("a", seconds, **JFK_POSITION)])
    with pytest.raises(StreamingQueryException), stop_before_seal():
        run_until_caught_up(catalog, job)
    for seconds in (45, 900):
        append(catalog, SILVER, [make_report("a", seconds, **JFK_POSITION)])
    with session_settings(catalog.spark, ONE_LOAD_PER_BATCH_CONF):
        run_until_caught_up(catalog, job)
        assert job.steps(catalog) == [None]
    assert count_micro_batches(catalog, job) == 3
    assert values(catalog.read(tables.CONGESTION), "flight_count") == [3]


def test_cli_counts_and_logs_late_rows(catalog, caplog):
    for seconds in (5000, 0):
        append(catalog, SILVER, [make_report("a", seconds, **JFK_POSITION)])
        for stream in ("congestion", "legs", "anomaly-context"):
            cli.main(["stream", stream, "--catalog", catalog.root])
    assert sum("dropped 1 " in message for message in caplog.messages) == 3
    counts = values(catalog.read(tables.STREAM_COUNTS), "job", "outcome", "row_count")
    assert counts == [("anomaly_context_stream", "late", 1), ("legs_stream", "late", 1)]


def test_incremental_batch_is_read_only_once(catalog):
    jobs = [
        layers.bronze_stream(ORIGIN),
        layers.silver_stream(ORIGIN),
        layers.punctual_stream(),
    ]
    jobs += [products.touched_features_stream(), tracks.legs_stream()]
    for start in (0, 50):
        append(
            catalog,
            RAW,
            [make_raw_row(f"a{start}", start + n, 200) for n in range(100)],
        )
        for job in jobs:
            query = job.start(catalog)
            query.awaitTermination()
            assert (
                sum(progress.numInputRows for progress in query.recentProgress) == 100
            ), job.name


def test_closed_window_features_are_not_rewritten_on_every_run(catalog):
    fleet_reports = [make_report(f"a{i}", 0) for i in range(100)]
    for run in range(4):
        append(
            catalog,
            SILVER,
            [make_report("flying", 300 + run), *(fleet_reports if run == 0 else [])],
        )
        run_until_caught_up(catalog, products.touched_features_stream())
    assert sum(values(catalog.read(tables.FEATURES), "position_count")) == 104
    replaced_files = list_data_files(f"{catalog.root}/_replaced")
    assert sum(pq.read_metadata(path).num_rows for path in replaced_files) <= 101 + 2


def test_published_event_log_files_are_not_reread(catalog):
    append(catalog, RAW, [make_raw_row("a", 0)])
    log_rule_outcomes(catalog)
    assert publish_quality_results(catalog) == 2
    for path in list_data_files(catalog.path(tables.EVENT_LOG)):
        path.write_text("deliberately no longer a Parquet file")
    log_rule_outcomes(catalog)
    assert publish_quality_results(catalog) == 2
