"""Tests for exact deduplication of state vectors: shuffle size and edge cases."""

import math

from airtrace.layers.cleaning import drop_exact_duplicates, with_event_time
from airtrace.operators.keyed import first_per_key
from airtrace.schemas import RAW_STATE, STATE_VECTOR
from airtrace.sources.datasets import read_raw
from tests.comparison import assert_same_rows
from tests.rows import at, frame, make_raw_row, values
from tests.shuffles import counting_shuffles


def test_dedup_shuffles_fewer_bytes_than_feed_order_baseline(spark, datasets):
    raw_df = read_raw(spark, datasets["sf0.01"])
    dedup_key = [*STATE_VECTOR.fieldNames(), "batch_id"]
    with counting_shuffles(spark) as baseline_metrics:
        expected = first_per_key(
            raw_df, dedup_key, ["ingest_ts", "source_time"]
        ).toArrow()
    with counting_shuffles(spark) as optimized_metrics:
        assert_same_rows(drop_exact_duplicates(raw_df), expected)
    assert optimized_metrics.rows == baseline_metrics.rows
    assert optimized_metrics.bytes < baseline_metrics.bytes


def test_duplicates_are_combined_map_side_before_shuffle(spark):
    duplicates_df = frame(spark, [make_raw_row("a", 0)] * 1000, RAW_STATE)
    with counting_shuffles(spark) as shuffle_metrics:
        assert values(drop_exact_duplicates(duplicates_df), "icao24") == ["a"]
    assert shuffle_metrics.rows <= duplicates_df.rdd.getNumPartitions()


def test_dedup_keeps_earliest_row_and_schema_for_null_and_edge_case_vectors(spark):
    null_row = {"ingest_ts": at(0), "source_time": 2, "batch_id": 1}
    edge_case_row = {
        **null_row,
        "icao24": "",
        "velocity": math.nan,
        "sensors": [None, 1.0],
    }
    rows = [
        *(
            null_row,
            {**null_row, "source_time": 1},
            {**null_row, "ingest_ts": at(1), "source_time": 0},
        ),
        *(edge_case_row, edge_case_row, {**edge_case_row, "icao24": " "}),
    ]
    raw_df = with_event_time(frame(spark, rows, RAW_STATE))
    deduplicated_df = drop_exact_duplicates(raw_df)
    assert deduplicated_df.schema == raw_df.schema
    assert values(deduplicated_df, "icao24", "source_time") == [
        (None, 1),
        ("", 2),
        (" ", 2),
    ]
    assert drop_exact_duplicates(frame(spark, [], RAW_STATE)).isEmpty()
