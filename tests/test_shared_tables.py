"""Test refreshes, merges and backfills on a shared catalog, and the resulting change feed."""

import pytest
from airtrace.ml.features import flight_features
from airtrace.plans.features import upsert_features
from airtrace.plans.workflow import merge_delivery
from airtrace.schemas import RAW_STATE
from airtrace.sources.tables import FEATURES, RAW, SILVER
from airtrace.streaming.products import congestion_stream, touched_features_stream
from tests.rows import append, frame, make_report, values


def test_feature_upserts_to_same_window_accumulate(spark, catalog):
    append(catalog, SILVER, [make_report("a", 0)])
    for report in (make_report("a", 10, velocity=390.0), make_report("a", 20)):
        upsert_features(catalog, frame(spark, [report]))
    assert values(catalog.read(FEATURES), "position_count", "max_velocity") == [
        (3, 390.0)
    ]
