"""Tests for upserting reports into the feature table: shuffle size and edge cases."""

import pytest

from airtrace.ml.features import flight_features
from airtrace.plans.features import refresh_features, upsert_features
from airtrace.session import BROADCAST_ROWS_SETTING, session_settings
from airtrace.sources.tables import FEATURES, SILVER
from tests.comparison import assert_same_rows
from tests.rows import append, at, frame, make_report, values
from tests.shuffles import counting_shuffles


def test_upsert_shuffles_only_time_ranges_with_both_existing_and_incoming_rows(
    spark, catalog
):
    existing_rows = [make_report("a", second) for second in range(6000)]
    new_rows = [
        make_report("a", 0.5),
        *(make_report("a", second) for second in range(6000, 12000)),
    ]
    append(catalog, SILVER, existing_rows)
    refresh_features(catalog)
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, counting_shuffles(spark) as shuffle_metrics:
        upsert_features(catalog, frame(spark, [existing_rows[-1], *new_rows]))
    assert 0 < shuffle_metrics.rows < len(new_rows) / 3
    assert_same_rows(catalog.read(SILVER), frame(spark, existing_rows + new_rows))
    assert_same_rows(
        catalog.read(FEATURES), flight_features(frame(spark, existing_rows + new_rows))
    )


@pytest.mark.parametrize(
    "broadcast_rows", ["1000", "1"], ids=["few slots", "many slots"]
)
def test_upsert_handles_null_keys_duplicates_and_stale_features(
    spark, catalog, broadcast_rows
):
    append(
        catalog,
        SILVER,
        [make_report("twice", 299)] * 2
        + [make_report(None, 0), make_report("same", 0)],
    )
    refresh_features(catalog)
    append(catalog, SILVER, [make_report("behind", 1499)])
    append(
        catalog,
        FEATURES,
        [{"icao24": "stale", "feature_ts": at(600), "position_count": 9}],
    )
    incoming_rows = [
        *[make_report("twice", 1), make_report("twice", 900)] * 2,
        make_report(None, 0),
        make_report(None, 900),
        make_report("same", 0, velocity=1.0),
        make_report("behind", 1200),
        make_report("stale", 600),
        make_report("timeless", 0, time_position=None),
    ]
    with session_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        changes_df = upsert_features(catalog, frame(spark, incoming_rows))
    assert values(changes_df, *changes_df.columns) == [
        (None, 0, "inserted"),
        (None, 900, "inserted"),
        ("behind", 1200, "inserted"),
        ("stale", 600, "updated"),
        ("twice", 0, "updated"),
        ("twice", 900, "inserted"),
    ]
    assert catalog.read(SILVER).count() == 14
    assert values(catalog.read(FEATURES), *FEATURES.key, "position_count") == [
        (None, 0, 1),
        (None, 0, 1),
        (None, 900, 1),
        ("behind", 1200, 2),
        ("same", 0, 1),
        ("stale", 600, 1),
        ("twice", 0, 4),
        ("twice", 900, 2),
    ]


def test_upsert_of_empty_batch_is_a_noop(spark, catalog):
    append(catalog, SILVER, [make_report("a", 0)])
    refresh_features(catalog)
    assert upsert_features(catalog, frame(spark, [])).isEmpty()
    assert values(catalog.read(FEATURES), "position_count") == [1]
