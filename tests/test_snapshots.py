"""Test reading and decoding landed snapshots. All bodies are synthetic and many are malformed."""

import json

import pytest

from airtrace import Landing
from airtrace.layers.snapshots import parse_snapshots, extract_state_vectors
from airtrace.schemas import SNAPSHOT, STATE_VECTOR
from airtrace.sources.tables import CORRUPT_SNAPSHOTS, RAW
from tests.rows import (
    START_EPOCH,
    at,
    frame,
    make_raw_row,
    collect_records,
    make_snapshot,
    values,
    to_state_vector,
)


def snapshots(spark, *bodies):
    rows = (
        {"snapshot_id": snapshot_id, "fetched_at": at(7.5), "body": body}
        for snapshot_id, body in enumerate(bodies)
    )
    return frame(spark, rows, SNAPSHOT)


def decoded(spark, *vectors):
    df = extract_state_vectors(
        snapshots(spark, json.dumps({"time": 1, "states": vectors}))
    )
    return collect_records(
        df.orderBy("vector_index").select(*STATE_VECTOR.fieldNames())
    )


def test_state_vectors_round_trip_through_json(spark):
    rows = [
        make_raw_row(
            "abc123", 0.123456, squawk="0010", sensors=[1.0, None, 2.5], spi=True
        ),
        make_raw_row(
            "ABC123",
            1,
            callsign=' "Q\\1\n ',
            origin_country="Ré, d'\U0001f6e9",
            sensors=[],
        ),
        make_raw_row(
            None,
            2,
            longitude=-1e-300,
            baro_altitude=0.1 + 0.2,
            position_source=2**62 + 1,
        ),
    ]
    vectors = [to_state_vector(row) for row in rows]
    assert [list(row.values()) for row in decoded(spark, *vectors)] == vectors


def test_missing_values_are_null_and_extra_values_are_ignored(spark):
    full_vector = to_state_vector(make_raw_row("abc123", 0, position_source=3))
    short_row, long_row, empty_row, null_row = decoded(
        spark, full_vector[:16], [*full_vector, "extra"], [], None
    )
    assert list(short_row.values()) == [*full_vector[:16], None]
    assert list(long_row.values()) == full_vector
    assert set(empty_row.values()) == set(null_row.values()) == {None}


def test_values_are_cast_to_field_type_or_null(spark):
    cases = [
        ("velocity", 12, 12.0),
        ("velocity", "250.5", 250.5),
        ("velocity", "n/a", None),
        ("velocity", "NaN", None),
        ("velocity", True, None),
        ("velocity", "12d", None),
        ("velocity", "1f", None),
        ("velocity", "0x1p3", None),
        ("velocity", "1e999", None),
        ("velocity", "-.5E+1", -5.0),
        ("on_ground", "n", None),
        ("spi", "yes", None),
        ("spi", "true", True),
        ("squawk", 1000, "1000"),
        ("on_ground", "perhaps", None),
        ("position_source", "2", 2),
        ("sensors", [1, "2", "x"], [1.0, 2.0, None]),
        ("sensors", 7, None),
    ]
    rows = decoded(
        spark, *(to_state_vector({name: raw_value}) for name, raw_value, _ in cases)
    )
    for row, (name, raw_value, expected) in zip(rows, cases, strict=True):
        assert row[name] == expected, raw_value


def test_fetch_time_sets_ingestion_metadata_and_default_source_time(spark):
    df = extract_state_vectors(
        snapshots(spark, '{"time":5,"states":[[]]}', '{"states":[[]]}')
    )
    fetch_epoch = START_EPOCH + 7
    assert values(df, "ingest_ts", "source_time", "batch_id") == [
        (7.5, 5, fetch_epoch),
        (7.5, fetch_epoch, fetch_epoch),
    ]


def test_bodies_are_classified(spark):
    expected = {
        None: "missing",
        "": "corrupt",
        "null": "corrupt",
        '{"time":1,"states":[["cut': "corrupt",
        '{"time":1,"states":[[]]} trailing': "corrupt",
        '{"time":1},{"time":2}': "corrupt",
        '{"time":1,"states":[["a"]]}],"x":[1': "corrupt",
        '{"time":1,"states":[["a"]]}],"closed":true} junk': "corrupt",
        '{"time":1,"states":[["a"]]},{"time":2}]} junk': "corrupt",
        '{"time":1,"states":[["a"]]},{}],"x":[1': "corrupt",
        '{"time":1.5,"states":[[]]}': "corrupt",
        '{"time":1,"states":[[],7]}': "corrupt",
        "{}": "empty",
        '{"time":1,"states":null}': "empty",
        '{"time":1,"states":[]}': "empty",
        '\n{"other": {"time": "x"},\n "states": [null]}\n': "ok",
    }
    parsed_df = parse_snapshots(snapshots(spark, *expected))
    assert dict(values(parsed_df, "body", "status")) == expected


def test_each_landed_body_file_is_one_snapshot(spark, tmp_path):
    for name in ("abc123", "def456"):
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"states": [[name]]}, indent=2)
        )
    df = extract_state_vectors(Landing(str(tmp_path), "body").read(spark))
    assert values(df, "icao24") == ["abc123", "def456"]
    assert len(set(values(df, "snapshot_id"))) == 2


def test_malformed_json_line_is_kept_as_corrupt_snapshot(spark, tmp_path):
    valid_line = json.dumps(
        make_snapshot(1, 60, make_raw_row("abc123", 0)), default=lambda t: t.isoformat()
    )
    (tmp_path / "landed.jsonl").write_text(f"{valid_line}\n{{cut off\n")
    parsed_df = parse_snapshots(Landing(str(tmp_path), "jsonl").read(spark))
    assert values(parsed_df.filter("status = 'ok'"), "snapshot_id", "fetched_at") == [
        (1, 60)
    ]
    assert values(parsed_df.filter("status = 'corrupt'"), "body") == ["{cut off"]


def test_unknown_landing_format_is_rejected():
    with pytest.raises(ValueError, match="csv"):
        Landing("anywhere", "csv")
