"""Test the declared schemas and table definitions."""

import pytest

from airtrace import schemas
from airtrace.sources.datasets import EXPORT_NAMES, export_path
from airtrace.sources.tables import RAW, TABLES


def test_state_vector_has_seventeen_fields_with_longitude_before_latitude():
    field_names = schemas.STATE_VECTOR.fieldNames()
    assert len(field_names) == 17
    assert field_names[5:7] == ["longitude", "latitude"]


def test_raw_schema_requires_only_ingestion_metadata():
    required = [field.name for field in schemas.RAW_STATE if not field.nullable]
    assert required == ["ingest_ts", "source_time", "batch_id"]


def test_report_schema_has_timestamps_and_non_nullable_key():
    assert schemas.REPORT["time_position"].dataType == schemas.TIMESTAMP
    assert schemas.REPORT["last_contact"].dataType == schemas.TIMESTAMP
    assert not any(schemas.REPORT[name].nullable for name in schemas.REPORT_KEY)
    assert "sensors" not in schemas.REPORT.fieldNames()


def test_table_key_and_timestamp_columns_exist_in_schema():
    for table in TABLES.values():
        assert set(table.key) <= set(table.columns)
        assert (
            table.dated_by is None
            or table.schema[table.dated_by].dataType == schemas.TIMESTAMP
        )


@pytest.mark.parametrize("table", EXPORT_NAMES, ids=EXPORT_NAMES.values())
def test_exported_tables_match_declared_schema(spark, datasets, table):
    declared_schema = schemas.RAW_STATE if table is RAW else table.schema
    actual_schema = spark.read.parquet(export_path(datasets["sf0.001"], table)).schema
    assert actual_schema.simpleString() == declared_schema.simpleString()
