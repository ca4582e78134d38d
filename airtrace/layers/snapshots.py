"""Decoding feed responses into typed state vectors with ingestion metadata.

A response is a JSON object with a `time` in epoch seconds and `states`, an array of arrays whose
fields are identified by position. All steps here avoid shuffles and support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json
from pyspark.sql.types import ArrayType, DataType

from airtrace.schemas import BOOLEAN, DOUBLE, STATE_VECTOR

IS_MALFORMED = "status IN ('missing', 'corrupt')"

# Spark's parser ignores anything after the first JSON value. To detect trailing content, the body
# is parsed as the first of two array elements. The second is a sentinel holding the body's hash,
# which the body can't forge, and is reached only if the body is exactly one value. Vector values
# have mixed types, so they are all parsed as strings.
_ENVELOPE = """concat('{"bodies":[', body, ',{"time":', xxhash64(body), '}]}')"""
_ENVELOPE_SCHEMA = (
    "bodies ARRAY<STRUCT<time BIGINT, states ARRAY<ARRAY<STRING>>>>, error STRING"
)
_NUMBER = "^ *[+-]?([0-9]+[.]?|[0-9]*[.][0-9]+)([eE][+-]?[0-9]+)? *$"
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each body, adding `status` (missing, corrupt, empty or ok), `source_time` and `states`.

    The last two are null for a missing or corrupt body.
    """
    envelope = from_json(F.expr(_ENVELOPE), _ENVELOPE_SCHEMA, _STRICT_JSON)
    is_valid = """envelope.error IS NULL AND array_size(envelope.bodies) = 2
        AND get(envelope.bodies, 1).time = xxhash64(body)"""
    return (
        snapshots.withColumn("envelope", envelope)
        .selectExpr(
            *snapshots.columns,
            f"IF({is_valid}, get(envelope.bodies, 0), NULL) AS parsed",
        )
        .selectExpr(
            *snapshots.columns,
            """CASE WHEN body IS NULL THEN 'missing'
                    WHEN parsed IS NULL THEN 'corrupt'
                    WHEN array_size(parsed.states) > 0 THEN 'ok'
                    ELSE 'empty' END AS status""",
            "parsed.time AS source_time",
            "parsed.states AS states",
        )
    )


def audit_snapshots(parsed: DataFrame) -> DataFrame:
    """Replace the parsed `states` with counts of total, too-short and too-long vectors."""
    field_count = len(STATE_VECTOR)

    def count_vectors(condition: str) -> str:
        return f"bigint(coalesce(array_size(filter(states, vector -> {condition})), 0))"

    return parsed.selectExpr(
        "* EXCEPT (states)",
        "bigint(coalesce(array_size(states), 0)) AS vector_count",
        f"{count_vectors(f'vector IS NULL OR array_size(vector) < {field_count}')} AS short_vectors",
        f"{count_vectors(f'array_size(vector) > {field_count}')} AS long_vectors",
    )


def decode_snapshots(snapshots: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Return one raw row per vector, and one row with a null `vector_index` per malformed snapshot.

    Only malformed snapshots keep their `body`, so one pass can feed both the raw table and a
    quarantine. `ingest_ts` is the fetch time, which in epoch seconds is also the default for a
    missing `source_time` or `batch_id`.
    """
    fetched_epoch = "unix_seconds(fetched_at)"
    return (
        parse_snapshots(snapshots)
        .selectExpr("* EXCEPT (body)", f"IF({IS_MALFORMED}, body, NULL) AS body")
        .selectExpr(
            "* EXCEPT (states)", "posexplode_outer(states) AS (vector_index, vector)"
        )
        .filter(f"vector_index IS NOT NULL OR {IS_MALFORMED}")
        .select(
            "snapshot_id",
            "vector_index",
            *parse_vector_columns("vector"),
            F.expr("fetched_at AS ingest_ts"),
            F.expr(f"coalesce(source_time, {fetched_epoch}) AS source_time"),
            F.expr(
                f"bigint({fetched_epoch if batch_id is None else batch_id}) AS batch_id"
            ),
            "body",
        )
    )


def extract_state_vectors(
    snapshots: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Return one raw row per vector, skipping malformed and empty snapshots."""
    return (
        decode_snapshots(snapshots, batch_id)
        .filter("vector_index IS NOT NULL")
        .drop("body")
    )


def parse_vector_columns(vector: str) -> list[Column]:
    """Parse a string array into named, typed columns. Missing and unparseable values are null."""
    return [
        F.expr(
            f"{_cast_sql(f'get({vector}, {position})', field.dataType)} AS {field.name}"
        )
        for position, field in enumerate(STATE_VECTOR)
    ]


def _cast_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        item = _cast_sql("item", data_type.elementType)
        return f"transform(from_json({expr}, 'ARRAY<STRING>'), item -> {item})"
    if data_type == BOOLEAN:
        return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    value = f"try_cast({expr} AS {data_type.simpleString()})"
    if data_type == DOUBLE:
        # The cast alone would accept "NaN", "12d" and "0x1p3", and overflow 1e999 to infinity.
        return f"IF({expr} RLIKE '{_NUMBER}' AND abs({value}) < double('inf'), {value}, NULL)"
    return value
