"""Test Timeline against plain Python references, with and without slicing of large keys."""

import random
from itertools import groupby

import pytest

from airtrace.operators.timeline import Timeline
from airtrace.schemas import LONG, STRING, TIMESTAMP, struct
from airtrace.session import TASK_ROWS_SETTING, session_settings
from tests.rows import at, frame, values

SCHEMA = struct(key=STRING, time_position=TIMESTAMP, value=LONG)
TIMELINE_BY_KEY = Timeline(("key",))


def make_histories() -> dict[str | None, list[tuple[int, int | None]]]:
    """Return (second, value) pairs for a steady key, a bursty null key and two sparse keys."""
    rng = random.Random(3)
    seconds_by_key = {
        "steady": sorted(rng.sample(range(-300, 300), 150)),
        None: [-(10**9), *range(40), *range(10**6, 10**6 + 80, 2)],
        "rare": [0, 10, 21],
        "lone": [5],
    }
    return {
        key: [(second, rng.choice([None, 1, 1, 1, 2, second])) for second in seconds]
        for key, seconds in seconds_by_key.items()
    }


HISTORIES = make_histories()


@pytest.fixture(params=["1000", "2"], ids=["whole", "cut"])
def rows(spark, request):
    records = [
        {"key": key, "time_position": at(second), "value": value}
        for key, history in HISTORIES.items()
        for second, value in history
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: request.param}):
        yield frame(spark, records, SCHEMA)


def assert_column_per_row(result_df, column, expected_fn):
    """Assert that `column` equals `expected_fn(second, preceding, following)` for every row.

    `preceding` and `following` are the earlier and later (second, value) pairs of the row's key.
    """
    actual = values(result_df, "key", "time_position", column)
    expected = {
        (key, second, expected_fn(second, history[:index], history[index + 1 :]))
        for key, history in HISTORIES.items()
        for index, (second, _) in enumerate(history)
    }
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_with_previous_returns_prior_row_regardless_of_gap(rows):
    result_df = TIMELINE_BY_KEY.with_previous(rows, ["value"])
    assert_column_per_row(
        result_df,
        "previous_value",
        lambda _, preceding, __: preceding[-1][1] if preceding else None,
    )


def test_with_next_ignores_rows_beyond_time_limit(rows):
    def expected_value(second, _, following):
        return following[0][1] if following and following[0][0] - second <= 10 else None

    assert_column_per_row(
        TIMELINE_BY_KEY.with_next(rows, ["value"], within=10),
        "next_value",
        expected_value,
    )


def test_slice_overlap_spans_multiple_short_slices(rows):
    trailing_sum_expr = f"sum(value) OVER ({TIMELINE_BY_KEY.in_slice} ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)"
    lead_expr = f"lead(value, 7) OVER ({TIMELINE_BY_KEY.in_slice})"
    result_df = TIMELINE_BY_KEY.sliced(rows, before=9, after=7).selectExpr(
        "*",
        f"coalesce({trailing_sum_expr}, 0) + 1000 * coalesce({lead_expr}, 0) AS mixed",
    )

    def expected_value(_, preceding, following):
        lead_value = following[6][1] if len(following) > 6 else None
        return sum(value or 0 for _, value in preceding[-9:]) + 1000 * (lead_value or 0)

    assert_column_per_row(result_df.filter("_own"), "mixed", expected_value)


@pytest.mark.parametrize(
    "timeline", [TIMELINE_BY_KEY, Timeline(("key",), slice_length=7_000_000)]
)
def test_with_earlier_max_spans_all_slices(rows, timeline):
    def expected_value(_, preceding, __):
        return max((value for _, value in preceding if value is not None), default=None)

    assert_column_per_row(
        timeline.with_earlier_max(rows, "value", "record"), "record", expected_value
    )


@pytest.mark.parametrize("length", [10, 200])
def test_trailing_sums_include_window_start_and_exclude_current_row(rows, length):
    def expected_value(second, preceding, _):
        return sum(
            value or 0
            for prior_second, value in preceding
            if second - prior_second <= length
        )

    assert_column_per_row(
        TIMELINE_BY_KEY.with_trailing_sums(rows, {"total": "value"}, length),
        "total",
        expected_value,
    )


def test_runs_end_on_label_change_null_or_time_gap(rows):
    expected = set()
    for key, history in HISTORIES.items():
        for label, entries in groupby(history, key=lambda entry: entry[1]):
            runs = []
            for second, _ in entries if label is not None else ():
                if not runs or second - runs[-1][-1] > 6:
                    runs.append([])
                runs[-1].append(second)
            expected |= {(key, label, run[0], len(run)) for run in runs}

    aggregations = {"start": ("min", "time_position"), "size": ("sum", "1")}
    actual = values(
        TIMELINE_BY_KEY.runs(rows, aggregations, "value", max_gap=6),
        "key",
        "label",
        *aggregations,
    )
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_slices_stay_within_row_limit_for_bursty_skewed_key(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'busy', string(id % 500)) AS key",
        "timestamp_micros(IF(id = 0, 0, 1700000000000000 + id)) AS time_position",
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "1000"}):
        slice_sizes_df = (
            TIMELINE_BY_KEY.sliced(skewed_df).groupBy("key", "_slice").count()
        )
    assert max(values(slice_sizes_df, "count")) <= 1000
    assert set(values(slice_sizes_df.filter("_slice IS NOT NULL"), "key")) == {"busy"}
