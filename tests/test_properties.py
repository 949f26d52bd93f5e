"""Property tests: window averages equal a brute-force exact computation."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorwatch.operators.rules import match_rules
from sensorwatch.operators.windows import assign_windows, window_averages
from sensorwatch.schemas import READING_SCHEMA, RULE_SCHEMA
from tests import simulate
from tests.compare import assert_same_rows

EPOCH = dt.datetime(1970, 1, 1)
BASES = [0, 1_772_409_600]  # the epoch itself and 2026-03-02 00:00:00 UTC

measure = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.integers(-20_000, 90_000).map(lambda c: c / 100),
    st.integers(-400_000_000, 900_000_000).map(lambda c: c / 1_000_000),
    st.sampled_from([850.0, -127.0, 0.0, 40.0, 60.0]),
)
reading = st.tuples(
    st.sampled_from(BASES),
    st.integers(0, 400),
    st.sampled_from([0, 1, 999_999]),
    measure,
    measure,
)


def _frame(spark, rows):
    data = [
        (i, None if sec is None else EPOCH + dt.timedelta(seconds=base + sec, microseconds=us), t, h)
        for i, (base, sec, us, t, h) in enumerate(rows)
    ]
    return spark.createDataFrame(data, READING_SCHEMA)


def _expected(rows, length_s=60, slide_s=30):
    groups = {}
    for base, sec, us, t, h in rows:
        ts = (base + sec) * 1_000_000 + us
        for start in simulate.windows_of(ts, length_s, slide_s):
            groups.setdefault(start, []).append((t, h))
    return [
        (EPOCH + dt.timedelta(microseconds=s), EPOCH + dt.timedelta(microseconds=s + length_s * 1_000_000),
         simulate.exact_mean([v[0] for v in vals]), simulate.exact_mean([v[1] for v in vals]))
        for s, vals in groups.items()
    ]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_window_averages_are_exact(spark, rows):
    got = window_averages(_frame(spark, rows)).collect()
    assert_same_rows(got, _expected(rows), rel=0.0)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_five_minute_windows_are_exact(spark, rows):
    got = window_averages(_frame(spark, rows), length_seconds=300, slide_seconds=60).collect()
    assert_same_rows(got, _expected(rows, 300, 60), rel=0.0)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_each_reading_lies_in_two_windows(spark, rows):
    df = _frame(spark, rows).withColumnRenamed("sensor_id", "row")
    got = assign_windows(df, keep=("row",)).groupBy("row").count().collect()
    assert sorted(r["count"] for r in got) == [2] * len(rows)


@pytest.mark.parametrize("values", [[35.159, 35.161], [35.1234565, 35.1965435], [0.1, 0.2, 105.18], [35.16]])
def test_a_mean_on_a_bound_breaks_no_rule(spark, values):
    rows = [(BASES[1], i, 0, v, None) for i, v in enumerate(values)]
    rule = (1, None, None, 35.16, 100.0, "104", "above 35.16")
    windows = window_averages(_frame(spark, rows))
    assert {r.t_avg for r in windows.collect()} == {35.16}
    assert match_rules(windows, spark.createDataFrame([rule], RULE_SCHEMA)).count() == 0
