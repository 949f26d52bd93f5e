"""Replayed streams over the real tables equal the reference SQL of their batch rules."""

import pytest

from sensorwatch.plans import reference_sql as sql
from sensorwatch.streaming import alerts as sa
from tests.compare import assert_same_rows
from tests.conftest import duck, table_folder

CASES = [
    (sa.stream_closed_window_averages, sql.STREAM_CLOSED_WINDOW_AVERAGES_SQL, None),
    (sa.stream_window_averages_long_delay, sql.STREAM_WINDOW_AVERAGES_LONG_DELAY_SQL, None),
    (sa.stream_late_data_counts, sql.STREAM_LATE_DATA_COUNTS_SQL, None),
    (sa.sensor_alert_stream, sql.SENSOR_ALERT_STREAM_SQL, "alert_time"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query,skip", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, scale, job, query, skip):
    folder = table_folder(scale)
    df = job(spark, folder)
    if skip:
        df = df.drop(skip)
    assert_same_rows(df.collect(), duck(folder).sql(query).fetchall())
