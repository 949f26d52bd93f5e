"""Per-sensor jobs, incidents, whole-table streams and large rule sheets."""

import datetime as dt
import math

import pytest

from sensorwatch.operators.audit import merge_incidents
from sensorwatch.plans import alerts, readings
from sensorwatch.sources.rule_sheets import EXPECTED_HEADER, load_sheets, validate_sheets
from sensorwatch.streaming import tables
from tests.conftest import table_folder


def test_sensor_windows_add_up_to_the_pooled_windows(spark):
    folder = table_folder("sf0.001")
    own = readings.sensor_window_averages(spark, folder).groupBy("window_start").sum("n").collect()
    decoded = readings.sliding_window_assign(spark, folder).groupBy("window_start").count().collect()
    assert {tuple(r) for r in own} == {tuple(r) for r in decoded}


def test_clock_skew_matches_sorted_values(spark):
    folder, skews = table_folder("sf0.001"), {}
    arrived = {(r.partition, r.offset): r.timestamp for r in spark.read.parquet(f"{folder}/reading_records.parquet").collect()}
    for r in readings.readings_decode(spark, folder).where("timestamp is not null").collect():
        late = (arrived[r.partition, r.offset] - r.timestamp) // dt.timedelta(seconds=1)
        skews.setdefault(r.sensor_id, []).append(late)
    found = {r.sensor_id: tuple(r)[1:] for r in readings.sensor_clock_skew(spark, folder).collect()}
    assert found.keys() == skews.keys()
    for sensor, values in skews.items():
        values.sort()
        n = len(values)
        quartiles = [values[math.ceil(q * n) - 1] for q in (0.25, 0.5, 0.75)]
        assert found[sensor] == (n, values[0], *quartiles, values[-1], values[0] < -10)


def test_incidents_cover_every_alert_once(spark):
    folder, runs = table_folder("sf0.01"), {}
    for r in alerts.alert_feed_dedup(spark, folder).collect():
        runs.setdefault(r.code, []).append(dt.datetime.fromisoformat(r.window_start))
    expected = set()
    for code, starts in runs.items():
        starts.sort()
        first = 0
        for i in range(1, len(starts) + 1):
            if i == len(starts) or (starts[i] - starts[i - 1]).total_seconds() > 60:
                expected.add((code, starts[first], starts[i - 1] + dt.timedelta(seconds=60), i - first))
                first = i
    assert {tuple(r)[:4] for r in alerts.alert_incidents(spark, folder).collect()} == expected


def test_incidents_cross_midnight_and_no_task_needs_a_whole_code(spark):
    midnight = dt.datetime(2024, 5, 2)
    starts = [midnight + dt.timedelta(seconds=30 * i) for i in (*range(-4, 3), *range(1_000, 1_003), *range(2_878, 5_762))]
    feed = spark.createDataFrame([(101, s.isoformat(), float(i), 1.0) for i, s in enumerate(starts)], "code int, window_start string, t_avg double, h_avg double")
    merged = merge_incidents(feed)
    found = sorted((r.incident_start, r.n_alerts, r.t_min, r.t_max) for r in merged.collect())
    assert found == [(starts[0], 7, 0, 6), (starts[7], 3, 7, 9), (starts[10], 2_884, 10, 2_893)]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "day#" in [line for line in plan.splitlines() if "Window [" in line][-1]


def test_published_stream_reads_part_files_and_resumes(spark, tmp_path):
    archive = spark.read.parquet(f"{table_folder('sf0.001')}/sensor_readings.parquet")
    path = str(tmp_path / "sensor_readings.parquet")
    archive.repartition(3).write.parquet(path)
    state = str(tmp_path / "state")
    n = archive.count()
    assert tables.readings_publish_stream(spark, str(tmp_path), state).count() == n
    archive.limit(7).write.mode("append").parquet(path)
    assert tables.readings_publish_stream(spark, str(tmp_path), state).count() == n + 7


def test_long_sheets_and_stray_quotes(spark):
    # made-up sheets: 20,000 quoted rows with line breaks, a stray quote, and 25 wrong headers
    long = EXPECTED_HEADER + "\n" + '1,2,3,4,5,101,"two\nlines, ""quoted"""\n' * 20_000
    stray = EXPECTED_HEADER + '\r\n1,2,3,4,5,101,5" pipe\r\n\r\n2,2,3,4,5,102,ok'
    rows = [(1, long), (2, stray), *((i, "code,id\n1,2") for i in range(3, 28))]
    now = dt.datetime(2026, 1, 1)
    sheets = spark.createDataFrame(
        [(i, now, "x.csv", text) for i, text in rows], "sheet_id BIGINT, uploaded_at TIMESTAMP, file_name STRING, content STRING"
    )
    found = {r.sheet_id: (r.accepted, r.n_rules) for r in validate_sheets(sheets).collect()}
    assert found == {1: (True, 20_000), 2: (True, 2)} | {i: (False, 0) for i in range(3, 28)}
    messages = {r.message for r in load_sheets(sheets).collect()}
    assert messages == {'two\nlines, "quoted"', '5" pipe', "ok"}


def test_repeated_backfill_into_one_folder_fails(spark, tmp_path):
    alerts.typed_readings_alert_backfill(spark, table_folder("sf0.001"), str(tmp_path / "out"))
    with pytest.raises(Exception, match="already exists"):
        alerts.typed_readings_alert_backfill(spark, table_folder("sf0.001"), str(tmp_path / "out"))
