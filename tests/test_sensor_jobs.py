"""Jobs about single sensors and single records, against plain Python over the same readings."""

import datetime as dt
from collections import defaultdict

import pytest

from sensorwatch.operators import sensors
from sensorwatch.plans import alerts, readings
from sensorwatch.schemas import DEFAULT_ROUTES, RULE_SCHEMA
from sensorwatch.streaming.alerts import late_reading_report
from tests import simulate
from tests.conftest import table_folder

EPOCH = dt.datetime(1970, 1, 1)
US = 1_000_000


def us(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_folder(request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    return readings.readings_decode(spark, folder).collect()


def test_silences(spark, folder, decoded):
    times = defaultdict(set)
    for r in decoded:
        if r.sensor_id is not None and r.timestamp is not None:
            times[r.sensor_id].add(us(r.timestamp))
    latest, expected = max(t for own in times.values() for t in own), set()
    for sensor, own in times.items():
        own = sorted(own)
        for last, after in zip(own, [*own[1:], None]):
            end, start = after if after is not None else latest, (last // (30 * US) + 1) * 30 * US
            n = max(0, (end - 60 * US - start) // (30 * US) + 1)
            if n:
                expected.add((sensor, last, after, n))
    found = [(r.sensor_id, us(r.last_time), r.next_time and us(r.next_time), r.n_windows) for r in readings.sensor_silences(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_late_readings(spark, folder, decoded):
    record = lambda r: (r.topic, r.partition, r.offset)
    arrived = {record(r): us(r.timestamp) // (3600 * US) for r in spark.read.parquet(f"{folder}/reading_records.parquet").collect()}
    hours, newest = sorted(set(arrived.values())), defaultdict(int)
    timed = [(r, us(r.timestamp)) for r in decoded if r.timestamp is not None]
    for r, t in timed:
        newest[arrived[record(r)]] = max(newest[arrived[record(r)]], t)
    marks, top = {}, 0
    for hour, two_later in zip(hours, hours[2:]):
        top = max(top, newest[hour])
        marks[two_later] = top // 1000 * 1000 - 10 * US
    expected = {
        (*record(r), start)
        for r, t in timed
        for start in simulate.windows_of(t)
        if start + 60 * US <= marks.get(arrived[record(r)], float("-inf"))
    }
    found = [(*record(r), us(r.window_start)) for r in late_reading_report(spark, folder).collect()]
    assert expected and len(found) == len(set(found)) and set(found) == expected


def breaks(rule, t, h):
    inside = lambda x, low, high: None not in (x, low, high) and low < x < high
    return inside(t, rule.temperature_min, rule.temperature_max) or inside(h, rule.humidity_min, rule.humidity_max)


def test_decisive_sensors(spark, folder, decoded):
    windows = defaultdict(list)
    for r in decoded:
        for start in simulate.windows_of(us(r.timestamp)) if r.timestamp is not None else ():
            windows[start].append(r)
    rules = [r for r in spark.read.parquet(f"{folder}/alert_rules.parquet").collect() if r.code in map(str, DEFAULT_ROUTES)]
    mean = lambda rows: tuple(simulate.exact_mean([r[m] for r in rows]) for m in ("temperature", "humidity"))
    expected = []
    for start, rows in windows.items():
        broken = [rule for rule in rules if breaks(rule, *mean(rows))]
        for sensor in {r.sensor_id for r in rows} - {None} if broken else ():
            rest = mean([r for r in rows if r.sensor_id != sensor])
            expected += [(start, rule.id, rule.code, sensor, *map(repr, (*mean(rows), *rest))) for rule in broken if not breaks(rule, *rest)]
    found = [(us(r.window_start), r.rule_id, r.code, r.sensor_id, *map(repr, r[5:])) for r in alerts.alert_decisive_sensors(spark, folder).collect()]
    assert expected and sorted(map(repr, found)) == sorted(map(repr, expected))


def test_infinite_and_nan_readings_leave_with_their_sensor(spark):
    # made-up readings: one sensor sends an infinite temperature, in the next window one sends NaN
    start = dt.datetime(2026, 3, 2)
    later = start + dt.timedelta(minutes=5)
    rows = [(1, start, 10.0, 50.0), (2, start, float("inf"), 50.0), (1, later, 10.0, 50.0), (3, later, float("nan"), 50.0), (None, later, 20.0, 50.0)]
    df = spark.createDataFrame(rows, "sensor_id INT, timestamp TIMESTAMP, temperature DOUBLE, humidity DOUBLE")
    rules = spark.createDataFrame([(1, 0.0, 0.0, 9.0, float("inf"), "103", "warm")], RULE_SCHEMA)
    assert sensors.decisive_sensors(df, rules).count() == 0
    # Both sensors together have a humidity of 50, so each is decisive; without the second, the mean is finite.
    humid = spark.createDataFrame([(1, 40.0, 60.0, 0.0, 0.0, "101", "damp")], RULE_SCHEMA)
    mixed = spark.createDataFrame([(1, start, 10.0, 90.0), (2, start, float("inf"), 10.0)], df.schema)
    found = sensors.decisive_sensors(mixed, humid).where("window_start >= '2026-03-02'").collect()
    assert {(r.sensor_id, r.t_avg, r.t_avg_without) for r in found} == {(1, float("inf"), float("inf")), (2, float("inf"), 10.0)}
    alone = df.where("sensor_id = 1")
    assert {r.t_avg_without for r in sensors.decisive_sensors(alone, rules).collect()} == {None}


def test_archive_holds_each_first_delivery_once(spark, folder, tmp_path):
    out, record = str(tmp_path / "archive"), ["topic", "partition", "offset"]
    first = readings.readings_archive(spark, folder, out).collect()
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    kept = {tuple(r) for r in readings.readings_dedup(spark, folder).select(*record).collect()}
    stored = [tuple(r[c] for c in record) for r in [*first, *rejects]]
    assert len(stored) == len(set(stored)) and set(stored) == kept
    assert all(r.reading_date == r.timestamp.date() for r in first)
    again = readings.readings_archive(spark, folder, out)
    assert again.count() == len(first) and spark.read.parquet(f"{out}/rejects").count() == len(rejects)
