"""Flooding sensors, glitches and activity sessions, against plain Python over the same tables."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.operators import sensors
from sensorwatch.plans import readings
from sensorwatch.schemas import ARCHIVE_SCHEMA
from sensorwatch.streaming.tables import sensor_activity_sessions
from tests.compare import assert_same_rows
from tests.conftest import table_folder
from tests.test_streaming import BASE, US, us


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_folder(request.param)


def test_flooding_sensors(spark, folder):
    sensor = {(r.topic, r.partition, r.offset): r.sensor_id for r in readings.readings_decode(spark, folder).collect()}
    hours, own = Counter(), Counter()
    for r in spark.read.parquet(f"{folder}/reading_records.parquet").collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        hours[hour] += 1
        own[hour, sensor[r.topic, r.partition, r.offset]] += 1
    expected = [(h, s, n, hours[h]) for (h, s), n in own.items() if s is not None and 10 * n > hours[h]]
    assert expected
    assert_same_rows(readings.flooding_sensors(spark, folder).collect(), expected)


def plain_glitches(rows):
    by_sensor, found = defaultdict(list), []
    for r in set(rows):
        if r[1] is not None and r[2] is not None and math.isfinite(r[2]):
            by_sensor[r[0]].append((us(r[1]), Decimal(repr(r[2])), r))
    for own in by_sensor.values():
        for at, value, r in own:
            near = sorted(v for t, v, _ in own if abs(t - at) <= 1_800 * US)
            median = (near[(len(near) - 1) // 2] + near[len(near) // 2]) / 2
            if len(near) >= 3 and abs(value - median) > 10:
                found.append((*r, float(median), len(near)))
    return found


def test_glitches_of_the_archive(spark, tmp_path):
    folder, out = table_folder("odd"), str(tmp_path / "out")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/sensor_readings.parquet").collect()]
    found = readings.sensor_glitches(spark, folder, out).collect()
    assert found
    assert_same_rows(found, plain_glitches(rows))
    rest = spark.read.parquet(out).where("not is_glitch").count()
    assert rest + len(found) == spark.createDataFrame(rows, ARCHIVE_SCHEMA).distinct().count()


def test_ties_bounds_and_single_readings(spark):
    # Made-up readings: exactly 10 from the median, on the frame's ends, and across stretches.
    at = lambda s: BASE + dt.timedelta(seconds=s)
    rows = [(1, at(s), t, None) for s, t in [(0, 23.66), (1_800, 33.66), (3_600, 33.66), (3_600, 43.67), (5_401, 850.0), (90_000, 1.0)]]
    rows += [(2, at(s), 20.0 + s % 3 + (60 if s == 7_200 else 0), 1.0) for s in range(0, 20_000, 240)]
    rows += [(3, None, 850.0, None), (3, at(0), math.nan, None), (3, at(1), math.inf, None), (3, at(2), 1e300, None), (3, at(3), 1.0, 1.0), (3, at(4), 2.0, 1.0)]
    judged = sensors.glitches(spark.createDataFrame(rows, ARCHIVE_SCHEMA))
    assert judged.count() == len(rows)
    found = judged.where("is_glitch").select("sensor_id", "timestamp", "temperature", "humidity", "t_median", "n").collect()
    assert_same_rows(found, plain_glitches(rows))


def test_middles_of_long_ranges():
    draw = np.random.default_rng(5)
    for values in (draw.integers(0, 40, 500) / 4, draw.normal(size=301), np.ones(7)):
        first = draw.integers(0, len(values), 300)
        last = np.minimum(len(values), first + draw.integers(1, len(values), 300))
        low, high = sensors.middle_values(values, first, last)
        for a, b, x, y in zip(first, last, low, high):
            own = np.sort(values[a:b])
            assert (x, y) == (own[(b - a - 1) // 2], own[(b - a) // 2])


def test_a_sensor_that_sends_very_many_readings(spark):
    # 400,000 made-up readings of one sensor within an hour: each has all others around it, or most.
    at = F.timestamp_micros(F.lit(1_772_000_000_000_000) + F.col("id") * 5_000)
    rows = spark.range(400_000).select(F.lit(1).alias("sensor_id"), at.alias("timestamp"), (F.col("id") % 7).cast("double").alias("temperature"))
    found = sensors.with_local_median(rows).agg(F.count("*"), F.min("median"), F.max("median"), F.max("n_near")).first()
    assert [int(x) for x in found] == [400_000, 3, 3, 400_000]


def test_sessions(spark, folder):
    times, expected = defaultdict(list), []
    for r in spark.read.parquet(f"{folder}/sensor_readings.parquet").where("timestamp is not null").collect():
        times[r.sensor_id].append(r.timestamp)
    for sensor, own in times.items():
        own.sort()
        start = 0
        for i in range(1, len(own) + 1):
            if i == len(own) or own[i] - own[i - 1] > dt.timedelta(seconds=60):
                expected.append((sensor, own[start], own[i - 1], i - start))
                start = i
    assert_same_rows(sensor_activity_sessions(spark, folder).collect(), expected)


def test_a_late_reading_joins_two_sessions(spark, tmp_path):
    table, state = str(tmp_path / "sensor_readings.parquet"), str(tmp_path / "state")
    at = lambda s: BASE + dt.timedelta(seconds=s)

    def upload(*seconds):
        spark.createDataFrame([(1, at(s), None, None) for s in seconds], ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(table)
        return sorted(tuple(r)[1:] for r in sensor_activity_sessions(spark, str(tmp_path), state).collect())

    assert upload(0, 120) == [(at(0), at(0), 1), (at(120), at(120), 1)]
    assert upload(60, 500) == [(at(0), at(120), 3), (at(500), at(500), 1)]
