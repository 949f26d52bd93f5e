"""Level shifts, quantiles of periods and the threshold sweep, against plain Python over the same tables."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest

from sensorwatch.operators import audit, levels
from sensorwatch.plans import alerts, readings
from sensorwatch.schemas import ARCHIVE_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import table_folder
from tests.test_sensor_levels import plain_glitches
from tests.test_streaming import BASE

at = lambda s: BASE + dt.timedelta(seconds=s)


def plain_shifts(rows):
    by_sensor, found = defaultdict(lambda: defaultdict(list)), []
    for sensor, time, t, *_ in rows:
        if time is not None and t is not None and math.isfinite(t):
            by_sensor[sensor][time].append(Fraction(repr(t)))
    for sensor, times in by_sensor.items():
        every = [t for own in times.values() for t in own]
        mean, before, best = sum(every) / len(every), [], None
        for time in sorted(times)[:-1]:
            before += times[time]
            deviation = abs(sum(before) - mean * len(before))
            if best is None or deviation > best[0]:
                best = deviation, time, sum(before), len(before)
        if best:
            _, time, total, n = best
            found.append((sensor, len(every), time, float(total / n), float((sum(every) - total) / (len(every) - n))))
    return found


def test_level_shifts_of_the_archive(spark):
    folder = table_folder("odd")
    rows = {tuple(r) for r in spark.read.parquet(f"{folder}/sensor_readings.parquet").collect()}
    wrong = {r[:4] for r in plain_glitches(rows)}
    expected = plain_shifts(rows - wrong)
    assert expected
    assert_same_rows(readings.sensor_drift(spark, folder).collect(), expected, rel=0)


def test_level_shifts_across_parts_ties_and_single_times(spark):
    # Made-up readings: a step, a constant level, equal peaks, one time only, and unusable values.
    rows = [(1, at(600 * i), 20.1 + (5.3 if i > 70 else 0) + i % 3 / 7, None) for i in range(200)]
    rows += [(2, at(i), 21.0, None) for i in range(3)] + [(3, at(i), float(t), None) for i, t in enumerate([1, 0, 0, 1])]
    rows += [(4, at(5), 1.0, None), (4, at(5), 2.0, None), (5, None, 1.0, None), (5, at(1), math.nan, None), (5, at(2), math.inf, None)]
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    found = levels.level_shifts(df, 3_600).collect()
    assert_same_rows(found, plain_shifts(rows), rel=1e-12)
    assert {r.sensor_id for r in found} == {1, 2, 3} and levels.level_shifts(df.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quantiles_keep_their_bound(spark, name, tmp_path):
    folder, groups = table_folder(name), defaultdict(list)
    for r in spark.read.parquet(f"{folder}/sensor_readings.parquet").collect():
        if r.timestamp is not None and r.temperature is not None and math.isfinite(r.temperature):
            day = r.timestamp.date()
            groups[r.sensor_id, "day", day].append(r.temperature)
            groups[r.sensor_id, "month", day.replace(day=1)].append(r.temperature)
    found = readings.sensor_period_quantiles(spark, folder, str(tmp_path / "summaries")).collect()
    assert len(found) == len(groups)
    for r in found:
        values = sorted(groups[r.sensor_id, r.period, r.period_start])
        assert r.n == len(values)
        for p, q in ((0.05, r.t_p05), (0.5, r.t_p50), (0.95, r.t_p95)):
            assert values[0] <= q <= values[-1]
            assert bisect_left(values, q) <= (p + 0.01) * len(values)
            assert len(values) - bisect_right(values, q) <= (1 - p + 0.01) * len(values)


def plain_sweep(windows):
    found = []
    for measure, column, low, high in (("temperature", 1, -100, 300), ("humidity", 2, 0, 200)):
        for direction, sign in (("above", 1), ("below", -1)):
            for half in range(low, high + 1):
                times = sorted(w[0] for w in windows if w[column] is not None and sign * w[column] > sign * half / 2)
                opened = sum(i == 0 or (t - times[i - 1]).total_seconds() > 60 for i, t in enumerate(times))
                found.append((measure, direction, half / 2, len(times), opened))
    return found


def test_threshold_sweep(spark):
    folder = table_folder("odd")
    windows = [(r.window_start, r.t_avg, r.h_avg) for r in readings.window_averages(spark, folder).collect()]
    assert_same_rows(alerts.alert_threshold_sweep(spark, folder).collect(), plain_sweep(windows))


def test_threshold_sweep_on_bounds_and_gaps(spark):
    # Made-up means: on a threshold, beyond all of them, missing, and with gaps of 60 and 90 seconds.
    means = [(0, 20.5, 0.0), (30, 20.0, None), (60, math.nan, 100.0), (90, 20.75, -3.0), (150, 1e300, 50.25), (240, -math.inf, 50.0), (300, math.inf, 49.9)]
    rows = [(at(s), t, h) for s, t, h in means]
    found = audit.sweep_thresholds(spark.createDataFrame(rows, "window_start timestamp, t_avg double, h_avg double"))
    assert_same_rows(found.collect(), plain_sweep(rows))
