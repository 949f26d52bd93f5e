"""Rules in force, large rule tables and streams about copies and silences, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.ranges import summarise_bands
from sensorwatch.operators.rules import match_rules
from sensorwatch.operators.versions import with_version_at
from sensorwatch.plans import alerts, readings, rules
from sensorwatch.schemas import RULE_SCHEMA
from sensorwatch.sources.rules import DEFAULT_RULES
from sensorwatch.streaming import alerts as streams
from sensorwatch.streaming.replay import hour_of
from tests import simulate
from tests.compare import assert_same_rows
from tests.conftest import table_folder
from tests.test_streaming import EPOCH, US, _alert_rows, us

START = dt.datetime(2026, 3, 2)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_version_at_a_time(spark):
    draw = random.Random(5)
    # Versions lie hours apart and rows in bursts, so that many spans hold only one of them.
    began = [(draw.randrange(0, 400_000, 50_000), v) for v in range(9)] + [(None, 99), (-5, 50)]
    asked = [(i, draw.randrange(-100_000, 500_000, 10_000)) for i in range(300)] + [(300, None), (301, 50_000), (301, 50_000)]
    versions = spark.createDataFrame([(at(t), v) for t, v in began], "since timestamp, version long")
    rows = spark.createDataFrame([(i, at(t), "x") for i, t in asked], "i long, at timestamp, since string")
    for span in (100, 86_400, 10_000_000):
        found = with_version_at(rows, "at", versions, "since", "version", span).collect()
        expected = [
            (i, at(t), "x", max(((s, v) for s, v in began if t is not None and s is not None and s <= t), default=(0, None))[1])
            for i, t in asked
        ]
        assert_same_rows(found, expected)
    assert with_version_at(rows, "at", versions.where("false"), "since", "version").where("version is not null").count() == 0
    assert with_version_at(rows.where("false"), "at", versions, "since", "version").count() == 0


NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, 30.0, -1e300, 4e9, 2.0**31, 1e-9]


def test_large_rule_tables_match_like_small_ones(spark):
    draw = random.Random(6)
    number = lambda: draw.choice(NUMBERS) if draw.random() < 0.2 else round(draw.uniform(-50, 120), draw.randrange(4))
    windows = [(at(i), at(i + 60), number(), number()) for i in range(0, 12_000, 30)]
    windows = spark.createDataFrame(windows, "window_start timestamp, window_end timestamp, t_avg double, h_avg double")
    table = [(i, number(), number(), number(), number(), "101", "m") for i in range(400)] + DEFAULT_RULES
    table = spark.createDataFrame(table, RULE_SCHEMA)
    nested, by_cell = match_rules(windows, table), match_rules(windows, table, limit=0)
    assert nested.count() > 10_000
    assert_same_rows(by_cell.collect(), nested.collect(), rel=0)
    assert match_rules(windows, table.where("false"), limit=-1).count() == 0


def test_summaries_of_bands(spark):
    draw = random.Random(7)
    number = lambda: draw.choice(NUMBERS) if draw.random() < 0.2 else round(draw.uniform(20, 45), draw.randrange(4))
    numbers = [(draw.choice("th"), number(), i) for i in range(600)]
    bands = [(i, draw.choice("th"), number(), number()) for i in range(300)] + [(300, "t", 30.0, 30.0), (301, "t", 0.0, 100.0)]
    expected = []
    for i, kind, low, high in bands:
        if None in (low, high) or math.isnan(low) or math.isnan(high):
            continue
        inside = [t for k, x, t in numbers if k == kind and x is not None and low < x < high]
        if inside:
            expected.append((i, len(inside), min(inside), max(inside)))
    found = summarise_bands(
        spark.createDataFrame(numbers, "kind string, x double, at long"),
        spark.createDataFrame(bands, "i long, kind string, low double, high double"), ["i"],
    )
    assert len(expected) > 100
    assert_same_rows(found.collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_rules(spark, scale):
    folder = table_folder(scale)
    windows, expected = readings.window_averages(spark, folder).collect(), []
    for (key,) in spark.read.parquet(f"{folder}/customer.parquet").select("c_custkey").collect():
        a, b = key % 10_007, key % 101
        low, high = ((20_000 + a) / 1000, (21_000 + a + 100 * b) / 1000) if key % 2 == 0 else (
            (20_000 + 4 * a) / 1000, (21_000 + 4 * a + 100 * b) / 1000)
        means = [(w.t_avg if key % 2 == 0 else w.h_avg, w.window_start) for w in windows]
        inside = [t for x, t in means if x is not None and low < x < high]
        if inside:
            expected.append((key, len(inside), min(inside), max(inside)))
    assert_same_rows(rules.customer_rule_digest(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_by_the_rules_in_force(spark, scale):
    folder = table_folder(scale)
    accepted = rules.rule_sheet_validation(spark, folder).where("accepted").collect()
    loaded, default = defaultdict(list), [tuple(r) for r in DEFAULT_RULES]
    for r in rules.rules_load(spark, folder).collect():
        loaded[r.sheet_id].append(tuple(r)[1:])
    expected = []
    for w in readings.window_averages(spark, folder).collect():
        _, sheet = max(((s.uploaded_at, s.sheet_id) for s in accepted if s.uploaded_at <= w.window_end), default=(None, None))
        for _, h_low, h_high, t_low, t_high, code, message in default if sheet is None else loaded[sheet]:
            inside = lambda x, low, high: None not in (x, low, high) and low < x < high
            topic = {"101": "humidity", "102": "humidity", "103": "temperature", "104": "temperature"}.get((code or "").strip())
            if topic and (inside(w.t_avg, t_low, t_high) or inside(w.h_avg, h_low, h_high)):
                expected.append((f"plant7.alerts-{topic}", *w, code, message, sheet))
    found = alerts.sensor_alert_backfill_rules_in_force(spark, folder)
    assert found.columns[-2:] == ["sheet_id", "alert_time"] and len({r[-1] for r in expected}) > 2
    assert_same_rows(found.drop("alert_time").collect(), expected)


@pytest.fixture(scope="module")
def morning(spark, tmp_path_factory):
    """A folder with the records of ten hours, further copies of some among them, and those hours' readings."""
    folder, out = table_folder("odd"), str(tmp_path_factory.mktemp("morning"))
    records = spark.read.parquet(f"{folder}/reading_records.parquet").where("timestamp < timestamp'2026-03-02 10:00:00'")
    again = records.where("offset % 7 = 0").withColumn("offset", F.col("offset") + 1_000_000)
    again = again.withColumn("timestamp", F.col("timestamp") + F.expr("interval 1 hour")).where("timestamp < timestamp'2026-03-02 10:00:00'")
    records.unionByName(again).write.parquet(f"{out}/reading_records.parquet")
    spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA).write.parquet(f"{out}/alert_rules.parquet")
    hours = {(r.topic, r.partition, r.offset): r.hour for r in spark.read.parquet(f"{out}/reading_records.parquet").select("*", hour_of(F.col("timestamp")).alias("hour")).collect()}
    decoded = [(hours[r.topic, r.partition, r.offset], r) for r in readings.readings_decode(spark, out).collect()]
    return out, sorted(set(hours.values())), decoded


def test_copies_count_once_in_the_stream(spark, morning):
    folder, hours, decoded = morning
    first = {tuple(r) for r in readings.readings_dedup(spark, folder).collect()}
    batches = {h: [] for h in hours}
    for hour, r in decoded:
        kept = (r.topic, r.partition, r.offset) in first
        time = r.timestamp and us(r.timestamp)
        # Copies still move the watermark, as they carry the same time.
        if kept and time is not None:
            batches[hour].append((time, r.temperature, r.humidity))
    assert len(first) < len(decoded) - 50
    expected = _alert_rows(simulate.run([*batches.values(), []]), DEFAULT_RULES)
    assert_same_rows(streams.sensor_alert_stream_deduplicated(spark, folder).drop("alert_time").collect(), expected)


def test_silence_alarms(spark, morning):
    folder, hours, decoded = morning
    newest, marks = 0, []
    for hour in hours:
        newest = max([newest, *[us(r.timestamp) for h, r in decoded if h == hour and r.timestamp is not None]])
        marks.append(newest // 1000 * 1000 - 10 * US)
    times = defaultdict(set)
    for hour, r in decoded:
        n = hours.index(hour)
        if r.sensor_id is not None and r.timestamp is not None and not (n >= 2 and us(r.timestamp) <= marks[n - 2]):
            times[r.sensor_id].add(us(r.timestamp))
    expected = []
    for sensor, own in times.items():
        for last in own:
            missed = (last // (30 * US) + 1) * 30 * US
            if missed + 60 * US <= marks[-1] and not any(last < t < missed + 60 * US for t in own):
                expected.append((sensor, EPOCH + dt.timedelta(microseconds=last), EPOCH + dt.timedelta(microseconds=missed)))
    assert len(expected) > 100
    assert_same_rows(streams.sensor_silence_alarm_stream(spark, folder).collect(), expected)
