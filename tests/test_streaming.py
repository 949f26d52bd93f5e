"""Streaming jobs against a brute-force model of micro-batch watermark semantics."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators import windows as win
from sensorwatch.schemas import RECORD_SCHEMA, RULE_SCHEMA
from sensorwatch.session import work_dir
from sensorwatch.sources.rules import DEFAULT_RULES
from sensorwatch.streaming import alerts as sa
from sensorwatch.streaming.replay import BatchReplay, run_batches
from tests import simulate
from tests.compare import assert_same_rows

EPOCH = dt.datetime(1970, 1, 1)
# the default rules plus a made-up fifth rule that only the second run of a rule change sees
TEST_RULES = DEFAULT_RULES + [(5, -999.0, -999.0, 25.0, 35.0, "104", "Warm band")]
BASE = dt.datetime(2026, 3, 2, 0, 0, 0)
US = 1_000_000


def us(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def build_records():
    """Made-up readings over five broker hours: on-time, late, very late, a fast
    clock, junk values and a null time. Returns (records, readings per hour)."""
    rows, per_hour = [], {}
    offset = 0

    def add(reading_time, arrival, payload, t=None, h=None, parsed=True):
        nonlocal offset
        hour = int(us(arrival) // (3600 * US))
        rows.append((b"k%d" % offset, payload.encode() if payload is not None else None,
                     "plant7.sensor-readings", offset % 3, offset, arrival, 0))
        per_hour.setdefault(hour, []).append((us(reading_time) if parsed and reading_time else None, t, h))
        offset += 1

    for i in range(0, 5 * 3600, 37):
        rt = BASE + dt.timedelta(seconds=i)
        t, h = 20 + (i % 23) * 0.5, 30 + (i % 41)
        lag = dt.timedelta(seconds=1)
        if i % 11 == 0:
            lag = dt.timedelta(seconds=45)
        if i % 97 == 0:
            lag = dt.timedelta(minutes=30)
        if i % 89 == 0:
            lag = dt.timedelta(minutes=150)
        payload = json.dumps({"sensor_id": 10000001, "timestamp": rt.strftime("%Y-%m-%d %H:%M:%S"),
                              "temperature": t, "humidity": h})
        add(rt, rt + lag, payload, t, h)
        if i % 500 == 0:
            fast = rt + dt.timedelta(minutes=17)
            add(fast, rt + lag, json.dumps({"sensor_id": 2, "timestamp": fast.strftime("%Y-%m-%dT%H:%M:%SZ"),
                                             "temperature": 99.5}), 99.5, None)
        if i % 700 == 0:
            add(None, rt + lag, "not json", parsed=False)
            add(None, rt + lag, json.dumps({"sensor_id": 3, "timestamp": "soon", "temperature": 1}), parsed=False)
    hours = sorted(per_hour)
    return rows, [per_hour[h] for h in hours], hours


@pytest.fixture(scope="module")
def folder(spark):
    rows, batches, hours = build_records()
    root = tempfile.mkdtemp(prefix="sensorwatch-stream-")
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "reading_records.parquet"))
    spark.createDataFrame(TEST_RULES, RULE_SCHEMA).write.parquet(os.path.join(root, "alert_rules.parquet"))
    return root, batches, hours


def _expected_windows(emitted):
    return [
        (EPOCH + dt.timedelta(microseconds=s), EPOCH + dt.timedelta(microseconds=s + 60 * US), t, h)
        for s, (t, h, _n) in emitted.items()
    ]


def test_closed_window_averages_follow_the_batch_model(spark, folder):
    root, batches, _ = folder
    emitted = simulate.run(batches + [[]])
    got = sa.stream_closed_window_averages(spark, root).collect()
    assert_same_rows(got, _expected_windows(emitted))


def test_long_delay_keeps_more_late_readings(spark, folder):
    root, batches, _ = folder
    emitted = simulate.run(batches + [[]], delay_s=120)
    got = sa.stream_window_averages_long_delay(spark, root).collect()
    assert_same_rows(got, _expected_windows(emitted))


def test_late_counts(spark, folder):
    root, batches, _ = folder
    emitted = simulate.run(batches + [[]])
    totals = {}
    for batch in batches:
        for ts, _, _ in batch:
            if ts is not None:
                for s in simulate.windows_of(ts):
                    totals[s] = totals.get(s, 0) + 1
    expected = [(EPOCH + dt.timedelta(microseconds=s), n, totals[s] - n) for s, (_, _, n) in emitted.items()]
    assert any(r[2] > 0 for r in expected), "the made-up input should drop some late readings"
    assert_same_rows(sa.stream_late_data_counts(spark, root).collect(), expected)


def _alert_rows(emitted, rules):
    topics = {101: "plant7.alerts-humidity", 102: "plant7.alerts-humidity",
              103: "plant7.alerts-temperature", 104: "plant7.alerts-temperature"}
    out = []
    for s, (t, h, _n) in emitted.items():
        for _id, h_lo, h_hi, t_lo, t_hi, code, message in rules:
            t_in = t is not None and t == t and t_lo < t < t_hi
            h_in = h is not None and h == h and h_lo < h < h_hi
            if (t_in or h_in) and int(code) in topics:
                out.append((topics[int(code)], EPOCH + dt.timedelta(microseconds=s),
                            EPOCH + dt.timedelta(microseconds=s + 60 * US), t, h, code, message))
    return out


def test_alert_stream_equals_model(spark, folder):
    root, batches, _ = folder
    got = sa.sensor_alert_stream(spark, root).drop("alert_time").collect()
    assert_same_rows(got, _alert_rows(simulate.run(batches + [[]]), TEST_RULES))


def test_resume_counts_the_closing_batch_of_the_first_run(spark, folder):
    root, batches, hours = folder
    cut_hour = hours[2]
    restart_at = (EPOCH + dt.timedelta(hours=cut_hour)).strftime("%Y-%m-%d %H:%M:%S")
    first = [b for h, b in zip(hours, batches) if h < cut_hour]
    second = [b for h, b in zip(hours, batches) if h >= cut_hour]
    emitted = simulate.run(first + [[]] + second + [[]])
    got = sa.sensor_alert_stream_resume(spark, root, restart_at=restart_at).drop("alert_time").collect()
    expected = _alert_rows(emitted, TEST_RULES)
    assert_same_rows(got, expected)
    keys = [(r[1], r[5]) for r in got]
    assert len(keys) == len(set(keys)), "an alert was written twice"


def test_rule_change_applies_from_the_restart(spark, folder):
    root, batches, hours = folder
    cut_hour = hours[2]
    restart_at = (EPOCH + dt.timedelta(hours=cut_hour)).strftime("%Y-%m-%d %H:%M:%S")
    first = [b for h, b in zip(hours, batches) if h < cut_hour]
    second = [b for h, b in zip(hours, batches) if h >= cut_hour]
    before = simulate.run(first + [[]])
    everything = simulate.run(first + [[]] + second + [[]])
    after = {s: v for s, v in everything.items() if s not in before}
    expected = _alert_rows(before, TEST_RULES[:4]) + _alert_rows(after, TEST_RULES)
    assert any(r[5] == "104" and r[6] == "Warm band" for r in expected), "the fifth rule should fire after the restart"
    got = sa.sensor_alert_stream_rule_change(spark, root, restart_at=restart_at).drop("alert_time").collect()
    assert_same_rows(got, expected)


def test_late_data_trace(spark):
    """Values are powers of two, so each emitted sum shows which readings a window kept."""
    start = dt.datetime(2024, 1, 1)
    arrivals = [(0, 5, 1), (1, 100, 2), (2, 10, 4), (3, 15, 8), (3, 45, 16), (3, 70, 32), (4, 300, 64)]
    rows = [(b, start + dt.timedelta(seconds=s), float(v), None) for b, s, v in arrivals]
    table = spark.createDataFrame(rows, "batch INT, timestamp TIMESTAMP, temperature DOUBLE, humidity DOUBLE")
    root = work_dir(spark, "trace-test")
    replay = BatchReplay(spark, table, F.col("batch"), root, one_file_per_batch=True)

    def build(stream):
        return (
            win.streaming_window_averages(stream, "10 seconds", with_count=True)
            .select("window_start", (F.col("t_avg") * F.col("n")).alias("total"))
            .writeStream.format("parquet").option("path", f"{root}/out")
            .option("checkpointLocation", f"{root}/ck").outputMode("append")
        )

    run_batches(replay, build, replay.batches())
    got = {(r.window_start - start).total_seconds(): r.total for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == {-30.0: 5.0, 0.0: 5.0, 60.0: 34.0, 90.0: 2.0}


def test_tasks_share_a_large_micro_batch(spark, tmp_path):
    table = spark.range(0, 200_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 512).alias("value"), F.lit(1).alias("batch"))
    replay = BatchReplay(spark, table, F.col("batch"), f"{tmp_path}/replay", one_file_per_batch=True, drop=("batch",))
    replay.release(1)
    rows = spark.read.parquet(f"{replay.feed}/*")
    assert rows.count() == 200_000
    assert rows.select("value", F.spark_partition_id().alias("task")).where("value is not null").select("task").distinct().count() > 2


def test_tasks_share_a_micro_batch_of_a_few_megabytes(spark, tmp_path):
    table = spark.range(0, 40_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("value"), F.lit(1).alias("batch"))
    replay = BatchReplay(spark, table, F.col("batch"), f"{tmp_path}/replay", one_file_per_batch=True, drop=("batch",))

    def build(records):
        tasks = records.select("value", F.spark_partition_id().alias("task")).where("value is not null")
        return tasks.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/checkpoint")

    run_batches(replay, build, replay.batches())
    read = spark.read.parquet(f"{tmp_path}/out")
    assert read.count() == 40_000
    assert read.select("task").distinct().count() > 1
