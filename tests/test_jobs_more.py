"""Jobs without a single reference query: checked against SQL plus a stated
filter, against their batch counterparts, or against Python's csv module."""

import csv
import datetime as dt
import io
import json
import math

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.alerts import decode_alerts
from sensorwatch.operators.decode import readings_only
from sensorwatch.plans import alerts, readings, rules
from sensorwatch.plans import reference_sql as sql
from sensorwatch.schemas import RULE_COLUMNS
from sensorwatch.streaming import tables as st
from tests.compare import assert_same_rows
from tests.conftest import duck, table_folder

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_typed_alert_stream_is_backfill_up_to_final_watermark(spark, scale):
    folder = table_folder(scale)
    con = duck(folder)
    mark = con.sql(
        "SELECT make_timestamp((max(epoch_us(\"timestamp\")) // 1000) * 1000 - 10000000) FROM sensor_readings"
    ).fetchall()[0][0]
    expected = [r for r in con.sql(sql.TYPED_READINGS_ALERT_BACKFILL_SQL).fetchall() if r[2] <= mark]
    got = st.typed_readings_alert_stream(spark, folder).drop("alert_time").collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_events_stream_and_late_data_match_sql(spark, scale):
    folder = table_folder(scale)
    con = duck(folder)
    assert_same_rows(st.events_stream_alerts(spark, folder).collect(), con.sql(sql.EVENTS_STREAM_ALERTS_SQL).fetchall())
    assert_same_rows(st.events_late_data(spark, folder).collect(), con.sql(sql.EVENTS_LATE_DATA_SQL).fetchall())


def test_feed_stream_equals_feed_read(spark):
    folder = table_folder("odd")
    assert_same_rows(st.alert_feed_stream_read(spark, folder).collect(), alerts.alert_feed_read(spark, folder).collect())


@pytest.mark.parametrize("job", [readings.readings_publish, st.readings_publish_stream])
def test_publish_round_trips_to_the_archive(spark, job):
    folder = table_folder("odd")
    published = job(spark, folder)
    keys = [r.key for r in published.select("key").collect()]
    assert len(keys) == len(set(keys))
    assert {r.topic for r in published.select("topic").distinct().collect()} == {"plant7.sensor-readings"}
    back = readings_only(published.select(F.col("value").cast("binary").alias("value")))
    archive = spark.read.parquet(f"{folder}/sensor_readings.parquet").select(
        "sensor_id", F.date_trunc("second", "timestamp").alias("timestamp"), "temperature", "humidity"
    )
    assert_same_rows(back.collect(), archive.collect())


def test_alerts_encode_decodes_to_backfill(spark):
    folder = table_folder("sf0.01")
    encoded = alerts.alerts_encode(spark, folder)
    records = encoded.select("topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                             F.col("value").cast("binary").alias("value"))
    decoded = decode_alerts(records).select(
        "topic", F.to_timestamp("window_start").alias("window_start"), F.to_timestamp("window_end").alias("window_end"),
        "t_avg", "h_avg", "code", "message", "alert_time",
    )
    fixed = dt.datetime(2026, 3, 5)
    expected = [tuple(r) + (fixed,) for r in duck(folder).sql(sql.SENSOR_ALERT_BACKFILL_SQL).fetchall()]
    assert_same_rows(decoded.collect(), expected)
    assert all(r.key is None for r in encoded.select("key").collect())
    order = ["window", "t_avg", "h_avg", "code", "message", "timestamp"]
    for r in encoded.select("value").collect():
        names = list(json.loads(r.value))
        assert names == [n for n in order if n in names]


def _python_rules(sheets):
    """Rule rows of every accepted sheet, parsed with Python's csv module."""
    expected_header = [c.lower() for c in RULE_COLUMNS]
    out, report = [], {}
    for sheet_id, content in sheets:
        lines = list(csv.reader(io.StringIO(content, newline="")))
        accepted = bool(lines) and [h.lower() for h in lines[0]] == expected_header
        body = [f for f in lines[1:] if f and any(x.strip() for x in f)] if accepted else []
        report[sheet_id] = (accepted, len(body))
        for fields in body:
            fields = fields + [""] * (7 - len(fields))

            def num(x, kind):
                try:
                    v = kind(x)
                    return None if kind is float and math.isnan(v) else v
                except ValueError:
                    return None

            out.append((sheet_id, num(fields[0], int), *[num(x, float) for x in fields[1:5]],
                        fields[5] or None, fields[6] or None))
    return out, report


@pytest.mark.parametrize("scale", SCALES)
def test_rule_sheets_match_python_csv(spark, scale):
    folder = table_folder(scale)
    sheets = [(r.sheet_id, r.content) for r in spark.read.parquet(f"{folder}/rule_sheets.parquet").collect()]
    expected, report = _python_rules(sheets)
    assert_same_rows(rules.rules_load(spark, folder).collect(), expected)
    got = {r.sheet_id: (r.accepted, r.n_rules) for r in rules.rule_sheet_validation(spark, folder).collect()}
    assert got == report


def test_what_if_alerts_use_each_accepted_sheet(spark):
    folder = table_folder("sf0.01")
    con = duck(folder)
    loaded = rules.rules_load(spark, folder).toPandas()
    con.register("sheet_rules", loaded)
    per_sheet = sql.SENSOR_ALERT_BACKFILL_SQL.replace(
        "SELECT * FROM (\n  SELECT ", "SELECT * FROM (\n  SELECT r.sheet_id, "
    ).replace("JOIN alert_rules r", "JOIN sheet_rules r")
    expected = con.sql(per_sheet).fetchall()
    got = rules.alerts_per_rule_sheet(spark, folder).collect()
    assert_same_rows(got, expected)
