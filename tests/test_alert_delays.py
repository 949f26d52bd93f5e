"""The delay from readings to alerts, against plain Python, and over several runs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.decode import decode_readings
from sensorwatch.plans import alerts
from sensorwatch.schemas import RECORD_SCHEMA
from sensorwatch.streaming.tables import alert_delay_audit
from tests.compare import assert_same_rows
from tests.conftest import table_folder
from tests.test_streaming import BASE

MS = dt.timedelta(milliseconds=1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delays_of_the_feed(spark, name):
    folder = table_folder(name)
    records = spark.read.parquet(f"{folder}/reading_records.parquet").select("value", F.col("timestamp").alias("arrived"))
    sent = [(r.timestamp, r.arrived) for r in decode_readings(records, keep=("arrived",)).collect() if r.timestamp is not None]
    expected = []
    for a in alerts.alert_feed_dedup(spark, folder).collect():
        try:
            start = dt.datetime.strptime(a.window_start, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            continue
        if a.alert_time is not None:
            own = [t for t, arrived in sent if start <= t < start + 60_000 * MS and arrived <= a.alert_time]
            newest = max(own, default=None)
            expected.append((a.window_start, a.code, a.alert_time, len(own), newest, (a.alert_time - newest) // MS if own else None))
    assert any(e[3] for e in expected)
    assert_same_rows(alert_delay_audit(spark, folder).collect(), expected)


def test_records_in_any_order(spark, tmp_path):
    # Made-up records: an alert lands before its readings, one of which arrived too late to matter.
    at = lambda s: BASE + dt.timedelta(seconds=s)

    def land(table, *records):
        rows = [(None, json.dumps(value).encode(), table, 0, offset, arrived, 0) for offset, arrived, value in records]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    def audit():
        (row,) = alert_delay_audit(spark, str(tmp_path), str(tmp_path / "state")).collect()
        return row.n_readings, row.newest_reading, row.delay_ms

    reading = lambda s: {"sensor_id": 1, "timestamp": f"{at(s):%Y-%m-%d %H:%M:%S}", "temperature": 20}
    start = f"{at(15):%Y-%m-%dT%H:%M:%S}"
    land("alert_records", (1, at(80), {"window": {"start": start}, "code": "104", "timestamp": f"{at(79):%Y-%m-%dT%H:%M:%S}.250Z"}))
    land("reading_records", (1, at(500), reading(70)), (2, at(15), reading(14)))
    assert audit() == (0, None, None)
    land("reading_records", (3, at(75), reading(74)), (4, at(16), reading(15)), (5, at(76), reading(75)))
    assert audit() == (2, at(74), 5_250)
