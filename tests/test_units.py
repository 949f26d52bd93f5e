"""Small made-up inputs for the wire formats, rule handling and transports."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from sensorwatch.operators.alerts import decode_alerts, encode_alerts
from sensorwatch.operators.decode import decode_readings, readings_only
from sensorwatch.operators.publish import reading_records_out
from sensorwatch.operators.rules import match_rules, normalise_unused_bands
from sensorwatch.operators.windows import window_averages
from sensorwatch.plans.alerts import alerts_from_readings
from sensorwatch.jobs import _NAMES, all_jobs
from sensorwatch.operators.dedup import deduplicated_readings, first_deliveries
from sensorwatch.schemas import READING_SCHEMA, RECORD_SCHEMA, RULE_SCHEMA
from sensorwatch.sources.rule_sheets import load_sheets, validate_sheets
from sensorwatch.sources.rules import DEFAULT_RULES, load_rules
from sensorwatch.sources.topics import BrokerConnection, source_options

START = dt.datetime(2024, 1, 1)

# Made-up readings: (sensor, second, temperature, humidity).
GOLDEN = [
    (1001, 5, 26.0, 20.0), (1002, 29, 28.0, 30.0), (1001, 30, 45.0, 85.0), (1002, 60, 41.0, 75.0),
    (1001, 130, 30.0, 40.0), (1001, 190, 40.0, 60.0), (1002, 250, 44.0, None), (1001, 310, 25.0, 50.0),
]


def golden(spark):
    rows = [(s, START + dt.timedelta(seconds=sec), t, h) for s, sec, t, h in GOLDEN]
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_golden_windows_and_batch_alerts(spark):
    rules = spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA)
    got = alerts_from_readings(golden(spark), rules).collect()
    by_start = {}
    for r in got:
        by_start.setdefault(int((r.window_start - START).total_seconds()), set()).add(r.code)
    assert by_start == {-30: {"101", "103"}, 30: {"102", "104"}, 60: {"102", "104"},
                        210: {"104"}, 240: {"104"}, 270: {"103"}, 300: {"103"}}
    assert len(got) == 10
    means = {int((r.window_start - START).total_seconds()): (r.t_avg, r.h_avg)
             for r in window_averages(golden(spark)).collect()}
    assert means[-30] == (27.0, 25.0) and means[0] == (33.0, 45.0) and means[240] == (44.0, None)


def test_edge_rules(spark):
    rules = [
        (5, 70.0, 90.0, 42.0, 50.0, "105", "x"), (6, -999.0, -999.0, -999.0, 28.0, "103", "x"),
        (7, -999.0, -999.0, 42.0, -999.0, "104", "x"), (8, None, None, 42.0, 300.0, "101", "x"),
        (9, 0.0, 100.0, -999.0, -999.0, "A1", "x"),
    ]
    rule_df = spark.createDataFrame(rules, RULE_SCHEMA)
    matched = match_rules(window_averages(golden(spark)), rule_df).collect()
    starts = {}
    for r in matched:
        starts.setdefault(r.rule_id, set()).add(int((r.window_start - START).total_seconds()))
    assert starts[5] == {30, 60, 210, 240}
    assert starts[6] == {-30, 270, 300}
    assert 7 not in starts
    assert starts[8] == {30, 210, 240}
    routed = alerts_from_readings(golden(spark), rule_df).collect()
    assert {r.code for r in routed} == {"103", "101"}
    normal = normalise_unused_bands(rule_df).collect()
    assert normal[1].humidity_min is None and normal[1].temperature_min == -999.0


def test_payload_cases(spark):
    # made-up values, one change each from a valid reading
    cases = {
        "extra": '{"sensor_id": 1, "timestamp": "2024-01-01 00:00:05", "temperature": 1, "humidity": 2, "x": 3}',
        "offset": '{"sensor_id": 1, "timestamp": "2024-01-01T02:00:05+02:00"}',
        "unix": '{"sensor_id": 1, "timestamp": 1704067205}',
        "fraction": '{"sensor_id": 1, "timestamp": 1704067205.5, "temperature": 3}',
        "text_time": '{"sensor_id": 1, "timestamp": "soon", "temperature": 3}',
        "text_number": '{"sensor_id": 1, "timestamp": 1704067205, "temperature": "25"}',
        "nan": '{"sensor_id": 1, "timestamp": 1704067205, "temperature": "NaN"}',
        "text_id": '{"sensor_id": "z", "timestamp": 1704067205}',
        "capital": '{"sensor_id": 1, "timestamp": 1704067205, "Temperature": 9}',
        "pretty": '{\n  "sensor_id": 1,\n  "timestamp": 1704067205,\n  "humidity": 7\n}',
        "inf_text": '{"sensor_id": 1, "timestamp": 1704067205, "temperature": "Infinity", "humidity": "-INF"}',
        "inf_number": '{"sensor_id": 1, "timestamp": 1704067205, "temperature": 1e999}',
        "time_of_day": '{"sensor_id": 1, "timestamp": "10:15:42"}',
        "t_time_of_day": '{"sensor_id": 1, "timestamp": "T10:15:42"}',
        "date": '{"sensor_id": 1, "timestamp": "2024-01-01"}',
        "text_unix": '{"sensor_id": 1, "timestamp": "1704067205"}',
        "huge_unix": '{"sensor_id": 1, "timestamp": 9223372036854775807}',
        "nested": '{"sensor_id": 1, "state": {"timestamp": "2024-01-01 00:00:00"}, "timestamp": "10:00:00"}',
        "true": '{"sensor_id": true, "timestamp": true, "temperature": true}',
        "two_objects": '{"sensor_id": 1, "timestamp": 1704067205}{"sensor_id": 2, "timestamp": 1704067205}',
        "listed_objects": '{"sensor_id": 1, "timestamp": 1704067205}, {"sensor_id": 2}',
        "text_after": '{"sensor_id": 1, "timestamp": 1704067205} x}',
        "bare_nan": '{"sensor_id": 1, "timestamp": 1704067205, "temperature": NaN}',
        "junk": "not json",
        "empty": "",
        "null": None,
    }
    df = spark.createDataFrame([(k, v.encode() if v is not None else None) for k, v in cases.items()],
                               "case STRING, value BINARY")
    got = {r.case: r for r in decode_readings(df, keep=("case",)).collect()}
    five = START + dt.timedelta(seconds=5)
    assert got["extra"].timestamp == five and got["extra"].humidity == 2.0
    assert got["offset"].timestamp == five and got["unix"].timestamp == five
    assert got["fraction"].timestamp is None and got["fraction"].temperature == 3.0
    assert got["text_time"].timestamp is None
    assert got["text_number"].temperature is None and got["text_number"].timestamp == five
    assert got["nan"].temperature != got["nan"].temperature
    assert got["text_id"].sensor_id is None and got["text_id"].timestamp == five
    assert got["capital"].temperature is None
    assert got["pretty"].humidity == 7.0
    assert got["inf_text"].temperature is None and got["inf_text"].humidity is None
    assert got["inf_number"].temperature == float("inf")
    for case in ("time_of_day", "t_time_of_day", "date", "text_unix", "huge_unix", "nested"):
        assert got[case].timestamp is None and got[case].sensor_id == 1
    for case in ("true", "two_objects", "listed_objects", "text_after", "bare_nan", "junk", "empty", "null"):
        assert all(getattr(got[case], f) is None for f in ("sensor_id", "timestamp", "temperature", "humidity"))


def test_mistyped_alert_fields_are_null_on_their_own(spark):
    # made-up alerts, each field in turn of the wrong type
    values = [
        '{"window": {"start": 1772446542, "end": true}, "t_avg": 1.5, "code": "101", "message": "m"}',
        '{"window": {"start": "2026-03-02T10:15:30", "end": "x"}, "t_avg": "1.5", "code": 101, "message": 5}',
        '{"window": "2026-03-02T10:15:30", "h_avg": "NaN", "code": "A1", "timestamp": "10:15:42"}',
        '{"code": "101", "timestamp": "2026-03-02T10:16:47.120Z"}{"code": "102"}',
    ]
    df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i INT, value BINARY")
    a, b, c, d = sorted(decode_alerts(df, keep=("i",)).drop("h_avg").collect())
    assert tuple(a)[1:] == (None, None, 1.5, "101", "m", None)
    assert tuple(b)[1:] == ("2026-03-02T10:15:30", "x", None, None, None, None)
    assert tuple(c)[1:] == (None, None, None, "A1", None, None)
    assert set(tuple(d)[1:]) == {None}


def test_alert_json_shape_and_round_trip(spark):
    rules = spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA)
    alerts = alerts_from_readings(golden(spark), rules)
    records = encode_alerts(alerts, F.lit("2024-01-01 00:10:00").cast("timestamp")).collect()
    texts = {r.value for r in records}
    assert ('{"window":{"start":"2023-12-31T23:59:30","end":"2024-01-01T00:00:30"},"t_avg":27.0,"h_avg":25.0,'
            '"code":"101","message":"It\'s too dry","timestamp":"2024-01-01T00:10:00.000Z"}') in texts
    assert ('{"window":{"start":"2024-01-01T00:03:30","end":"2024-01-01T00:04:30"},"t_avg":44.0,'
            '"code":"104","message":"It\'s too hot","timestamp":"2024-01-01T00:10:00.000Z"}') in texts
    assert all(list(json.loads(t)) == ["window", "t_avg", "h_avg", "code", "message", "timestamp"]
               for t in texts if '"h_avg"' in t)
    as_records = spark.createDataFrame([(r.topic, 0, i, r.value.encode()) for i, r in enumerate(records)],
                                       "topic STRING, partition INT, offset BIGINT, value BINARY")
    back = decode_alerts(as_records).collect()
    assert len(back) == len(records) and all(b.alert_time == START + dt.timedelta(minutes=10) for b in back)


def test_publish_round_trip(spark):
    rows = [(7, START + dt.timedelta(seconds=5, microseconds=123456), float("nan"), None),
            (8, None, 21.5, 40.0)]
    archive = spark.createDataFrame(rows, READING_SCHEMA)
    out = reading_records_out(archive).select("topic", "key", F.col("value").cast("binary").alias("value"))
    back = readings_only(out).collect()
    assert back[0].timestamp == START + dt.timedelta(seconds=5) and back[0].temperature != back[0].temperature
    assert back[1].timestamp is None and back[1].temperature == 21.5 and back[1].sensor_id == 8
    keys = [r.key for r in out.collect()]
    assert len(set(keys)) == 2 and all(len(k) == 36 and k == k.lower() for k in keys)


def test_rule_sheets(spark):
    # made-up rule sheets exercising quoting, CRLF, header variants and bad fields
    sheets = [
        (1, "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\r\n"
            '1,0,35,-999,-999,101,"Dry, open"\r\n2,65,100,-999,-999,102,"Damp ""zone"""\r\n'),
        (2, "id,temperature_min,temperature_max,humidity_min,humidity_max,code,message\n1,-999,-999,0,35,101,x\n"),
        (3, "ID,Humidity_Min,Humidity_Max,Temperature_Min,Temperature_Max,Code,Message\n1,0,forty,-999,-999,101\n\n\n"),
        (4, "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n"),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 1, i), f"v{i}.csv", c) for i, c in sheets],
                               "sheet_id BIGINT, uploaded_at TIMESTAMP, file_name STRING, content STRING")
    report = {r.sheet_id: (r.accepted, r.n_rules) for r in validate_sheets(df).collect()}
    assert report == {1: (True, 2), 2: (False, 0), 3: (True, 1), 4: (True, 0)}
    rules = {(r.sheet_id, r.id): r for r in load_sheets(df).collect()}
    assert set(rules) == {(1, 1), (1, 2), (3, 1)}
    assert rules[(1, 1)].message == "Dry, open" and rules[(1, 2)].message == 'Damp "zone"'
    assert rules[(3, 1)].humidity_max is None and rules[(3, 1)].message is None


def test_broker_options():
    # a made-up connection; no broker is contacted
    conn = BrokerConnection("broker:9092", "SASL_SSL", "PLAIN", "user", 'p"w')
    opts = source_options(conn, "plant7.sensor-readings")
    assert opts["subscribe"] == "plant7.sensor-readings"
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "100"
    assert opts["failOnDataLoss"] == "false"
    assert 'password="p\\"w"' in opts["kafka.sasl.jaas.config"]


def test_rule_file_is_read_with_its_header_checked(spark, tmp_path):
    good = tmp_path / "rules.csv"
    good.write_text(
        "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n"
        '1,0,40,-999,-999,101,"Dry, very ""dry"""\n4,-999,-999,40,300,104,It\'s too hot\n'
    )
    rows = {r.id: r for r in load_rules(spark, str(good)).collect()}
    assert rows[1].message == 'Dry, very "dry"' and rows[4].temperature_min == 40.0
    swapped = tmp_path / "swapped.csv"
    swapped.write_text(
        "id,temperature_min,temperature_max,humidity_min,humidity_max,code,message\n1,-999,-999,0,40,101,x\n"
    )
    with pytest.raises(Exception):
        load_rules(spark, str(swapped)).collect()
    assert [r.code for r in load_rules(spark).collect()] == ["101", "102", "103", "104"]


def test_every_job_is_runnable_by_name():
    jobs = all_jobs()
    assert set(jobs) == set(_NAMES) and all(callable(j) for j in jobs.values())


def test_first_delivery_wins_in_a_hot_copy_group(spark):
    t0 = dt.datetime(2026, 3, 2)
    # made-up records: one payload redelivered 300 times under one key (a third of the rows),
    # 600 distinct records, key-less records with equal payloads, and one payload under two keys
    hot = json.dumps({"sensor_id": 1, "timestamp": "2026-03-02 00:00:01", "temperature": 20.5}).encode()
    rows = [(b"hot", hot, "t", 1 + i % 3, 1000 + i, t0 + dt.timedelta(seconds=5 - i % 5), 0) for i in range(300)]
    for i in range(600):
        v = json.dumps({"sensor_id": 2, "timestamp": f"2026-03-02 00:0{i % 10}:00", "temperature": i}).encode()
        rows.append((b"k%d" % i, v, "t", 0, i, t0, 0))
    rows += [(None, hot, "t", 0, 5000 + i, t0, 0) for i in range(3)]
    rows += [(b"a", b"same", "t", 0, 6000, t0, 0), (b"b", b"same", "t", 0, 6001, t0, 0)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    kept = {(r.partition, r.offset) for r in first_deliveries(records).collect()}
    hot_kept = {k for k in kept if 1000 <= k[1] < 1300}
    # earliest broker time is t0+1s (i % 5 == 4); of those the smallest partition, then offset
    assert hot_kept == {(1, 1009)}
    assert len(kept) == 1 + 600 + 3 + 2
    readings = deduplicated_readings(records).collect()
    assert len(readings) == len(kept)
    assert sum(1 for r in readings if r.temperature == 20.5) == 4


def test_readings_are_decoded_with_each_field_looked_at_once(spark):
    # Made-up records: every form of a zone, and none.
    zones = {"": 0, "Z": 0, "+02": -2, "-02": 2, "+0200": -2, "-02:00": 2, "Z\n": 0}
    texts = [f"2026-03-02 10:00{seconds}{zone}" for seconds in (":07", ":07.5") for zone in zones]
    values = [(i, json.dumps({"timestamp": text}).encode()) for i, text in enumerate(texts)]
    readings = decode_readings(spark.createDataFrame(values, "offset long, value binary"), keep=("offset",))
    expected = [36_000_000 + ms + 3_600_000 * h for ms in (7_000, 7_500) for h in zones.values()]
    found = readings.orderBy("offset").select(F.unix_millis("timestamp") % 86_400_000).collect()
    assert [r[0] for r in found] == expected
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("schemaOfVariant") == 3
