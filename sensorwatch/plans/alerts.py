"""Batch alert jobs (backfills) and audits of the published alert feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.means import DEFAULT_SCALE
from sensorwatch.operators import audit
from sensorwatch.operators import decode as dec
from sensorwatch.operators import dedup
from sensorwatch.operators import rules as rl
from sensorwatch.operators import sensors
from sensorwatch.operators import windows as win
from sensorwatch.operators.alerts import decode_alerts, encode_alerts, route_alerts, typed_alerts
from sensorwatch.operators.versions import with_version_at
from sensorwatch.schemas import DEFAULT_ROUTES, SLIDE_SECONDS, WINDOW_SECONDS
from sensorwatch.session import use_utc, work_dir
from sensorwatch.sources import tables
from sensorwatch.sources.rule_sheets import load_sheets, validate_sheets
from sensorwatch.sources.rules import default_rules
from sensorwatch.sources.topics import read_record_files, write_record_files

ALERT_OUTPUT = ("topic", "window_start", "window_end", "t_avg", "h_avg", "code", "message", "alert_time")


def alerts_from_readings(
    readings: DataFrame,
    rules: DataFrame,
    routes: Mapping[int, str] = DEFAULT_ROUTES,
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """Readings -> window averages -> rule matches -> routed alert rows."""
    windows = win.window_averages(readings, length_seconds, slide_seconds, scale)
    return route_alerts(rl.match_rules(windows, rules), routes)


def publish_alerts(
    spark: SparkSession, alerts: DataFrame, out: str, alert_time: Column | None = None, headers: tuple[str, ...] = ()
) -> DataFrame:
    """Write alerts as JSON records, one folder per topic, and return them typed.

    The returned rows are read back from what was written, so the alert time is
    the one on the records and the work is not repeated when they are collected.
    ``headers`` are columns of the alerts that travel beside the JSON value.
    """
    write_record_files(encode_alerts(alerts, alert_time, headers), out, headers)
    kinds = ", ".join(f"{c} {alerts.schema[c].dataType.simpleString()}" for c in headers)
    *fields, alert_time = ALERT_OUTPUT
    return typed_alerts(read_record_files(spark, out, kinds), headers).select(*fields, *headers, alert_time)


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return tables.alert_rules(spark, folder).cache()


def sensor_alert_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch alerts from every reading record, written to a folder per topic."""
    use_utc(spark)
    readings = dec.readings_only(tables.reading_records(spark, folder))
    alerts = alerts_from_readings(readings, _rules(spark, folder))
    return publish_alerts(spark, alerts, out or work_dir(spark, "alert-backfill"))


def sensor_alert_backfill_deduplicated(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch alerts after removing redelivered reading records."""
    use_utc(spark)
    readings = dedup.deduplicated_readings(tables.reading_records(spark, folder))
    alerts = alerts_from_readings(readings, _rules(spark, folder))
    return publish_alerts(spark, alerts, out or work_dir(spark, "alert-backfill-dedup"))


def sensor_alert_backfill_rules_in_force(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch alerts by the rule sheet that was in force when each window ended.

    Before the first accepted sheet the built-in rules apply, with a null sheet_id.
    """
    use_utc(spark)
    windows = win.window_averages(dec.readings_only(tables.reading_records(spark, folder))).cache()
    sheets = tables.rule_sheets(spark, folder)
    accepted = validate_sheets(sheets).where("accepted")
    judged = with_version_at(windows, "window_end", accepted, "uploaded_at", "sheet_id")
    rules = load_sheets(sheets).unionByName(default_rules(spark), allowMissingColumns=True).cache()
    alerts = route_alerts(rl.match_rules_in_force(judged, rules, "sheet_id"), keys=("sheet_id",))
    return publish_alerts(spark, alerts, out or work_dir(spark, "alert-backfill-in-force"), headers=("sheet_id",))


def typed_readings_alert_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch alerts from the typed reading archive."""
    use_utc(spark)
    alerts = alerts_from_readings(tables.sensor_readings(spark, folder), _rules(spark, folder))
    return publish_alerts(spark, alerts, out or work_dir(spark, "typed-alert-backfill"))


FIXED_CLOCK = "2026-03-05 00:00:00"


def alerts_encode(spark: SparkSession, folder: str, clock: str = FIXED_CLOCK) -> DataFrame:
    """The backfill's alerts as topic records, stamped by a fixed clock."""
    use_utc(spark)
    readings = dec.readings_only(tables.reading_records(spark, folder))
    alerts = alerts_from_readings(readings, _rules(spark, folder))
    return encode_alerts(alerts, F.lit(clock).cast("timestamp"))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.alert_records(spark, folder)


def alert_feed_read(spark: SparkSession, folder: str) -> DataFrame:
    """Both alert topics as one feed, every alert decoded, with its topic."""
    use_utc(spark)
    return decode_alerts(_feed(spark, folder))


def alert_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alert identity (window start, code), counting the copies."""
    use_utc(spark)
    decoded = decode_alerts(_feed(spark, folder), keep=("topic", "partition", "offset", "timestamp"))
    return audit.dedup_alert_feed(decoded)


def alert_feed_misrouted(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records on the wrong topic for their code, or with an unrouted code."""
    use_utc(spark)
    return audit.misrouted_alerts(decode_alerts(_feed(spark, folder)))


def alert_feed_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Which alerts the feed and a backfill of the readings both hold, or only one."""
    use_utc(spark)
    feed = audit.dedup_alert_feed(
        decode_alerts(_feed(spark, folder), keep=("topic", "partition", "offset", "timestamp"))
    )
    readings = dec.readings_only(tables.reading_records(spark, folder))
    backfill = alerts_from_readings(readings, _rules(spark, folder))
    return audit.reconcile(feed, backfill)


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The alert feed merged into incidents: one row per code and unbroken stretch of alerts."""
    use_utc(spark)
    decoded = decode_alerts(_feed(spark, folder), keep=("topic", "partition", "offset", "timestamp"))
    return audit.merge_incidents(audit.dedup_alert_feed(decoded))


def alert_decisive_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill's alerts traced to the sensors without which they would not have been raised."""
    use_utc(spark)
    return sensors.decisive_sensors(dec.readings_only(tables.reading_records(spark, folder)), _rules(spark, folder))


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many alerts and incidents each candidate threshold would have raised on past readings."""
    use_utc(spark)
    return audit.sweep_thresholds(win.window_averages(dec.readings_only(tables.reading_records(spark, folder))))
