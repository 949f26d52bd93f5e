"""The runnable jobs by name, each a function of (spark, folder) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.plans import alerts, readings, rules
from sensorwatch.streaming import alerts as stream_alerts
from sensorwatch.streaming import tables as stream_tables

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (readings, rules, alerts, stream_alerts, stream_tables)
_NAMES = (
    "readings_decode", "readings_decode_rejects", "sliding_window_assign", "window_averages",
    "window_averages_five_minute", "typed_window_averages", "readings_dedup", "window_averages_deduplicated",
    "sensor_readings_dedup", "readings_publish", "events_window_averages", "rules_unused_bands",
    "band_predicate", "rule_match", "rules_load", "rule_sheet_validation", "alerts_per_rule_sheet",
    "events_rule_match", "sensor_alert_backfill", "sensor_alert_backfill_deduplicated",
    "typed_readings_alert_backfill", "alerts_encode", "alert_feed_read", "alert_feed_dedup",
    "alert_feed_misrouted", "alert_feed_reconcile", "alert_incidents", "alert_decisive_sensors",
    "sensor_window_averages", "sensor_clock_skew", "sensor_silences", "readings_archive", "late_reading_report",
    "sensor_alert_stream", "sensor_alert_stream_resume",
    "sensor_alert_stream_rule_change", "stream_closed_window_averages", "stream_window_averages_long_delay",
    "stream_late_data_counts", "typed_readings_alert_stream", "events_stream_alerts", "events_late_data",
    "readings_publish_stream", "alert_feed_stream_read", "sensor_alert_backfill_rules_in_force",
    "sensor_alert_stream_deduplicated", "sensor_silence_alarm_stream", "customer_rule_digest",
    "flooding_sensors", "sensor_glitches", "sensor_activity_sessions", "sensor_drift", "sensor_period_quantiles",
    "alert_threshold_sweep", "alert_delay_audit",
)


def all_jobs() -> dict[str, Job]:
    found = {}
    for name in _NAMES:
        for module in _MODULES:
            if hasattr(module, name):
                found[name] = getattr(module, name)
                break
    return found
