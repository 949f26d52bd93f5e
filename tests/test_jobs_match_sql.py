"""Every batch job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from sensorwatch.plans import alerts, readings, rules
from sensorwatch.plans import reference_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import duck, table_folder

CASES = [
    (readings.readings_decode, sql.READINGS_DECODE_SQL, None),
    (readings.readings_decode_rejects, sql.READINGS_DECODE_REJECTS_SQL, None),
    (readings.sliding_window_assign, sql.SLIDING_WINDOW_ASSIGN_SQL, None),
    (readings.window_averages, sql.WINDOW_AVERAGES_SQL, None),
    (readings.window_averages_five_minute, sql.WINDOW_AVERAGES_FIVE_MINUTE_SQL, None),
    (readings.typed_window_averages, sql.TYPED_WINDOW_AVERAGES_SQL, None),
    (readings.readings_dedup, sql.READINGS_DEDUP_SQL, None),
    (readings.window_averages_deduplicated, sql.WINDOW_AVERAGES_DEDUPLICATED_SQL, None),
    (readings.sensor_readings_dedup, sql.SENSOR_READINGS_DEDUP_SQL, None),
    (readings.events_window_averages, sql.EVENTS_WINDOW_AVERAGES_SQL, None),
    (rules.rules_unused_bands, sql.RULES_UNUSED_BANDS_SQL, None),
    (rules.band_predicate, sql.BAND_PREDICATE_SQL, None),
    (rules.rule_match, sql.RULE_MATCH_SQL, None),
    (rules.events_rule_match, sql.EVENTS_RULE_MATCH_SQL, None),
    (alerts.sensor_alert_backfill, sql.SENSOR_ALERT_BACKFILL_SQL, "alert_time"),
    (alerts.sensor_alert_backfill_deduplicated, sql.SENSOR_ALERT_BACKFILL_DEDUPLICATED_SQL, "alert_time"),
    (alerts.typed_readings_alert_backfill, sql.TYPED_READINGS_ALERT_BACKFILL_SQL, "alert_time"),
    (alerts.alert_feed_read, sql.ALERT_FEED_READ_SQL, None),
    (alerts.alert_feed_dedup, sql.ALERT_FEED_DEDUP_SQL, None),
    (alerts.alert_feed_misrouted, sql.ALERT_FEED_MISROUTED_SQL, None),
    (alerts.alert_feed_reconcile, sql.ALERT_FEED_RECONCILE_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query,skip", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, query, skip):
    folder = table_folder(scale)
    df = job(spark, folder)
    if skip:
        df = df.drop(skip)
    expected = duck(folder).sql(query).fetchall()
    assert_same_rows(df.collect(), expected)
