"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is an independent formulation of one job over the plant tables,
registered as views under their names. The test suite runs them with DuckDB and
compares the jobs' results with theirs. Times are returned as zone-less UTC.
"""

from __future__ import annotations

# Reading records decoded by the rules of the readings decoder, spelled out per JSON type.
_DECODED = r"""
texts AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, key, value,
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS s
  FROM (SELECT *, try(decode(value)) AS v FROM reading_records)
), decoded AS (
  SELECT topic, "partition", "offset", broker_ts, key, value,
    CASE WHEN json_type(s, '$.sensor_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(s, '$.sensor_id') AS INTEGER) END AS sensor_id,
    CASE
      WHEN json_type(s, '$.timestamp') IN ('UBIGINT', 'BIGINT')
        THEN make_timestamp(CAST(json_extract_string(s, '$.timestamp') AS BIGINT) * 1000000)
      WHEN json_type(s, '$.timestamp') = 'VARCHAR'
           AND regexp_matches(json_extract_string(s, '$.timestamp'), '([+-]\d\d:?\d\d|Z)$')
        THEN timezone('UTC', TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ))
      WHEN json_type(s, '$.timestamp') = 'VARCHAR'
        THEN TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMP)
    END AS ts,
    CASE WHEN json_type(s, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(json_extract_string(s, '$.temperature') AS DOUBLE)
         WHEN json_type(s, '$.temperature') = 'VARCHAR' AND json_extract_string(s, '$.temperature') = 'NaN'
           THEN CAST('NaN' AS DOUBLE) END AS temperature,
    CASE WHEN json_type(s, '$.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(json_extract_string(s, '$.humidity') AS DOUBLE)
         WHEN json_type(s, '$.humidity') = 'VARCHAR' AND json_extract_string(s, '$.humidity') = 'NaN'
           THEN CAST('NaN' AS DOUBLE) END AS humidity
  FROM texts
)"""


def _mean(col: str) -> str:
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL "
        f"WHEN bool_or(isnan({col})) THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(sum(CASE WHEN NOT isnan({col}) THEN CAST({col} AS DECIMAL(18,2)) END) AS DOUBLE) "
        f"/ count({col}) END"
    )


def _windows(source: str, length_s: int = 60, slide_s: int = 30) -> str:
    """Window averages over a relation with columns ts, temperature, humidity."""
    spans = length_s // slide_s
    return f"""
pairs AS (
  SELECT (CAST(floor(epoch_us(ts) / {slide_s * 1_000_000}) AS BIGINT) - i) * {slide_s} AS start_s,
         temperature, humidity
  FROM {source}, range({spans}) AS hop(i)
  WHERE ts IS NOT NULL
), windows AS (
  SELECT make_timestamp(start_s * 1000000) AS window_start,
         make_timestamp((start_s + {length_s}) * 1000000) AS window_end,
         {_mean('temperature')} AS t_avg,
         {_mean('humidity')} AS h_avg
  FROM pairs GROUP BY start_s
)"""


_BAND = """
  coalesce(w.t_avg > r.temperature_min AND w.t_avg < r.temperature_max AND NOT isnan(w.t_avg), false)
  OR coalesce(w.h_avg > r.humidity_min AND w.h_avg < r.humidity_max AND NOT isnan(w.h_avg), false)"""

_ROUTE = """CASE TRY_CAST(code AS INTEGER)
    WHEN 101 THEN 'plant7.alerts-humidity' WHEN 102 THEN 'plant7.alerts-humidity'
    WHEN 103 THEN 'plant7.alerts-temperature' WHEN 104 THEN 'plant7.alerts-temperature' END"""

READINGS_DECODE_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset", sensor_id, ts AS "timestamp", temperature, humidity FROM decoded"""

READINGS_DECODE_REJECTS_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM decoded WHERE ts IS NULL"""

SLIDING_WINDOW_ASSIGN_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset",
       make_timestamp((CAST(floor(epoch_us(ts) / 30000000) AS BIGINT) - i) * 30000000) AS window_start,
       make_timestamp((CAST(floor(epoch_us(ts) / 30000000) AS BIGINT) - i + 2) * 30000000) AS window_end
FROM decoded, range(2) AS hop(i) WHERE ts IS NOT NULL"""

WINDOW_AVERAGES_SQL = f"""WITH {_DECODED}, {_windows('decoded')}
SELECT window_start, window_end, t_avg, h_avg FROM windows"""

WINDOW_AVERAGES_FIVE_MINUTE_SQL = f"""WITH {_DECODED}, {_windows('decoded', 300, 60)}
SELECT window_start, window_end, t_avg, h_avg FROM windows"""

TYPED_WINDOW_AVERAGES_SQL = f"""WITH archive AS (
  SELECT timezone('UTC', "timestamp") AS ts, temperature, humidity FROM sensor_readings
), {_windows('archive')}
SELECT window_start, window_end, t_avg, h_avg FROM windows"""

_KEPT = """
kept AS (
  SELECT topic, "partition", "offset" FROM decoded WHERE key IS NULL
  UNION ALL
  SELECT arg_min(topic, (broker_ts, "partition", "offset")), arg_min("partition", (broker_ts, "partition", "offset")),
         arg_min("offset", (broker_ts, "partition", "offset"))
  FROM decoded WHERE key IS NOT NULL GROUP BY key, value
)"""

READINGS_DEDUP_SQL = f"""WITH {_DECODED}, {_KEPT}
SELECT topic, "partition", "offset" FROM kept"""

WINDOW_AVERAGES_DEDUPLICATED_SQL = f"""WITH {_DECODED}, {_KEPT},
kept_readings AS (SELECT d.* FROM decoded d JOIN kept k USING (topic, "partition", "offset")),
{_windows('kept_readings')}
SELECT window_start, window_end, t_avg, h_avg FROM windows"""

SENSOR_READINGS_DEDUP_SQL = """SELECT sensor_id, timezone('UTC', "timestamp") AS "timestamp", temperature, humidity,
       count(*) AS copies
FROM sensor_readings GROUP BY ALL"""

RULES_UNUSED_BANDS_SQL = """SELECT id,
  CASE WHEN humidity_min = -999 AND humidity_max = -999 THEN NULL ELSE humidity_min END AS humidity_min,
  CASE WHEN humidity_min = -999 AND humidity_max = -999 THEN NULL ELSE humidity_max END AS humidity_max,
  CASE WHEN temperature_min = -999 AND temperature_max = -999 THEN NULL ELSE temperature_min END AS temperature_min,
  CASE WHEN temperature_min = -999 AND temperature_max = -999 THEN NULL ELSE temperature_max END AS temperature_max,
  code, message
FROM alert_rules"""

BAND_PREDICATE_SQL = f"""WITH {_DECODED}, {_windows('decoded')}
SELECT w.window_start, r.id AS rule_id, r.code, {_BAND} AS matches
FROM windows w CROSS JOIN alert_rules r"""

RULE_MATCH_SQL = f"""WITH {_DECODED}, {_windows('decoded')}
SELECT w.window_start, w.window_end, w.t_avg, w.h_avg, r.id AS rule_id, r.code, r.message
FROM windows w JOIN alert_rules r ON {_BAND}"""

# Routed alerts without the processing time, which no query can restate.
SENSOR_ALERT_BACKFILL_SQL = f"""WITH {_DECODED}, {_windows('decoded')}
SELECT * FROM (
  SELECT {_ROUTE} AS topic, w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message
  FROM windows w JOIN alert_rules r ON {_BAND}
) WHERE topic IS NOT NULL"""

SENSOR_ALERT_BACKFILL_DEDUPLICATED_SQL = f"""WITH {_DECODED}, {_KEPT},
kept_readings AS (SELECT d.* FROM decoded d JOIN kept k USING (topic, "partition", "offset")),
{_windows('kept_readings')}
SELECT * FROM (
  SELECT {_ROUTE} AS topic, w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message
  FROM windows w JOIN alert_rules r ON {_BAND}
) WHERE topic IS NOT NULL"""

TYPED_READINGS_ALERT_BACKFILL_SQL = f"""WITH archive AS (
  SELECT timezone('UTC', "timestamp") AS ts, temperature, humidity FROM sensor_readings
), {_windows('archive')}
SELECT * FROM (
  SELECT {_ROUTE} AS topic, w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message
  FROM windows w JOIN alert_rules r ON {_BAND}
) WHERE topic IS NOT NULL"""

_FEED = r"""
feed AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts,
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS s
  FROM (SELECT *, try(decode(value)) AS v FROM alert_records)
), alerts AS (
  SELECT topic, "partition", "offset", broker_ts,
    CASE WHEN json_type(s, '$.window.start') = 'VARCHAR' THEN json_extract_string(s, '$.window.start') END AS window_start,
    CASE WHEN json_type(s, '$.window.end') = 'VARCHAR' THEN json_extract_string(s, '$.window.end') END AS window_end,
    CASE WHEN json_type(s, '$.t_avg') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.t_avg') AS DOUBLE) END AS t_avg,
    CASE WHEN json_type(s, '$.h_avg') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.h_avg') AS DOUBLE) END AS h_avg,
    CASE WHEN json_type(s, '$.code') = 'VARCHAR' THEN json_extract_string(s, '$.code') END AS code,
    CASE WHEN json_type(s, '$.message') = 'VARCHAR' THEN json_extract_string(s, '$.message') END AS message,
    timezone('UTC', TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) AS alert_time
  FROM feed
), feed_dedup AS (
  SELECT window_start, code,
         arg_min(topic, (broker_ts, topic, "partition", "offset")) AS topic,
         arg_min(window_end, (broker_ts, topic, "partition", "offset")) AS window_end,
         arg_min(t_avg, (broker_ts, topic, "partition", "offset")) AS t_avg,
         arg_min(h_avg, (broker_ts, topic, "partition", "offset")) AS h_avg,
         arg_min(message, (broker_ts, topic, "partition", "offset")) AS message,
         arg_min(alert_time, (broker_ts, topic, "partition", "offset")) AS alert_time,
         count(*) AS copies
  FROM alerts WHERE window_start IS NOT NULL AND code IS NOT NULL GROUP BY window_start, code
)"""

ALERT_FEED_READ_SQL = f"""WITH {_FEED}
SELECT topic, "partition", "offset", window_start, window_end, t_avg, h_avg, code, message, alert_time FROM alerts"""

ALERT_FEED_DEDUP_SQL = f"""WITH {_FEED}
SELECT window_start, code, topic, window_end, t_avg, h_avg, message, alert_time, copies FROM feed_dedup"""

ALERT_FEED_MISROUTED_SQL = f"""WITH {_FEED}
SELECT topic, "partition", "offset", code, expected_topic FROM (
  SELECT topic, "partition", "offset", code, {_ROUTE} AS expected_topic FROM alerts WHERE code IS NOT NULL
) WHERE expected_topic IS NULL OR topic <> expected_topic"""

ALERT_FEED_RECONCILE_SQL = f"""WITH {_FEED}, {_DECODED}, {_windows('decoded')},
backfill AS (
  SELECT strftime(w.window_start, '%Y-%m-%dT%H:%M:%S') AS window_start, r.code,
         any_value(w.t_avg) AS t_avg, any_value(w.h_avg) AS h_avg
  FROM windows w JOIN alert_rules r ON {_BAND}
  WHERE TRY_CAST(r.code AS INTEGER) IN (101, 102, 103, 104)
  GROUP BY 1, 2
)
SELECT coalesce(f.window_start, b.window_start) AS window_start, coalesce(f.code, b.code) AS code,
       CASE WHEN f.code IS NOT NULL AND b.code IS NOT NULL THEN 'both'
            WHEN f.code IS NOT NULL THEN 'feed_only' ELSE 'backfill_only' END AS status,
       f.t_avg AS feed_t_avg, f.h_avg AS feed_h_avg, b.t_avg AS backfill_t_avg, b.h_avg AS backfill_h_avg
FROM feed_dedup f FULL OUTER JOIN backfill b ON f.window_start = b.window_start AND f.code = b.code"""

_EVENTS_WINDOWS = """
readings AS (
  SELECT ts, value AS temperature, TRY_CAST(json_extract_string(props, '$.k') AS DOUBLE) AS humidity
  FROM events WHERE ts IS NOT NULL
), windows AS (
  SELECT (epoch_us(ts) // 30000000 - i) * 30 AS start_s,
         CAST(sum(CAST(temperature AS DECIMAL(18,2))) AS DOUBLE) / count(temperature) AS t_avg,
         CAST(sum(CAST(humidity AS DECIMAL(18,2))) AS DOUBLE) / count(humidity) AS h_avg
  FROM readings, range(2) AS hop(i)
  GROUP BY 1
), rules(code, h_lo, h_hi, t_lo, t_hi) AS (
  VALUES ('101', 0, 40, -999, -999), ('102', 60, 100, -999, -999),
         ('103', -999, -999, -300, 30), ('104', -999, -999, 40, 300)
)"""

EVENTS_WINDOW_AVERAGES_SQL = f"""WITH {_EVENTS_WINDOWS}
SELECT start_s, t_avg, h_avg FROM windows"""

EVENTS_RULE_MATCH_SQL = f"""WITH {_EVENTS_WINDOWS}
SELECT start_s, t_avg, h_avg, code
FROM windows JOIN rules ON (t_avg > t_lo AND t_avg < t_hi) OR (h_avg > h_lo AND h_avg < h_hi)"""

EVENTS_STREAM_ALERTS_SQL = f"""WITH {_EVENTS_WINDOWS}
SELECT start_s, t_avg, h_avg, code
FROM windows JOIN rules ON (t_avg > t_lo AND t_avg < t_hi) OR (h_avg > h_lo AND h_avg < h_hi)
WHERE (start_s + 60) * 1000 <= (SELECT max(epoch_us(ts)) // 1000 - 10000 FROM events)"""

EVENTS_LATE_DATA_SQL = """WITH arrivals AS (
  SELECT ts,
         (day(ts) - 1) // 10 + CASE event_id % 10 WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS batch
  FROM events WHERE ts IS NOT NULL
), marks AS (
  SELECT batch + 2 AS batch, max(top_ms) OVER (ORDER BY tops.batch) - 10000 AS mark_ms
  FROM (SELECT batch, max(epoch_us(ts)) // 1000 AS top_ms FROM arrivals GROUP BY batch) AS tops
), pairs AS (
  SELECT batch, (epoch_us(ts) // 30000000 - i) * 30 AS start_s
  FROM arrivals, range(2) AS hop(i)
)
SELECT start_s, count(*) AS n
FROM pairs LEFT JOIN marks USING (batch)
WHERE (mark_ms IS NULL OR (start_s + 60) * 1000 > mark_ms)
  AND (start_s + 60) * 1000 <= (SELECT max(mark_ms) FROM marks)
GROUP BY 1"""


def _stream_windows(delay_ms: int) -> str:
    """Windows a watermarked stream emits when the records arrive one broker hour
    per micro-batch, followed by one empty batch.

    W(k) is the greatest reading time (ms) of batches 0..k minus the delay. A
    reading of batch n counts toward a window if n < 2 or the window ends after
    W(n-2); a window is emitted if it counted a reading and ends by the last W.
    """
    return f"""
hours AS (SELECT DISTINCT epoch_us(broker_ts) // 3600000000 AS hour FROM decoded),
numbered AS (SELECT hour, row_number() OVER (ORDER BY hour) - 1 AS batch FROM hours),
timed AS (
  SELECT d.ts, d.temperature, d.humidity, n.batch
  FROM decoded d JOIN numbered n ON epoch_us(d.broker_ts) // 3600000000 = n.hour
  WHERE d.ts IS NOT NULL
),
tops AS (
  SELECT n.batch, max(epoch_us(t.ts)) // 1000 AS top_ms
  FROM numbered n LEFT JOIN timed t USING (batch) GROUP BY n.batch
),
marks AS (SELECT batch, max(top_ms) OVER (ORDER BY batch) - {delay_ms} AS mark_ms FROM tops),
all_pairs AS (
  SELECT t.batch, (CAST(floor(epoch_us(t.ts) / 30000000) AS BIGINT) - i) * 30 AS start_s, t.temperature, t.humidity
  FROM timed t, range(2) AS hop(i)
),
counted AS (
  SELECT p.* FROM all_pairs p LEFT JOIN marks m ON m.batch = p.batch - 2
  WHERE p.batch < 2 OR m.mark_ms IS NULL OR (p.start_s + 60) * 1000 > m.mark_ms
),
emitted AS (
  SELECT start_s, make_timestamp(start_s * 1000000) AS window_start,
         make_timestamp((start_s + 60) * 1000000) AS window_end,
         {_mean('temperature')} AS t_avg, {_mean('humidity')} AS h_avg, count(*) AS n
  FROM counted GROUP BY start_s
  HAVING (start_s + 60) * 1000 <= (SELECT max(mark_ms) FROM marks)
)"""


STREAM_CLOSED_WINDOW_AVERAGES_SQL = f"""WITH {_DECODED}, {_stream_windows(10_000)}
SELECT window_start, window_end, t_avg, h_avg FROM emitted"""

STREAM_WINDOW_AVERAGES_LONG_DELAY_SQL = f"""WITH {_DECODED}, {_stream_windows(120_000)}
SELECT window_start, window_end, t_avg, h_avg FROM emitted"""

STREAM_LATE_DATA_COUNTS_SQL = f"""WITH {_DECODED}, {_stream_windows(10_000)},
totals AS (SELECT start_s, count(*) AS total FROM all_pairs GROUP BY start_s)
SELECT e.window_start, e.n, t.total - e.n AS n_dropped FROM emitted e JOIN totals t USING (start_s)"""

# Routed alerts of the emitted windows, without the processing time.
SENSOR_ALERT_STREAM_SQL = f"""WITH {_DECODED}, {_stream_windows(10_000)}
SELECT * FROM (
  SELECT {_ROUTE} AS topic, w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message
  FROM emitted w JOIN alert_rules r ON {_BAND}
) WHERE topic IS NOT NULL"""
