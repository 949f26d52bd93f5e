"""The streaming alert job and the streaming window averages.

One query reads the readings topic, closes sliding windows by an event-time
watermark, judges each closed window against the rules and writes every alert
once, routed to its topic by a ``topic`` column. Offsets, the watermark and the
open windows live in the checkpoint, so a restart carries on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorwatch.functions.means import DEFAULT_SCALE
from sensorwatch.operators import decode as dec
from sensorwatch.operators import dedup, sensors
from sensorwatch.operators import rules as rl
from sensorwatch.operators import windows as win
from sensorwatch.operators.alerts import encode_alerts, route_alerts, typed_alerts
from sensorwatch.plans.alerts import ALERT_OUTPUT
from sensorwatch.schemas import DEFAULT_ROUTES, READINGS_TOPIC, SLIDE_SECONDS, WATERMARK_DELAY, WINDOW_SECONDS
from sensorwatch.session import EVEN_READS, conf_override, use_utc, work_dir
from sensorwatch.sources import tables
from sensorwatch.sources.rules import load_rules
from sensorwatch.sources.topics import (
    BrokerConnection,
    kafka_sink,
    read_record_files,
    read_topics_stream,
    record_files_sink,
)
from sensorwatch.streaming.replay import BatchReplay, hour_of, run_batches

WINDOW_OUTPUT = ("window_start", "window_end", "t_avg", "h_avg")


def closed_window_alerts(
    readings: DataFrame,
    rules: DataFrame,
    routes: Mapping[int, str] = DEFAULT_ROUTES,
    delay: str = WATERMARK_DELAY,
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """Alert records (topic, key, value) for windows the watermark has closed."""
    windows = win.streaming_window_averages(readings, delay, length_seconds, slide_seconds, scale)
    return alerts_of_windows(windows, rules, routes)


def alerts_of_windows(windows: DataFrame, rules: DataFrame, routes: Mapping[int, str] = DEFAULT_ROUTES) -> DataFrame:
    """Alert records (topic, key, value) for windows that break rules."""
    return encode_alerts(route_alerts(rl.match_rules_inline(windows, rules), routes))


def alert_records_stream(records: DataFrame, rules: DataFrame, **kw) -> DataFrame:
    """Reading records in, alert records out: the whole job as one stream."""
    return closed_window_alerts(dec.readings_only(records), rules, **kw)


def deploy_broker_job(
    spark: SparkSession,
    connection: BrokerConnection,
    checkpoint: str,
    rules_path: str | None = None,
    topic: str = READINGS_TOPIC,
    max_records_per_batch: int = 100,
) -> StreamingQuery:
    """The deployed topic-to-topic job.

    Subscribes to the readings topic from the earliest offset, at most
    ``max_records_per_batch`` records per micro-batch, going on past lost offsets,
    and appends alerts to the alert topics named by their ``topic`` column. Rules
    are read once per start, from ``rules_path`` or the defaults.
    """
    use_utc(spark)
    records = read_topics_stream(
        spark, connection, topic, starting_offsets="earliest",
        max_offsets_per_trigger=max_records_per_batch, fail_on_data_loss=False,
    )
    return kafka_sink(alert_records_stream(records, load_rules(spark, rules_path)), connection, checkpoint).start()


# Replays of the archived readings topic, one micro-batch per hour of broker time.


def _hourly_replay(spark: SparkSession, folder: str, root: str, columns: tuple[str, ...] = ("value",)) -> BatchReplay:
    records = tables.reading_records(spark, folder)
    hours = records.select(*columns, hour_of(F.col("timestamp")).alias("hour"))
    return BatchReplay(spark, hours, F.col("hour"), root, drop=("hour",))


def _alert_sink(root: str) -> tuple[str, Callable[[DataFrame, DataFrame], DataStreamWriter]]:
    out, checkpoint = f"{root}/alerts", f"{root}/checkpoint"

    def build(records: DataFrame, rules: DataFrame) -> DataStreamWriter:
        return record_files_sink(alert_records_stream(records, rules), out, checkpoint)

    return out, build


def sensor_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming alert job over the readings topic, replayed hour by hour."""
    use_utc(spark)
    root = work_dir(spark, "alert-stream")
    replay = _hourly_replay(spark, folder, root)
    rules = tables.alert_rules(spark, folder).cache()
    out, build = _alert_sink(root)
    run_batches(replay, lambda src: build(src, rules), replay.batches())
    return typed_alerts(read_record_files(spark, out)).select(*ALERT_OUTPUT)


def sensor_alert_stream_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly alert stream in which every sent reading counts once, however often it arrives."""
    use_utc(spark)
    root = work_dir(spark, "alert-stream-dedup")
    replay = _hourly_replay(spark, folder, root, ("key", "value", "topic", "partition", "offset"))
    rules = tables.alert_rules(spark, folder).cache()
    out, checkpoint = f"{root}/alerts", f"{root}/checkpoint"

    def build(records: DataFrame) -> DataStreamWriter:
        windows = dedup.streaming_deduplicated_averages(records, WATERMARK_DELAY)
        return record_files_sink(alerts_of_windows(windows, rules), out, checkpoint)

    run_batches(replay, build, replay.batches())
    return typed_alerts(read_record_files(spark, out)).select(*ALERT_OUTPUT)


def sensor_silence_alarm_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alarm for each time a sensor misses a whole window, raised while the topic is read."""
    use_utc(spark)
    root = work_dir(spark, "silence-alarms")
    replay = _hourly_replay(spark, folder, root)
    out, checkpoint = f"{root}/alarms", f"{root}/checkpoint"

    def build(records: DataFrame) -> DataStreamWriter:
        alarms = sensors.silence_alarms(dec.readings_only(records), WATERMARK_DELAY)
        return alarms.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")

    run_batches(replay, build, replay.batches())
    return spark.read.schema(sensors.ALARM_DDL).parquet(out)


RESTART_AT = "2026-03-03 12:00:00"


def _split_hours(spark: SparkSession, hours: list[int], restart_at: str) -> tuple[list[int], list[int]]:
    cut = int(spark.sql(f"SELECT unix_seconds(TIMESTAMP'{restart_at}')").first()[0]) // 3600
    return [h for h in hours if h < cut], [h for h in hours if h >= cut]


def _two_runs(spark: SparkSession, folder: str, job: str, first_rules, second_rules, restart_at: str) -> DataFrame:
    root = work_dir(spark, job)
    replay = _hourly_replay(spark, folder, root)
    before, after = _split_hours(spark, replay.batches(), restart_at)
    out, build = _alert_sink(root)
    run_batches(replay, lambda src: build(src, first_rules), before)
    run_batches(replay, lambda src: build(src, second_rules), after)
    return typed_alerts(read_record_files(spark, out)).select(*ALERT_OUTPUT)


def sensor_alert_stream_resume(spark: SparkSession, folder: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Stop the alert stream and restart it on the same checkpoint; each alert once."""
    use_utc(spark)
    rules = tables.alert_rules(spark, folder).cache()
    return _two_runs(spark, folder, "alert-stream-resume", rules, rules, restart_at)


def sensor_alert_stream_rule_change(spark: SparkSession, folder: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Restart the alert stream with an edited rule table (rules 1-4, then all)."""
    use_utc(spark)
    all_rules = tables.alert_rules(spark, folder).cache()
    first = all_rules.where(F.col("id").between(1, 4)).cache()
    return _two_runs(spark, folder, "alert-stream-rule-change", first, all_rules, restart_at)


def _window_stream(spark: SparkSession, folder: str, job: str, delay: str, with_count: bool = False) -> DataFrame:
    root = work_dir(spark, job)
    replay = _hourly_replay(spark, folder, root)
    out, checkpoint = f"{root}/windows", f"{root}/checkpoint"

    def build(records: DataFrame) -> DataStreamWriter:
        windows = win.streaming_window_averages(dec.readings_only(records), delay, with_count=with_count)
        return (
            windows.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )

    run_batches(replay, build, replay.batches())
    return spark.read.parquet(out)


def stream_closed_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming window averages, each window emitted once when the watermark closes it."""
    use_utc(spark)
    return _window_stream(spark, folder, "closed-windows", WATERMARK_DELAY).select(*WINDOW_OUTPUT)


def stream_window_averages_long_delay(spark: SparkSession, folder: str, delay: str = "2 minutes") -> DataFrame:
    """Streaming window averages with a longer watermark delay (fewer late drops)."""
    use_utc(spark)
    return _window_stream(spark, folder, "closed-windows-long", delay).select(*WINDOW_OUTPUT)


def stream_late_data_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per emitted window: readings it counted (n) and readings dropped as late.

    The dropped count is every decoded reading with a time in the window, from a
    batch count over the archive, minus what the stream counted.
    """
    use_utc(spark)
    emitted = _window_stream(spark, folder, "late-counts", WATERMARK_DELAY, with_count=True)
    path = work_dir(spark, "window-totals")
    with conf_override(spark, EVEN_READS):
        win.window_averages(
            dec.readings_only(tables.reading_records(spark, folder)), with_count=True
        ).select("window_start", F.col("n").alias("_total")).write.parquet(path)
    totals = spark.read.parquet(path)
    return emitted.join(totals, "window_start", "left").select(
        "window_start", "n", (F.col("_total") - F.col("n")).alias("n_dropped")
    )


def late_reading_report(spark: SparkSession, folder: str, delay_seconds: int = 10) -> DataFrame:
    """Each reading that the hourly stream drops as late, with its record and the window that
    loses it.

    A reading is dropped from a window that ends at or before the watermark of two micro-batches
    earlier, so the stream's decisions follow from the newest reading of each hour.
    """
    use_utc(spark)
    record = ("topic", "partition", "offset")
    records = tables.reading_records(spark, folder).select(*record, "value", hour_of(F.col("timestamp")).alias("hour"))
    readings = dec.decode_readings(records, keep=(*record, "hour"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -2)
    newest = F.unix_millis(F.max("newest").over(earlier))
    marks = (
        readings.groupBy("hour")
        .agg(F.max("timestamp").alias("newest"))
        .select("hour", (newest * 1000 - delay_seconds * 1_000_000).alias("mark_us"))
    )
    # One row per hour, under 9,000 a year, so one task can order them and every task hold them.
    assigned = win.assign_windows(
        readings.join(F.broadcast(marks), "hour"), keep=(*record, "sensor_id", "timestamp", "mark_us")
    )
    return assigned.where(F.unix_micros("window_end") <= F.col("mark_us")).select(
        *record, "window_start", "window_end", "sensor_id", "timestamp"
    )
