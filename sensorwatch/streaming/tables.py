"""Streams over whole tables read as file streams: the typed archive and the
events table as one micro-batch, the events table in late-mixed batches, the
continuous publisher of readings and the continuous alert listener."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorwatch.operators import windows as win
from sensorwatch.operators.alerts import decode_alerts, typed_alerts
from sensorwatch.operators.audit import alert_delays, dedup_alert_feed
from sensorwatch.operators.decode import decode_readings
from sensorwatch.operators.publish import reading_records_out
from sensorwatch.plans.alerts import ALERT_OUTPUT
from sensorwatch.plans.readings import events_as_readings
from sensorwatch.schemas import ARCHIVE_SCHEMA, RECORD_SCHEMA, WATERMARK_DELAY
from sensorwatch.session import HadoopFs, conf_override, use_utc, work_dir
from sensorwatch.sources import tables
from sensorwatch.sources.tables import table_path
from sensorwatch.sources.rules import default_rules
from sensorwatch.sources.topics import read_record_files, record_files_sink
from sensorwatch.streaming.alerts import closed_window_alerts
from sensorwatch.streaming.replay import STATE_PARTITIONS, BatchReplay, run_batches

EVENTS_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A table of the folder read as a file stream, be it one file or a folder of part files.

    The source watches a pattern that matches the table's own path alone, which, unlike the path
    itself, may name a file; parts that are added to the table later are read as they land.
    """
    return spark.readStream.schema(schema).parquet(f"{table_path(folder, name)[:-1]}[t]")


def run_available(writer: DataStreamWriter, spark: SparkSession, state_partitions: int = STATE_PARTITIONS) -> None:
    """Process everything available now, then one closing batch, and stop."""
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        "spark.sql.shuffle.partitions": str(state_partitions),
    }
    with conf_override(spark, settings):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def typed_readings_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts over the typed archive read as a file stream; only closed windows."""
    use_utc(spark)
    root = work_dir(spark, "typed-alert-stream")
    out, checkpoint = f"{root}/alerts", f"{root}/checkpoint"
    rules = tables.alert_rules(spark, folder).cache()
    stream = table_stream(spark, folder, "sensor_readings", ARCHIVE_SCHEMA)
    run_available(record_files_sink(closed_window_alerts(stream, rules), out, checkpoint), spark)
    return typed_alerts(read_record_files(spark, out)).select(*ALERT_OUTPUT)


def events_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The events table as a file stream; built-in rules; only closed windows."""
    use_utc(spark)
    root = work_dir(spark, "events-stream")
    out, checkpoint = f"{root}/alerts", f"{root}/checkpoint"
    readings = events_as_readings(table_stream(spark, folder, "events", EVENTS_SCHEMA))
    records = closed_window_alerts(readings, default_rules(spark).cache(), routes=_all_default_codes())
    run_available(record_files_sink(records, out, checkpoint), spark)
    alerts = typed_alerts(read_record_files(spark, out))
    return alerts.select(F.unix_seconds("window_start").alias("start_s"), "t_avg", "h_avg", "code")


def _all_default_codes() -> dict[int, str]:
    """Route every built-in code to a topic of its own, so none is dropped."""
    return {code: f"alerts-{code}" for code in (101, 102, 103, 104)}


def events_late_batch(events: DataFrame) -> F.Column:
    """Arrival batch of an event: a tenth of days per batch, some one or two late."""
    base = F.floor((F.dayofmonth("ts") - 1) / 10).cast("int")
    late = F.when(F.col("event_id") % 10 == 0, 2).when(F.col("event_id") % 10 == 1, 1).otherwise(0)
    return base + late


def events_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Readings each emitted window keeps when events arrive in late-mixed batches.

    One input file per batch, read one file per micro-batch, then a closing batch.
    """
    use_utc(spark)
    root = work_dir(spark, "events-late")
    events = tables.read_table(spark, folder, "events")
    replay = BatchReplay(spark, events, events_late_batch(events), root, one_file_per_batch=True)
    out, checkpoint = f"{root}/windows", f"{root}/checkpoint"

    def build(stream: DataFrame) -> DataStreamWriter:
        windows = win.streaming_window_averages(events_as_readings(stream), WATERMARK_DELAY, with_count=True)
        return (
            windows.select(F.unix_seconds("window_start").alias("start_s"), "n")
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )

    run_batches(replay, build, replay.batches())
    return spark.read.parquet(out)


def readings_publish_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Publish the typed archive continuously: new archive files as they land.

    ``state`` holds the published records and the checkpoint; a later run with the same folder
    publishes only what has been added since. By default each run starts anew.
    """
    use_utc(spark)
    root = state or work_dir(spark, "publish-stream")
    out, checkpoint = f"{root}/records", f"{root}/checkpoint"
    stream = table_stream(spark, folder, "sensor_readings", ARCHIVE_SCHEMA)
    run_available(record_files_sink(reading_records_out(stream), out, checkpoint), spark)
    return read_record_files(spark, out).select("topic", "key", "value")


def alert_feed_stream_read(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The alert listener as a continuous job over both alert topics.

    ``state`` holds the decoded alerts and the checkpoint; a later run with the same folder adds
    only new alerts. By default each run starts anew.
    """
    use_utc(spark)
    root = state or work_dir(spark, "feed-stream")
    out, checkpoint = f"{root}/alerts", f"{root}/checkpoint"
    stream = table_stream(spark, folder, "alert_records", RECORD_SCHEMA)
    writer = (
        decode_alerts(stream)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_available(writer, spark)
    return spark.read.parquet(out)


def alert_delay_audit(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """How long each published alert took since the newest reading that could have led to it.

    Both topics are read as streams, which land their decoded records side by side; the audit joins
    what has landed. So no record is ever late and the order of arrival changes nothing. ``state`` holds
    the landed records and the checkpoints; a later run with the same folder reads only new records.
    """
    use_utc(spark)
    root = state or work_dir(spark, "alert-delays")
    records = table_stream(spark, folder, "reading_records", RECORD_SCHEMA).select("value", F.col("timestamp").alias("arrived"))
    landed = {
        "readings": decode_readings(records, keep=("arrived",)).select("timestamp", "arrived").where("timestamp is not null"),
        "alerts": decode_alerts(
            table_stream(spark, folder, "alert_records", RECORD_SCHEMA), keep=("topic", "partition", "offset", "timestamp")
        ),
    }
    for name, stream in landed.items():
        writer = stream.writeStream.format("parquet").option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/{name}-checkpoint")
        run_available(writer, spark)
    readings, alerts = (spark.read.schema(stream.schema).parquet(f"{root}/{name}") for name, stream in landed.items())
    return alert_delays(dedup_alert_feed(alerts), readings)


SESSION_DDL = "sensor_id INT, session_start TIMESTAMP, session_end TIMESTAMP, n_readings BIGINT"


def sensor_activity_sessions(spark: SparkSession, folder: str, state: str | None = None, gap_seconds: int = 60) -> DataFrame:
    """When each sensor was reporting: stretches without a gap longer than ``gap_seconds``.

    The archive is read as a stream and no reading is ever late: one that lands between two sessions
    joins them, however old it is. So all sessions stay in the stream's state, and the log is written
    anew after each micro-batch. ``state`` holds the log and the checkpoint; a later run with the same
    folder reads only what has been added since. By default each run starts anew.
    """
    use_utc(spark)
    root = state or work_dir(spark, "activity-sessions")
    readings = table_stream(spark, folder, "sensor_readings", ARCHIVE_SCHEMA).where("timestamp is not null")
    sessions = (
        readings.groupBy("sensor_id", F.session_window("timestamp", f"{gap_seconds} seconds").alias("session"))
        .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count("*").alias("n_readings"))
        .drop("session")
    )

    def write_log(log: DataFrame, batch: int) -> None:
        # A batch that is repeated after a failure writes another log, equal to its first if that is whole.
        log.write.parquet(f"{root}/log/{batch:09d}-{uuid.uuid4().hex[:8]}")

    writer = sessions.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write_log)
    run_available(writer, spark, max(STATE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    files = HadoopFs(spark, root)
    whole = [log for log in files.children(f"{root}/log") if files.exists(f"{root}/log/{log}/_SUCCESS")]
    return spark.read.schema(SESSION_DDL).parquet(f"{root}/log/{max(whole)}")
