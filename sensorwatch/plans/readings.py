"""Batch jobs over the readings topic archive and the typed reading archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.operators import decode as dec
from sensorwatch.operators import dedup, levels, sensors
from sensorwatch.operators import windows as win
from sensorwatch.operators.publish import reading_records_out
from sensorwatch.session import HadoopFs, use_utc, work_dir
from sensorwatch.sources import tables
from sensorwatch.sources.topics import read_record_files, write_record_files


def readings_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading record decoded into the four typed fields (bad input -> nulls)."""
    use_utc(spark)
    return dec.decode_readings(tables.reading_records(spark, folder))


def readings_decode_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine records whose decoded time is null into a table, and return it."""
    use_utc(spark)
    out = out or work_dir(spark, "reading-rejects")
    dec.decode_rejects(tables.reading_records(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def sliding_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded reading placed in its two 60 s windows starting every 30 s."""
    use_utc(spark)
    readings = dec.decode_readings(tables.reading_records(spark, folder))
    return win.assign_windows(readings, keep=dec.RECORD_ID)


def window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean temperature and humidity per sliding window, all sensors pooled."""
    use_utc(spark)
    return win.window_averages(dec.readings_only(tables.reading_records(spark, folder)))


def window_averages_five_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The same averages over five-minute windows starting every minute."""
    use_utc(spark)
    return win.window_averages(
        dec.readings_only(tables.reading_records(spark, folder)), length_seconds=300, slide_seconds=60
    )


def typed_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window averages over the typed archive (microsecond times)."""
    use_utc(spark)
    return win.window_averages(tables.sensor_readings(spark, folder))


def readings_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the identities of first deliveries (redeliveries dropped) as a table."""
    use_utc(spark)
    out = out or work_dir(spark, "readings-dedup")
    dedup.first_deliveries(tables.reading_records(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def window_averages_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Window averages in which every sent reading counts once."""
    use_utc(spark)
    return win.window_averages(dedup.deduplicated_readings(tables.reading_records(spark, folder)))


def sensor_readings_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the archive without exact repeats, with the number of copies of each row."""
    use_utc(spark)
    out = out or work_dir(spark, "archive-dedup")
    dedup.distinct_archive_rows(tables.sensor_readings(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def readings_publish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the typed archive as JSON reading records to the readings topic.

    Records are written through the folder transport and returned as written.
    """
    use_utc(spark)
    out = out or work_dir(spark, "readings-publish")
    write_record_files(reading_records_out(tables.sensor_readings(spark, folder)), out)
    return read_record_files(spark, out).select("topic", "key", "value")


def events_as_readings(events: DataFrame) -> DataFrame:
    """Read the shared events table as sensor readings.

    ts (a zone-less time) is taken as UTC, ``value`` is the temperature and the
    JSON field ``k`` of ``props`` the humidity.
    """
    return events.select(
        F.col("ts").cast("timestamp").alias("timestamp"),
        F.col("value").alias("temperature"),
        F.get_json_object("props", "$.k").try_cast("double").alias("humidity"),
    )


def events_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Window averages over the events table read as readings, keyed by start second."""
    use_utc(spark)
    windows = win.window_averages(events_as_readings(tables.read_table(spark, folder, "events")))
    return windows.select(F.unix_seconds("window_start").alias("start_s"), "t_avg", "h_avg")


def sensor_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Means per sensor and sliding window, to find the sensor behind a plant-wide alert.

    Readings without a sensor id form a group of their own.
    """
    use_utc(spark)
    readings = dec.readings_only(tables.reading_records(spark, folder))
    windows = win.window_averages(readings, keys=("sensor_id",), with_count=True)
    return windows.select("sensor_id", "window_start", "window_end", "n", "t_avg", "h_avg")


def sensor_clock_skew(spark: SparkSession, folder: str, tolerated_s: int = 10) -> DataFrame:
    """Per sensor, how broker time minus reading time is distributed, in whole seconds.

    A reading that is ahead of its arrival by more than the watermark's delay can make the readings
    of every other sensor late; its sensor's clock is marked as fast. Quartiles are values that
    occur. Counts per distinct second are combined before the shuffle, so a sensor that floods the
    topic sends no more than others.
    """
    use_utc(spark)
    records = tables.reading_records(spark, folder).select("value", F.col("timestamp").alias("arrived"))
    skew = F.floor((F.unix_micros("arrived") - F.unix_micros("timestamp")) / F.lit(1_000_000))
    counted = (
        dec.decode_readings(records, keep=("arrived",))
        .groupBy("sensor_id", skew.alias("skew"))
        .agg(F.count("timestamp").alias("n"))
        .where("n > 0")
    )
    quartile = lambda q: F.expr(f"min(skew) FILTER (WHERE upto >= {q} * total)")
    order = Window.partitionBy("sensor_id").orderBy("skew")
    ranked = counted.withColumn("upto", F.sum("n").over(order)).withColumn("total", F.sum("n").over(Window.partitionBy("sensor_id")))
    return (
        ranked.groupBy("sensor_id")
        .agg(
            F.sum("n").alias("n"), F.min("skew").alias("min_s"), quartile(0.25).alias("q1_s"),
            quartile(0.5).alias("median_s"), quartile(0.75).alias("q3_s"), F.max("skew").alias("max_s"),
        )
        .withColumn("fast_clock", F.col("min_s") < -tolerated_s)
    )


def sensor_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a sensor missed a whole window. An empty window has no mean, so a
    silent sensor never raises an alert by itself."""
    use_utc(spark)
    return sensors.silences(dec.readings_only(tables.reading_records(spark, folder)))


_JUDGED = (
    "sensor_id INT, timestamp TIMESTAMP, temperature DOUBLE, humidity DOUBLE, t_median DOUBLE, n BIGINT, is_glitch BOOLEAN"
)
_ARCHIVED = (
    "topic STRING, partition INT, offset BIGINT, sensor_id INT, timestamp TIMESTAMP, temperature DOUBLE,"
    " humidity DOUBLE, reading_date DATE"
)


def _add_missing(spark: SparkSession, rows: DataFrame, path: str, *partitions: str) -> None:
    """Append the rows whose record is not in the table at ``path`` yet."""
    if HadoopFs(spark, path).exists(path):
        present = spark.read.schema("topic STRING, partition INT, offset BIGINT").parquet(path)
        rows = rows.join(present, ["topic", "partition", "offset"], "left_anti")
    rows.write.mode("append").partitionBy(*partitions).parquet(path)


def readings_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the readings topic as a typed archive split by day, every sent reading once.

    Below ``out``, ``readings`` holds the archive and ``rejects`` the records without a usable time,
    with key and value as they came. Another run into the same ``out`` adds only records that are
    missing, so a job that was stopped half-way can be run again.
    """
    use_utc(spark)
    out = (out or work_dir(spark, "readings-archive")).rstrip("/")
    records = tables.reading_records(spark, folder).withColumnRenamed("timestamp", "arrived")
    decoded = dec.decode_readings(records, keep=("key", "value", "topic", "partition", "offset", "arrived"))
    # Copies have equal values, so they are all usable or all rejects.
    usable = dedup.first_decoded(decoded.where("timestamp is not null"), dec.READING_FIELDS)
    by_day = usable.withColumn("reading_date", F.to_date("timestamp")).hint("rebalance", "reading_date")
    _add_missing(spark, by_day, f"{out}/readings", "reading_date")
    _add_missing(spark, dedup.first_decoded(decoded.where("timestamp is null"), ("key", "value")), f"{out}/rejects")
    return spark.read.schema(_ARCHIVED).parquet(f"{out}/readings")


def flooding_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that sent more than a tenth of an hour's records and so weigh heavily in its averages."""
    use_utc(spark)
    records = tables.reading_records(spark, folder).select("value", F.col("timestamp").alias("arrived"))
    return sensors.flooding_sensors(dec.decode_readings(records, keep=("arrived",)), "arrived")


def sensor_glitches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Faulty temperatures in the archive, with the level of the sensor around them.

    Below ``out``, ``is_glitch=false`` holds the archive without them and without repeated rows.
    """
    use_utc(spark)
    out = out or work_dir(spark, "archive-glitches")
    once = dedup.distinct_archive_rows(tables.sensor_readings(spark, folder)).drop("copies")
    sensors.glitches(once).write.partitionBy("is_glitch").parquet(out)
    found = spark.read.schema(_JUDGED).parquet(out).where("is_glitch")
    return found.select("sensor_id", "timestamp", "temperature", "humidity", "t_median", "n")


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors to recalibrate: when each one's temperature level changed most, and both levels.

    Repeated rows count once and glitches not at all.
    """
    use_utc(spark)
    clean = f"{work_dir(spark, 'sensor-drift')}/clean"
    once = dedup.distinct_archive_rows(tables.sensor_readings(spark, folder)).drop("copies")
    sensors.glitches(once).where("not is_glitch").select("sensor_id", "timestamp", "temperature").write.parquet(clean)
    return levels.level_shifts(spark.read.parquet(clean))


QUANTILES = {"t_p05": 0.05, "t_p50": 0.5, "t_p95": 0.95}


def sensor_period_quantiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Temperature quantiles per sensor for days and months, from daily summaries.

    ``out`` keeps the summaries, from which any other period can be answered without the archive.
    """
    use_utc(spark)
    out = out or work_dir(spark, "temperature-summaries")
    levels.daily_summaries(tables.sensor_readings(spark, folder)).write.parquet(out)
    stored = spark.read.parquet(out)
    days, months = (levels.period_quantiles(stored, period, QUANTILES) for period in ("day", "month"))
    return days.unionByName(months)
