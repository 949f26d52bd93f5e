"""What single sensors did: when they fell silent, and which alerts hang on them alone."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorwatch.functions.bands import breaks_rule
from sensorwatch.functions.means import finish_mean, merge_frames
from sensorwatch.functions.routing import route_topic
from sensorwatch.operators.windows import slide_floor_us, window_parts
from sensorwatch.schemas import DEFAULT_ROUTES, SLIDE_SECONDS, WINDOW_SECONDS
from sensorwatch.sources.rules import sized_for_broadcast

_US = 1_000_000


def silences(readings: DataFrame, length_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """sensor_id, last_time, next_time and n_windows of each stretch in which a sensor missed at
    least one whole window.

    A sensor's last stretch ends with the latest reading of all sensors and has no next_time.
    Readings without a sensor or a time are skipped.

    No window fits between two readings of one slide, so only the first and last time of each
    sensor and slide go on. They are combined before the shuffle: a sensor that floods the topic
    brings no more rows than one that reports twice a minute.
    """
    slide = F.lit(slide_seconds * _US)
    slides = (
        readings.groupBy("sensor_id", slide_floor_us(F.col("timestamp"), slide_seconds).alias("slide_us"))
        .agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
        .where("sensor_id is not null and slide_us is not null")
    )
    latest = slides.agg(F.max("last_time").alias("latest"))
    in_time = Window.partitionBy("sensor_id").orderBy("slide_us")
    ends = slides.withColumn("next_time", F.lead("first_time").over(in_time)).join(F.broadcast(latest))
    end_us = slide_floor_us(F.coalesce("next_time", "latest"), slide_seconds)
    # Windows start at the slides after the last reading and must end by the stretch's end.
    start_us = F.col("slide_us") + slide
    fitting = F.floor((end_us - F.lit(length_seconds * _US) - start_us) / slide) + 1
    return ends.select("sensor_id", "last_time", "next_time", fitting.cast("long").alias("n_windows")).where("n_windows > 0")


ALARM_DDL = "sensor_id INT, last_time TIMESTAMP, missed_start TIMESTAMP"


def silence_alarms(
    readings: DataFrame, delay: str, length_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """sensor_id, last_time and missed_start whenever a sensor has missed a whole window.

    As a stream, an alarm is raised once, when the watermark passes the end of the missed window,
    also if the sensor sends nothing more. Every reading that could refute it is late by then.

    A session lasts from a sensor's reading to just before the end of the next whole window, and a
    further reading in that time extends it. So a session that closes is a missed window. Removing
    repeated readings first also drops every late reading, which must not open a session.
    """
    slide = F.lit(slide_seconds * _US)
    missed_us = slide_floor_us(F.col("timestamp"), slide_seconds) + slide
    # Sessions that touch are merged, hence a microsecond less.
    lasts_us = missed_us + F.lit(length_seconds * _US - 1) - F.unix_micros("timestamp")
    gap = F.make_interval(secs=(lasts_us / F.lit(_US)).cast("decimal(18,6)"))
    sent = readings.select("sensor_id", "timestamp").where("sensor_id is not null and timestamp is not null")
    return (
        sent.withWatermark("timestamp", delay)
        .dropDuplicates(["sensor_id", "timestamp"])
        .groupBy("sensor_id", F.session_window("timestamp", gap).alias("session"))
        .agg(F.max("timestamp").alias("timestamp"))
        .select("sensor_id", F.col("timestamp").alias("last_time"), F.timestamp_micros(missed_us).alias("missed_start"))
    )


def decisive_sensors(readings: DataFrame, rules: DataFrame, routes: Mapping[int, str] = DEFAULT_ROUTES) -> DataFrame:
    """One row per alert and sensor without whose readings the window would not break the rule,
    with the window's means over all sensors and over the others.

    Readings without a sensor id count in every mean and are never left out. Means without a
    sensor are added up from the parts of those before and after it, not subtracted: infinite and
    NaN values can't be taken out of a sum again.
    """
    parts = window_parts(readings, keys=("sensor_id",))
    pooled = Window.partitionBy("window_us")
    frame = (Window.unboundedPreceding, -1)
    others = [pooled.orderBy(F.asc("sensor_id")).rowsBetween(*frame), pooled.orderBy(F.desc("sensor_id")).rowsBetween(*frame)]
    measures = ("t", "h")
    summed = parts.select(
        "window_us",
        "sensor_id",
        *[c for m in measures for c in merge_frames(m, [pooled], f"{m}_all")],
        *[c for m in measures for c in merge_frames(m, others, f"{m}_others")],
    ).where(F.col("sensor_id").isNotNull())
    windows = summed.select(
        F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros(F.col("window_us") + F.lit(WINDOW_SECONDS * _US)).alias("window_end"),
        "sensor_id",
        *[finish_mean(f"{m}_all").alias(f"{m}_avg") for m in measures],
        *[finish_mean(f"{m}_others").alias(f"{m}_avg_without") for m in measures],
    )
    routed = sized_for_broadcast(rules.where(route_topic(F.col("code"), routes).isNotNull()).withColumnRenamed("id", "rule_id"))
    bands = [F.col(c) for c in ("temperature_min", "temperature_max", "humidity_min", "humidity_max")]
    decisive = breaks_rule(F.col("t_avg"), F.col("h_avg"), *bands) & ~breaks_rule(
        F.col("t_avg_without"), F.col("h_avg_without"), *bands
    )
    return windows.join(routed, decisive).select(
        "window_start", "window_end", "rule_id", "code", "sensor_id", "t_avg", "h_avg", "t_avg_without", "h_avg_without"
    )


def flooding_sensors(readings: DataFrame, arrived: str, share: int = 10) -> DataFrame:
    """hour_start, sensor_id, n and n_hour of each sensor that sent more than one in ``share`` of an
    hour's records, by the time ``arrived``.

    A first pass keeps a bounded number of counters per hour, however many sensors there are. They
    name every sensor that may have sent so much, and few others; only these are then counted.
    """
    hour = F.date_trunc("hour", arrived).alias("hour_start")
    sent = readings.select(hour, "sensor_id")
    # At most ``share`` sensors can reach the limit; the counters err by far less than one of them.
    often = F.expr(f"approx_top_k(sensor_id, {2 * share}, {1_000 * share})")
    hours = sent.groupBy("hour_start").agg(often.alias("often"), F.count("*").alias("n_hour"))
    candidates = hours.select("hour_start", "n_hour", F.explode(F.transform("often", lambda x: x["item"])).alias("sensor_id"))
    # A few rows per hour.
    counted = sent.join(F.broadcast(candidates), ["hour_start", "sensor_id"]).groupBy("hour_start", "sensor_id", "n_hour")
    return counted.agg(F.count("*").alias("n")).where(F.col("n") * share > F.col("n_hour")).select(
        "hour_start", "sensor_id", "n", "n_hour"
    )


def middle_values(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower and upper middle value of ``values[first:last]`` for each of many such ranges.

    The values' ranks are split by one bit after the other, and each range follows the half that
    holds its middle. So the time hardly depends on how long the ranges are.
    """
    distinct, rank = np.unique(values, return_inverse=True)
    n = last - first
    left, right, k = np.tile(first, 2), np.tile(last, 2), np.concatenate([(n - 1) // 2, n // 2])
    found = np.zeros(len(k), np.int64)
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        upper = (rank >> bit & 1).astype(bool)
        lower_before = np.concatenate([[0], np.cumsum(~upper)])
        from_left, from_right = lower_before[left], lower_before[right]
        n_lower = from_right - from_left
        up = k >= n_lower
        found |= up.astype(np.int64) << bit
        k = np.where(up, k - n_lower, k)
        left = np.where(up, lower_before[-1] + left - from_left, from_left)
        right = np.where(up, lower_before[-1] + right - from_right, from_right)
        rank = np.concatenate([rank[~upper], rank[upper]])
    low, high = np.split(distinct[found], 2)
    return low, high


def with_local_median(readings: DataFrame, around_seconds: int = 1_800) -> DataFrame:
    """``readings`` (sensor_id, timestamp, temperature and others) with the exact median of the
    sensor's temperatures around each of them and their number, as ``median`` and ``n_near``.

    Needs times and finite temperatures. Both ends of the frame belong to it. Medians are decimals,
    of temperatures as they are written.

    A sensor's readings are cut into stretches of time that overlap by the frame, so that one that
    sends very many is spread over tasks. The time for a stretch grows little faster than its readings.
    """
    frame, stretch = F.lit(around_seconds * _US), F.lit(4 * around_seconds * _US)
    us = F.unix_micros("timestamp")
    part = lambda t: F.floor(t / stretch)
    cut = readings.select(
        "*", us.alias("us"), part(us).alias("own"), F.explode(F.array_distinct(F.array(part(us - frame), part(us), part(us + frame)))).alias("part")
    )
    columns = readings.columns

    def middles(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("us")
        us = rows["us"].to_numpy()
        own = np.flatnonzero(rows["own"].to_numpy() == rows["part"].to_numpy())
        first = np.searchsorted(us, us[own] - around_seconds * _US, "left")
        last = np.searchsorted(us, us[own] + around_seconds * _US, "right")
        low, high = middle_values(rows["temperature"].to_numpy(), first, last)
        kept = rows.select(columns).take(pa.array(own))
        return kept.append_column("low", pa.array(low)).append_column("high", pa.array(high)).append_column("n_near", pa.array(last - first))

    schema = StructType([*readings.schema.fields]).add("low", "double").add("high", "double").add("n_near", "long")
    found = cut.groupBy("sensor_id", "part").applyInArrow(middles, schema)
    written = lambda c: F.col(c).cast("decimal(30,12)")
    return found.select(*columns, ((written("low") + written("high")) / 2).alias("median"), "n_near")


def glitches(readings: DataFrame, tolerated: int = 10, least_near: int = 3) -> DataFrame:
    """``readings`` with ``t_median``, ``n`` and ``is_glitch``: whether the temperature lies further
    than ``tolerated`` from the sensor's median over the half hours before and after.

    Readings without a time or a finite temperature are never glitches and have no median.
    """
    # Beyond this a temperature has no decimal form here; such values are cut to it, which keeps their order.
    usable = F.col("timestamp").isNotNull() & (F.abs(F.nanvl("temperature", F.lit(float("inf")))) < float("inf"))
    bounded = F.greatest(F.lit(-1e17), F.least(F.lit(1e17), "temperature"))
    kept = readings.withColumn("written", F.col("temperature"))
    judged = with_local_median(kept.where(usable).withColumn("temperature", bounded))
    far = F.abs(F.col("temperature").cast("decimal(30,12)") - F.col("median")) > tolerated
    found = judged.select(
        *[F.col("written").alias(c) if c == "temperature" else F.col(c) for c in readings.columns],
        F.col("median").cast("double").alias("t_median"), F.col("n_near").alias("n"), ((F.col("n_near") >= least_near) & far).alias("is_glitch"),
    )
    others = readings.where(~F.coalesce(usable, F.lit(False))).withColumn("is_glitch", F.lit(False))
    return found.unionByName(others, allowMissingColumns=True)
