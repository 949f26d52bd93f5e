"""Sliding event-time windows and their exact per-window means.

A window is [s, s + length) with s a multiple of ``slide`` since the Unix epoch.
Means are taken over all readings in the window, whatever the sensor.

Batch plan: when the length is a whole number of slides, readings are first
combined per slide-long bucket (one map-side-combined aggregation keyed by time,
so the shuffle carries one small row per bucket and task), and each window is then
the merge of its ``length / slide`` buckets. Every raw row is hashed once instead
of once per window it belongs to, and the partial sums are exact integers, so the
merge gives the same means as aggregating the windows directly.

Stream plan: Spark's own ``window`` under a watermark, so that state is evicted
and each window is emitted once when it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.means import DEFAULT_SCALE, finish_mean, merge_aggs, part_columns, partial_aggs
from sensorwatch.schemas import SLIDE_SECONDS, WINDOW_SECONDS

_US = 1_000_000


def slide_floor_us(ts: Column, slide_seconds: int) -> Column:
    """Microseconds since the epoch floored to a multiple of the slide."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(slide_seconds * _US))


def assign_windows(
    readings: DataFrame,
    keep: tuple[str, ...],
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    ts: str = "timestamp",
) -> DataFrame:
    """One row per (reading, window holding it): kept columns + window bounds.

    Readings without a time give no rows. With a 60 s length and 30 s slide each
    reading lies in exactly two windows.
    """
    per_reading = -(-length_seconds // slide_seconds)
    offsets = F.array(*[F.lit(j * slide_seconds * _US) for j in range(per_reading)])
    # Rows without a time get null starts and are dropped after the explode: a
    # filter on the decoded time itself would be pushed below the decoding and
    # make Spark parse every value twice.
    # The offsets are a literal array, so nothing Spark infers from the explode
    # refers to the decoded time.
    starts = (
        readings.select(*keep, F.col(ts).alias("_ts"), slide_floor_us(F.col(ts), slide_seconds).alias("_floor"))
        .select(*keep, "_ts", "_floor", F.explode(offsets).alias("_offset"))
        .select(*keep, "_ts", (F.col("_floor") - F.col("_offset")).alias("_start"))
    )
    # coalesce keeps the test null-tolerant, so Spark infers no not-null filter
    # on the time that it would push below the decoding.
    inside = F.coalesce(F.unix_micros("_ts") < F.col("_start") + F.lit(length_seconds * _US), F.lit(False))
    return starts.where(inside).select(
        *keep,
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(length_seconds * _US)).alias("window_end"),
    )


def measure_aggs(scale: int = DEFAULT_SCALE, t: str = "temperature", h: str = "humidity") -> list[Column]:
    """Partial aggregates of both measures plus the reading count ``n``."""
    return [
        F.count(F.lit(1)).alias("n"),
        *partial_aggs(F.col(t), "t", scale),
        *partial_aggs(F.col(h), "h", scale),
    ]


def finished_means(scale: int = DEFAULT_SCALE) -> list[Column]:
    return [finish_mean("t", scale).alias("t_avg"), finish_mean("h", scale).alias("h_avg")]


def bucket_parts(
    readings: DataFrame,
    slide_seconds: int = SLIDE_SECONDS,
    scale: int = DEFAULT_SCALE,
    ts: str = "timestamp",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Mergeable partial aggregates per slide-long time bucket (``bucket_us``).

    Readings without a time form a null bucket, recognised after the aggregate
    by its zero count of times. A filter on the time or the bucket key would be
    pushed below the decoding and make Spark parse every value twice.
    """
    return (
        readings.groupBy(*keys, slide_floor_us(F.col(ts), slide_seconds).alias("bucket_us"))
        .agg(*measure_aggs(scale), F.count(F.col(ts)).alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )


def window_parts(
    readings: DataFrame,
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    scale: int = DEFAULT_SCALE,
    ts: str = "timestamp",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Mergeable partial aggregates per window (``window_us``), for lengths of whole slides."""
    spans = length_seconds // slide_seconds
    offsets = F.array(*[F.lit(j * slide_seconds * _US) for j in range(spans)])
    parts = bucket_parts(readings, slide_seconds, scale, ts, keys)
    spread = parts.select(
        *keys, "n", *part_columns("t"), *part_columns("h"),
        F.explode(F.transform(offsets, lambda o: F.col("bucket_us") - o)).alias("window_us"),
    )
    return spread.groupBy(*keys, "window_us").agg(
        F.sum("n").alias("n"), *merge_aggs("t"), *merge_aggs("h")
    )


def window_averages(
    readings: DataFrame,
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    scale: int = DEFAULT_SCALE,
    ts: str = "timestamp",
    keys: tuple[str, ...] = (),
    with_count: bool = False,
) -> DataFrame:
    """Per window holding a reading: window_start, window_end, t_avg, h_avg [, n].

    ``readings`` needs the time column and ``temperature`` and ``humidity``.
    ``keys`` groups further (e.g. by sensor); by default all sensors are pooled.
    """
    if length_seconds % slide_seconds:
        return _window_averages_direct(readings, length_seconds, slide_seconds, scale, ts, keys, with_count)
    merged = window_parts(readings, length_seconds, slide_seconds, scale, ts, keys)
    out = [
        *keys,
        F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros(F.col("window_us") + F.lit(length_seconds * _US)).alias("window_end"),
        *finished_means(scale),
    ]
    if with_count:
        out.append(F.col("n"))
    return merged.select(*out)


def _window_averages_direct(readings, length_seconds, slide_seconds, scale, ts, keys, with_count):
    assigned = assign_windows(
        readings, keep=(*keys, "temperature", "humidity"), length_seconds=length_seconds,
        slide_seconds=slide_seconds, ts=ts,
    )
    merged = assigned.groupBy(*keys, "window_start", "window_end").agg(*measure_aggs(scale))
    out = [*keys, "window_start", "window_end", *finished_means(scale)]
    if with_count:
        out.append("n")
    return merged.select(*out)


def streaming_window_averages(
    readings: DataFrame,
    delay: str,
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    scale: int = DEFAULT_SCALE,
    ts: str = "timestamp",
    with_count: bool = False,
) -> DataFrame:
    """Watermarked window averages for append mode: each window once, when closed.

    The watermark is the greatest event time seen minus ``delay``; input for a
    window whose end is at or before the previous batch's watermark is dropped.
    Works on a batch DataFrame too, where the watermark has no effect.
    """
    agg = (
        readings.withWatermark(ts, delay)
        .groupBy(F.window(F.col(ts), f"{length_seconds} seconds", f"{slide_seconds} seconds").alias("w"))
        .agg(*measure_aggs(scale))
    )
    out = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *finished_means(scale)]
    if with_count:
        out.append(F.col("n"))
    return agg.select(*out)
