"""Removing copies left by at-least-once delivery and repeated uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.operators.decode import READING_FIELDS, decode_readings
from sensorwatch.operators.windows import finished_means, measure_aggs
from sensorwatch.schemas import SLIDE_SECONDS, WINDOW_SECONDS


def _value_digest(value: F.Column) -> F.Column:
    """A 32-byte SHA-256 of the value; null stays null, so two nulls are equal.

    Grouping on the digest instead of the value keeps kilobyte-long payloads out
    of the shuffle.
    """
    return F.unhex(F.sha2(value, 256))


def _copy_group(records: DataFrame) -> list[F.Column]:
    """Grouping columns under which copies meet and nothing else does.

    Keyed records group by (key, value digest). A record without a key is always
    kept, so it forms a group of its own, named by its (topic, partition, offset).
    One pass over the table serves both kinds of record.
    """
    keyed = F.col("key").isNotNull()
    return [
        F.col("key").alias("_key"),
        F.when(keyed, _value_digest(F.col("value"))).alias("_digest"),
        F.when(~keyed, F.struct("topic", "partition", "offset")).alias("_alone"),
    ]


def first_deliveries(records: DataFrame) -> DataFrame:
    """Keep the first delivery of each record; drop its redeliveries.

    Copies share a non-null key and an equal value. The copy with the smallest
    broker timestamp, then partition, then offset is kept; records without a key
    are always kept. A hot group of copies collapses in the map-side combine.

    Returns topic, partition and offset of every kept record.
    """
    order = F.struct("timestamp", "partition", "offset", "topic")
    return (
        records.groupBy(*_copy_group(records))
        .agg(F.min(order).alias("_first"))
        .select(*[F.col(f"_first.{c}").alias(c) for c in ("topic", "partition", "offset")])
    )


def first_decoded(decoded: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """topic, partition and offset of the first deliveries among decoded records, by the order
    of :func:`first_deliveries`, and the columns ``carried``, which are alike in all copies.

    ``decoded`` needs the record's key and value, and its broker time as ``arrived``.
    """
    order = F.struct("arrived", "partition", "offset", "topic")
    return (
        decoded.groupBy(*_copy_group(decoded))
        .agg(F.min(order).alias("_first"), *[F.first(c).alias(c) for c in carried])
        .select("_first.topic", "_first.partition", "_first.offset", *carried)
    )


def deduplicated_readings(records: DataFrame) -> DataFrame:
    """Decoded readings of first deliveries only (redeliveries removed).

    Copies carry byte-equal values, so they decode alike and any one of them
    stands for the group: the aggregate keeps fixed-width fields only and stays
    a hash aggregate with a map-side combine. Values are decoded before the
    shuffle, so only the grouping columns and four typed fields travel.
    """
    parsed = decode_readings(records, keep=("key", "value", "topic", "partition", "offset"))
    return (
        parsed.select(*_copy_group(parsed), *READING_FIELDS)
        .groupBy("_key", "_digest", "_alone")
        .agg(*[F.first(c).alias(c) for c in READING_FIELDS])
        .select(*READING_FIELDS)
    )


def streaming_deduplicated_averages(
    records: DataFrame, delay: str, length_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Window averages of a stream of records, each window once, in which copies count once.

    Copies are recognised by what :func:`first_deliveries` groups by. They are removed for each
    window by itself: state about a reading goes when its window closes, and from then on the
    watermark drops later copies as late. A reading that is late for one of its windows still
    counts in the other.
    """
    parsed = decode_readings(records, keep=("key", "value", "topic", "partition", "offset"))
    window = F.window("timestamp", f"{length_seconds} seconds", f"{slide_seconds} seconds").alias("w")
    counted = (
        parsed.withWatermark("timestamp", delay)
        .select(*_copy_group(parsed), "temperature", "humidity", window)
        .dropDuplicates(["_key", "_digest", "_alone", "w"])
    )
    return counted.groupBy("w").agg(*measure_aggs()).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *finished_means()
    )


def distinct_archive_rows(archive: DataFrame) -> DataFrame:
    """One row per distinct archive row with ``copies``, its number of repeats.

    Nulls compare equal and NaN equals NaN, as in any Spark grouping.
    """
    return archive.groupBy(*READING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
