"""Decoding reading records into typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.wire import as_text, kind, number_only, object_fields, parse_object, time_only, utf8

RECORD_ID = ("topic", "partition", "offset")
READING_FIELDS = ("sensor_id", "timestamp", "temperature", "humidity")


_FIELDS = "sensor_id: int, timestamp: variant, temperature: variant, humidity: variant"


def decode_readings(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """One row per record: the kept record columns plus the four reading fields.

    Bad values give nulls, never errors. Only ``value`` and the kept columns are
    read from storage.
    """
    # The parsed object is emitted through a generator: a later filter on a
    # decoded field cannot be pushed below a generator, so Spark never inlines
    # the parse into that filter and every value is parsed exactly once.
    kept = [F.col(c).alias(f"_kept_{c}") for c in keep]
    parsed = F.inline(F.array(F.struct(parse_object(F.col("value"), _FIELDS).alias("_parsed"))))
    rows = records.select(*kept, parsed).select(*[f"_kept_{c}" for c in keep], *object_fields("_parsed", READING_FIELDS))
    typed = rows.select(
        "*",
        as_text(F.col("timestamp")).alias("_text"),
        *[kind(F.col(c)).alias(f"_kind_of_{c}") for c in ("timestamp", "temperature", "humidity")],
    )
    return typed.select(
        *[F.col(f"_kept_{c}").alias(c) for c in keep],
        "sensor_id",
        time_only(F.col("timestamp"), F.col("_kind_of_timestamp"), F.col("_text")).alias("timestamp"),
        number_only(F.col("temperature"), F.col("_kind_of_temperature")).alias("temperature"),
        number_only(F.col("humidity"), F.col("_kind_of_humidity")).alias("humidity"),
    )


def readings_only(records: DataFrame) -> DataFrame:
    """The four reading fields of every record, nothing else."""
    return decode_readings(records, keep=())


def decode_rejects(records: DataFrame) -> DataFrame:
    """Records whose decoded time is null: they can never reach a window.

    Returns topic, partition, offset and the key and value bytes as UTF-8 text.
    """
    decoded = decode_readings(records, keep=("topic", "partition", "offset", "key", "value"))
    return decoded.where(F.col("timestamp").isNull()).select(
        "topic", "partition", "offset", utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value")
    )
