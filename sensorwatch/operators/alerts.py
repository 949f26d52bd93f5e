"""Routing matched windows to alert topics, and the alert wire format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.routing import route_topic
from sensorwatch.functions.wire import alert_payload, number_only, object_fields, parse_object, text_only, time_of_text
from sensorwatch.schemas import DEFAULT_ROUTES

_FIELDS = (
    "window: struct<start: variant, `end`: variant>, t_avg: variant, h_avg: variant, code: variant, message: variant,"
    " timestamp: variant"
)
ALERT_COLUMNS = ("topic", "window_start", "window_end", "t_avg", "h_avg", "code", "message")


def route_alerts(
    matches: DataFrame, routes: Mapping[int, str] = DEFAULT_ROUTES, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Give each match the topic of its code and drop codes that route nowhere.

    The test depends only on the rule, so Catalyst evaluates it on the rule side
    before the join. ``keys`` are extra columns kept in front of the alert columns.
    """
    return (
        matches.withColumn("topic", route_topic(F.col("code"), routes))
        .where(F.col("topic").isNotNull())
        .select(*keys, *ALERT_COLUMNS)
    )


def encode_alerts(alerts: DataFrame, alert_time: Column | None = None, headers: tuple[str, ...] = ()) -> DataFrame:
    """Alert rows -> topic records (topic, key, value): a null key and the JSON alert.

    ``alert_time`` defaults to processing time; pass a literal for a fixed clock.
    ``headers`` are columns to keep beside the value.
    """
    stamp = F.current_timestamp() if alert_time is None else alert_time
    return alerts.select(
        "topic",
        F.lit(None).cast("string").alias("key"),
        alert_payload(
            F.col("window_start"), F.col("window_end"), F.col("t_avg"), F.col("h_avg"),
            F.col("code"), F.col("message"), stamp,
        ).alias("value"),
        *headers,
    )


def decode_alerts(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Topic records -> typed alert fields, keeping the given record columns.

    window_start and window_end stay the texts as written; alert_time is the
    payload's timestamp read as a UTC time. Bad values give nulls.
    """
    # Emitted through a generator so that filters on decoded fields are not
    # pushed below it and the value is parsed once (see decode_readings).
    kept = [F.col(c).alias(f"_kept_{c}") for c in keep]
    parsed = F.inline(F.array(F.struct(parse_object(F.col("value"), _FIELDS).alias("_parsed"))))
    names = ("window", "t_avg", "h_avg", "code", "message", "timestamp")
    rows = records.select(*kept, parsed).select(*[f"_kept_{c}" for c in keep], *object_fields("_parsed", names))
    return rows.select(
        *[F.col(f"_kept_{c}").alias(c) for c in keep],
        text_only(F.col("window.start")).alias("window_start"),
        text_only(F.col("window.end")).alias("window_end"),
        number_only(F.col("t_avg")).alias("t_avg"),
        number_only(F.col("h_avg")).alias("h_avg"),
        text_only(F.col("code")).alias("code"),
        text_only(F.col("message")).alias("message"),
        time_of_text(text_only(F.col("timestamp"))).alias("alert_time"),
    )


def typed_alerts(records: DataFrame, headers: tuple[str, ...] = ()) -> DataFrame:
    """Decode alert records written by this library back into alert rows.

    Window bounds become timestamps again (UTC), the form the jobs return.
    """
    decoded = decode_alerts(records, keep=("topic", *headers))
    return decoded.select(
        "topic",
        F.to_timestamp("window_start", "yyyy-MM-dd'T'HH:mm:ss").alias("window_start"),
        F.to_timestamp("window_end", "yyyy-MM-dd'T'HH:mm:ss").alias("window_end"),
        "t_avg",
        "h_avg",
        "code",
        "message",
        "alert_time",
        *headers,
    )
