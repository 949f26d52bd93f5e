"""JSON wire formats of readings and alerts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utf8(col: Column) -> Column:
    """Record bytes as text; null stays null."""
    return col.cast("string")


_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A full ISO-8601 time: date, hours and minutes, then optional seconds and zone offset.
_DATE_TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?$"
# Unix seconds beyond this have no 64-bit count of microseconds.
_LAST_SECOND = (2**63 - 1) // 1_000_000


def parse_object(value: Column, fields: str) -> Column:
    """Record bytes as a column for :func:`field`, parsed under a schema such as "code: variant".

    Spark's reader stops after the first object of a text and would take what follows it for
    valid. Read as an array of one object, such a text is not JSON or holds several objects.
    Unknown fields are ignored and names match exactly; a mistyped field becomes null on its own.
    """
    wrapped = F.concat(F.lit("["), utf8(value), F.lit("]"))
    return F.from_json(wrapped, f"array<struct<{fields}>>", _JSON_OPTIONS)


def object_fields(parsed: str, names: tuple[str, ...]) -> list[Column]:
    """Fields of the one object in a column made by :func:`parse_object`; nulls if there isn't one."""
    return [F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))[name]).alias(name) for name in names]


def _is_text(json: Column) -> Column:
    return F.schema_of_variant(json) == "STRING"


def text_only(json: Column) -> Column:
    """A JSON value that was written as text; null for numbers and anything else."""
    return F.when(_is_text(json), F.try_variant_get(json, "$", "string"))


def time_of_text(text: Column) -> Column:
    """A full ISO-8601 time, in UTC if it names no zone; null for a date or time of day alone."""
    # In such a text, Z and + stand only in the zone, and - after the date.
    zoned = text.contains("Z") | text.contains("+") | (F.locate("-", text, 11) > 0)
    return F.when(text.rlike(_DATE_TIME), F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))


def kind(json: Column) -> Column:
    """The type of a JSON value, such as STRING."""
    return F.schema_of_variant(json)


def as_text(json: Column) -> Column:
    """A JSON value in text form."""
    return F.try_variant_get(json, "$", "string")


def time_only(json: Column, kind: Column, text: Column) -> Column:
    """A JSON value that is a full ISO-8601 text or a whole number of Unix seconds, as a time.

    ``kind`` and ``text`` are those of the value. As columns of an earlier select, they are found once
    for each row, not at every use.
    """
    seconds = F.try_variant_get(json, "$", "long")
    whole = (kind == "BIGINT") & seconds.between(-_LAST_SECOND, _LAST_SECOND)
    return F.when(kind == "STRING", time_of_text(text)).when(whole, F.timestamp_seconds(seconds))


def number_only(json: Column, kind: Column | None = None) -> Column:
    """A JSON number as a double. Of texts, only "NaN" counts, which has no other form in JSON."""
    kind = F.schema_of_variant(json) if kind is None else kind
    nan = F.when(F.try_variant_get(json, "$", "string") == "NaN", float("nan"))
    return F.when(kind == "STRING", nan).when(kind != "BOOLEAN", F.try_variant_get(json, "$", "double"))


def alert_payload(
    window_start: Column,
    window_end: Column,
    t_avg: Column,
    h_avg: Column,
    code: Column,
    message: Column,
    alert_time: Column,
) -> Column:
    """The alert JSON: window{start,end}, t_avg, h_avg, code, message, timestamp.

    A null mean is left out of the document. Window bounds have whole seconds and
    no zone; the alert time has milliseconds and a Z. The session zone must be UTC.
    """
    return F.to_json(
        F.struct(
            F.struct(
                F.date_format(window_start, WINDOW_BOUND_FORMAT).alias("start"),
                F.date_format(window_end, WINDOW_BOUND_FORMAT).alias("end"),
            ).alias("window"),
            t_avg.alias("t_avg"),
            h_avg.alias("h_avg"),
            code.alias("code"),
            message.alias("message"),
            F.date_format(alert_time, ALERT_TIME_FORMAT).alias("timestamp"),
        )
    )


def reading_payload(sensor_id: Column, timestamp: Column, temperature: Column, humidity: Column) -> Column:
    """The reading JSON the alert job decodes; time to the second, zone-less UTC.

    NaN measures are written as the text "NaN", which the decoder reads back as NaN.
    """
    return F.to_json(
        F.struct(
            sensor_id.alias("sensor_id"),
            F.date_format(timestamp, READING_TIME_FORMAT).alias("timestamp"),
            temperature.alias("temperature"),
            humidity.alias("humidity"),
        )
    )
