"""Schemas, topic names and the default routing of alert codes."""

from __future__ import annotations

from pyspark.sql import types as T

# A decoded reading. Every field is nullable: bad input gives nulls, not errors.
READING_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

# A threshold rule: two "bad" bands (both ends exclusive), an alert code and text.
RULE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("humidity_min", T.DoubleType()),
        T.StructField("humidity_max", T.DoubleType()),
        T.StructField("temperature_min", T.DoubleType()),
        T.StructField("temperature_max", T.DoubleType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]
RULE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in RULE_SCHEMA.fields)

# One record of a topic, in the columns a topic stream source gives.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The typed archive of readings.
ARCHIVE_SCHEMA = READING_SCHEMA

# Topic names of the plant deployment.
READINGS_TOPIC = "plant7.sensor-readings"
HUMIDITY_TOPIC = "plant7.alerts-humidity"
TEMPERATURE_TOPIC = "plant7.alerts-temperature"
ALERT_TOPICS = (TEMPERATURE_TOPIC, HUMIDITY_TOPIC)

# Alert code -> topic. Codes 101 and 102 are humidity alerts, 103 and 104
# temperature alerts; any other code routes nowhere and is dropped.
DEFAULT_ROUTES: dict[int, str] = {
    101: HUMIDITY_TOPIC,
    102: HUMIDITY_TOPIC,
    103: TEMPERATURE_TOPIC,
    104: TEMPERATURE_TOPIC,
}

# Window geometry and lateness of the alert job, in seconds.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 30
WATERMARK_DELAY = "10 seconds"

# The pair that marks an unused band in a rule.
UNUSED_BAND = -999.0
