"""Publishing typed readings to the readings topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.wire import reading_payload
from sensorwatch.schemas import READINGS_TOPIC


def reading_records_out(archive: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Typed readings -> topic records under fresh random UUID keys.

    Works on a batch or a streaming DataFrame; it keeps no state.
    """
    return archive.select(
        F.lit(topic).alias("topic"),
        F.expr("uuid()").alias("key"),
        reading_payload(F.col("sensor_id"), F.col("timestamp"), F.col("temperature"), F.col("humidity")).alias(
            "value"
        ),
    )
