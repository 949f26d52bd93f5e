"""Topic records: the Kafka transport and a folder-of-files transport.

Both carry the same record shape, ``(topic, key, value)`` on the way out and the
Kafka source columns on the way in, so every job runs unchanged on either.
Kafka needs the ``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

OUT_RECORD_DDL = "key STRING, value STRING, topic STRING"


@dataclass(frozen=True)
class BrokerConnection:
    """How to reach the broker. Secrets come from the caller, never from code."""

    bootstrap_servers: str
    security_protocol: str | None = None
    sasl_mechanism: str | None = None
    username: str | None = None
    password: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.security_protocol:
            opts["kafka.security.protocol"] = self.security_protocol
        if self.sasl_mechanism:
            opts["kafka.sasl.mechanism"] = self.sasl_mechanism
        if self.username is not None:
            opts["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{_jaas_escape(self.username)}" '
                f'password="{_jaas_escape(self.password or "")}";'
            )
        return opts


def _jaas_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace('"', '\\"')


def source_options(
    connection: BrokerConnection,
    topics: str | list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = 100,
    fail_on_data_loss: bool = False,
) -> dict[str, str]:
    """Options of a topic source: earliest offsets, a per-batch cap, and going
    on past offsets that the broker has already deleted."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    opts = dict(connection.options())
    opts.update(
        {
            "subscribe": names,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
        }
    )
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_topics_stream(spark: SparkSession, connection: BrokerConnection, topics, **kw) -> DataFrame:
    """Subscribe to one or more topics as a stream of records."""
    return spark.readStream.format("kafka").options(**source_options(connection, topics, **kw)).load()


def read_topics_batch(spark: SparkSession, connection: BrokerConnection, topics) -> DataFrame:
    """Everything currently on the topics, from the earliest to the latest offset."""
    opts = source_options(connection, topics, max_offsets_per_trigger=None)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()


def kafka_sink(records: DataFrame, connection: BrokerConnection, checkpoint: str) -> DataStreamWriter:
    """Append records (topic, key, value) to the topics named in their ``topic`` column."""
    return (
        records.select("topic", "key", "value")
        .writeStream.format("kafka")
        .options(**connection.options())
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def write_topics_batch(records: DataFrame, connection: BrokerConnection) -> None:
    records.select("topic", "key", "value").write.format("kafka").options(**connection.options()).save()


# Folder transport: JSON-lines records under one sub-folder per topic.


def write_record_files(records: DataFrame, folder: str, headers: tuple[str, ...] = ()) -> None:
    """Write records as JSON lines, one sub-folder per topic (``topic=<name>``).

    Fails if the folder exists, so that a repeated run can't add its records twice. ``headers`` are
    further columns to write beside key and value.
    """
    records.select("key", "value", *headers, "topic").write.partitionBy("topic").json(folder)


def record_files_sink(records: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Streaming counterpart of :func:`write_record_files`; exactly once per record."""
    return (
        records.select("key", "value", "topic")
        .writeStream.format("json")
        .partitionBy("topic")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def read_record_files(spark: SparkSession, folder: str, headers: str = "") -> DataFrame:
    """Records written by the folder transport, with their topic and the headers, given as DDL."""
    return spark.read.schema(", ".join(filter(None, [headers, OUT_RECORD_DDL]))).json(folder)
