"""Replaying an archived table as a stream, in chosen micro-batches.

A topic archive is replayed through Spark's file stream source. The table is
staged once, by one parallel write partitioned by batch number. Each batch is
then released by renaming its staged folder into the folder the stream watches;
a rename is atomic, so a micro-batch never sees half a batch. No-data batches are
switched off for the query, so every release is exactly one micro-batch, and a
final release of an empty file gives the stream its closing batch, in which the
last watermark emits the windows it has closed.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sensorwatch.session import EVEN_READS, HadoopFs, conf_override

BATCH_COLUMN = "replay_batch"
#: Row groups are the least that a task can read. Small ones let all tasks share a micro-batch.
ROW_GROUP_BYTES = 1 << 20
#: The least that Spark gives to a task, about a compressed row group. By default it is 4 MB, which
#: holds a whole micro-batch of some 100,000 records, and decoding those takes seconds.
_SHARED_READS = {"spark.sql.files.openCostInBytes": str(ROW_GROUP_BYTES // 4)}
_LOG_OFFSET = re.compile(r"logOffset\W*(\d+)")
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def hour_of(ts: F.Column) -> F.Column:
    """Hours since the epoch, the batch number of an hourly replay."""
    return F.floor(F.unix_seconds(ts) / F.lit(3600)).cast("long")


class BatchReplay:
    """A table split into numbered batches, released to a stream one at a time."""

    def __init__(
        self,
        spark: SparkSession,
        table: DataFrame,
        batch: F.Column,
        root: str,
        one_file_per_batch: bool = False,
        drop: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.schema: StructType = table.drop(*drop).schema
        self.root = root.rstrip("/")
        self.staged = f"{self.root}/staged"
        self.feed = f"{self.root}/feed"
        self.fs = HadoopFs(spark, self.root)
        self.released = 0
        staged = table.withColumn(BATCH_COLUMN, batch).drop(*drop)
        if one_file_per_batch:
            staged = staged.repartition(BATCH_COLUMN)
        else:
            # Brings the rows of a batch together, but still splits large batches.
            staged = staged.hint("rebalance", BATCH_COLUMN)
        with conf_override(spark, EVEN_READS):
            staged.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(BATCH_COLUMN).parquet(self.staged)
        self.fs.mkdirs(self.feed)

    def batches(self) -> list[int]:
        """The batch numbers that hold rows, ascending (one name per staged folder)."""
        prefix = f"{BATCH_COLUMN}="
        names = [n for n in self.fs.children(self.staged) if n.startswith(prefix)]
        return sorted(int(n[len(prefix):]) for n in names if n[len(prefix):].lstrip("-").isdigit())

    def source(self) -> DataFrame:
        """The stream of released batches."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.feed}/*")

    def release(self, batch: int) -> None:
        self.fs.rename(f"{self.staged}/{BATCH_COLUMN}={batch}", self._next_slot())

    def release_empty(self) -> None:
        holder = f"{self.root}/empty-{self.released:08d}"
        self.spark.createDataFrame([], self.schema).coalesce(1).write.parquet(holder)
        self.fs.rename(holder, self._next_slot())

    def _next_slot(self) -> str:
        slot = f"{self.feed}/b{self.released:08d}"
        self.released += 1
        return slot


# Partitions of the window state. The state holds only the open windows and the
# shuffle into it carries one partial row per task and window, so a few
# partitions suffice at any input size, and every micro-batch runs one state task
# per partition. The count is fixed by the checkpoint when a query first starts.
STATE_PARTITIONS = 4


def start_without_idle_batches(
    writer: DataStreamWriter, spark: SparkSession, state_partitions: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Start a query that runs a micro-batch only when new input arrives."""
    settings = {_NO_DATA_BATCHES: "false", "spark.sql.shuffle.partitions": str(state_partitions)}
    with conf_override(spark, settings):
        return writer.start()


def await_batch(query: StreamingQuery, batches_seen: int) -> None:
    """Block until the query has committed the micro-batch for the n-th release, however long
    it takes, or has failed.

    A query reports progress only after a micro-batch's commit is logged, so the
    source offset in the last progress report tells when the release is done.
    """
    while _log_offset(query) < batches_seen - 1:
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive:
            raise RuntimeError(f"stream stopped before batch {batches_seen - 1}")
        time.sleep(0.05)


def _log_offset(query: StreamingQuery) -> int:
    """The file source's offset after the last committed micro-batch, or -1."""
    progress = query.lastProgress
    if not progress:
        return -1
    sources = progress["sources"]
    if not sources:
        return -1
    found = _LOG_OFFSET.search(str(sources[0]["endOffset"]))
    return int(found.group(1)) if found else -1


def run_batches(
    replay: BatchReplay,
    build: Callable[[DataFrame], DataStreamWriter],
    batches: Sequence[int],
    closing_batch: bool = True,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Run one query over the given batches, in order, then a closing empty batch.

    The query starts (or resumes, when its checkpoint exists) and stops at the end,
    leaving offsets, watermark and open windows in its checkpoint.
    """
    with conf_override(replay.spark, _SHARED_READS):
        query = start_without_idle_batches(build(replay.source()), replay.spark, state_partitions)
        try:
            for b in batches:
                replay.release(b)
                await_batch(query, replay.released)
            if closing_batch:
                replay.release_empty()
                await_batch(query, replay.released)
        finally:
            query.stop()
