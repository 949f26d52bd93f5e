"""A blocked Bloom filter over 64-bit keys, built by Spark and tested in tasks.

Each key sets four bits in a single 64-bit block, so a test reads one word. The filter never
misses a key that it was built from; the few others that it lets pass are for an exact join to
remove. Its size is bounded: with more keys than ``max_blocks`` is meant for it only passes more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 20


def _bits(key: Column) -> Column:
    """The key's four bits, from its low 24 bits; the block comes from the bits above."""
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2]).bitwiseOR(masks[3])


def _block(key: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(key, 24).bitwiseAND(blocks - 1)


def build(keys: DataFrame, expected: int, max_blocks: int = MAX_BLOCKS) -> np.ndarray:
    """The filter's blocks for ``keys``, one column of well-mixed 64-bit keys."""
    blocks = min(max_blocks, 1 << max(4, (expected // KEYS_PER_BLOCK).bit_length()))
    key = F.col("key")
    rows = keys.toDF("key").where(key.isNotNull()).groupBy(_block(key, blocks).alias("block")).agg(F.bit_or(_bits(key)).alias("bits")).toArrow()
    filled = np.zeros(blocks, np.int64)
    filled[rows["block"].to_numpy()] = rows["bits"].to_numpy()
    return filled


def holds(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of some 64-bit keys the filter may hold."""
    keys = keys.view(np.uint64)
    found = blocks.view(np.uint64)[(keys >> np.uint64(24)).astype(np.int64) & (len(blocks) - 1)]
    passed = np.ones(keys.shape, bool)
    for i in range(4):
        passed &= (found >> (keys >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
    return passed


def may_contain(spark: SparkSession, key: Column, blocks: np.ndarray) -> Column:
    """Whether the filter may hold a key; false for null."""
    shared = spark.sparkContext.broadcast(blocks)

    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        passed = holds(shared.value, keys.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(passed & keys.is_valid().to_numpy(zero_copy_only=False))

    return test(key)
