"""Token ids of a corpus as ORC files, sorted by document.

Each row holds one document's ids. ORC stores integers run-length encoded in stripes that can be
read in parallel; every stripe has row indexes, and Bloom filters on doc_id let a look-up of
single documents skip stripes. Files follow each other in ascending order of doc_id, so the place
of any document in the whole sequence of ids follows from the lengths before it.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.bpe import id_lists
from sensorwatch.llm.pretokens import PerDistinct, chunks, lots

END_ID = 0
STRIPE_BYTES = 16 << 20
#: How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[int, tuple[Callable, list[str], PerDistinct]] = {}


def merge_ranks(tokenizer_file: str) -> dict[bytes, int] | None:
    """The ids of a tokenizer file's tokens, by their bytes, if they are ranks of merges as well.

    That holds for plain byte-level BPE whose merges made the vocabulary in the order of its ids.
    """
    file = json.loads(tokenizer_file)
    model, first = file["model"], file.get("pre_tokenizer") or {}
    level = (first.get("type"), first.get("add_prefix_space"), first.get("use_regex", True)) == ("ByteLevel", False, True)
    if not level or file.get("normalizer") or model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return None
    vocabulary = model["vocab"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if len(made) + 256 != len(vocabulary.keys() - {t["content"] for t in file["added_tokens"]}) or any(a >= b for a, b in zip(made, made[1:])):
        return None
    # Bytes that can't be printed stand in the file as the characters from number 256 on.
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in printed]
    value = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in file["added_tokens"]}
    return {bytes(value[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def _load(tokenizer_file: str) -> tuple[Callable, list[str], PerDistinct]:
    """An encoder of whole texts, the special strings and a cached encoder of chunks, made once per
    worker. Where ids are merge ranks, chunks go to the library that is faster on short strings."""
    key = hash(tokenizer_file)
    if key not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_file)

        def encode(texts: list[str]) -> list[bytes]:
            found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, "<i4").tobytes() for x in found]

        encode_chunks, ranks = encode, merge_ranks(tokenizer_file)
        if ranks is not None:
            import tiktoken

            quick = tiktoken.Encoding("from-file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            encode_chunks = lambda chunks: [np.array(quick.encode_ordinary(c), "<i4").tobytes() for c in chunks]
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        _loaded[key] = encode, special, PerDistinct(encode_chunks)
    return _loaded[key]


def encode_documents(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The ids of a text column by a tokenizer file's contents, with the end id appended.

    Null and empty texts have the end id alone. Texts are encoded by their distinct chunks; those
    that contain one of the tokenizer's special strings are encoded whole.
    """
    shared = spark.sparkContext.broadcast(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_whole, special, cache = _load(shared.value)
        end = np.array([END_ID], "<i4").tobytes()
        for texts in batches:
            encoded = []
            for lot in lots(texts):
                split = [None if any(s in t for s in special) else chunks(t) for t in lot]
                known = cache.learn(cut for cut in split if cut is not None)
                for text, cut in zip(lot, split):
                    parts = encode_whole([text]) if cut is None else [known[c] for c in cut]
                    encoded.append(b"".join([*parts, end]))
            yield id_lists(encoded)

    return encode(text)


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Write doc_id, ids, n_tokens and place (the order in the files) of each document of ``docs``
    (doc_id, text) to a new folder.

    Texts are dealt to files by ranges of doc_id and encoded there, so ids are never shuffled.
    Documents without an id come first; rows that share an id stand side by side.
    """
    sorted_docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        sorted_docs.select("doc_id", encode_documents(spark, F.col("text"), tokenizer_file).alias("ids"))
        .withColumn("n_tokens", F.size("ids").cast("long"))
        .withColumn("place", F.monotonically_increasing_id())
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true")
        .orc(folder)
    )


def checksum(ids: Column) -> Column:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip([0, *ends], ends)], pa.int64())

    return crc(ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document; start counts the ids before it.

    Starts are summed per file first, so no task sees more than one file's lengths.
    """
    files = spark.read.schema("doc_id BIGINT, ids ARRAY<INT>, n_tokens BIGINT, place BIGINT").orc(folder)
    rows = files.select(
        "doc_id",
        "n_tokens",
        "place",
        checksum(F.col("ids")).alias("ids_crc32"),
        F.col("_metadata.file_path").alias("file"),
    )
    totals = files.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("place").alias("first"), F.sum("n_tokens").alias("n")
    )
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    in_file = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(offsets), "file").select(
        "doc_id",
        (F.col("offset") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
