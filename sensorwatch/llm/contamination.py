"""Benchmark decontamination: find passages of test items inside training documents.

The words of every test item are cut into windows of n consecutive words. Their hashes form a
small table that is broadcast. Every window of every document is looked up in it, and the words of
each hit are compared. If the table is larger than a stated bound, Spark joins by shuffling: then
only hashes and positions travel, and words are fetched for the documents with hits. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.text import alphanumeric_words, positions, without_documents

WINDOW_WORDS = 13
#: About so many bytes of test windows are broadcast at most.
MAX_BROADCAST_BYTES = 256 << 20
#: A document is contaminated if at least one in so many of its words is hit.
ONE_WORD_IN = 20


def _window_hashes(length: int) -> Column:
    """length, start and hash of every window of so many words."""
    return F.transform(
        positions(1, F.size("hashes") - (length - 1)),
        lambda i: F.struct(
            F.lit(length).alias("length"), i.alias("start"), F.xxhash64(F.slice("hashes", i, length)).alias("hash")
        ),
    )


def _hashed_words(rows: DataFrame, *key: str | Column) -> DataFrame:
    words = rows.select(*key, alphanumeric_words(F.col("text")).alias("words"))
    return words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """hash, window (its words) and items (ids, as text) of each distinct window of the items.

    An item of fewer words is one window; an item without words has none.
    """
    hashed = _hashed_words(items.where(F.col("item_id").isNotNull()), "item_id").withColumn("n", F.size("hashes"))
    length = F.least(F.col("n"), F.lit(window_words))
    return (
        hashed.select("item_id", "words", "hashes", length.alias("length"), F.explode_outer(positions(1, F.col("n") - length + 1)).alias("start"))
        .where("length > 0")
        .select(
            F.xxhash64(F.slice("hashes", F.col("start"), F.col("length"))).alias("hash"),
            F.slice("words", F.col("start"), F.col("length")).alias("window"),
            F.col("item_id").cast("string").alias("item"),
        )
        .groupBy("hash", "window")
        .agg(F.collect_set("item").alias("items"))
    )


def _broadcast_hits(hashed: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """doc_id, text_hash, n_words, and the start, length and items of each hit; one row at least per document."""
    # The first entry of each document matches nothing and carries the document itself along.
    document = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("start"), F.lit(None).cast("long").alias("hash")))
    looked_up = hashed.select(
        "doc_id", "text_hash", "words", F.concat(document, *[_window_hashes(n) for n in lengths]).alias("entries")
    ).select("doc_id", "text_hash", "words", F.size("words").cast("long").alias("n_words"), F.inline_outer("entries"))
    return looked_up.join(F.broadcast(windows), "hash", "left").where(
        (F.col("start") == 0) | (F.slice("words", F.greatest("start", F.lit(1)), F.col("length")) == F.col("window"))
    )


def _shuffled_hits(hashed: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The same for a table of windows that is too large to broadcast."""
    entries = hashed.select("doc_id", "text_hash", F.explode(F.concat(*[_window_hashes(n) for n in lengths])).alias("entry"))
    possible = (
        entries.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text"), "entry.*")
        .join(windows, "hash")
        .groupBy("hit_id", "hit_text")
        .agg(F.collect_set(F.struct("start", "length", "window", "items")).alias("hits"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("text_hash").eqNullSafe(F.col("hit_text"))
    real = F.filter("hits", lambda h: F.slice("words", h["start"], h["length"]) == h["window"])
    return hashed.join(possible, same, "left").select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.inline_outer(real)
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """For each document (doc_id, text): text_hash, the ``xxhash64`` of its text; n_words; spans, the (start, length) of every window of
    an item (item_id, text) in it, words counted from 1; n_hit, the words inside any span; items,
    the sorted ids of the items found; and contaminated.

    Null and empty texts have no words and are clean. Rows equal in doc_id and text are
    judged as one document. Without items every document is clean. Other columns are not read.
    """
    windows = item_windows(items, window_words).cache()
    lengths = {window_words} | {r[0] for r in windows.select(F.size("window")).distinct().collect()}
    # Each word takes some 16 bytes beside its letters, each window and item some 64.
    weight = F.octet_length(F.array_join("window", "")) + 16 * F.size("window") + 64 * (1 + F.size("items"))
    n_bytes = windows.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    hits = _broadcast_hits if n_bytes <= max_broadcast_bytes else _shuffled_hits
    found = hits(_hashed_words(docs, "doc_id", F.xxhash64("text").alias("text_hash")), windows, sorted(lengths))
    span = F.when(F.col("start") > 0, F.struct("start", "length"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
        ),
    )
    return (
        found.groupBy("doc_id", "text_hash", "n_words")
        .agg(F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("n_hit", covered["n"])
        .withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_WORD_IN * F.col("n_hit") >= F.col("n_words")))
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without its contaminated documents, all columns kept."""
    return without_documents(docs, find_contamination(docs, items, window_words).where("contaminated"))
