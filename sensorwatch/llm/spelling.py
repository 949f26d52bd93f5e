"""Grouping spelling variants: words that differ by one letter from a much more frequent one.

Comparing all words of a vocabulary would grow with its square. Instead letters are hashed to a few
symbols, which makes short codes of words, and all codes that one edit can make from a word's own
are generated. If two words are one edit apart, the code of one is among those made from the other,
so a join on codes finds every such pair; the words themselves are then compared. A Bloom filter of
the codes that occur keeps most generated ones out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import bloom
from sensorwatch.llm.text import ascii_lower
from sensorwatch.llm.word_hashes import mix

LETTERS = r"[A-Za-zÀ-ÿ]+"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES_AT_ONCE = 1 << 20
#: The filter passes through the driver, so it has this many 64-bit blocks at most.
MAX_FILTER_BLOCKS = 1 << 21
#: With more words a filter of that size would let most codes pass, so it is left out.
MAX_FILTER_WORDS = 20_000_000


@dataclass(frozen=True)
class Spelling:
    """min_letters, min_count: which words count. dominance: how many times as frequent as a word
    its form must be. symbols: the size of the reduced alphabet."""

    min_letters: int = 5
    min_count: int = 3
    dominance: int = 2
    symbols: int = 8


def vocabulary(docs: DataFrame, settings: Spelling = Spelling()) -> DataFrame:
    """word and n, its number of occurrences in the whole texts of ``docs``.

    Words are runs of Latin letters, only A-Z lower-cased. A null text has none.
    """
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    counted = docs.select(F.explode_outer(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where((F.char_length("word") >= settings.min_letters) & (F.col("n") >= settings.min_count))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _own_codes(symbols: np.ndarray) -> np.ndarray:
    return (symbols * _powers(_BASE, symbols.shape[1])).sum(1, dtype=np.uint64)


def _edited_codes(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """The codes that one edit or none makes from words of one length, given as rows of symbols.

    A code is a polynomial in the symbols, so each edit changes it by what stands at one place and
    by a shift of what follows.
    """
    up = _powers(_BASE, symbols.shape[1] + 1)
    terms = symbols * up[:-1]
    start = np.zeros((len(symbols), 1), np.uint64)
    upto = np.concatenate([start, np.cumsum(terms, 1, dtype=np.uint64)], 1)
    after = upto[:, -1:] - upto
    parts = [upto[:, -1:], upto[:, :-1] + after[:, 1:] * np.uint64(_INVERSE)]
    for symbol in np.arange(1, alphabet + 1, dtype=np.uint64):
        parts.append(upto[:, :-1] + symbol * up[:-1] + after[:, 1:])
        parts.append(upto + symbol * up + after * np.uint64(_BASE))
    return np.concatenate(parts, 1)


def _by_length(words: pa.Array, alphabet: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words as rows of symbols, in lots of equal length, with their places in the array."""
    texts = words.to_pylist()
    lengths = np.array([len(w) for w in texts], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        at_once = max(1, _CODES_AT_ONCE // int(2 * (length + 1) * (alphabet + 1)))
        for i in range(0, len(places), at_once):
            chosen = places[i : i + at_once]
            points = np.frombuffer("".join([texts[k] for k in chosen]).encode("utf-32-le"), np.uint32)
            yield chosen, (mix(points.astype(np.uint64)) % np.uint64(alphabet) + np.uint64(1)).reshape(len(chosen), length)


def reduced_code(word: Column, alphabet: int) -> Column:
    """The code of a word's letters, hashed to ``alphabet`` symbols."""

    @F.arrow_udf("long")
    def code(words: pa.Array) -> pa.Array:
        codes = np.zeros(len(words), np.uint64)
        for places, symbols in _by_length(words, alphabet):
            codes[places] = mix(_own_codes(symbols))
        return pa.array(codes.view(np.int64))

    return code(word)


def nearby_codes(spark: SparkSession, word: Column, alphabet: int, present: np.ndarray | None) -> Column:
    """The distinct codes that at most one edit makes from a word's own and that may be ``present``."""
    shared = spark.sparkContext.broadcast(present)

    @F.arrow_udf("array<long>")
    def codes(words: pa.Array) -> pa.Array:
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        for places, symbols in _by_length(words, alphabet):
            made = np.sort(mix(_edited_codes(symbols, alphabet)), 1)
            keep = np.ones(made.shape, bool)
            keep[:, 1:] = made[:, 1:] != made[:, :-1]
            if shared.value is not None:
                keep &= bloom.holds(shared.value, made)
            ends = np.cumsum(keep.sum(1))[:-1]
            for place, own in zip(places, np.split(made[keep].view(np.int64), ends)):
                found[place] = own
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))

    return codes(word)


def near_words(made: DataFrame, coded: DataFrame) -> DataFrame:
    """word, other and other_n of all words one edit apart, given the codes ``made`` from words
    (word, code) and the words' own (word, n, code).

    Spark estimates the generated codes by the small file of words that they come from, and would
    send them all to every task through the driver. So the join is always by shuffle.
    """
    others = coded.select("code", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # A word is at distance 0 from itself; -1 stands for more than one edit.
    return made.join(others.hint("merge"), "code").where(F.levenshtein("word", "other", 1) == 1)


def spelling_groups(spark: SparkSession, docs: DataFrame, folder: str, settings: Spelling = Spelling()) -> DataFrame:
    """word, n, n_near, form, form_n and root of each word in ``docs`` (text) that counts.

    n_near is the number of words that differ from it by one inserted, deleted or replaced letter.
    The most frequent of them, the first by code point if several are, is the word's form, if it is
    frequent enough; form_n is its count. Following forms to the last gives the root, the word
    itself if it has no form. Null and empty texts have no words. Repeated rows count each time.
    ``folder`` must not exist; intermediate tables, none of which holds texts, are written to it.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = store(vocabulary(docs, settings), "words")
    coded = store(words.select("word", "n", reduced_code(F.col("word"), settings.symbols).alias("code")), "codes")
    n_words = words.count()
    present = bloom.build(coded.select("code"), n_words, MAX_FILTER_BLOCKS) if n_words <= MAX_FILTER_WORDS else None
    made = words.repartition(F.col("word")).select("word", F.explode(nearby_codes(spark, F.col("word"), settings.symbols, present)).alias("code"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    near = near_words(made, coded).groupBy("word").agg(F.count("*").alias("n_near"), best)
    chosen = F.col("n_near").isNotNull() & (-F.col("best.n") >= settings.dominance * F.col("n"))
    grouped = store(
        words.join(near.hint("merge"), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("best.other")).alias("form"),
            F.when(chosen, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    return grouped.join(_roots(grouped, store).hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(grouped: DataFrame, store) -> DataFrame:
    """word and root of the words that have a form.

    Each step doubles the distance that is followed. A form is more frequent than its word, so
    there are no circles.
    """
    follow, step = store(grouped.where("form is not null").select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        step += 1
        further = follow.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = follow.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = store(moved, f"roots-{step}")
        follow = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return follow
