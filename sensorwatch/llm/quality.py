"""Quality rules: simple counts of each text, and how much its words resemble trusted texts.

The resemblance is a log-likelihood ratio. Two multinomials over hashed n-grams, the words and the
pairs of adjacent words, are counted: one from documents that are trusted and one from the whole
corpus. Words are known by their 64-bit hashes; pairs, of which there are far more, share a fixed
number of buckets. A document's score is the sum over its n-grams of the log of the ratio of the
two, divided by its number of words, so long and short documents compare; documents under a fixed
threshold are rejected. Everything runs as DataFrame operations.

Arrays are spread over rows by the ``_outer`` functions: for the others, Spark infers a filter on the
array's size and would compute the array again inside that filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.text import positions, space_separated_words
from sensorwatch.session import work_dir

SYMBOLS = r"[#*$%&|<>]"


#: Ids of trusted documents are sent to every task up to this number, at some 16 bytes each.
MAX_BROADCAST_TRUSTED = 10_000_000


@dataclass(frozen=True)
class QualityRules:
    """min_words, max_repeat_percent: the base rules. smoothing: added to each word's
    count. pair_buckets: number of buckets for pairs of words, which are sent to every task.
    pair_smoothing: added to each bucket's count, so that buckets with few pairs, which tell little,
    hardly matter. frequent: a word is frequent if it makes up one in so many words and pairs. min_score: log ratio per word that a document needs."""

    min_words: int = 50
    max_repeat_percent: int = 50
    frequent: int = 10_000_000
    smoothing: float = 1.0
    pair_buckets: int = 1 << 18
    pair_smoothing: float = 100.0
    min_score: float = -0.4


def _is_pair(rules: QualityRules) -> Column:
    return F.col("hash").between(0, rules.pair_buckets - 1)


def _words(docs: DataFrame, rules: QualityRules, *columns: str | Column) -> DataFrame:
    """The columns, ``word`` and ``pair``, one row per word of ``text``: the word's hash and the bucket
    of the pair that it starts, null for the last word. A text without words has one row of nulls.

    Words are hashed after they are spread over rows, in compiled code; functions over whole arrays
    are interpreted, which takes twice as long.
    """
    # The columns are computed before the words are spread over rows, not once for each of them.
    docs = docs.select(*columns, space_separated_words(F.col("text")).alias("words"))
    kept = [c for c in docs.columns if c != "words"]
    word, following = F.xxhash64("spelling"), F.get("words", F.col("place") + 1)
    bucket = F.pmod(F.xxhash64(word, F.xxhash64(following)), F.lit(rules.pair_buckets).cast("long"))
    return docs.select(*kept, "words", F.posexplode_outer("words").alias("place", "spelling")).select(
        *kept,
        F.when(F.col("spelling").isNotNull(), word).alias("word"),
        F.when(following.isNotNull(), bucket).alias("pair"),
    )


def log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules, max_broadcast: int = MAX_BROADCAST_TRUSTED
) -> DataFrame:
    """hash, log_ratio, frequent: one row per word of the corpus and bucket of pairs.

    Trusted counts are scaled to the size of the corpus before smoothing. A word that occurs once,
    in no trusted document, thus counts against a text however small the trusted part is. The
    counts are written to the shared folder, as several steps read them.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(1))
    if chosen.count() <= max_broadcast:
        # Texts stay where they are.
        chosen = F.broadcast(chosen)
    flagged = docs.select("doc_id", "text").join(chosen, "doc_id", "left")
    both = F.when(F.col("pair").isNotNull(), F.array("word", "pair")).otherwise(F.array("word"))
    counts = (
        _words(flagged, rules, "trusted")
        .select("trusted", F.explode_outer(both).alias("hash"))
        .groupBy("hash")
        .agg(F.count("trusted").alias("target"), F.count(F.lit(1)).alias("raw"))
    )
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "word-counts")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.agg(F.sum("target").alias("all_target"), F.sum("raw").alias("all_raw"), F.count(F.lit(1)).alias("n_hashes"))
    scaled = F.when(F.col("all_target") > 0, F.col("target") * F.try_divide("all_raw", "all_target")).otherwise(
        F.try_divide("all_raw", "n_hashes")
    )
    smoothing = F.when(_is_pair(rules), rules.pair_smoothing).otherwise(rules.smoothing)
    return counts.crossJoin(F.broadcast(totals)).select(
        "hash",
        F.log((scaled + smoothing) / (F.col("raw") + smoothing)).alias("log_ratio"),
        (F.col("raw") * rules.frequent >= F.col("all_raw")).alias("frequent"),
    )


def word_scores(docs: DataFrame, ratios: DataFrame, rules: QualityRules) -> DataFrame:
    """doc_id, text_hash and score, the log ratio of a text's n-grams per word; none without words.

    Frequent words, of which there can only be a bounded number, and the buckets of pairs are looked
    up by broadcast and summed up where the text is. Only the few occurrences of other words are
    joined by shuffle.
    """
    document = ["doc_id", "text_hash"]
    words = _words(docs, rules, "doc_id", F.xxhash64("text").alias("text_hash")).where("word is not null")
    common = F.broadcast(ratios.where(F.col("frequent") & ~_is_pair(rules)).select(F.col("hash").alias("word"), "log_ratio"))
    pairs = F.broadcast(ratios.where(_is_pair(rules)).select(F.col("hash").alias("pair"), F.col("log_ratio").alias("pair_ratio")))
    known = F.coalesce("log_ratio", F.lit(0.0)) + F.coalesce("pair_ratio", F.lit(0.0))
    sums = words.join(common, "word", "left").join(pairs, "pair", "left").groupBy(*document).agg(F.sum(known).alias("total"), F.count("word").alias("n"))
    others = ratios.where(~F.col("frequent") & ~_is_pair(rules)).select(F.col("hash").alias("word"), "log_ratio")
    rare = words.select(*document, "word").join(common, "word", "left_anti").join(others, "word").groupBy(*document).agg(F.sum("log_ratio").alias("total"))
    both = sums.unionByName(rare, allowMissingColumns=True)
    return both.groupBy(*document).agg((F.sum("total") / F.sum("n")).alias("score"))


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add hashes (one for each of ``words``) and n_repeat_words.

    Repeated 3-word windows are found by sorting, in one array of integers, each window's hash
    with its position in the low bits: equal windows then stand side by side. In long texts little
    is left of the hash, so the words of neighbours are compared.
    """
    n, bits, low_bits = F.size("hashes"), F.col("bits"), F.col("low_bits")
    # None is null. Saying so lets Spark sort plain integers, not objects.
    windows = F.transform(
        positions(0, n - 3),
        lambda i: F.coalesce(
            F.call_function("shiftleft", F.xxhash64(*[F.get("hashes", i + k) for k in range(3)]), bits)
            .bitwiseOR(i.cast("long")),
            F.lit(0).cast("long"),
        ),
    )
    words_at = lambda place: F.slice("hashes", (place + 1).cast("int"), 3)
    equal_neighbours = F.flatten(
        F.filter(
            F.zip_with(
                "windows",
                F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))),
                lambda a, b: F.when(
                    (F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0)
                    & (words_at(a.bitwiseAND(low_bits)) == words_at(b.bitwiseAND(low_bits))),
                    F.array(a.bitwiseAND(low_bits), b.bitwiseAND(low_bits)),
                ),
            ),
            lambda pair: pair.isNotNull(),
        )
    )
    covered = F.aggregate(
        F.array_sort(F.array_distinct(equal_neighbours)),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + 3 - F.greatest(a["end"] - p, F.lit(0))).alias("n")),
    )
    return (
        docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("bits", F.length(F.bin(n)))
        .withColumn("low_bits", F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        .withColumn("windows", F.sort_array(windows))
        .withColumn("n_repeat_words", covered["n"])
    )


def judge_quality(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    score and kept for each row of ``docs`` (doc_id, text); ``trusted`` (doc_id) names the documents
    that stand for good text.

    A null or blank text has no words, so it fails the base rules; its score is null. Without any
    trusted document the target is uniform. Equal rows are judged alike, and text_hash, the
    ``xxhash64`` of the text, tells others apart where ids are missing or repeated. Other columns
    are not read.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        space_separated_words(text).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    ).select(
        "doc_id",
        "text_hash",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    columns = ["doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scores = word_scores(docs, log_ratios(docs, trusted, rules), rules).withColumnsRenamed({"doc_id": "own_id", "text_hash": "own_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    kept = ~failed & F.coalesce(F.round("score", 9) >= rules.min_score, F.lit(False))
    return _with_repeats(counted).select(*columns).join(scores, same, "left").select(
        *columns, failed.alias("base_failed"), "score", kept.alias("kept")
    )
