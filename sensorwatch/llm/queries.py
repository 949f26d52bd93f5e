"""The operators of this package applied to the documents and pages of a folder.

Each job is a function of (spark, folder). Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names, or from ``vocabularies``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import (
    bpe,
    contamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    token_files,
    url_filter,
    warc,
)
from sensorwatch.session import work_dir
from sensorwatch.sources.tables import read_table

TOKEN_LIMIT = 4096


def _vocabulary(name: str, vocabularies: str | None) -> bytes:
    with open(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id of the documents that people labelled as good text."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's words, symbols and repeats, and whether to keep it."""
    judged = quality.judge_quality(_documents(spark, folder), trusted_documents(spark, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats test items, and which items."""
    found = contamination.find_contamination(_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_counts(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context of 4,096 tokens."""
    model = _vocabulary("piece_bpe_32k.model", vocabularies)
    counted = _documents(spark, folder).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.count_tokens(spark, F.col("text"), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken", vocabularies)
    encoded = _documents(spark, folder).select("doc_id", bpe.bpe_encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.bpe_decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def held_out() -> F.Column:
    """A quarter of the documents, by a checksum of their id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the labelled ones that are not held out."""
    docs = _documents(spark, folder)
    model = language.fit(docs.where(~held_out()))
    found = language.identify(spark, F.col("text"), model)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def token_id_files(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Write the corpus as files of token ids and list where each document lies in them."""
    tokenizer = _vocabulary("byte_bpe_50k.json", vocabularies).decode()
    out = f"{work_dir(spark, 'token-ids')}/orc"
    token_files.write_token_files(spark, _documents(spark, folder), tokenizer, out)
    return token_files.read_token_files(spark, out)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies by pairs of words, and the one document of each group to keep."""
    settings = near_duplicates.NearDuplicates(shingle_words=2)
    return near_duplicates.near_duplicate_components(
        spark, _documents(spark, folder), work_dir(spark, "near-duplicates"), settings
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in each document."""
    found = licenses.scan_licenses(spark, _documents(spark, folder))
    names = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(names, lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


#: host, path and verdict of each rule for the crawl.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl's URL rules allow or block; addresses that gave a blank page are blocked."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    blank = pages.where(~F.coalesce(F.col("html").rlike(r"\S"), F.lit(False))).select("url", F.lit("block").alias("verdict"))
    return url_filter.judge_urls(spark, pages, rules, blank)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC bundles and list the records read back from them."""
    out = f"{work_dir(spark, 'page-archive')}"
    records = warc.read_archive(warc.write_archive(spark, read_table(spark, folder, "pages"), out), out)
    return records.select(
        F.col("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix_documents(spark, _documents(spark, folder), work_dir(spark, "source-mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
