"""From crawled documents to token ids, in stages that can each be run and inspected alone.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the documents of the next. ``folder`` holds the tables that stages look things up
in. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import bpe, contamination, language, near_duplicates, quality
from sensorwatch.llm.queries import trusted_documents
from sensorwatch.llm.text import unused_name, without_documents
from sensorwatch.session import work_dir
from sensorwatch.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and blank texts fail them. Equal rows stay or go together; other rows that share an id, or
    have none, are judged by themselves.
    """
    return without_documents(docs, quality.judge_quality(docs, trusted_documents(spark, folder)).where("not kept"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; all of them if none has a
    label. Null texts and texts without a letter are in no language."""
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = unused_name(docs, "found")
    judged = docs.withColumn(found, language.identify(spark, F.col("text"), model))
    return judged.where(~F.col(f"{found}.rejected")).drop(found)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, by runs of five words.

    Rows are numbered first, so that copies which share an id or have none are told apart. Null and
    blank texts are copies of nothing and stay.
    """
    out, row = work_dir(spark, "near-duplicates"), unused_name(docs, "row_number")
    # Written, because numbers given to a table that is computed again could differ.
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{out}/numbered")
    numbered = spark.read.parquet(f"{out}/numbered")
    by_row = numbered.select(F.col(row).alias("doc_id"), "text")
    copies = near_duplicates.near_duplicate_components(spark, by_row, f"{out}/run").where("not kept")
    return numbered.join(copies.select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)


def not_in_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat test items. Null and blank texts stay."""
    return contamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids and whether the ids decode to the text, byte for byte; a null text has no ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoded = docs.select("doc_id", bpe.bpe_encode_checked(spark, F.col("text"), ranks).alias("encoded"))
    return encoded.select("doc_id", "encoded.ids", "encoded.lossless")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", not_in_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of a folder."""
    out, docs = work_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
