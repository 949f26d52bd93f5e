"""Word splitting and small array helpers as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OTHER_SPACES = "\t\n\x0b\f\r"
_NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts of ASCII alone take Spark's faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _parts(text: Column) -> Column:
    """The parts between spaces, without empty ones; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def space_separated_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null and blank texts have none."""
    for space in _OTHER_SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return _parts(text)


def alphanumeric_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; null has none."""
    return _parts(F.regexp_replace(ascii_lower(text), _NOT_ALPHANUMERIC, " "))


def positions(first: int, last: Column) -> Column:
    """The integers from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text are those of ``unwanted`` (doc_id, text_hash).

    Other texts with the same id, or without one, stay.
    """
    unwanted = unwanted.select(F.col("doc_id").alias("unwanted_id"), F.col("text_hash").alias("unwanted_hash"))
    same = docs["doc_id"].eqNullSafe(unwanted["unwanted_id"]) & (F.xxhash64(docs["text"]) == unwanted["unwanted_hash"])
    return docs.join(unwanted, same, "left_anti")
