"""Rule sheets: uploaded revisions of the rule file, stored as CSV text.

Each sheet is split into lines and every line parsed with Spark's own CSV reader
(``from_csv``), so quoting, doubled quotes and partial failures behave exactly as
they do for a rule file read from disk. The work is per sheet and stays in tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.schemas import RULE_COLUMNS, RULE_DDL

log = logging.getLogger(__name__)

# One line of a sheet, line breaks inside quoted fields included. Only a quote at the start of a
# field opens a quoted one. Possessive repeats keep the match linear and its stack flat.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
_LINE = f"{_FIELD}(?:,{_FIELD})*+"
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
EXPECTED_HEADER = ",".join(RULE_COLUMNS)


def header_ok(line) -> F.Column:
    """The header names the rule columns in order; case and quotes are ignored."""
    return F.lower(F.regexp_replace(line, '"', "")) == F.lit(EXPECTED_HEADER)


def _is_blank(line) -> F.Column:
    return F.regexp_like(line, F.lit(r"^\s*$"))


def _split_sheets(sheets: DataFrame) -> DataFrame:
    """Add accepted (the first line is the expected header) and body, the non-blank lines after it.

    Line breaks between lines give empty matches, which go with the blank lines.
    """
    lines = F.regexp_extract_all(F.col("content"), F.lit(_LINE), F.lit(0))
    split = sheets.withColumn("lines", lines)
    body = F.filter(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))), lambda line: ~_is_blank(line))
    return split.withColumn("accepted", F.coalesce(header_ok(F.get("lines", F.lit(0))), F.lit(False))).withColumn("body", body)


def validate_sheets(sheets: DataFrame) -> DataFrame:
    """Per sheet: accepted (header check) and n_rules (non-blank lines after it)."""
    n_rules = F.when(F.col("accepted"), F.size("body")).otherwise(F.lit(0)).cast("long")
    return _split_sheets(sheets).select("sheet_id", "file_name", "uploaded_at", "accepted", n_rules.alias("n_rules"))


def load_sheets(sheets: DataFrame) -> DataFrame:
    """Typed rules of every accepted sheet: sheet_id plus the rule columns.

    A sheet whose header is not the expected one gives no rows. A field that is
    not a number becomes null on its own; missing trailing fields are null.
    """
    lines = _split_sheets(sheets).where("accepted").select("sheet_id", F.explode_outer("body").alias("line"))
    parsed = lines.where(F.col("line").isNotNull()).select(
        "sheet_id", F.from_csv(F.col("line"), RULE_DDL, _CSV_OPTIONS).alias("r")
    )
    return parsed.select("sheet_id", *[F.col(f"r.{c}").alias(c) for c in RULE_COLUMNS])


def load_sheets_cached(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load accepted sheets once for reuse, and report the rejected ones.

    Returns (rules, rejected) where ``rejected`` lists the sheet_id and file_name
    of sheets whose header failed the check; each of them is also logged.
    """
    rejected = validate_sheets(sheets).where(~F.col("accepted")).select("sheet_id", "file_name")
    for sheet in rejected.toLocalIterator():
        log.warning("rule sheet %s (%s) rejected for a wrong header", sheet.sheet_id, sheet.file_name)
    return load_sheets(sheets).cache(), rejected
