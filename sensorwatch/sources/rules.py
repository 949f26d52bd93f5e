"""Threshold rules: a CSV file, the built-in defaults, and a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.schemas import RULE_COLUMNS, RULE_SCHEMA

# The four standard rules: id, humidity band, temperature band, code, message.
# -999, -999 marks an unused band.
DEFAULT_RULES = [
    (1, 0.0, 40.0, -999.0, -999.0, "101", "It's too dry"),
    (2, 60.0, 100.0, -999.0, -999.0, "102", "It's too wet"),
    (3, -999.0, -999.0, -300.0, 30.0, "103", "It's too cold"),
    (4, -999.0, -999.0, 40.0, 300.0, "104", "It's too hot"),
]

# Rules are broadcast to every task only when their count is at most this.
BROADCAST_RULE_LIMIT = 100_000


def default_rules(spark: SparkSession) -> DataFrame:
    """The built-in rules, used when no rule file is given."""
    return spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA)


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule file with a header, under the declared rule schema.

    The header is checked against the schema (``enforceSchema=false``), so a
    file whose columns were reordered is rejected instead of silently swapping
    bounds. The result is cached: rules are read once and reused by every batch.
    """
    return (
        spark.read.schema(RULE_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .csv(path)
        .select(*RULE_COLUMNS)
        .cache()
    )


def load_rules(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Rules from ``path``, or the defaults when no path is given.

    A path that is given but missing is an error, not a reason to fall back.
    """
    if path is None:
        return default_rules(spark).cache()
    return read_rules_csv(spark, path)


def sized_for_broadcast(rules: DataFrame, limit: int = BROADCAST_RULE_LIMIT) -> DataFrame:
    """Mark a rule table for broadcast after checking that it is small.

    Rules are cached, so the count is cheap. A table over the limit is joined
    without the hint and Spark plans the nested-loop join on its own.
    """
    if rules.count() <= limit:
        return F.broadcast(rules)
    return rules
