"""Batch jobs over the rule table and the uploaded rule sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators import decode as dec
from sensorwatch.operators import ranges
from sensorwatch.operators import rules as rl
from sensorwatch.operators import windows as win
from sensorwatch.operators.alerts import route_alerts
from sensorwatch.plans.readings import events_as_readings
from sensorwatch.schemas import DEFAULT_ROUTES
from sensorwatch.session import use_utc
from sensorwatch.sources import rule_sheets, tables
from sensorwatch.sources.rules import default_rules


def rules_unused_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The rule table with each unused (-999, -999) band turned into nulls."""
    return rl.normalise_unused_bands(tables.alert_rules(spark, folder))


def band_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """For every window and every rule row: does the window break the rule?"""
    use_utc(spark)
    windows = win.window_averages(dec.readings_only(tables.reading_records(spark, folder)))
    return rl.flag_windows(windows, tables.alert_rules(spark, folder).cache())


def rule_match(spark: SparkSession, folder: str) -> DataFrame:
    """Windows joined to the rules they break, before routing (all codes kept)."""
    use_utc(spark)
    windows = win.window_averages(dec.readings_only(tables.reading_records(spark, folder)))
    return rl.match_rules(windows, tables.alert_rules(spark, folder).cache())


def rules_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rules of every accepted rule sheet; sheets with a wrong header are rejected."""
    rules, _rejected = rule_sheets.load_sheets_cached(tables.rule_sheets(spark, folder))
    return rules


def rule_sheet_validation(spark: SparkSession, folder: str) -> DataFrame:
    """For each uploaded sheet: accepted or not, and how many rules it holds."""
    return rule_sheets.validate_sheets(tables.rule_sheets(spark, folder))


def alerts_per_rule_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """What-if backfill: the routed alerts each accepted rule sheet would raise."""
    use_utc(spark)
    windows = win.window_averages(dec.readings_only(tables.reading_records(spark, folder)))
    rules, _rejected = rule_sheets.load_sheets_cached(tables.rule_sheets(spark, folder))
    matched = rl.match_rules(windows, rules, rule_keys=("sheet_id",))
    return route_alerts(matched, DEFAULT_ROUTES, keys=("sheet_id",))


def events_rule_match(spark: SparkSession, folder: str) -> DataFrame:
    """Which sliding windows of the events table break which built-in rule."""
    use_utc(spark)
    windows = win.window_averages(events_as_readings(tables.read_table(spark, folder, "events")))
    matched = rl.match_rules(windows, default_rules(spark).cache())
    return matched.select(F.unix_seconds("window_start").alias("start_s"), "t_avg", "h_avg", "code")


def _customer_bands(customers: DataFrame) -> DataFrame:
    """The rule of each customer: a temperature band for even keys, a humidity band for odd ones.

    Bounds follow from the key, in thousandths, until customers can set them themselves.
    """
    key = F.col("c_custkey")
    even = F.pmod(key, F.lit(2)) == 0
    low = F.when(even, 20_000 + F.pmod(key, F.lit(10_007))).otherwise(20_000 + 4 * F.pmod(key, F.lit(10_007)))
    high = low + 1_000 + 100 * F.pmod(key, F.lit(101))
    thousandths = lambda n: n.cast("double") / 1_000
    return customers.select(
        "c_custkey", F.when(even, "temperature").otherwise("humidity").alias("kind"), thousandths(low).alias("low"), thousandths(high).alias("high")
    )


def customer_rule_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer whose own rule was broken: by how many windows, and the first and last of them."""
    use_utc(spark)
    windows = win.window_averages(dec.readings_only(tables.reading_records(spark, folder)))
    measures = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(mean).alias("x")) for kind, mean in (("temperature", "t_avg"), ("humidity", "h_avg"))
    ])
    means = windows.select(F.col("window_start").alias("at"), F.inline(measures)).cache()
    digest = ranges.summarise_bands(means, _customer_bands(tables.read_table(spark, folder, "customer")), ["c_custkey"])
    return digest.select("c_custkey", F.col("n").alias("n_windows"), F.col("first").alias("first_window"), F.col("last").alias("last_window"))
