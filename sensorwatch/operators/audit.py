"""Audits of the published alert feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.routing import route_topic
from sensorwatch.functions.wire import WINDOW_BOUND_FORMAT
from sensorwatch.schemas import DEFAULT_ROUTES, SLIDE_SECONDS, WINDOW_SECONDS


def dedup_alert_feed(decoded: DataFrame) -> DataFrame:
    """One row per alert identity (window_start, code), with ``copies``.

    ``decoded`` is the output of ``decode_alerts`` plus the broker ``timestamp``.
    Rows without a window start or code are left out. The earliest copy (broker
    timestamp, then topic, partition, offset) supplies the other fields.
    """
    first = F.struct(
        "timestamp", "topic", "partition", "offset", "window_end", "t_avg", "h_avg", "message", "alert_time"
    )
    return (
        decoded.where(F.col("window_start").isNotNull() & F.col("code").isNotNull())
        .groupBy("window_start", "code")
        .agg(F.min(first).alias("_f"), F.count(F.lit(1)).alias("copies"))
        .select(
            "window_start", "code",
            *[F.col(f"_f.{c}").alias(c) for c in ("topic", "window_end", "t_avg", "h_avg", "message", "alert_time")],
            "copies",
        )
    )


def misrouted_alerts(decoded: DataFrame, routes: Mapping[int, str] = DEFAULT_ROUTES) -> DataFrame:
    """Records on the wrong topic for their code, or whose code routes nowhere."""
    expected = route_topic(F.col("code"), routes)
    return (
        decoded.where(F.col("code").isNotNull())
        .select("topic", "partition", "offset", "code", expected.alias("expected_topic"))
        .where(F.col("expected_topic").isNull() | (F.col("topic") != F.col("expected_topic")))
    )


def reconcile(feed: DataFrame, backfill: DataFrame) -> DataFrame:
    """Compare feed alerts with backfill alerts by (window_start text, code).

    ``feed`` is the deduplicated feed; ``backfill`` holds routed alert rows with
    a timestamp ``window_start``. Status is 'both', 'feed_only' or 'backfill_only'.
    """
    back = (
        backfill.select(
            F.date_format("window_start", WINDOW_BOUND_FORMAT).alias("window_start"), "code", "t_avg", "h_avg"
        )
        .groupBy("window_start", "code")
        .agg(F.first("t_avg").alias("backfill_t_avg"), F.first("h_avg").alias("backfill_h_avg"))
        .withColumn("_in_backfill", F.lit(True))
    )
    fed = feed.select(
        "window_start", "code",
        F.col("t_avg").alias("feed_t_avg"), F.col("h_avg").alias("feed_h_avg"),
        F.lit(True).alias("_in_feed"),
    )
    both = fed.join(back, ["window_start", "code"], "full_outer")
    status = (
        F.when(F.col("_in_feed") & F.col("_in_backfill"), "both")
        .when(F.col("_in_feed"), "feed_only")
        .otherwise("backfill_only")
    )
    return both.select(
        "window_start", "code", status.alias("status"),
        "feed_t_avg", "feed_h_avg", "backfill_t_avg", "backfill_h_avg",
    )


#: The lowest and highest threshold to try for each measure, in halves.
SWEPT_HALVES = {"temperature": (-100, 300), "humidity": (0, 200)}


def sweep_thresholds(
    windows: DataFrame, swept: Mapping[str, tuple[int, int]] = SWEPT_HALVES, length_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """measure, direction, threshold, n_windows and n_incidents for every candidate threshold.

    ``windows`` has window_start, t_avg and h_avg. Direction 'above' alerts on means greater than the
    threshold, 'below' on smaller ones; null and NaN means never alert. An alert opens an incident
    unless a window that started at most ``length_seconds`` before alerts too.

    No window meets every threshold. A window alerts up to the last threshold that its mean exceeds,
    and continues an incident up to the last one that an earlier mean exceeds as well. Both are
    counted per threshold, and sums over the higher thresholds give the result.
    """
    number = lambda mean: F.nanvl(mean, F.lit(None).cast("double"))
    means = F.inline(
        F.array(
            *[
                F.struct(F.lit(m).alias("measure"), F.lit(d).alias("direction"), (sign * number(F.col(c))).alias("mean"))
                for m, c in (("temperature", "t_avg"), ("humidity", "h_avg"))
                for d, sign in (("above", 1), ("below", -1))
            ]
        )
    )
    key = ["measure", "direction"]
    # Each mean goes to its own window and, as an earlier one, to those that start soon after.
    later = F.explode(F.sequence(F.lit(0), F.lit(length_seconds), F.lit(slide_seconds)))
    sent = windows.select(F.unix_seconds("window_start").alias("s"), means).where("mean is not null").select("*", later.alias("later"))
    met = sent.groupBy(*key, (F.col("s") + F.col("later")).alias("s")).agg(
        F.max(F.when(F.col("later") == 0, F.col("mean"))).alias("mean"), F.max(F.when(F.col("later") > 0, F.col("mean"))).alias("earlier")
    )
    both = F.when(F.col("earlier").isNotNull(), F.least("mean", "earlier"))
    steps = F.inline(
        F.array(
            F.struct(F.col("mean").alias("reached"), F.lit(1).alias("windows"), F.lit(1).alias("opened")),
            F.struct(both.alias("reached"), F.lit(0).alias("windows"), F.lit(-1).alias("opened")),
        )
    )
    bound = 1.0 + max(abs(end) for ends in swept.values() for end in ends)
    last = F.ceil(F.greatest(F.lit(-bound), F.least(F.lit(bound), 2 * F.col("reached")))) - 1
    counted = (
        met.where("mean is not null").select(*key, steps).where("reached is not null")
        .groupBy(*key, last.alias("half")).agg(F.sum("windows").alias("windows"), F.sum("opened").alias("opened"))
    )
    # Thresholds are a fixed list; for 'below', means and thresholds have the opposite sign.
    tried = [(m, d, sign * half) for m, (low, high) in swept.items() for d, sign in (("above", 1), ("below", -1)) for half in range(low, high + 1)]
    candidates = windows.sparkSession.createDataFrame(tried, "measure string, direction string, half long").withColumn("tried", F.lit(True))
    higher = Window.partitionBy(*key).orderBy(F.desc("half"))
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(higher)
    summed = candidates.join(counted, [*key, "half"], "full_outer").select(
        *key, "half", "tried", total("windows").alias("n_windows"), total("opened").alias("n_incidents")
    )
    threshold = F.when(F.col("direction") == "above", F.col("half")).otherwise(-F.col("half")) / 2
    return summed.where("tried").select(*key, threshold.alias("threshold"), "n_windows", "n_incidents")


def start_time(window_start: Column) -> Column:
    """The time that an alert's window_start states; null for any other text."""
    return F.when(
        window_start.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"), F.try_to_timestamp(window_start, F.lit(WINDOW_BOUND_FORMAT))
    )


def alert_delays(feed: DataFrame, readings: DataFrame, length_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """How long after the newest reading of its window each alert was raised.

    ``feed`` is the deduplicated feed; ``readings`` has the time of each reading and when it
    ``arrived``. Only readings of the window that had arrived by the alert's time count. Gives
    n_readings, newest_reading and delay_ms, in whole milliseconds; without readings 0 and nulls.
    Alerts whose window_start or alert_time is not a time are left out.

    Alerts meet readings in stretches as long as a window, of which a window touches at most two.
    """
    stretch = lambda s: F.floor(s / length_seconds)
    start = F.unix_seconds("start")
    alerts = feed.select("window_start", "code", "alert_time", start_time(F.col("window_start")).alias("start")).where(
        "start is not null and alert_time is not null"
    )
    touched = alerts.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(start), stretch(start + length_seconds - 1)))))
    arrivals = readings.where("timestamp is not null").select("timestamp", "arrived", stretch(F.unix_seconds("timestamp")).alias("stretch"))
    since_start = F.unix_micros("timestamp") - F.unix_micros("start")
    led_to = (touched["stretch"] == arrivals["stretch"]) & (F.col("arrived") <= F.col("alert_time")) & (since_start >= 0) & (
        since_start < F.lit(length_seconds * 1_000_000)
    )
    newest = F.max("timestamp")
    return (
        touched.join(arrivals, led_to, "left")
        .groupBy("window_start", "code", "alert_time")
        .agg(F.count("timestamp").alias("n_readings"), newest.alias("newest_reading"))
        .withColumn("delay_ms", F.floor((F.unix_micros("alert_time") - F.unix_micros("newest_reading")) / F.lit(1_000)))
    )


def merge_incidents(feed: DataFrame, length_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Alerts of one code whose windows overlap or touch, merged into one row.

    ``feed`` is the deduplicated feed. Alerts whose window_start is not a time are left out; NaN
    and null means don't count towards the extremes.

    Alerts are merged within each day first. Only what touches a day's border is then joined
    across days, so no task needs all alerts of a code.
    """
    number = lambda mean: F.nanvl(mean, F.lit(None).cast("double"))
    alerts = feed.select("code", start_time(F.col("window_start")).alias("start"), number("t_avg").alias("t"), number("h_avg").alias("h"))
    span = max(86_400, length_seconds)
    day = F.floor(F.unix_seconds("start") / span)

    def numbered(rows: DataFrame, keys: list[str], last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("start")
        gap = F.unix_seconds("start") - F.unix_seconds(F.lag(last).over(order))
        opens = rows.withColumn("opens", F.coalesce(gap > length_seconds, F.lit(True)).cast("int"))
        return opens.withColumn("incident", F.sum("opens").over(order))

    extremes = [F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"), F.min("h_min").alias("h_min"), F.max("h_max").alias("h_max")]
    daily = (
        numbered(alerts.where("start is not null").withColumn("day", day), ["code", "day"], "start")
        .groupBy("code", "day", "incident")
        .agg(
            F.min("start").alias("start"), F.max("start").alias("last"), F.count("*").alias("n"),
            F.min("t").alias("t_min"), F.max("t").alias("t_max"), F.min("h").alias("h_min"), F.max("h").alias("h_max"),
        )
    )
    at_border = (F.unix_seconds("start") - F.col("day") * span <= length_seconds) | (
        (F.col("day") + 1) * span - F.unix_seconds("last") <= length_seconds
    )
    # An incident away from the borders has its own start as key and stays alone.
    return (
        numbered(daily.withColumn("alone", F.when(~at_border, F.col("start"))), ["code", "alone"], "last")
        .groupBy("code", "alone", "incident")
        .agg(
            F.min("start").alias("incident_start"),
            F.timestamp_seconds(F.unix_seconds(F.max("last")) + length_seconds).alias("incident_end"),
            F.sum("n").alias("n_alerts"),
            *extremes,
        )
        .drop("alone", "incident")
    )
