"""Temperature levels of single sensors: when they shifted, and their quantiles over any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.means import divide_once

_US = 1_000_000
#: Sums keep 12 decimals, as many as the medians that glitches are judged by.
_SUM = "decimal(26,12)"
_TOO_LARGE = 1e10


def measured(temperature: Column) -> Column:
    """Whether a temperature is a finite number; false for null."""
    return F.coalesce(F.abs(F.nanvl(temperature, F.lit(float("inf")))) < float("inf"), F.lit(False))


def level_shifts(readings: DataFrame, part_seconds: int = 86_400) -> DataFrame:
    """For each sensor, the time at which its temperature level changed most clearly.

    That is where the running sum of deviations from the sensor's mean is furthest from zero; of
    equal times the earliest. Gives sensor_id, n readings, last_before (the last time of the old
    level), t_before and t_after. Sensors with readings at one time only have no row. Readings
    without a sensor, a time or a finite temperature are skipped, and so are temperatures of 1e10 or more.

    The running sums are put together from those of each day and the totals of the days before, so
    a sensor that sends very many readings is spread over tasks.
    """
    usable = F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull() & measured(F.col("temperature"))
    value = F.col("temperature").try_cast("decimal(22,12)")
    times = (
        readings.where(usable & (F.abs("temperature") < _TOO_LARGE))
        .groupBy("sensor_id", F.unix_micros("timestamp").alias("us"))
        .agg(F.sum(value).cast(_SUM).alias("t"), F.count("*").alias("n"))
        .withColumn("part", F.floor(F.col("us") / F.lit(part_seconds * _US)))
    )
    sensor, day = Window.partitionBy("sensor_id"), Window.partitionBy("sensor_id", "part")
    earlier = sensor.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("sensor_id", "part").agg(F.sum("t").cast(_SUM).alias("t"), F.sum("n").alias("n"), F.count("*").alias("times"))
    totals = days.select(
        "sensor_id",
        "part",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("t", "n")],
        *[F.sum(c).over(sensor).alias(f"{c}_all") for c in ("t", "n", "times")],
    )
    upto = lambda c: F.sum(c).over(day.orderBy("us")) + F.col(f"{c}_earlier")
    running = times.join(totals.where("times_all > 1"), ["sensor_id", "part"]).select(
        "sensor_id", "us", upto("t").cast(_SUM).alias("t"), upto("n").alias("n"), F.col("t_all").cast(_SUM).alias("t_all"), "n_all"
    )
    # The deviations' sum times the number of readings, which needs no division.
    count = lambda c: F.col(c).cast("decimal(11,0)")
    deviation = F.abs(F.col("t") * count("n_all") - F.col("t_all") * count("n"))
    furthest = F.max(F.struct(deviation.alias("deviation"), (-F.col("us")).alias("before"), "t", "n", "t_all", "n_all"))
    mean = lambda total, n: divide_once(total.cast("decimal(37,18)"), n)
    return running.groupBy("sensor_id").agg(furthest.alias("f")).select(
        "sensor_id",
        F.col("f.n_all").alias("n"),
        F.timestamp_micros(-F.col("f.before")).alias("last_before"),
        mean(F.col("f.t"), F.col("f.n")).alias("t_before"),
        mean(F.col("f.t_all") - F.col("f.t"), F.col("f.n_all") - F.col("f.n")).alias("t_after"),
    )


#: Size of a summary. Quantiles of 1,000 are off by about 0.3 percent of a group's values.
SUMMARY_SIZE = 1_000


def daily_summaries(readings: DataFrame) -> DataFrame:
    """sensor_id, reading_date and ``summary``, a sketch of bounded size of the day's temperatures.

    Readings without a time or a finite temperature are skipped.
    """
    usable = readings.where(F.col("timestamp").isNotNull() & measured(F.col("temperature")))
    summary = F.kll_sketch_agg_double("temperature", SUMMARY_SIZE).alias("summary")
    return usable.groupBy("sensor_id", F.to_date("timestamp").alias("reading_date")).agg(summary)


def period_quantiles(summaries: DataFrame, period: str, quantiles: dict[str, float]) -> DataFrame:
    """sensor_id, period, period_start, n and the named ``quantiles`` for each period that holds a value.

    ``period`` is a unit of ``trunc`` or ``day``. Longer periods merge the summaries of their days.
    """
    start = F.col("reading_date") if period == "day" else F.trunc("reading_date", period)
    merged = summaries.groupBy("sensor_id", start.alias("period_start")).agg(F.kll_merge_agg_double("summary").alias("summary"))
    return merged.select(
        "sensor_id",
        F.lit(period).alias("period"),
        "period_start",
        F.kll_sketch_get_n_double("summary").alias("n"),
        *[F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in quantiles.items()],
    )
