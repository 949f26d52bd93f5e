"""Exact, order-independent means of decimal measures.

Floating-point sums depend on the order of addition, so a plain ``avg`` can differ
between runs, partitionings and engines, and a mean sitting on a strict rule bound
can flip an alert. Measures are written with at most a few decimals, so each value
is summed as an integer count of 10**-scale units: addition of integers is exact
and associative, which makes partial sums safe to combine across tasks, buckets,
micro-batches and state. The mean is that exact sum divided by the count, rounded
once to double.

Values with more decimals, up to 18, are summed as 38-digit decimals, which is exact as well.
Only values of at least 1e10, far from any measurement, are summed as doubles. NaN makes
the mean NaN, infinities follow IEEE arithmetic, and nulls are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DEFAULT_SCALE = 2
# Largest magnitude summed exactly. In units it leaves a 64-bit sum room for 9 million values of
# that size per group and task, and for any number of ordinary ones.
_MAX_EXACT = 1e10
_DECIMAL = "decimal(38,18)"
# Whole numbers up to this are exact as doubles.
_EXACT_DOUBLE = 2**53


def partial_aggs(x: Column, prefix: str, scale: int = DEFAULT_SCALE) -> list[Column]:
    """Aggregates over raw values that can later be merged with :func:`merge_aggs`."""
    unit = float(10**scale)
    units = F.rint(x * unit)
    exact = F.abs(x) < _MAX_EXACT
    whole = exact & (units / unit == x)
    return [
        F.count(x).alias(f"{prefix}_cnt"),
        F.sum(F.when(whole, units.try_cast("long"))).alias(f"{prefix}_units"),
        F.sum(F.when(exact & ~whole, x.try_cast("decimal(30,18)"))).alias(f"{prefix}_fine"),
        F.sum(F.when(~exact & ~F.isnan(x), x)).alias(f"{prefix}_rest"),
        F.bool_or(F.isnan(x)).alias(f"{prefix}_nan"),
    ]


def merge_aggs(prefix: str) -> list[Column]:
    """Aggregates that combine rows produced by :func:`partial_aggs`."""
    return [
        F.sum(f"{prefix}_cnt").alias(f"{prefix}_cnt"),
        F.sum(f"{prefix}_units").alias(f"{prefix}_units"),
        F.sum(f"{prefix}_fine").cast(_DECIMAL).alias(f"{prefix}_fine"),
        F.sum(f"{prefix}_rest").alias(f"{prefix}_rest"),
        F.bool_or(f"{prefix}_nan").alias(f"{prefix}_nan"),
    ]


def merge_frames(prefix: str, frames: list[WindowSpec], to: str) -> list[Column]:
    """Like :func:`merge_aggs`, over the rows of window frames that share none; named ``to``."""

    def total(part: str, kind: str) -> Column:
        sums = [F.sum(f"{prefix}_{part}").over(f).cast(kind) for f in frames]
        added = sum((F.coalesce(s, F.lit(0).cast(kind)) for s in sums[1:]), F.coalesce(sums[0], F.lit(0).cast(kind)))
        return F.when(F.coalesce(*sums).isNotNull(), added.cast(kind))

    has_nan = F.greatest(F.lit(False), *[F.bool_or(f"{prefix}_nan").over(f) for f in frames])
    return [
        F.coalesce(total("cnt", "long"), F.lit(0).cast("long")).alias(f"{to}_cnt"),
        total("units", "long").alias(f"{to}_units"),
        total("fine", _DECIMAL).alias(f"{to}_fine"),
        total("rest", "double").alias(f"{to}_rest"),
        has_nan.alias(f"{to}_nan"),
    ]


def divide_once(total: Column, cnt: Column) -> Column:
    """A decimal total over a count, rounded only when the quotient becomes a double.

    Spark keeps few decimals in the quotient of a large decimal. So the whole part is taken off
    first; what is left is smaller than the count and keeps 24 decimals, more than can decide how
    any quotient rounds.
    """
    whole = F.floor(total.cast("double") / cnt).cast("decimal(11,0)")
    rest = (total - (whole * cnt.cast("decimal(13,0)")).cast("decimal(19,0)")).cast("decimal(31,18)")
    return (whole + rest / cnt.cast("decimal(13,0)")).cast("double")


def finish_mean(prefix: str, scale: int = DEFAULT_SCALE) -> Column:
    """The mean from merged parts: null without values, NaN if any value is NaN."""
    cnt, units, fine, rest = (F.col(f"{prefix}_{part}") for part in ("cnt", "units", "fine", "rest"))
    # Both numbers are exact as doubles, so the division rounds once.
    quick = units.cast("double") / (cnt.cast("double") * float(10**scale))
    total = F.coalesce(fine, F.lit(0).cast(_DECIMAL)) + (
        F.coalesce(units, F.lit(0)).cast("decimal(19,0)") / F.lit(10**scale)
    ).cast("decimal(37,18)")
    with_huge = (total.cast("double") + rest) / cnt.cast("double")
    return (
        F.when(cnt == 0, F.lit(None).cast("double"))
        .when(F.col(f"{prefix}_nan"), F.lit(float("nan")))
        .when(rest.isNotNull(), with_huge)
        .when(fine.isNull() & (F.abs(units) < _EXACT_DOUBLE), quick)
        .otherwise(divide_once(total.cast("decimal(37,18)"), cnt))
    )


PART_SUFFIXES = ("cnt", "units", "fine", "rest", "nan")


def part_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{s}" for s in PART_SUFFIXES]
