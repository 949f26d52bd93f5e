"""The rule test: is a window's mean inside a rule's "bad" band?"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorwatch.schemas import UNUSED_BAND


def inside_band(mean: Column, low: Column, high: Column) -> Column:
    """True when low < mean < high, both ends exclusive; never null.

    A null or NaN mean or bound fails. Spark orders NaN above every number, so
    NaN is excluded explicitly rather than left to the comparison.
    """
    test = (
        (mean > low)
        & (mean < high)
        & ~F.isnan(mean)
        & ~F.isnan(low)
        & ~F.isnan(high)
    )
    return F.coalesce(test, F.lit(False))


def breaks_rule(
    t_avg: Column,
    h_avg: Column,
    temperature_min: Column,
    temperature_max: Column,
    humidity_min: Column,
    humidity_max: Column,
) -> Column:
    """A window breaks a rule when either mean lies inside that rule's band."""
    return inside_band(t_avg, temperature_min, temperature_max) | inside_band(
        h_avg, humidity_min, humidity_max
    )


def unused_pair_to_null(low: Column, high: Column, sentinel: float = UNUSED_BAND) -> tuple[Column, Column]:
    """Turn the pair (sentinel, sentinel) into (null, null); anything else stays.

    A lone sentinel is an ordinary bound. Both forms match the same windows,
    since sentinel < x < sentinel is empty and a null bound fails.
    """
    unused = (low == F.lit(sentinel)) & (high == F.lit(sentinel))
    unused = F.coalesce(unused, F.lit(False))
    return (
        F.when(unused, F.lit(None).cast("double")).otherwise(low),
        F.when(unused, F.lit(None).cast("double")).otherwise(high),
    )
