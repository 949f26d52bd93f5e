"""Finding what was in force at a time, when versions replace each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def with_version_at(
    rows: DataFrame, at: str, versions: DataFrame, since: str, version: str, span_seconds: int = DAY
) -> DataFrame:
    """``rows`` with ``version``, the version that was in force at the time ``at``.

    That is the one with the latest ``since`` at or before that time; of equal times, the greatest
    version. It is null before the first version and for rows without a time.

    Rows and versions are brought together by spans of time and each span is worked through on its
    own; what was in force when a span began comes from a table of one row per span. So no task
    needs all rows, however long a version lasts. ``rows`` are read twice: cache them if they are
    costly to compute.
    """
    latest = F.struct(F.col(since).alias("since"), F.col(version).alias("version"))
    asked = rows.select(F.struct(*rows.columns).alias("row"), F.col(at).alias("at"))
    began = versions.where(F.col(since).isNotNull()).select(F.col(since).alias("at"), latest.alias("latest"))
    events = asked.unionByName(began, allowMissingColumns=True).withColumn(
        "span", F.floor(F.unix_seconds("at") / F.lit(span_seconds))
    )
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("span").agg(F.max("latest").alias("newest")).select("span", F.max("newest").over(earlier).alias("carried"))
    )
    # Without a frame of its own the window takes in all rows of the same time.
    so_far = Window.partitionBy("span").orderBy("at")
    found = events.withColumn("latest", F.max("latest").over(so_far)).where(F.col("row").isNotNull())
    return found.join(carried, "span", "left").select("row.*", F.coalesce("latest", "carried")["version"].alias(version))
