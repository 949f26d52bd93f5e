"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """id and component, the smallest id reachable, of each id in ``links`` (a, b).

    Links are turned, step by step, into links to the smallest known neighbour, until every
    component is a star around its smallest id; the number of steps grows with the logarithm of
    its size. Each step is written below ``folder``. The smallest neighbours are written before
    they are joined back, so that Spark can split the links of an id with very many.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before, step = _store(spark, links, f"{folder}/links-0"), None, 0
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before, step = state, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _store(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), f"{folder}/least-{step}")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _store(spark, larger.where("a <> b").distinct(), f"{folder}/larger-{step}")
        least = _store(spark, larger.groupBy("a").agg(F.min("b").alias("least")), f"{folder}/smaller-{step}")
        moved = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        links = _store(spark, links, f"{folder}/links-{step}")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
