"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words, and each of its documents a rate: how often the mix takes
it on average. Of all rates that meet the target, entropy balancing picks those nearest to taking
everything once. They are exponentially tilted by length, rate = exp(tilt * words), and never above
the most copies allowed. The tilt of each source solves a convex dual problem by Newton steps, all
sources at once. Every step is an aggregation over counts of lengths, not over documents.

Rates are then rounded into copies. Going from long texts to short ones, what rounding takes too
much or too little of one length is made up for by the next, so a source misses its target by no
more than about half its shortest text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_EXACT = "decimal(38,6)"


@dataclass(frozen=True)
class Mix:
    """weights: of the sources in code-point order, null last, repeated as needed. max_copies: how
    often a document is taken at most. tolerance: share of a target by which the rates may miss it.
    group: documents of equal length that one task numbers, on average."""

    weights: tuple[int, ...] = (1, 2, 3)
    max_copies: int = 3
    tolerance: float = 1e-6
    group: int = 1_000


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(lengths: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """source, source_size and target, from the counts ``n`` of documents by source and size.

    All words are shared out by weight. No target exceeds ``max_copies`` times what the source has;
    the excess goes to the others by weight. A table of one row per source is sorted in one task.
    """
    sizes = lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source") == "", "source")) - 1
    weights = F.array(*map(F.lit, mix.weights))
    weighted = sizes.withColumn("weight", F.get(weights, place % len(mix.weights)).cast("double"))
    # The fuller a source would be for its weight, the earlier it reaches its limit. The share of
    # one weight is what is left after the full ones, for the first source that it doesn't fill.
    limit = F.col("source_size") * mix.max_copies
    by_room = Window.orderBy(limit / F.col("weight"), "source")
    fuller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(fuller), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    shares = weighted.withColumn("share", left / weight_left)
    unfilled = F.when(F.col("share") * F.col("weight") <= limit, limit / F.col("weight"))
    share = F.coalesce(F.min_by("share", unfilled).over(everything), F.lit(0.0))
    target = F.least(limit.cast("double"), share * F.col("weight"))
    return shares.select("source", "source_size", target.alias("target"))


def _rate(mix: Mix) -> Column:
    return F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(mix.max_copies))))


def _balance(lengths: DataFrame, targets: DataFrame, mix: Mix, store) -> DataFrame:
    """``targets`` with each source's ``tilt``.

    Newton steps on the logarithm of the words taken; a step that leaves the range in which the
    tilt must lie is replaced by halving that range. Sums are decimal, so that reruns agree.
    """
    squares = (F.col("n").cast("double") * F.col("size") * F.col("size")).cast(_EXACT)
    per_source = lengths.groupBy("source").agg(F.sum("n").alias("n_docs"), F.sum(squares).cast("double").alias("squares"))
    full = F.col("target") >= mix.max_copies * F.col("source_size")
    near = F.log(F.col("target") / F.col("source_size")) * F.col("source_size") / F.col("squares")
    state = targets.where("target > 0").join(per_source, "source").select(
        *targets.columns,
        # With the lowest tilt even texts of one word add up to less than the target, with the
        # highest they all reach the most copies.
        (-F.greatest(F.lit(1.0), F.log(F.col("n_docs") / F.col("target")))).alias("low"),
        F.lit(math.log(mix.max_copies)).alias("high"),
        F.when(full, math.log(mix.max_copies)).otherwise(near).alias("tilt"),
    ).withColumn("tilt", F.greatest("low", F.least("high", "tilt")))
    for step in range(200):
        words = F.col("n") * F.col("size") * _rate(mix)
        grows = F.when(F.col("tilt") * F.col("size") < math.log(mix.max_copies), words * F.col("size")).otherwise(0.0)
        sums = lengths.join(state, "source").groupBy(*state.columns).agg(
            F.sum(words.cast(_EXACT)).cast("double").alias("words"), F.sum(grows.cast(_EXACT)).cast("double").alias("slope")
        )
        state = store(sums, f"tilts-{step}")
        missed = F.abs(F.col("words") - F.col("target")) / F.greatest("target", F.lit(1.0))
        if (state.agg(F.max(missed)).first()[0] or 0.0) <= mix.tolerance:
            return state.select(*targets.columns, "tilt")
        newton = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.try_divide("words", "slope")
        too_many = F.col("words") > F.col("target")
        narrowed = (
            state.withColumn("next", newton)
            .withColumn("high", F.when(too_many, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("low", F.when(too_many, F.col("low")).otherwise(F.col("tilt")))
        )
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        tilt = F.when(missed <= mix.tolerance, F.col("tilt")).when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
        state = narrowed.select(*targets.columns, "low", "high", tilt.alias("tilt"))
    raise ArithmeticError("the rates did not converge")


def round_copies(lengths: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """``lengths`` (size, n, rate) of one source with ``copies``, how often texts of a length are taken."""
    lengths = lengths.sort_values("size", ascending=False)
    wanted, taken, copies = 0.0, 0, []
    for size, n, rate in zip(lengths["size"].tolist(), lengths["n"].tolist(), lengths["rate"].tolist()):
        wanted += n * rate * size
        copies.append(min(max(round((wanted - taken) / size), 0), max_copies * n))
        taken += copies[-1] * size
    return lengths.assign(copies=copies)


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str, mix: Mix = Mix()) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken for each row of ``docs``
    (doc_id, text, source).

    size is the text's number of words, copies how often the mix takes it and taken the words that
    this brings. Null and blank texts have size 0 and are not taken. A null source is a source of
    its own. Repeated rows count each time. Reruns give equal results. ``folder`` must not exist;
    intermediate tables, none of which holds texts, are written to it.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Names get a letter in front, so that the empty text can stand for null in joins.
    named = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    sizes = store(
        docs.select("doc_id", named.alias("source"), count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")),
        "sizes",
    )
    # Copies of one text can make up a third of all rows, so texts of one length are dealt to parts.
    parts = max(1, sizes.count() // mix.group)
    sizes = sizes.withColumn("part", F.pmod("draw", F.lit(parts)))
    dealt = store(sizes.groupBy("source", "size", "part").agg(F.count("*").alias("n_part")), "parts")
    lengths = store(dealt.groupBy("source", "size").agg(F.sum("n_part").alias("n")), "lengths")
    targets = store(source_targets(lengths, mix), "targets")
    rates = lengths.where("size > 0").join(_balance(lengths, targets, mix, store), "source")
    # A group holds one row for each length that occurs in a source.
    copies = rates.select("source", "size", "n", _rate(mix).alias("rate")).groupBy("source").applyInPandas(
        lambda one: round_copies(one, mix.max_copies), "source string, size long, n long, rate double, copies long"
    )
    copies = store(copies.drop("rate"), "copies")

    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.withColumn("before", F.coalesce(F.sum("n_part").over(earlier), F.lit(0))).drop("n_part")
    before = before.join(copies, ["source", "size"], "left").join(targets, "source")
    keys = ["source", "size", "part"]
    placed = sizes.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "doc_id")))
    # All texts of a length get the same whole number of copies, and the first few one more.
    more = (F.col("before") + F.col("place") <= F.col("copies") % F.col("n")).cast("long")
    each = F.coalesce(F.floor(F.col("copies") / F.col("n")) + more, F.lit(0))
    return placed.join(before, keys).select(
        "doc_id",
        F.when(F.col("source") != "", F.substring("source", 2, 2**31 - 1)).alias("source"),
        "size",
        "source_size",
        "target",
        each.alias("copies"),
        (each * F.col("size")).alias("taken"),
    )
