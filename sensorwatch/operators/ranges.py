"""Joining numbers to the bands that hold them, without comparing all pairs.

The number line is cut into cells whose widths are powers of two. A band is named by few cells of
about its own width and a number by the one cell of each width that holds it, so that both meet in
a join on equality. The exact test, both ends exclusive, follows.

Where only a summary per band is wanted, numbers are summed up per cell first. A band then takes
the sums of the cells inside it, at most two of each width, and looks at single numbers only in
the two cells where it begins and ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are 2**level wide. Numbers beyond the limit share the outermost cells.
FINEST, COARSEST = -10, 30
_LIMIT = 2.0**31


def _cell(x: Column, level: Column) -> Column:
    within = F.greatest(F.least(x, F.lit(_LIMIT)), F.lit(-_LIMIT))
    return F.floor(within / F.pow(F.lit(2.0), level)).cast("long")


def _no_nan(x: Column) -> Column:
    return F.nanvl(x, F.lit(None).cast("double"))


def band_cells(low: Column, high: Column) -> Column:
    """The cells (level, cell) that cover a band, at most five; none if nothing can lie inside it."""
    width = F.least(high - low, F.lit(_LIMIT))
    level = F.greatest(F.least(F.ceil(F.log2(width)), F.lit(COARSEST)), F.lit(FINEST)).cast("int")
    cells = F.transform(
        F.sequence(_cell(low, level), _cell(high, level)), lambda c: F.struct(level.alias("level"), c.alias("cell"))
    )
    return F.when(_no_nan(low) < _no_nan(high), cells)


def number_cells(x: Column, levels: list[int]) -> Column:
    """The cell of each of the given levels that holds a number; none for null and NaN."""
    cells = F.array(*[F.struct(F.lit(n).alias("level"), _cell(x, F.lit(n)).alias("cell")) for n in levels])
    return F.when(_no_nan(x).isNotNull(), cells)


def summarise_bands(numbers: DataFrame, bands: DataFrame, keys: list[str]) -> DataFrame:
    """For each band that holds a number: its ``keys``, n, first and last.

    ``numbers`` has kind, x and at, ``bands`` the keys, kind, low and high; a band holds the
    numbers of its own kind between its ends, which are exclusive. n is how many they are, first
    and last the smallest and greatest ``at`` among them. Null and NaN are in no band. Bands with
    equal keys count as one, so they must not overlap.
    """
    numbers = numbers.where(_no_nan(F.col("x")).isNotNull())
    bands = bands.where(_no_nan(F.col("low")) < _no_nan(F.col("high")))
    finest = F.lit(FINEST)
    totals = [F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")]

    # Whole cells. The cells of a width that lie inside a band are a run; only those at its ends
    # can lie in a wider cell that does not, and these are the ones to take.
    widths = range(COARSEST - FINEST + 1)
    first, last = F.col("low_cell") + 1, F.col("high_cell") - 1

    def ends(width: int) -> Column:
        size = F.lit(2**width).cast("long")
        a = F.floor((first + size - 1) / size).cast("long")
        b = F.floor((last + 1) / size).cast("long") - 1
        taken = F.array(F.when(F.pmod(a, F.lit(2)) == 1, a), F.when(F.pmod(b, F.lit(2)) == 0, b))
        cells = F.transform(F.array_compact(taken), lambda c: F.struct(F.lit(width).alias("width"), c.alias("cell")))
        return F.when(a <= b, cells).otherwise(F.array().cast("array<struct<width: int, cell: bigint>>"))

    in_cells = bands.withColumn("low_cell", _cell(F.col("low"), finest)).withColumn("high_cell", _cell(F.col("high"), finest))
    whole = in_cells.select(*keys, "kind", F.inline(F.flatten(F.array(*[ends(w) for w in widths]))))
    per_finest = (
        numbers.groupBy("kind", _cell(F.col("x"), finest).alias("cell"))
        .agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    wider = F.array(*[F.struct(F.lit(w).alias("width"), F.floor(F.col("cell") / F.lit(2**w)).cast("long").alias("cell")) for w in widths])
    summed = per_finest.select("kind", "n", "first", "last", F.inline(wider)).groupBy("kind", "width", "cell").agg(*totals)
    inner = whole.join(summed, ["kind", "width", "cell"]).select(*keys, "n", "first", "last")

    # The cells where bands begin and end, number by number.
    edges = in_cells.select(*keys, "kind", "low", "high", F.explode(F.array_distinct(F.array("low_cell", "high_cell"))).alias("cell"))
    singles = numbers.select("kind", "x", "at", _cell(F.col("x"), finest).alias("cell"))
    outer = edges.join(singles, ["kind", "cell"]).where("low < x and x < high").select(
        *keys, F.lit(1).cast("long").alias("n"), F.col("at").alias("first"), F.col("at").alias("last")
    )
    return inner.unionByName(outer).groupBy(*keys).agg(*totals)
