"""Judging windows against threshold rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.bands import breaks_rule, inside_band, unused_pair_to_null
from sensorwatch.operators.ranges import band_cells, number_cells
from sensorwatch.sources.rules import BROADCAST_RULE_LIMIT, sized_for_broadcast


def normalise_unused_bands(rules: DataFrame) -> DataFrame:
    """Replace each unused band, the pair (-999, -999), by a pair of nulls."""
    h_min, h_max = unused_pair_to_null(F.col("humidity_min"), F.col("humidity_max"))
    t_min, t_max = unused_pair_to_null(F.col("temperature_min"), F.col("temperature_max"))
    return rules.select(
        "id",
        h_min.alias("humidity_min"),
        h_max.alias("humidity_max"),
        t_min.alias("temperature_min"),
        t_max.alias("temperature_max"),
        "code",
        "message",
    )


def _rule_side(rules: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return rules.select(
        *extra,
        F.col("id").alias("rule_id"),
        F.col("humidity_min").alias("_h_min"),
        F.col("humidity_max").alias("_h_max"),
        F.col("temperature_min").alias("_t_min"),
        F.col("temperature_max").alias("_t_max"),
        "code",
        "message",
    )


def _side_test() -> F.Column:
    return breaks_rule(
        F.col("t_avg"), F.col("h_avg"), F.col("_t_min"), F.col("_t_max"), F.col("_h_min"), F.col("_h_max")
    )


def flag_windows(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (window, rule) pair with ``matches``, true when the window breaks the rule.

    The rule table is small and size-checked, so it is broadcast and each task
    pairs its own windows with it; windows never move.
    """
    side = sized_for_broadcast(_rule_side(rules))
    return windows.crossJoin(side).select("window_start", "rule_id", "code", _side_test().alias("matches"))


def match_rules(
    windows: DataFrame, rules: DataFrame, rule_keys: tuple[str, ...] = (), limit: int = BROADCAST_RULE_LIMIT
) -> DataFrame:
    """One row per (window, rule) that the window breaks.

    A rule table of up to ``limit`` rows is broadcast, which makes the join a nested loop, linear in
    the number of windows. Larger ones are joined by the cells that their bands lie in.
    ``rule_keys`` are extra rule columns to carry (e.g. the sheet of a rule).
    """
    side = _rule_side(rules, rule_keys)
    if rules.count() <= limit:
        matched = windows.join(F.broadcast(side), _side_test(), "inner")
    else:
        matched = _join_by_cells(windows, side)
    return matched.select(*rule_keys, *windows.columns, "rule_id", "code", "message")


def _join_by_cells(windows: DataFrame, side: DataFrame) -> DataFrame:
    """The windows and rules for which :func:`_side_test` holds, without trying all pairs."""
    def cells(of: dict[str, F.Column]) -> F.Column:
        """The cells of both measures, each with the measure's name."""
        named = lambda m: lambda c: F.struct(F.lit(m).alias("measure"), c["level"].alias("level"), c["cell"].alias("cell"))
        none = F.array().cast("array<struct<measure: string, level: int, cell: bigint>>")
        return F.concat(*[F.coalesce(F.transform(found, named(m)), none) for m, found in of.items()])

    bands = {m: band_cells(F.col(f"_{m}_min"), F.col(f"_{m}_max")) for m in ("t", "h")}
    by_cell = side.select("*", F.inline(cells(bands)))
    # At most one row for each width of a cell.
    levels = [r.level for r in by_cell.select("level").distinct().collect()] or [0]
    means = {m: number_cells(F.col(f"{m}_avg"), levels) for m in ("t", "h")}
    met = windows.select("*", F.inline(cells(means))).join(by_cell, ["measure", "level", "cell"])
    in_t, in_h = (inside_band(F.col(f"{m}_avg"), F.col(f"_{m}_min"), F.col(f"_{m}_max")) for m in ("t", "h"))
    # A rule whose two bands both hold is met twice.
    return met.where(F.when(F.col("measure") == "t", in_t).otherwise(in_h & ~in_t))


def match_rules_in_force(windows: DataFrame, rules: DataFrame, version: str) -> DataFrame:
    """One row per window and rule that it breaks, out of the rules of the window's own version.

    Both tables have the column ``version``; a null one is a version like any other.
    """
    side = sized_for_broadcast(_rule_side(rules.withColumnRenamed(version, "_version"), ("_version",)))
    own = windows[version].eqNullSafe(side["_version"])
    return windows.join(side, own & _side_test()).select(*windows.columns, "rule_id", "code", "message")


# Rule tables up to this many rows are inlined into the plan as a literal array.
INLINE_RULE_LIMIT = 1_000


def match_rules_inline(windows: DataFrame, rules: DataFrame, limit: int = INLINE_RULE_LIMIT) -> DataFrame:
    """Like :func:`match_rules`, with the rules compiled into the query as literals.

    The rule table is read once (its size is checked first) and each window is
    tested against the literal array in the same stage as the aggregate, so no
    join or broadcast runs per micro-batch. Larger tables fall back to the join.
    """
    if rules.count() > limit:
        return match_rules(windows, rules)
    rows = _rule_side(rules).collect()
    if not rows:
        return match_rules(windows, rules)
    literal = F.array(*[
        F.struct(
            F.lit(r["rule_id"]).cast("int").alias("rule_id"),
            F.lit(r["_h_min"]).cast("double").alias("_h_min"),
            F.lit(r["_h_max"]).cast("double").alias("_h_max"),
            F.lit(r["_t_min"]).cast("double").alias("_t_min"),
            F.lit(r["_t_max"]).cast("double").alias("_t_max"),
            F.lit(r["code"]).cast("string").alias("code"),
            F.lit(r["message"]).cast("string").alias("message"),
        )
        for r in rows
    ])

    def broken(rule):
        return breaks_rule(
            F.col("t_avg"), F.col("h_avg"), rule["_t_min"], rule["_t_max"], rule["_h_min"], rule["_h_max"]
        )

    hits = windows.select(*windows.columns, F.explode(F.filter(literal, broken)).alias("_rule"))
    return hits.select(*windows.columns, "_rule.rule_id", "_rule.code", "_rule.message")
