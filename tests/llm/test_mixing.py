"""Mixing sources to target weights, against a plain version of the targets."""

import random
import re
from collections import defaultdict

import pytest

from sensorwatch.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3)):
    """Share out by weight, and share the excess of full sources out again until there is none."""
    ranked = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ranked)}
    full, left = set(), sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in ranked if s not in full)
        share = (left - sum(3 * sizes[s] for s in full)) / open_weight if open_weight else 0
        more = {s for s in ranked if s not in full and share * weight[s] > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else share * weight[s] for s in ranked}
        full |= more


def test_sources_reach_their_targets(spark, tmp_path):
    draw = random.Random(1)
    names = [None, "", "web", "Web", "é", "books", "tiny", "blank"]
    rows = [(i, " ".join(["w"] * int(draw.expovariate(0.01))), draw.choice(names[:6]), 1) for i in range(1_500)]
    # A third of all rows are copies of one text; odd rows follow.
    rows += [(10_000 + i, "one text of six words\x1c \n too", "web", 1) for i in range(800)]
    rows += [(20_000, "a b", "tiny", 1), (20_001, None, "blank", 1), (20_002, " \t", "blank", 1), (None, "a b c", "web", 1), (5, "a b", "web", 1), (5, "a b", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int").repartition(7)
    found = mixing.mix_documents(spark, docs, f"{tmp_path}/one").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    assert sorted((r.doc_id or -1, r.source or "", r["size"]) for r in found) == sorted(
        (i or -1, s or "", len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, s, _ in rows)
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
    targets = plain_targets(sizes)
    assert targets["tiny"] == 6 and targets["blank"] == 0
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(3, 0.002 * target), source
    again = mixing.mix_documents(spark, docs.repartition(3), f"{tmp_path}/two").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_short_texts_keep_higher_rates_when_a_source_shrinks(spark, tmp_path):
    rows = [(i, " ".join(["w"] * (10 if i % 2 else 100)), "a" if i < 800 else "b") for i in range(1_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_documents(spark, docs, f"{tmp_path}/run").where("source = 'a'").groupBy("size").avg("copies").collect()
    rates = {r["size"]: r["avg(copies)"] for r in found}
    # Rates are exponential in length: the one of ten times the length is the tenth power.
    assert 1 > rates[10] > rates[100] and rates[100] == pytest.approx(rates[10] ** 10, abs=0.01)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(spark, docs, f"{tmp_path}/none").count() == 0
    blank = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert [(r["size"], r.target, r.taken) for r in mixing.mix_documents(spark, blank, f"{tmp_path}/blank").collect()] == [(0, 0.0, 0)]
