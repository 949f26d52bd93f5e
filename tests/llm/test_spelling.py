"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sensorwatch.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def plain_groups(texts):
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        out[w] = [n, len(near), forms[w], words[forms[w]] if forms[w] else None]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].append(root)
    return out


def test_groups_equal_a_comparison_of_all_pairs(spark, tmp_path):
    draw = random.Random(4)
    base = ["".join(draw.choices("abcéß", k=draw.randrange(5, 9))) for _ in range(40)]

    def misspelt(word):
        i, letter = draw.randrange(len(word)), draw.choice("abcéÉ")
        return draw.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])

    words = base + [misspelt(w) for w in base * 4]
    words += [misspelt(w) for w in words]
    texts = [" ".join(draw.choices(words, weights=[3 ** draw.randrange(6) for _ in words], k=60)) for _ in range(300)]
    # Odd texts: none, none that counts, repeated ones and a very long word with its variant.
    texts += [None, "", "a b 12", "ÀÉ×÷ÿ" * 3, *["STRASSE strasse Straße"] * 3, *["x" * 30_000 + " " + "x" * 29_999] * 3]
    # Each of these is a form of the next, so all lead to the first.
    texts += ["stone " * 90 + "stonee " * 30 + "stoneef " * 10 + "stoneeff " * 4]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(5)
    expected = plain_groups(texts)
    assert sum(e[2] is not None for e in expected.values()) > 50 and any(e[2] != e[4] and e[2] for e in expected.values())
    for symbols in (2, 8):
        found = spelling.spelling_groups(spark, docs, f"{tmp_path}/{symbols}", spelling.Spelling(symbols=symbols)).collect()
        assert {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in found} == expected and len(found) == len(expected)


def test_no_words(spark, tmp_path):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling.spelling_groups(spark, docs, f"{tmp_path}/none").count() == 0
    assert spelling.spelling_groups(spark, docs.where("false"), f"{tmp_path}/empty").count() == 0


def test_generated_codes_are_not_sent_through_the_driver(spark, tmp_path):
    spark.createDataFrame([("stone", 9), ("stonee", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    words = spark.read.parquet(f"{tmp_path}/words")
    coded = words.select("word", "n", spelling.reduced_code(F.col("word"), 8).alias("code"))
    made = words.select("word", F.explode(spelling.nearby_codes(spark, F.col("word"), 8, None)).alias("code"))
    near = spelling.near_words(made, coded).select("word", "other", "other_n")
    assert {tuple(r) for r in near.collect()} == {("stone", "stonee", 3), ("stonee", "stone", 9)}
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
