"""The stages from documents to token ids, on small made-up rows, odd ones included."""

import random
from collections import Counter

import pytest

stages = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, row_number int"
WORDS = {
    "en": "the river runs past old houses where people sit and talk about rain in winter".split(),
    "de": "der fluss zieht an alten häusern vorbei wo leute sitzen und über regen im winter reden".split(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that trust every document below 40, and one test item."""
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def prose(seed, lang="en", n=120):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS[lang], k=n)) + f" number {seed}"


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def check(spark, stage, folder, rows, gone):
    """A stage must drop just the rows at the places ``gone`` and keep all columns; nothing comes of nothing."""
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert texts(kept) == Counter(r[:2] for i, r in enumerate(rows) if i not in gone)
    assert stage(spark, docs.where("false"), folder).count() == 0


def row(i, text, lang="en"):
    return (i, text, lang, "web", 7)


def test_bad_quality_goes_row_by_row(spark, folder):
    good = [row(i, prose(i)) for i in range(60)]
    odd = [row(None, "too short"), row(None, prose(90)), row(3, "short too"), row(3, None), row(5, prose(5)), row(None, "")]
    check(spark, stages.good_quality, folder, good + odd, {60, 62, 63, 65})


def test_unknown_languages_go_and_unlabelled_tables_stay(spark, folder):
    rows = [row(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    odd = [row(None, None), row(None, "12 34"), row(1, prose(500)), row(1, prose(500))]
    check(spark, stages.known_language, folder, rows + odd, {120, 121})
    check(spark, stages.known_language, folder, [(*r[:2], None, *r[3:]) for r in rows + odd], set())


def test_one_of_each_group_stays(spark, folder):
    rows = [row(i, prose(i)) for i in range(30)] + [row(None, None), row(None, " "), row(None, None)]
    copies = [row(None, prose(900))] * 3 + [row(7, prose(901)), row(7, prose(901)), row(8, prose(901) + " end")]
    docs = spark.createDataFrame(rows + copies, COLUMNS).repartition(4)
    kept = stages.one_of_each(spark, docs, folder)
    found = texts(kept)
    assert kept.columns == docs.columns and sum(found.values()) == len(rows) + 2
    assert all(found[r[:2]] >= 1 for r in rows) and found[None, prose(900)] == 1
    assert stages.one_of_each(spark, docs.where("false"), folder).count() == 0


def test_test_items_go(spark, folder):
    item = " ".join(f"Question{i}" for i in range(20))
    rows = [row(1, prose(1)), row(1, item), row(None, f"{prose(2)} {item}"), row(None, prose(2)), row(None, None), row(4, item), row(4, item)]
    check(spark, stages.not_in_benchmarks, folder, rows, {1, 2, 5, 6})


def test_ids_and_the_whole_run(spark, folder):
    rows = [row(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de"] * 40)] + [row(None, prose(3, "de")), row(99, "short")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    found = stages.run(spark, folder).collect()
    assert all(r.lossless and len(r.ids) > 100 for r in found)
    # Of the two equal texts one is left, whichever it is.
    assert Counter(r.doc_id if r.doc_id not in (3, None) else 3 for r in found) == Counter(range(80))
    odd = spark.createDataFrame([row(1, None), row(None, "")], COLUMNS)
    assert [list(r.ids or []) for r in stages.token_ids(spark, odd, folder).collect()] == [[], []]
