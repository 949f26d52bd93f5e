"""License scans by diagonal voting.

Templates are the word sequences of license names and notices. Every run of k words of a
document is hashed and joined with the positions of equal runs in the templates. Hits of one
template whose offset (place in the document minus place in the template) is equal lie on one
diagonal; an insertion or a deletion moves the following hits to a neighbouring diagonal. Votes are
counted per diagonal and neighbouring diagonals are merged into spans. A span is accepted if the
document's words there, read in order, repeat enough of the template: each place counts once.

Related licenses share most of their notice. So a span must also repeat the runs that tell its
template from each template that is much the same, and of notices that begin at one word the one
that explains most of the text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.word_hashes import ALPHANUMERIC, mix, word_hashes

#: Words that must stand consecutively, and the label that they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} Public License as"
    " published by the Free Software Foundation"
)
_APACHE_NOTICE = (
    "Licensed under the Apache License, Version {} (the License); you may not use this file except in compliance with"
    " the License"
)
_CREATIVE_COMMONS = "This work is licensed under a Creative Commons Attribution"
#: What may follow "Attribution" in the name of a Creative Commons license.
_CREATIVE_COMMONS_TERMS = {
    "cc-by": [""],
    "cc-by-sa": ["ShareAlike", "Share Alike"],
    "cc-by-nd": ["NoDerivatives", "No Derivatives", "NoDerivs"],
    "cc-by-nc": ["NonCommercial", "Non Commercial"],
    "cc-by-nc-sa": ["NonCommercial ShareAlike", "Non Commercial Share Alike"],
    "cc-by-nc-nd": ["NonCommercial NoDerivatives", "Non Commercial No Derivatives", "NonCommercial NoDerivs"],
}
#: Opening sentences of public license notices, and the label that they give.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software without restriction": "mit-text",
    _APACHE_NOTICE.format("2.0"): "apache-2.0-notice",
    _APACHE_NOTICE.format("1.1"): "apache-1.1-notice",
    _GNU_NOTICE.format("GNU General"): "gpl-notice",
    _GNU_NOTICE.format("GNU Affero General"): "agpl-notice",
    _GNU_NOTICE.format("GNU Lesser General"): "lgpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd-text",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-text",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0-notice",
    **{f"{_CREATIVE_COMMONS} {name}": label for label, names in _CREATIVE_COMMONS_TERMS.items() for name in names},
}
RUN_WORDS = 2
MAX_SHIFT = 3
MIN_SHARE = 0.7


def _runs(hashes: np.ndarray) -> np.ndarray:
    """A hash of every run of ``RUN_WORDS`` words."""
    n = len(hashes) - RUN_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    rolled = hashes[:n]
    for k in range(1, RUN_WORDS):
        rolled = rolled * np.uint64(0x100000001B3) + hashes[k : k + n]
    return mix(rolled).view(np.int64)


def _run_hashes(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [(len(h), _runs(h)) for h in word_hashes(texts, ALPHANUMERIC)]
            # The number of words leads each list.
            parts = [np.concatenate([[n], r]) for n, r in found]
            ends = np.cumsum([0, *map(len, parts)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))

    return runs(text)


def verify(lines: list[dict]) -> tuple[int, int]:
    """The most template places that a span repeats in order, and the first diagonal of those.

    ``lines`` are its diagonals, each with the places found on it. From one place to the next the
    diagonal may change by ``MAX_SHIFT``.
    """
    hits = sorted((line["diagonal"] + place, place) for line in lines for place in line["places"])
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for pos, place in hits:
        before = [
            (best[at][0], -best[at][1])
            for earlier in range(place)
            for shift in range(-MAX_SHIFT, MAX_SHIFT + 1)
            if (at := (pos - place + shift + earlier, earlier)) in best and at[0] < pos
        ]
        n, start = max(before, default=(0, place - pos))
        best[pos, place] = n + 1, min(-start, pos - place)
    n, start = max(((n, -start) for n, start in best.values()), default=(0, 0))
    return n, -start


def _verified(lines: Column, template: Column, telling: dict[int, set[int]]) -> Column:
    """The result of :func:`verify` for each span; null if most telling places are missing."""

    def check_one(span: list[dict] | None, number: int | None) -> dict | None:
        if not span:
            return None
        needed = telling.get(number, set())
        told = needed.intersection(place for line in span for place in line["places"])
        return dict(zip(("n", "start"), verify(span))) if not needed or 2 * len(told) > len(needed) else None

    @F.arrow_udf("struct<n: int, start: int>")
    def check(spans: pa.Array, templates: pa.Array) -> pa.Array:
        found = map(check_one, spans.to_pylist(), templates.to_pylist())
        return pa.array(list(found), pa.struct([("n", pa.int32()), ("start", pa.int32())]))

    return check(lines, template)


def template_runs(texts: list[str]) -> list[list[int]]:
    """The hashes of each template's runs of words, in order."""
    runs = [_runs(next(word_hashes(pa.array([text]), ALPHANUMERIC))).tolist() for text in texts]
    if not all(runs):
        raise ValueError(f"a template needs {RUN_WORDS} words: {texts[runs.index([])]!r}")
    return runs


def telling_places(runs: list[list[int]], labels: list[str]) -> dict[int, set[int]]:
    """For each template, the places that a related template of another label lacks.

    Templates are related if the text of one would pass for the other by its share of runs alone.
    """
    telling: dict[int, set[int]] = {}
    for number, own in enumerate(runs):
        for other, label in zip(runs, labels):
            lacking = {i for i, run in enumerate(own) if run not in other}
            if label != labels[number] and len(lacking) <= (1 - MIN_SHARE) * len(own):
                telling.setdefault(number, set()).update(lacking)
    return telling


def scan_licenses(
    spark: SparkSession, docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """For each document of ``docs`` (doc_id, text): n_words; spans, the accepted (label, exact,
    start, share) sorted by start, words counted from 0.

    ``phrases`` must occur word by word; of ``notices``, ``MIN_SHARE`` of the runs must be found
    in order, on diagonals at most ``MAX_SHIFT`` apart, and most of those that tell it from related
    notices. Of notices that begin at the same word, the one with most runs found counts. Texts that are null or have no words have no spans.
    Rows equal in doc_id and number of words count as one document. The templates are broadcast:
    they are arguments, not data.
    """
    texts, labels = [*phrases, *notices], [*phrases.values(), *notices.values()]
    of_templates = template_runs(texts)
    rows = [
        (run, number, labels[number], number < len(phrases), len(own), place)
        for number, own in enumerate(of_templates)
        for place, run in enumerate(own)
    ]
    templates = spark.createDataFrame(rows, "run long, template int, label string, exact boolean, n_runs int, place int")
    runs = docs.select("doc_id", _run_hashes(F.col("text")).alias("runs"))
    # The first entry of each document, its number of words, joins nothing and carries it along.
    entries = runs.select("doc_id", F.get("runs", F.lit(0)).alias("n_words"), F.posexplode_outer("runs").alias("pos", "entry"))
    entries = entries.select("doc_id", "n_words", "pos", F.when(F.col("pos") > 0, F.col("entry")).alias("run"))
    hits = entries.join(F.broadcast(templates), "run", "left").where("pos = 0 or template is not null")
    hits = hits.withColumn("diagonal", F.col("pos") - 1 - F.col("place"))

    key = ["doc_id", "n_words", "template", "label", "exact", "n_runs"]
    votes = hits.groupBy(*key, "diagonal").agg(F.collect_set("place").alias("places"))
    # A phrase needs its own diagonal in full; diagonals of a notice merge with close ones.
    complete = votes.where("template is null or not exact or size(places) = n_runs")
    along = Window.partitionBy("doc_id", "n_words", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
    merged = (
        complete.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(along))
        .groupBy(*key, "span")
        .agg(F.min("diagonal").alias("start"), F.collect_list(F.struct("diagonal", "places")).alias("lines"))
    )
    n_places = F.size(F.array_distinct(F.flatten("lines.places")))
    enough = F.col("template").isNotNull() & (n_places / F.col("n_runs") >= MIN_SHARE)
    verified = _verified(F.when(enough & ~F.col("exact"), F.col("lines")), F.col("template"), telling_places(of_templates, labels))
    checked = merged.withColumn("verified", verified).select(
        *key,
        F.when(F.col("exact"), F.col("start")).otherwise(F.col("verified.start")).alias("start"),
        F.when(F.col("exact"), F.lit(1.0)).otherwise(F.col("verified.n") / F.col("n_runs")).alias("share"),
    )
    # Notices that begin at one word follow each other, the one with most runs found last.
    accepted = F.when(
        F.col("share") >= MIN_SHARE,
        F.struct("start", (~F.col("exact")).alias("notice"), (F.col("share") * F.col("n_runs")).alias("n"), "label", "exact", "share"),
    )
    spans = F.array_sort(F.collect_list(accepted))
    found = checked.groupBy("doc_id", "n_words").agg(spans.alias("spans"))
    start_after = lambda i: F.get("spans", i + 1)["start"]
    best = F.filter("spans", lambda s, i: s["exact"] | ~F.coalesce(start_after(i) == s["start"], F.lit(False)))
    return found.select(
        "doc_id", "n_words", F.transform(best, lambda s: F.struct(s["start"].alias("start"), s["label"].alias("label"), s["exact"].alias("exact"), s["share"].alias("share"))).alias("spans")
    )
