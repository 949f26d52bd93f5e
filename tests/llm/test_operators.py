"""Each operator against a plain Python version on small made-up rows, odd ones included."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sensorwatch.llm import bloom, bpe, components, contamination, language, licenses, near_duplicates, quality
from sensorwatch.llm import queries, token_counts, token_files, url_filter, warc

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = "the of river stone light é漢 house ship Green blue seven eleven winter summer rain".split()


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def made_up_texts():
    """Prose, repeats, near copies, symbols, blanks and one very long text, all made up."""
    draw = random.Random(3)
    prose = [" ".join(draw.choices(WORDS, k=draw.randrange(3, 160))) for _ in range(40)]
    base = [draw.choice(WORDS) + str(i) for i in range(120)]
    near = [" ".join(w if draw.random() > 0.02 else "changed" for w in base) for _ in range(12)]
    odd = [None, "", "  \n\t", "one", "ONE", "A\x1c b\x85c", "x | y | z ### $$$", "same line\nsame line\n\n same line"]
    return [*prose, *near, near[0], *odd, " ".join(draw.choices(WORDS, k=60_000)), "a" * 5_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, kept int").repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_quality_counts(docs, no_docs):
    trusted = docs.where("doc_id < 30").select("doc_id")
    found = by_id(quality.judge_quality(docs, trusted))
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), symbols)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(no_docs, trusted).count() == 0


def test_random_strings_are_rejected_in_a_corpus_of_many_words(spark):
    draw = random.Random(4)
    prose = [" ".join(draw.choices([f"{w}{i}" for w in WORDS for i in range(50)], k=400)) for _ in range(300)]
    # Made-up random strings, each of which occurs once; they outnumber all other words.
    junk = [" ".join(f"{draw.getrandbits(60):x}" for _ in range(4_000)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    for rules in (quality.QualityRules(), quality.QualityRules(frequent=100)):
        found = by_id(quality.judge_quality(docs, docs.where("doc_id < 200").select("doc_id"), rules))
        assert all(found[i].kept == (i < 300) for i in found) and len(found) == 400


def test_the_order_of_words_counts(spark):
    # Made-up texts of equal words: trusted ones and half of the others run forwards.
    forwards = " ".join(f"word{i}" for i in range(60))
    backwards = " ".join(reversed(forwards.split()))
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 600, forwards).otherwise(backwards).alias("text"))
    found = by_id(quality.judge_quality(docs, docs.where("doc_id < 300").select("doc_id")))
    # Each pair occurs 600 times forwards, 900 after scaling, and 300 times backwards, 0 after scaling.
    assert found[599].score == pytest.approx(59 / 60 * np.log(1000 / 700), rel=0.01)
    assert found[600].score == pytest.approx(59 / 60 * np.log(100 / 400), rel=0.01)


def test_words_are_scored_in_one_row_with_their_pair(spark):
    texts = [(0, "salt\tand  river\n salt and"), (1, "salt"), (2, " \n"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rules = quality.QualityRules(pair_buckets=1000)
    rows = quality._words(docs, rules, "doc_id").collect()
    hashes = {w: spark.range(1).select(F.xxhash64(F.lit(w))).first()[0] for w in ("salt", "and", "river")}
    words = ["salt", "and", "river", "salt", "and"]
    found = [r for r in rows if r.doc_id == 0]
    assert [r.word for r in found] == [hashes[w] for w in words]
    assert found[0].pair == found[3].pair != found[1].pair and found[4].pair is None
    assert all(0 <= r.pair < 1000 for r in found[:4])
    assert [(r.doc_id, r.word, r.pair) for r in rows[5:]] == [(1, hashes["salt"], None), (2, None, None), (3, None, None)]


def test_every_trusted_document_counts(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("river").alias("text"))
    docs = docs.unionByName(spark.range(60_000, 120_000).select(F.col("id").alias("doc_id"), F.lit("stone").alias("text")))
    ratios = quality.log_ratios(docs, docs.where("doc_id < 60000 or doc_id >= 105000"), quality.QualityRules())
    found = {r.hash: r.log_ratio for r in ratios.collect()}
    river, stone = spark.range(1).select(F.xxhash64(F.lit("river")), F.xxhash64(F.lit("stone"))).first()
    # 60,000 and 15,000 of 75,000 trusted documents, scaled to 120,000.
    assert found[river] == pytest.approx(np.log(96_001 / 60_001)) and found[stone] == pytest.approx(np.log(24_001 / 60_001))


def test_contamination(spark, docs, no_docs):
    texts = made_up_texts()
    items = [(1, " ".join(texts[45].split()[20:50])), (2, "House SHIP"), (3, None), (4, ""), (None, "river")]
    items = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item in items.where("item_id is not null").collect():
        words = alphanumeric(item.text)
        for k in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(item.item_id))
    found = by_id(contamination.find_contamination(docs, items))
    for i, text in enumerate(texts):
        words, hit, names = alphanumeric(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= own
        r = found[i]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    # A table of windows that is too large to broadcast gives the same, also for rows without an id.
    twice = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))).unionByName(docs)
    columns = ("doc_id", "text_hash", "n_words", "n_hit", "spans", "items", "contaminated")
    plain = lambda df: Counter(str(tuple(r)) for r in df.select(*columns).collect())
    joined = plain(contamination.find_contamination(twice, items, max_broadcast_bytes=-1))
    assert joined == plain(contamination.find_contamination(twice, items)) and len(joined) > len(texts)
    kept = contamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == sum(not r.contaminated for r in found.values())
    assert contamination.find_contamination(no_docs, items).count() == 0
    assert not any(r.contaminated for r in contamination.find_contamination(docs, items.where("false")).collect())


def test_licenses(spark):
    texts = [
        "MIT license, mit License", "general general public license", "Apache (license)", None, "", "mit",
        "x Redistribution and use in source and binary forms with or without change are permitted provided that the"
        " following conditions are met",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(spark, docs))
    spans = {i: [(s.start, s.label, s.exact) for s in r.spans] for i, r in found.items()}
    assert spans[0] == [(0, "mit", True), (2, "mit", True)] and spans[1] == [(1, "gpl", True)]
    assert spans[2] == [(0, "apache", True)] and spans[3] == spans[4] == spans[5] == []
    assert spans[6] == [(1, "bsd-text", False)]
    assert licenses.scan_licenses(spark, docs.where("false")).count() == 0


def test_repeated_and_shuffled_words_are_no_license(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "mit-text")
    words = notice.split()
    pairs = [" ".join(words[i : i + 4]) for i in range(0, len(words), 4)]
    texts = ["free of charge " * 10, " ".join(reversed(pairs)), f"free of charge free of charge {notice}", " ".join([*words[:9], "new", *words[9:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {i: [(s.label, s.start) for s in r.spans] for i, r in by_id(licenses.scan_licenses(spark, docs)).items()}
    assert spans == {0: [], 1: [], 2: [("mit-text", 6)], 3: [("mit-text", 0)]}


def test_related_licenses_keep_their_own_labels(spark):
    # Made-up notices; the last ones belong to licenses that have no template.
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    apache = "Licensed under the Apache License, Version {} (the \"License\"); you may not use this file except in compliance with the License."
    commons = "x This work is licensed under a Creative Commons {} License."
    expected = {
        gnu.format("program", "General"): {"gpl-notice"},
        gnu.format("program", "Affero General"): {"agpl-notice"},
        gnu.format("library", "Lesser General"): {"lgpl-notice"},
        apache.format("2.0"): {"apache-2.0-notice"},
        apache.format("1.1"): {"apache-1.1-notice"},
        commons.format("Attribution 4.0 International"): {"cc-by"},
        commons.format("Attribution-ShareAlike 4.0"): {"cc-by-sa"},
        commons.format("Attribution-NonCommercial 4.0"): {"cc-by-nc"},
        commons.format("Attribution-NoDerivs 3.0"): {"cc-by-nd"},
        commons.format("Attribution-Non-Commercial-Share Alike"): {"cc-by-nc-sa"},
        commons.format("Attribution-NonCommercial-NoDerivatives 4.0"): {"cc-by-nc-nd"},
        commons.format("Attribution") + " " + apache.format("2.0"): {"cc-by", "apache-2.0-notice"},
        gnu.format("program", "Library Special"): set(),
        apache.format("1.0"): set(),
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(spark, docs))
    labels = [{s.label for s in found[i].spans if not s.exact} for i in range(len(expected))]
    assert dict(zip(expected, labels)) == expected


def test_near_duplicates(spark, docs, no_docs, tmp_path):
    sets, texts = {}, made_up_texts()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    settings = near_duplicates.NearDuplicates(shingle_words=2, block=4)
    found = by_id(near_duplicates.near_duplicate_components(spark, docs, str(tmp_path / "a"), settings))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), root(i)) for i, s in sets.items()}
    assert all(r.kept == (i == root(i)) for i, r in found.items())
    assert near_duplicates.near_duplicate_components(spark, no_docs, str(tmp_path / "b"), settings).count() == 0


def test_components_of_a_long_chain(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(spark, links, str(tmp_path)).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_byte_bpe_equals_the_library(spark, docs, no_docs):
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = docs.select("doc_id", "text", bpe.bpe_encode(spark, F.col("text"), file).alias("ids"))
    for r in encoded.withColumn("back", bpe.bpe_decode(spark, F.col("ids"), file)).collect():
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")
    assert no_docs.select(bpe.bpe_encode(spark, F.col("text"), file)).count() == 0
    merges, draw = bpe.Merges(file), random.Random(5)
    odd = ["".join(draw.choice("ab'st  \n\t\x1c\x85\xa0é漢12½.,!　😀re") for _ in range(40)) for _ in range(300)]
    for text in odd:
        got = b"".join(merges.encode_chunks(bpe.chunks(text)))
        assert np.frombuffer(got, "<i4").tolist() == library.encode_ordinary(text)


def test_checked_encoding_equals_encoding_and_decoding(spark, docs):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    both = docs.select(bpe.bpe_encode(spark, F.col("text"), ranks).alias("plain"), bpe.bpe_encode_checked(spark, F.col("text"), ranks).alias("checked"))
    rows = both.collect()
    assert rows and all(r.checked.ids == r.plain and r.checked.lossless for r in rows)


def test_token_counts_equal_the_library(spark, docs):
    import sentencepiece

    file = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=file)
    extra = spark.createDataFrame([("ends with a space ",), ("▁ <s> </s>▁",), ("  two  spaces",)], "text string")
    texts = docs.select("text").unionByName(extra)
    for r in texts.withColumn("n", token_counts.count_tokens(spark, F.col("text"), file)).collect():
        assert r.n == len(library.encode(r.text or "")), r.text


def test_token_files_round_trip(spark, docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    file = vocabulary("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(file)
    more = spark.createDataFrame([(1_000, "a  <|endoftext|> b")], "doc_id long, text string")
    token_files.write_token_files(spark, docs.select("doc_id", "text").unionByName(more), file, str(tmp_path / "a"))
    found, start = by_id(token_files.read_token_files(spark, str(tmp_path / "a"))), 0
    for i, text in [*enumerate(made_up_texts()), (1_000, "a  <|endoftext|> b")]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(spark, no_docs, file, str(tmp_path / "b"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_language_on_held_out_documents(spark, no_docs):
    draw = random.Random(1)
    languages = {"aa": ["kala", "moro", "tipa", "luna"], "bb": ["schwer", "grund", "pfad", "licht"], "cc": ["ówczo", "żaba", "łąka", "świt"]}
    rows = [(i, " ".join(draw.choices(languages[k], k=draw.randrange(3, 50))), k) for i, k in enumerate(draw.choices(list(languages), k=600))]
    docs = spark.createDataFrame([*rows, (600, None, "aa"), (601, "12 !!", "bb"), (602, "kala luna", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 <> 2"), language.Training(steps=200))
    found = docs.where("doc_id % 4 = 2 or doc_id >= 600").withColumn("p", language.identify(spark, F.col("text"), model)).collect()
    assert np.mean([r.p.lang == r.lang for r in found if r.doc_id < 600]) > 0.97
    odd = {r.doc_id: r.p for r in found if r.doc_id >= 600}
    assert odd[600].lang == odd[601].lang == "und" and odd[602].lang == "aa" and 0 <= odd[602].score <= 1
    nothing = language.fit(docs.where("false"))
    assert {r[0].lang for r in docs.select(language.identify(spark, F.col("text"), nothing)).collect()} == {"und"}
    assert no_docs.select(language.identify(spark, F.col("text"), model)).count() == 0


def test_rare_languages_and_ends_of_long_texts_are_learnt(spark):
    rows = [(i, "kala moro tipa luna", "aa") for i in range(3_000)] + [(3_000, "schwer grund pfad licht", "bb")]
    rows += [(3_001, "a" * 50_000 + "the end", "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    settings = language.Training(sample_docs=100, steps=100)
    sample = language.training_sample(docs, settings).collect()
    counts = Counter(r.lang for r in sample)
    assert counts["bb"] == counts["cc"] == 1 and 50 < counts["aa"] < 200
    long = next(r.text for r in sample if r.lang == "cc")
    assert long.endswith("the end") and len(long) < 10_100
    model = language.fit(docs, settings)
    assert model.probabilities("pfad licht grund").argmax() == model.languages.index("bb")


def test_unlearned_languages_are_rejected_and_tables_are_not(spark):
    draw = random.Random(2)
    # Made-up languages; the last shares a third of its words with the first and is not learnt.
    words = {k: ["".join(draw.choices(letters, k=draw.randrange(3, 9))) for _ in range(60)] for k, letters in {"aa": "aeioklmnpt", "bb": "aeuschrgdt", "cc": "aeiubvqzfj"}.items()}
    words["cc"][:20] = words["aa"][:20]
    prose = lambda k: " ".join(draw.choices(words[k], k=80))
    learnt = [(prose(k), k) for k in ("aa", "bb") for _ in range(300)]
    model = language.train(*map(list, zip(*learnt)), language.Training(steps=300))
    tables = ["\n".join(f"{w} | {draw.random()} | {draw.random()}" for w in prose(k).split()) for k in ("aa", "bb") for _ in range(50)]
    rows = [(t, "kept") for t in tables + [prose("aa") for _ in range(50)]] + [(prose("cc"), "foreign") for _ in range(50)]
    found = spark.createDataFrame(rows, "text string, kind string").withColumn("p", language.identify(spark, F.col("text"), model)).collect()
    rejected = {k: np.mean([r.p.rejected for r in found if r.kind == k]) for k in ("kept", "foreign")}
    assert rejected["kept"] < 0.05 and rejected["foreign"] > 0.95


def test_url_rules(spark):
    urls = [
        "https://A.Example.ORG/es/x?q", "http://example.org/en/12#a", "http://example.org/en/2", "https://shop.com/de/1",
        "http://com/fr/", "http://badexample.org/es/", "http://x.net", "no scheme", None, "http://org?/es/", "http://x.com/de/1",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    found = {r.page_id: r for r in url_filter.judge_urls(spark, pages, rules).collect()}
    assert [found[i].rule for i in range(len(urls))] == [
        "example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/", "org/", None, None, None, None, "com/de/",
    ]
    assert [found[i].verdict for i in (0, 2, 6)] == ["block", "allow", "allow"]
    assert (found[0].host, found[0].path, found[8].host) == ("a.example.org", "/es/x", "")
    assert url_filter.judge_urls(spark, pages.where("false"), rules).count() == 0
    assert {r.rule for r in url_filter.judge_urls(spark, pages, rules.where("false")).collect()} == {None}


def test_bloom_filter_misses_nothing(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("k"))
    blocks = bloom.build(keys.where("k is not null").limit(10_000), 10_000)
    assert keys.limit(10_000).where(bloom.may_contain(spark, F.col("k"), blocks)).count() == 10_000
    other = spark.range(10**6, 10**6 + 20_000).select(F.xxhash64("id").alias("k"))
    assert other.where(bloom.may_contain(spark, F.col("k"), blocks)).count() < 2_000


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>one</p>", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", "é" * 900_000, "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_archive(spark, pages.repartition(2), str(tmp_path / "a"))
    found = {int(r.record_id): r for r in warc.read_archive(index, str(tmp_path / "a")).collect()}
    for i, text in enumerate(html):
        data, r = (text or "").encode(), found[i]
        first = next(k for k, other in enumerate(html) if (other or "") == (text or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert r.payload is None if first != i else bytes(r.payload) == data
    one = warc.read_archive(index.where("record_id = '5'"), str(tmp_path / "a")).collect()
    assert [r.record_id for r in one] == ["5"]
    assert warc.write_archive(spark, pages.where("false"), str(tmp_path / "b")).count() == 0


def test_digest_and_size_are_those_of_the_payload_read():
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 46\r\n\r\n"
    # Made up for the test: a damaged payload, shorter than its headers say.
    body = b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\ndamaged"
    record, _ = warc.parse_record(head + body + b"\r\n\r\n", 0)
    assert record["payload"] == b"damaged" and record["payload_bytes"] == 7
    assert record["payload_digest"] == base64.b32encode(hashlib.sha1(b"damaged").digest()).decode()


def test_sketches_rarely_drop_a_similar_pair():
    draw, differ, samples = np.random.default_rng(6), [], []
    for _ in range(500):
        union = draw.integers(1 << 64, size=10_000, dtype=np.uint64)
        (n, a), (_, b) = (near_duplicates._sketch(np.sort(part)) for part in (union[:9_000], union[1_000:]))
        samples.append(n)
        differ.append(sum((x ^ y).bit_count() for x, y in zip(a, b)))
    far = int(np.mean(differ) + 4.2 * np.std(differ))
    block = lambda bits: {
        "n_shingles": np.array([9_000]), "n_samples": np.array([int(np.mean(samples))]),
        "sketch": np.packbits(np.arange(near_duplicates.SKETCH_BITS) < bits).view(np.uint64)[None],
    }
    assert near_duplicates.similar_by_sketch(block(0), block(far), 0.8).all()


def test_rules_of_many_lengths_and_listed_addresses(spark, monkeypatch):
    # Made-up rules and pages; rules share the starts of their paths.
    draw = random.Random(8)
    path = lambda: "/" + "".join(draw.choices("ab/", k=draw.randrange(12)))
    rules = {(draw.choice(["net", "x.net", "y.x.net"]), path()[draw.randrange(2) :]): draw.choice(["allow", "block"]) for _ in range(150)}
    urls = [f"http://{draw.choice(['y.x.net', 'X.net', 'other.org'])}{path()}?q" for _ in range(300)] + [None, "x.net/a", "http://", "s://Other.org:443/a/#f"]
    listed = {"other.org/a": "block", "other.org/ab?q": "block"}
    table = [(f"https://{url}", verdict) for url, verdict in listed.items()] + [(None, "block"), ("https://other.org/b", None)]
    expected = []
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = lower(re.match("[^/?#]*", rest)[0])
        own = re.match("[^/?#]*([^?#]*)", rest)[1]
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith(f".{h}")) and own.startswith(p)]
        address = host.removesuffix(":443") + own.rstrip("/") + ("?q" if "?q" in rest else "")
        _, rule, verdict = max(fits, default=(0, None, listed.get(address, "allow")))
        expected.append((i, host, own, rule, verdict))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    given = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    judge = lambda: sorted(tuple(r) for r in url_filter.judge_urls(spark, pages, given, spark.createDataFrame(table, "url string, verdict string")).collect())
    assert judge() == expected and any(e[3] is None and e[4] == "block" for e in expected)
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_ROWS", 0)
    assert judge() == expected


def test_sets_a_little_too_far_apart_are_told_by_their_parities():
    draw = np.random.default_rng(5)

    def pairs(apart: int) -> np.ndarray:
        """Whether 300 pairs of 150 shingles each, ``apart`` of them own ones, may be linked."""
        sides = ([], [])
        for _ in range(300):
            hashes = draw.integers(0, 1 << 64, 150 + apart, dtype=np.uint64)
            for side, part in zip(sides, (hashes[:150], hashes[apart:])):
                (n, sketch), parities = near_duplicates._sketch(np.sort(part)), near_duplicates._parities(part)
                side.append((150, n, np.frombuffer(sketch, np.uint64), np.frombuffer(parities, np.uint64)))
        one, other = (dict(zip(near_duplicates._SKETCH, map(np.array, zip(*side)))) for side in sides)
        return near_duplicates.may_link(one, other, 0.8)

    assert pairs(16).all()  # 134 of 166: 81 percent
    assert pairs(21).mean() < 0.1  # 129 of 171: 75 percent
