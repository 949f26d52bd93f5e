"""Near-duplicate documents by MinHash, with odd sketches to sift the candidates.

A document is the set of its word shingles. Documents with equal sets form one class, and only
one of each class goes on. MinHash values in bands put similar sets into common buckets. For
sifting, each set is also sampled by one MinHash value per bin, and the samples are folded into a
bitmap of parities: samples that two sets share cancel out, so the population count of the XOR of
two bitmaps gives the number of samples that differ, most precisely where similarity is high.
A second bitmap holds the parities of the whole set. It can't show more differences than there are,
so it rules pairs out for certain; in a large group of copies that are a little too far apart, that
spares comparing nearly every whole set with every other.

Comparing all members of a bucket would grow with the square of its size, so it is done in two
steps. First each member is compared with the bucket's smallest id, by bitmap as well. The links found are closed
into components, which turns a large group of near copies into one or a few. Then only members
that lie outside the bucket's main component are compared with the others, block by block within
tasks, by bitmap. Every link counts only after both whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import bloom
from sensorwatch.llm.components import connected_components
from sensorwatch.llm.word_hashes import NON_SPACE, mix, word_hashes
from sensorwatch.llm.workers import releasing

BINS = 2048
SKETCH_BITS = 2048
_COLUMNS = 4096


@dataclass(frozen=True)
class NearDuplicates:
    """shingle_words: words in a shingle. percent: similarity of a link, 100 * intersection /
    union. bands, rows: MinHash bands and the values in each; a pair at 80 percent misses all 40
    bands of 6 about 5 times in a million; band values have 64 bits, so unrelated sets don't meet. block: members compared with each other at a time."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    block: int = 512


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for hashes in word_hashes(texts, NON_SPACE):
        size = min(words, len(hashes))
        shingles = hashes[: len(hashes) - size + 1] if size else hashes
        for k in range(1, size):
            shingles = shingles * np.uint64(0x100000001B3) + hashes[k : len(hashes) - size + 1 + k]
        shingles = np.sort(mix(shingles + np.uint64(size)))
        yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if size else shingles


def _parities(hashes: np.ndarray) -> bytes:
    """A bitmap of whether an odd number of hashes falls on each of its places."""
    places = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (SKETCH_BITS - 1).bit_length())
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def _sketch(shingles: np.ndarray) -> tuple[int, bytes]:
    """The number of samples and their parity bitmap; the smallest hash of each bin is a sample."""
    bins = shingles >> np.uint64(64 - (BINS - 1).bit_length())
    samples = shingles[np.concatenate([[True], bins[1:] != bins[:-1]])]
    return len(samples), _parities(samples)


_SKETCH = ("n_shingles", "n_samples", "sketch", "parities")
_SIGNATURE = "n_shingles: long, set_a: long, set_b: long, bands: array<long>, n_samples: int, sketch: binary, parities: binary"


def signature(text: Column, settings: NearDuplicates) -> Column:
    """The set's size and fingerprint, its band values and its odd sketch; null without words."""
    n = settings.bands * settings.rows
    factors = np.random.default_rng(11).integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    weights = mix(np.arange(1, settings.rows + 1, dtype=np.uint64)) | np.uint64(1)

    def one(shingles: np.ndarray) -> dict | None:
        if not len(shingles):
            return None
        low = shingles.astype(np.uint32)
        least = np.full(n, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(low), _COLUMNS):
            np.minimum(least, (factors[:, None] * low[None, i : i + _COLUMNS]).min(1), out=least)
        bands = mix((least.reshape(-1, settings.rows) * weights).sum(1, dtype=np.uint64))
        samples, sketch = _sketch(shingles)
        return {
            "n_shingles": len(shingles),
            "set_a": int(shingles.sum(dtype=np.uint64).view(np.int64)),
            "set_b": int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)),
            "bands": bands.view(np.int64),
            "n_samples": samples,
            "sketch": sketch,
            "parities": _parities(shingles),
        }

    kind = pa.struct(
        [("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("n_samples", pa.int32()), ("sketch", pa.binary()), ("parities", pa.binary())]
    )

    @F.arrow_udf(_SIGNATURE.replace(": ", ":").join(["struct<", ">"]))
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in releasing(batches):
            yield pa.array([one(s) for s in shingle_sets(texts, settings.shingle_words)], kind)

    return sign(text)


def _shingles(text: Column, words: int) -> Column:
    @F.arrow_udf("array<long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in releasing(batches):
            found = list(shingle_sets(texts, words))
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)))

    return sets(text)


def similar_by_sketch(one: dict[str, np.ndarray], other: dict[str, np.ndarray], least: float) -> np.ndarray:
    """Which pairs may have a similarity of ``least``, by size and odd sketch.

    The arrays of both sides are broadcast against each other: those of equal shape are compared
    row by row, a column and a row give all pairs of two blocks.
    Errs towards passing a pair, by four and a half standard deviations of the estimate: it drops about
    3 in a million pairs that are just similar enough, no more than the bands miss.
    """
    size, size2, samples = one["n_shingles"], other["n_shingles"], one["n_samples"] + other["n_samples"]
    differ = np.bitwise_count(one["sketch"] ^ other["sketch"]).sum(-1, dtype=np.int64)
    even = np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-3)
    apart = -SKETCH_BITS / 2 * np.log(even)
    shared = (samples - apart) / 2
    union = (size + size2) / (1 + least)
    # Bins that the union fills, as expected from its size and corrected by what both sets fill.
    expected = lambda n: BINS * -np.expm1(n * np.log1p(-1 / BINS))
    filled = expected(union) * samples / (expected(size) + expected(size2))
    sampling = least * (1 - least) * filled * (1 - filled / np.maximum(union, filled) + 1 / BINS)
    folding = np.maximum(SKETCH_BITS / 4 * (1 - even**2) - apart * even**2, 0) / (2 * even) ** 2
    noise = np.sqrt(sampling + folding)
    return (np.minimum(size, size2) >= least * np.maximum(size, size2)) & (shared + 4.5 * noise + 0.25 >= least * filled)


def may_link(one: dict[str, np.ndarray], other: dict[str, np.ndarray], least: float) -> np.ndarray:
    """Like :func:`similar_by_sketch`, without the pairs whose whole sets differ too much for certain."""
    differ = np.bitwise_count(one["parities"] ^ other["parities"]).sum(-1, dtype=np.int64)
    allowed = (1 - least) / (1 + least) * (one["n_shingles"] + other["n_shingles"])
    return (differ <= allowed + 1e-6) & similar_by_sketch(one, other, least)


def _sketches(values: pa.StructArray) -> dict[str, np.ndarray]:
    """The fields that :func:`may_link` compares, one row for each set."""
    found = {k: values.field(k).to_numpy(zero_copy_only=False) for k in ("n_shingles", "n_samples")}
    bitmap = lambda k: np.frombuffer(b"".join(values.field(k).to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
    return found | {k: bitmap(k) for k in ("sketch", "parities")}


def _may_link(one: Column, other: Column, percent: int) -> Column:
    """Whether two sets, each a struct of its size and sketch, may be similar enough."""

    @F.arrow_udf("boolean")
    def test(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(may_link(_sketches(left), _sketches(right), percent / 100))

    return test(one, other)


def _compare_blocks(settings: NearDuplicates) -> Column:
    """Pairs (a, b) of different components within a block of members that look similar.

    A pair that shares several bands is given only by the first of them.
    """

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>".replace(": ", ":"))
    def compare(bands: pa.Array, members: pa.Array) -> pa.Array:
        out = []
        for band, rows in zip(bands.to_pylist(), members):
            values = rows.values
            column = {k: values.field(k).to_numpy(zero_copy_only=False) for k in ("id", "component", "outside")} | _sketches(values)
            column["bands"] = values.field("bands").flatten().to_numpy(zero_copy_only=False).reshape(-1, settings.bands)
            outside, inside = ({k: v[chosen] for k, v in column.items()} for chosen in (column["outside"], ~column["outside"]))
            across, down = ({k: np.expand_dims(v[k], axis) for k in _SKETCH} for v, axis in ((outside, 1), (inside, 0)))
            i, j = np.nonzero(may_link(across, down, settings.percent / 100) & (outside["component"][:, None] != inside["component"][None]))
            first = (outside["bands"][i] == inside["bands"][j]).argmax(1) == band
            out.append([{"a": int(a), "b": int(b)} for a, b in zip(outside["id"][i[first]], inside["id"][j[first]])])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return compare(F.col("band"), F.col("members"))


class _Run:
    """One run over a table of documents; intermediate tables are written below ``folder``."""

    def __init__(self, spark: SparkSession, docs: DataFrame, settings: NearDuplicates, folder: str):
        self.spark, self.docs, self.settings, self.folder = spark, docs, settings, folder

    def store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def links(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose whole shingle sets are similar enough.

        Sets are made again for the documents in ``pairs`` alone; a Bloom filter of their ids
        keeps the texts of the others out of the shuffle.
        """
        pairs = self.store(pairs.distinct(), f"{name}-pairs")
        ids = self.store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{name}-ids")
        passed = bloom.may_contain(self.spark, F.xxhash64("doc_id"), bloom.build(ids.select(F.xxhash64("id")), ids.count()))
        texts = self.docs.where(passed).join(ids, F.col("doc_id") == F.col("id"), "left_semi")
        sets = self.store(texts.select(F.col("doc_id").alias("id"), _shingles(F.col("text"), self.settings.shingle_words).alias("set")), f"{name}-sets")
        both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
        union = F.size("set_a") + F.size("set_b") - shared
        return self.store(both.where(100 * shared >= self.settings.percent * union).select("a", "b"), f"{name}-links")

    def sifted(self, pairs: DataFrame, firsts: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sketches look similar enough."""
        side = lambda name: firsts.select(F.col("doc_id").alias(name), F.struct(*_SKETCH).alias(f"sketch_{name}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return both.where(_may_link(F.col("sketch_a"), F.col("sketch_b"), self.settings.percent)).select("a", "b")

    def components(self) -> DataFrame:
        """doc_id, n_shingles and component_id of every document."""
        found = self.docs.select("doc_id", signature(F.col("text"), self.settings).alias("s"))
        signed = self.store(found.select("doc_id", "s.*"), "signatures")
        linkable = signed.where(F.col("n_shingles").isNotNull() & F.col("doc_id").isNotNull())
        same = ["n_shingles", "set_a", "set_b"]
        classes = self.store(linkable.groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
        firsts = linkable.join(classes.select("id", *same), (linkable["doc_id"] == classes["id"]) & (linkable["set_a"] == classes["set_a"]), "left_semi")
        members = self.store(
            firsts.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "value")), "members"
        )
        buckets = members.groupBy("band", "value").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
        buckets = self.store(buckets, "buckets")
        shared = self.store(members.join(buckets, ["band", "value"]), "shared")
        first_pairs = shared.where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
        near = self.links(self.sifted(first_pairs, firsts), "near")
        parts = connected_components(self.spark, near, f"{self.folder}/near-components")
        rest = self.links(self.remaining_pairs(shared, firsts, parts), "rest")
        if not rest.isEmpty():
            parts = connected_components(self.spark, near.unionByName(rest), f"{self.folder}/components")
        named = classes.join(parts, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
        named = self.store(named, "class-components")
        linked = signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("set_a")).alias("set_a"), "set_b", "n_shingles")
        return linked.join(named, same, "left").select(
            "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
        )

    def remaining_pairs(self, shared: DataFrame, firsts: DataFrame, parts: DataFrame) -> DataFrame:
        """Pairs of a bucket in different components that look similar.

        Members outside the bucket's main component are cut into blocks, and so are all members;
        each block of the first meets each of the second in a row of its own.
        """
        key, block = ["band", "value"], self.settings.block
        labelled = self.store(
            shared.join(parts, "id", "left").select(*key, "id", F.coalesce("component", "id").alias("component")), "labelled"
        )
        mixed = labelled.groupBy(*key).agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component", True).alias("main"), F.count("*").alias("n")
        )
        per_part = labelled.join(self.store(mixed.where("low < high"), "mixed"), key)
        outside = F.col("component") != F.col("main")
        sizes = self.store(per_part.where(outside).groupBy(*key).agg(F.count("*").alias("n_outside")), "outside")
        details = firsts.select(F.col("doc_id").alias("id"), *_SKETCH, "bands")
        rows = per_part.join(sizes, key).join(details, "id")
        blocks = lambda n: F.ceil(F.col(n) / block).cast("int")
        own = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), blocks(n)).cast("int")
        member = ["id", "component", *_SKETCH, "bands"]
        left = rows.where(outside).select(
            *key, own("n_outside", 1).alias("i"), F.explode(F.sequence(F.lit(0), blocks("n") - 1)).alias("j"), *member, F.lit(True).alias("outside")
        )
        right = rows.select(
            *key, F.explode(F.sequence(F.lit(0), blocks("n_outside") - 1)).alias("i"), own("n", 2).alias("j"), *member, F.lit(False).alias("outside")
        )
        grouped = left.unionByName(right).groupBy(*key, "i", "j").agg(F.collect_list(F.struct(*member, "outside")).alias("members"))
        pairs = grouped.select(F.explode_outer(_compare_blocks(self.settings)).alias("pair")).where("pair is not null")
        return pairs.select(F.greatest("pair.a", "pair.b").alias("a"), F.least("pair.a", "pair.b").alias("b"))


def near_duplicate_components(spark: SparkSession, docs: DataFrame, folder: str, settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of each document of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, its own included; that document of
    each component is kept. Null and blank texts have no shingles and are linked with nothing. Rows
    without doc_id are kept and have no component. Rows that share a doc_id count as one document
    with the links of all. ``folder`` must not exist; intermediate tables are written to it.
    """
    found = _Run(spark, docs.select("doc_id", "text"), settings, folder).components()
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
