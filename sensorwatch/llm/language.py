"""Language identification: averaged hashed subword embeddings and a linear softmax.

Every run of 3 or 4 bytes of a text is hashed to an embedding; their mean goes through a linear
layer and a softmax. Both are trained by stochastic gradient descent in numpy on a sample of
labelled documents, bounded for each language so that rare ones are learnt too. Besides the languages there is a class for all others: its examples are
documents in which many subwords are replaced by random ones, as a foreign language shares only
some. A part of the sample is held back to set a temperature, which makes the scores honest, and
the score below which a prediction is rejected.

The model is linear, so for prediction embeddings and layer are multiplied once into one score
per subword and language, and a text costs one table look-up per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.workers import releasing

UNDETERMINED = "und"
_BLOCK = 1 << 17
_BLANK = 32
#: Each byte as subwords have it: A-Z lower-cased, and a blank for each ASCII sign that is no letter.
_LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else _BLANK for b in range(256)], np.uint32)
_TABLE_ROWS = 20


@dataclass(frozen=True)
class Training:
    """sample_docs: labelled documents of each language to learn from, about; all if there are
    fewer. sample_chars, pieces: characters of each, about, and the pieces that longer texts give
    them in, evenly spaced from start to end. buckets, dimensions: size of the embeddings. steps, batch, subwords: gradient steps,
    documents in each and subwords drawn from each document. held_back: share for calibration.
    rejected_share: share of rightly recognised documents that the rejection may cost.
    foreign: share of examples that stand for other languages. least_replaced: share of their
    subwords that is random, at least."""

    sample_docs: int = 1_000
    sample_chars: int = 10_000
    pieces: int = 10
    buckets: int = 1 << 16
    dimensions: int = 16
    steps: int = 800
    batch: int = 64
    subwords: int = 128
    rate: float = 2.0
    held_back: float = 0.2
    rejected_share: float = 0.001
    foreign: float = 0.25
    least_replaced: float = 0.3
    seed: int = 7


def subword_buckets(data: np.ndarray, buckets: int) -> np.ndarray:
    """The buckets of all runs of 3 and 4 bytes that have a letter; digits and signs are blanks."""
    codes = _LETTERS[data]
    if len(codes) < 3:
        codes = np.pad(codes, (0, 3 - len(codes)), constant_values=_BLANK)
    three = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    four = three[:-1] | codes[3:] << 24
    three, four = three[three != 0x202020], four[four != 0x20202020]
    hashed = np.concatenate([three * np.uint32(0x9E3779B1), (four ^ four >> 15) * np.uint32(0x85EBCA77)])
    return hashed >> np.uint32(32 - (buckets - 1).bit_length())


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """languages; scores: one row per bucket, one column per language and one for all others,
    temperature included; min_score: predictions below it are rejected."""

    languages: tuple[str, ...]
    scores: np.ndarray
    min_score: float

    def probabilities(self, text: str) -> np.ndarray:
        """One for each language; what is missing to 1 is the chance of any other."""
        data = np.frombuffer(text.encode(), np.uint8)
        total, n = np.zeros(self.scores.shape[1]), 0
        for i in range(0, max(1, len(data) - 2), _BLOCK):
            found = subword_buckets(data[i : i + _BLOCK + 2], len(self.scores))
            total += self.scores[found].sum(0, dtype=np.float64)
            n += len(found)
        return _softmax(total / max(1, n))[: len(self.languages)]


def _in_table(text: str, rng: np.random.Generator) -> str:
    """Some consecutive words of a text as the labels of a table of numbers."""
    words = text.split()
    start = rng.integers(max(1, len(words) - _TABLE_ROWS + 1))
    numbers = rng.integers(10_000, size=(_TABLE_ROWS, 2))
    return "\n".join(f"| {w} | {a} | {b / 100} |" for w, (a, b) in zip(words[start : start + _TABLE_ROWS], numbers))


def train(texts: list[str], languages: list[str], settings: Training = Training()) -> LanguageModel:
    """Fit the model. Needs one labelled text at least, and a letter in each."""
    rng = np.random.default_rng(settings.seed)
    names = tuple(sorted(set(languages)))
    encode = lambda text: subword_buckets(np.frombuffer(text.encode(), np.uint8), settings.buckets)
    features = [encode(t) for t in texts]
    labels = np.array([names.index(x) for x in languages])
    order = rng.permutation(len(texts))
    by_language = [order[labels[order] == k] for k in range(len(names))]
    kept_back = np.concatenate([own[: int(len(own) * settings.held_back)] for own in by_language])
    by_language = [own[int(len(own) * settings.held_back) :] for own in by_language]
    embeddings = rng.normal(0, 0.1, (settings.buckets, settings.dimensions)).astype(np.float32)
    layer = np.zeros((settings.dimensions, len(names) + 1), np.float32)
    for step in range(settings.steps):
        rate = settings.rate * (1 - step / settings.steps)
        chosen = [own[rng.integers(len(own))] for own in (by_language[rng.integers(len(by_language))] for _ in range(settings.batch))]
        drawn = np.stack([features[i][rng.integers(len(features[i]), size=settings.subwords)] for i in chosen])
        right = labels[chosen]
        foreign = rng.random(len(chosen)) < settings.foreign
        replaced = foreign[:, None] & (rng.random(drawn.shape) < rng.uniform(settings.least_replaced, 1, (len(chosen), 1)))
        drawn[replaced] = rng.integers(settings.buckets, size=replaced.sum())
        right[foreign] = len(names)
        mean = embeddings[drawn].mean(1)
        error = _softmax(mean @ layer)
        error[np.arange(len(chosen)), right] -= 1
        back = error @ layer.T * np.float32(rate / settings.subwords)
        layer -= np.float32(rate / settings.batch) * (mean.T @ error)
        np.subtract.at(embeddings, drawn.ravel(), np.repeat(back, settings.subwords, 0))
    scores = embeddings @ layer
    if not len(kept_back):
        return LanguageModel(names, scores, 0.0)
    # Held-back texts count as they are and as labels of a table, so the limit lets tables pass.
    held = [(f, labels[i]) for i in kept_back for f in (features[i], encode(_in_table(texts[i], rng))) if len(f)]
    means = np.stack([scores[f].mean(0) for f, _ in held]).astype(np.float64)
    right = np.array([label for _, label in held])
    sharpness = np.geomspace(0.25, 4, 33)
    loss = [-np.log(_softmax(means * s)[np.arange(len(right)), right] + 1e-12).mean() for s in sharpness]
    best = sharpness[int(np.argmin(loss))]
    sure = _softmax(means * best)[:, : len(names)]
    correct = sure.max(1)[sure.argmax(1) == right]
    limit = float(np.quantile(correct, settings.rejected_share)) if len(correct) else 0.0
    return LanguageModel(names, (scores * best).astype(np.float32), limit)


def _pieces(text: Column, settings: Training) -> Column:
    """A text, or evenly spaced pieces of it if it is longer than the sample takes."""
    size, last = settings.sample_chars // settings.pieces, max(1, settings.pieces - 1)
    starts = [F.floor((F.char_length(text) - size) * i / last).cast("int") + 1 for i in range(settings.pieces)]
    parts = [F.substr(text, start, F.lit(size)) for start in starts]
    return F.when(F.char_length(text) <= settings.sample_chars, text).otherwise(F.concat_ws(" ", *parts))


def training_sample(labelled: DataFrame, settings: Training = Training()) -> DataFrame:
    """doc_id, text and lang of about ``sample_docs`` documents of each language, drawn by a hash.

    Rows without lang or without a letter in their text are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n_docs"))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) * F.col("n_docs").cast("double") < settings.sample_docs * 2.0**40
    return usable.join(F.broadcast(sizes), "lang").where(drawn).select("doc_id", _pieces(F.col("text"), settings).alias("text"), "lang")


def fit(labelled: DataFrame, settings: Training = Training()) -> LanguageModel:
    """Fit on a sample of each language in ``labelled`` (doc_id, text, lang).

    Only the sample comes to the driver. A table without any labelled text gives a model that
    recognises nothing.
    """
    sample = training_sample(labelled, settings)
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    rows = [r for r in rows if any(map(str.isalpha, r.text))]
    if not rows:
        return LanguageModel((), np.zeros((2, 0), np.float32), 1.0)
    return train([r.text for r in rows], [r.lang for r in rows], settings)


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """lang, score (0 to 1) and rejected of a text column, from whole texts.

    A text that is null or has no letter is undetermined, with score 0, and rejected.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in releasing(batches):
            found = []
            for value in texts:
                chances = known.probabilities(value.as_py() or "")
                best = int(chances.argmax())
                found.append((known.languages[best], float(chances[best]), bool(chances[best] < known.min_score)))
            names, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["lang", "score", "rejected"],
            )

    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return undetermined
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(undetermined)
