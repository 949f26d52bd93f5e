"""Token counts of whole texts without their token ids.

The vocabulary has no piece that holds a space after another character, so no merge crosses the
start of a run of spaces: the text falls into pre-tokens, each a run of spaces and what follows
it. Per batch of documents, the pieces of every distinct pre-token are counted once, and each
document's count is the sum over its pre-tokens of frequency times pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.pretokens import PerDistinct, lots

#: The library writes a space as ▁, so a text's own ▁ is a space to it.
_PRE_TOKEN = re.compile("[ ▁]+[^ ▁]*")
_loaded: dict[int, PerDistinct] = {}


class _PieceCounts:
    """Counts pieces of pre-tokens; the library itself puts the first space in front."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        inner = [p for p in map(self.model.id_to_piece, range(self.model.get_piece_size())) if re.search("[^▁]▁", p)]
        if inner:
            raise ValueError(f"the vocabulary has pieces with a space inside, such as {inner[0]!r}")

        # A lone space at the end of a text can't be had by leaving the first space to the library.
        self.lone_space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def __call__(self, pre_tokens: list[str]) -> list[int]:
        encoded = self.model.encode([p[1:] for p in pre_tokens], num_threads=1)
        return [len(ids) if len(p) > 1 else self.lone_space for p, ids in zip(pre_tokens, encoded, strict=True)]


def _load(model: bytes) -> PerDistinct:
    key = hash(model)
    if key not in _loaded:
        _loaded[key] = PerDistinct(_PieceCounts(model))
    return _loaded[key]


def pre_token_frequencies(text: str | None) -> Counter[str]:
    """How often each pre-token occurs; an empty text has none."""
    return Counter(_PRE_TOKEN.findall(" " + text)) if text else Counter()


def count_tokens(spark: SparkSession, text: Column, model: bytes) -> Column:
    """The number of tokens of a text column by a model file's contents, 0 for null or empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _load(shared.value)
        for texts in batches:
            counts = []
            for lot in lots(texts):
                documents = [pre_token_frequencies(t) for t in lot]
                known = pieces.learn(documents)
                counts += [sum([known[p] * n for p, n in d.items()]) for d in documents]
            yield pa.array(counts, pa.int64())

    return count(text)
