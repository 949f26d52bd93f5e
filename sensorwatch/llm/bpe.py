"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A piece of text starts as single bytes; again and again, the neighbouring pair of lowest rank is
merged, the leftmost first. A segment tree over the byte positions holds the lowest (rank,
position) of the pairs in each range, so its root names the next merge, and a merge changes only
the pairs at three positions, each updated along one path to the root: n bytes take O(n log n)
steps however the merges fall. Pieces of similar length share an array, one tree a row, and
advance together, one merge each at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.pretokens import WHITE_SPACE, PerDistinct, chunks, lots
from sensorwatch.llm.workers import releasing

#: The split pattern published with the vocabulary; white space is written out.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^WS\p{L}\p{N}]+|[WS]+(?![^WS])|[WS]+".replace("WS", WHITE_SPACE)
)
_NONE = np.iinfo(np.int64).max
_ROW_BYTES = 1 << 22


class Merges:
    """The vocabulary: bytes of each token, and the rank of each pair that may merge."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._keys = np.array(sorted(pairs), np.int64)
        self._ranks = np.array([pairs[k] for k in self._keys.tolist()], np.int64)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _entries(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree entries, rank and position, of pairs of tokens; ids below 0 stand for no token."""
        key = left << 32 | right
        found = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        ok = (self._keys[found] == key) & (left >= 0) & (right >= 0)
        return np.where(ok, self._ranks[found] << 32 | at, _NONE)

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids, as 32-bit integers, of pieces of at most ``width`` bytes, a power of two.

        Position ``width`` stands for "no neighbour" in every row.
        """
        n, row = len(pieces), np.arange(len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        length = np.array([len(p) for p in pieces])[:, None]
        place = np.arange(width + 1)[None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(place[:, :width] < length, self._bytes[raw], -1)
        after = np.where(place + 1 < length, place + 1, width).astype(np.int64)
        before = np.where(place > 0, place - 1, width).repeat(n, 0)
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = self._entries(ids[:, :width], ids[:, 1:], place[:, :width])
        for low in (width >> k for k in range(1, width.bit_length())):
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        while len(row := row[tree[row, 1] != _NONE]):
            best = tree[row, 1]
            at = best & 0xFFFFFFFF
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            ids[row, at], ids[row, gone] = best >> 32, -1
            after[row, at], before[row, right] = right, at
            ids[row, width] = -1
            tree[row, width + gone] = _NONE
            tree[row, width + at] = self._entries(ids[row, at], ids[row, right], at)
            has_left = left < width
            r, p, q = row[has_left], left[has_left], at[has_left]
            tree[r, width + p] = self._entries(ids[r, p], ids[r, q], p)
            rows, nodes = np.concatenate([row, row, r]), np.concatenate([gone, at, p]) + width
            while nodes[0] > 1:
                nodes = nodes >> 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        live = ids >= 0
        found = ids[live].astype("<i4").tobytes()
        ends = (np.cumsum(live.sum(1)) * 4).tolist()
        return [found[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Token ids, as 32-bit integers, of each piece."""
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        out = {}
        for width, same in by_width.items():
            step = max(1, _ROW_BYTES // (width * 8))
            for i in range(0, len(same), step):
                part = same[i : i + step]
                out.update(zip(part, self._merge_rows(part, width), strict=True))
        return out

    def encode_chunks(self, texts: list[str]) -> list[bytes]:
        """Token ids, as 32-bit integers, of chunks of text, each match of the split pattern apart."""
        split = [[m.encode() for m in SPLIT.findall(text)] for text in texts]
        known = self.encode_pieces(list(set().union(*split)))
        return [b"".join([known[m] for m in matches]) for matches in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join([self.tokens[i] for i in ids.tolist()])


_loaded: dict[int, tuple[Merges, PerDistinct]] = {}


def _load(rank_file: bytes) -> tuple[Merges, PerDistinct]:
    """The vocabulary and its cache, made once per worker."""
    key = hash(rank_file)
    if key not in _loaded:
        merges = Merges(rank_file)
        _loaded[key] = merges, PerDistinct(merges.encode_chunks)
    return _loaded[key]


def id_lists(values: list[bytes | None]) -> pa.Array:
    """An Arrow array of integer lists from their bytes."""
    lengths = np.array([0, *(len(v or b"") // 4 for v in values)])
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.frombuffer(b"".join(v or b"" for v in values), "<i4"), pa.int32())
    )


def _encode_all(cache: PerDistinct, texts: pa.Array) -> Iterator[tuple[str, bytes]]:
    """Each text, null as empty, and its token ids as 32-bit integers."""
    for lot in lots(texts):
        split = [chunks(t) for t in lot]
        known = cache.learn(split)
        yield from zip(lot, [b"".join([known[c] for c in cut]) for cut in split])


def bpe_encode(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """The token ids of a text column by a rank file's contents, without special tokens.

    Null and empty texts have no ids.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _load(shared.value)[1]
        for texts in releasing(batches):
            yield id_lists([ids for _, ids in _encode_all(cache, texts)])
        cache.forget()

    return encode(text)


def bpe_encode_checked(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """ids, as :func:`bpe_encode` gives them, and lossless: whether they decode to the text.

    Both are done by one worker, so the ids don't travel to a second one to be decoded.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges, cache = _load(shared.value)
        for texts in releasing(batches):
            encoded, same = [], []
            for value, ids in _encode_all(cache, texts):
                encoded.append(ids)
                same.append(merges.decode(np.frombuffer(ids, "<i4")) == value.encode())
            yield pa.StructArray.from_arrays([id_lists(encoded), pa.array(same, pa.bool_())], ["ids", "lossless"])
        cache.forget()

    return encode(text)


def bpe_decode(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token id lists stands for; null gives no bytes."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = _load(shared.value)[0]
        for lists in releasing(batches):
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            yield pa.array([merges.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(ids)
