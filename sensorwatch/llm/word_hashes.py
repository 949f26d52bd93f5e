"""Hashes of the words of whole texts, computed with numpy on Arrow string buffers.

A word is a maximal run of bytes that a byte table marks as word bytes. Both word
definitions of this package (runs of anything but ASCII white space; runs of digits,
letters and non-ASCII characters) mark every byte of a non-ASCII character alike, so
working on UTF-8 bytes gives the same words as working on characters.

The hash of a word is a polynomial over its bytes modulo 2**64. With prefix sums of the
polynomial the hashes of all words of a batch take a fixed number of array operations.
Texts are cut into blocks between words, so memory depends on the block, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_bytes = np.arange(256)
#: Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
#: Runs of digits, ASCII letters (matched after lower-casing) and non-ASCII characters.
ALPHANUMERIC = (
    ((_bytes >= 0x30) & (_bytes <= 0x39))
    | ((_bytes >= 0x41) & (_bytes <= 0x5A))
    | ((_bytes >= 0x61) & (_bytes <= 0x7A))
    | (_bytes >= 0x80)
)
_LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a public-domain hash)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for n byte positions."""
    size = max(2 * BLOCK_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
        np.multiply.accumulate(steps, axis=1, out=steps)
        _powers.clear()
        _powers[size] = (steps[0], steps[1])
    return _powers[size]


def _block_words(data: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in a run of bytes that starts and ends between words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_byte[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    up, down = _power_tables(len(data))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=prefix[1:])
    return starts, mix((prefix[ends] - prefix[starts]) * down[starts])


def _long_text_hashes(data: np.ndarray, word_byte: np.ndarray) -> np.ndarray:
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and word_byte[data[end - 1]]:
            gaps = np.flatnonzero(~word_byte[data[end : end + BLOCK_BYTES]])
            end = end + int(gaps[0]) + 1 if len(gaps) else min(end + BLOCK_BYTES, len(data))
        parts.append(_block_words(data[at:end], word_byte)[1])
        at = end
    return np.concatenate(parts)


def word_hashes(texts: pa.Array, word_byte: np.ndarray) -> Iterator[np.ndarray]:
    """For each text of an Arrow array its word hashes, in order, ignoring the case of A-Z.

    A null text has no words. Short texts are hashed together, long ones block by block.
    """
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py() or b""
        if size + len(value) > BLOCK_BYTES:
            yield from _group_hashes(group, word_byte)
            group, size = [], 0
        if len(value) > BLOCK_BYTES:
            yield _long_text_hashes(np.frombuffer(value, np.uint8), word_byte)
        else:
            group.append(value)
            size += len(value) + 1
    yield from _group_hashes(group, word_byte)


def _group_hashes(group: list[bytes], word_byte: np.ndarray) -> list[np.ndarray]:
    if not group:
        return []
    starts, hashes = _block_words(np.frombuffer(b" ".join(group) + b" ", np.uint8), word_byte)
    ends = np.cumsum([len(value) + 1 for value in group])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))
