"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once in numpy.

A text column arrives as one Arrow buffer of UTF-8 bytes. Words are found and hashed on that buffer without
making a Python object per word, which is what keeps corpus-wide counting and set comparison affordable. Two
words (or shingles) count as equal when their 64-bit hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at a time; a longer text is still taken whole, in a piece of its own.
PIECE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_ORDER = np.array([pow(_STEP, k, 1 << 64) for k in range(64)], np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to words when words are whatever white space separates.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words made of letters and digits (every non-ASCII character counts as a letter).
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, PIECE_BYTES + 1)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _STEP, np.uint64)])
        _inverse = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)])
    return _powers, _inverse


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column (null: empty) into runs of whole texts of about ``PIECE_BYTES``.

    Yields the index of the first text, the bytes of the run and the offsets of its texts in them.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        own = offsets[first: last + 1]
        yield first, data[own[0]: own[-1]], own - own[0]
        first = last


def padded(data: np.ndarray, offsets: np.ndarray, count: int, value: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``count`` bytes of ``value`` behind each text, so that a search over all texts stops at each end."""
    return np.insert(data, np.repeat(offsets[1:], count), value), offsets + np.arange(len(offsets)) * count


def characters_before(data: np.ndarray, places: list[int]) -> list[int]:
    """Code points of UTF-8 ``data`` before each of the ascending byte ``places``."""
    out, last, seen = [], 0, 0
    for place in places:
        seen += int(np.count_nonzero((data[last:place] & 0xC0) != 0x80))
        last = place
        out.append(seen)
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the offsets of each text's words among them."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    stops = inside[:-1] & ~inside[1:]
    tails = heads[1:] - 1
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word after lower-casing A-Z, and the offsets of each text's words."""
    hashes, _, at = hashes_and_endings(data, offsets, kind)
    return hashes, at


def hashes_and_endings(data: np.ndarray, offsets: np.ndarray,
                       kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As word_hashes, with the last byte of every word in the middle."""
    data = LOWER[data]
    starts, ends, at = word_spans(data, offsets, kind)
    powers, inverse = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, data[ends - 1], at


def shingles(data: np.ndarray, offsets: np.ndarray, size: int,
             kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from every word on, the words' hashes and the offsets of each text's words.

    The last ``size`` - 1 words of a text start no shingle of it; what stands there runs into the next text.
    """
    words, at = word_hashes(data, offsets, kind)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled += words[k: k + len(rolled)] * _ORDER[k + 1]
    return mix(rolled + np.uint64(size)), words, at


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int, kind: np.ndarray = SPACED) -> list[np.ndarray]:
    """Sorted distinct shingles of ``size`` words of each text.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    rolled, words, at = shingles(data, offsets, size, kind)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            out.append(np.unique(rolled[a: b - size + 1]))
        elif b > a:
            out.append(mix((words[a:b] * _ORDER[1: b - a + 1]).sum(keepdims=True, dtype=np.uint64)
                           + np.uint64(b - a)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
