"""Hashing the words and word shingles of many texts at once.

A word is a run of bytes other than the ASCII white space characters, with A-Z
in lower case. All texts of a slice are hashed together: a polynomial hash of
every word falls out of one running sum over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = _U(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(29))
    x = x * _U(0xA0761D6478BD642F)
    return x ^ (x >> _U(32))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=_U) * _STEP)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    if not _powers or len(_powers[0]) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(np.full(max(size, SLICE_BYTES + 1), b, _U)) for b in (_BASE, inverse)]
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data``, and where each text's words begin (one bound more than texts)."""
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = False
    before[1:] = word
    before[offsets] = False  # a text's last word does not run on into the next text
    starts = np.flatnonzero(word & ~before[:-1])
    after = np.append(word, False)
    after[offsets] = False
    ends = np.flatnonzero(word & ~after[1:]) + 1
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_CODES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text, as 64-bit hashes.

    A text with fewer words gives its whole word sequence as one shingle; one
    without words, or null, gives an empty set.
    """
    for data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets)
        total = np.zeros(max(0, len(words) - size + 1), _U)
        for i in range(size):
            total = total * _STEP + words[i : i + len(total)]
        total = mix(total)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(total[a : b - size + 1])
            else:
                whole = (words[a:b] * _power_tables(b - a)[0][: b - a]).sum(keepdims=True) + _U(b - a)
                yield mix(whole) if b > a else np.zeros(0, _U)


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text bounds of consecutive texts, about ``SLICE_BYTES`` at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
