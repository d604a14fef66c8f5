"""Texts as arrays of bytes inside a task: words, their hashes and windows.

Arrow keeps a column of texts as one run of UTF-8 bytes with offsets. Words are
found and hashed there, a few megabytes at a time, without a Python string per
word. White space is the six ASCII characters, which no other UTF-8 character
contains."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CHUNK = 3_000_000
_random = np.random.default_rng(20_240_131)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_STEP = 0x9E3779B97F4A7C13
_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, CHUNK // 2), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:count]


class Part(NamedTuple):
    """Some rows of a batch: row numbers ``first`` to ``last``, their bytes and
    where each row's text starts in them (one offset more than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def release() -> None:
    """Gives free memory back to the system. A worker process outlives its task,
    and what it holds for later use is missing elsewhere on the machine."""
    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def parts(texts, most: int = CHUNK) -> Iterator[Part]:
    """An Arrow column of texts in parts of about ``most`` bytes; a longer text
    is a part of its own. Null is empty. Memory that the part before has left
    free is released."""
    import pyarrow as pa

    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    count = len(texts)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + count + 1] if count else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if count and buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first : last + 1]
        release()
        yield Part(first, last, data[own[0] : own[-1]], own - own[0])
        first = last


class Words(NamedTuple):
    """Words in order: hashes, first and last byte + 1, and words per row."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray


def words(part: Part, lower: bool = False) -> Words:
    """All words of a part; ``lower`` reads A-Z as a-z."""
    inside = ~_SPACE[part.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = part.offsets[:-1][part.offsets[:-1] < len(inside)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(inside) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _VALUES)[part.data] * powers(_STEP, len(inside)), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * powers(_BACK, len(inside) + 1)[start] + (end - start).astype(np.uint64))
    return Words(hashes, start, end, np.diff(np.searchsorted(start, part.offsets)))


def windows(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A hash for every run of ``size`` hashes; one entry per possible start."""
    count = max(0, len(hashes) - size + 1)
    factors = np.random.default_rng(seed).integers(1, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * factors[k]
    return mixed(total)
