"""Hash the words of whole texts, a few hundred kilobytes at a time.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
A word's hash is a polynomial over its bytes modulo 2^64, read off running
sums, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)

_is_word_byte = np.ones(256, bool)
_is_word_byte[[0x20, *range(0x09, 0x0E)]] = False

_byte_value = np.random.default_rng(20240102).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_value[ord("A") : ord("Z") + 1] = _byte_value[ord("a") : ord("z") + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _GOLDEN
    x = (x ^ (x >> np.uint64(29))) * _GOLDEN
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the polynomial's base and of its inverse, as far as the longest slice needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def run_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[begin:end]`` that doesn't depend on where the run stands."""
    up, down = _powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mixed((total[ends] - total[begins]) * down[begins])


def word_hashes(texts: pa.Array, stem: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, hashes, bounds)`` for consecutive slices of a string column.

    Row ``first + i`` has the word hashes ``hashes[bounds[i]:bounds[i + 1]]``, in
    text order, with A-Z read as a-z. With ``stem``, only a word's first ``stem`` bytes count. A null text has no words. A slice holds whole texts,
    so one text longer than ``SLICE_BYTES`` makes a slice of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        edge = at[first : last + 1] - at[first]
        part = raw[at[first] : at[last]]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = _is_word_byte[part]
        begins, ends = inside[:-1].copy(), inside[:-1].copy()
        inner = edge[(edge > 0) & (edge < len(part))]
        begins[1:] &= ~inside[:-2]
        begins[inner] = inside[inner]
        ends &= ~inside[1:]
        ends[inner - 1] = inside[inner - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        bounds = np.searchsorted(begins, edge)
        if stem:
            ends = np.minimum(ends, begins + stem)
        yield first, run_hashes(_byte_value[part], begins, ends), bounds
        first = last


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; one
    without words has none.
    """
    for _, words, bounds in word_hashes(texts):
        runs = [words]
        for k in range(1, width):
            runs.append(runs[-1][:-1] * _GOLDEN + words[k:])
        whole = mixed(runs[-1])
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            n = hi - lo
            found = np.sort(whole[lo : hi - width + 1]) if n >= width else mixed(runs[n - 1][lo : lo + min(n, 1)] + np.uint64(n))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if n else found
