"""Numpy helpers over the UTF-8 bytes of one text: word bounds, word hashes and shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: An odd multiplier has an inverse modulo 2**64, so a hash of any slice comes from two prefix sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """Rows BASE**i and BASE**-i for i < n at least, kept between calls."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << int(n - 1).bit_length()
        grown = np.empty((2, size), dtype=np.uint64)
        for row, base in zip(grown, (BASE, INVERSE), strict=True):
            row[0], row[1:] = 1, np.uint64(base)
            np.multiply.accumulate(row, out=row)
        _powers = grown
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end] for every pair; equal bytes have equal hashes wherever they stand."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def lower_ascii(text: str) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case; lone surrogates, which UTF-8 can't hold, become question marks."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than space and the controls 9 to 13."""
    return runs((data != 32) & ((data < 9) | (data > 13)))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text counts as one run, a blank one as none."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = lower_ascii(text)
    starts, ends = words(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    hashed = slice_hashes(data, starts, ends)
    size = min(size, len(hashed))
    out = np.zeros(len(hashed) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = mix(out + hashed[i : len(hashed) - size + 1 + i])
    return np.unique(out)


def slices(texts: list[str | bytes | None], characters: int) -> Iterator[slice]:
    """Neighbouring texts that hold so many characters, or bytes, or a little more in all."""
    first = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= characters or i == len(texts):
            yield slice(first, i)
            first, held = i, 0
