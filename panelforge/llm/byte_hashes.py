"""Hashes of many slices of text at once, with numpy.

A polynomial over the bytes (modulo 2**64, each byte value replaced by a random
word) gives the hash of any slice from two prefix sums, so words, word shingles
and byte windows of a whole batch of texts cost a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_WORDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)
#: White space that separates words: space and the controls 9 to 13.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); kept, and grown by doubling."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(1 << 20, 1 << (n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bits over all 64 (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def summed(values: np.ndarray) -> np.ndarray:
    """Prefix sums of 64-bit values, from which :func:`slice_hashes` hashes any slice."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=sums[1:])
    return sums


def prefix_sums(data: np.ndarray) -> np.ndarray:
    return summed(BYTE_WORDS[data])


def slice_hashes(sums: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Hash of data[lo:hi] for each pair, equal for equal bytes wherever they stand."""
    return mixed((sums[hi] - sums[lo]) * _power(INVERSE, len(sums))[lo])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def joined_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of ``n`` neighbouring hashes."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mixed(total)


def text_groups(texts: Sequence[bytes | None], max_bytes: int = 1 << 18) -> Iterator[tuple[int, list[bytes]]]:
    """Split a batch into (first position, texts) of about ``max_bytes`` each, so
    that array memory does not follow the batch; a null text counts as empty."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if group and size + len(text) > max_bytes:
            yield first, group
            first, group, size = i, [], 0
        group.append(text)
        size += len(text)
    if group:
        yield first, group


class WordArrays:
    """The words of several texts: ``hashes`` in order, ``first[i]`` to
    ``first[i + 1]`` being those of text i."""

    def __init__(self, texts: Sequence[bytes]):
        data = np.frombuffer(b" ".join(texts), np.uint8)
        starts, ends = word_bounds(data)
        self.hashes = slice_hashes(prefix_sums(data), starts, ends)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        text_starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.first = np.searchsorted(starts, text_starts)
        self.starts, self.ends, self.text_starts = starts, ends, text_starts
