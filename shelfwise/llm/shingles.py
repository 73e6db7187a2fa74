"""64-bit hashes of the words and word shingles of many texts at once.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return; the letters A-Z count as a-z. A text's
shingles are its runs of `width` words; a text with fewer words has one
shingle, all of its words; a text without words has none.
"""

from __future__ import annotations

import numpy as np

WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
    return table


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class RollingHash:
    """Hashes of any byte ranges of a buffer, from one pass over it."""

    def __init__(self, data: np.ndarray):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.inverse = _powers(_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, len(data) + 1)[:-1], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, width: int) -> np.ndarray:
        """The hash of every range of `width` bytes."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the texts of a byte buffer, in order, and where
    each text's words start among them."""
    space, values = _is_space()[data], _byte_values()
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = ~space[cuts]
    ends[cuts - 1] = ~space[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    power = inverse = np.zeros(0, np.uint64)
    first = 0
    while first < len(starts):  # windows of whole words
        last = max(int(np.searchsorted(ends, starts[first] + WINDOW, side="right")), first + 1)
        low, high = starts[first], ends[last - 1]
        if len(power) < high - low + 1:
            size = max(int(high - low), min(WINDOW, len(data))) + 1
            power, inverse = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[:high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (sums[b] - sums[a]) * inverse[a]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts, repeats included, and where each
    text's shingles start among them."""
    words, first = word_hashes(data, offsets)
    n_words = np.diff(first)
    n_shingles = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    begin = np.concatenate([[0], np.cumsum(n_shingles)])
    text = np.repeat(np.arange(len(n_words)), n_shingles)
    at = first[text] + np.arange(begin[-1]) - begin[text]
    length = np.minimum(n_words, width)[text]
    hashes = length.astype(np.uint64)
    for i in range(width):
        inside = i < length
        if inside.all():
            hashes = hashes * np.uint64(_BASE) + words[at + i]
        else:
            hashes[inside] = hashes[inside] * np.uint64(_BASE) + words[at[inside] + i]
    return mix(hashes), begin
