"""Words of many texts at once, as numpy arrays.

Texts are laid end to end in one byte array, so that word borders, word hashes and
hashes of several words in a row come from whole-array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text worked on at a time; a longer single text is taken whole.
SLICE_BYTES = 1 << 20
# Hash constants: an odd 64-bit multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``, kept for later calls up to a bound."""
    have = _powers[base]
    if len(have) < count:
        have = np.full(count, np.uint64(base))
        have[0] = 1
        have = np.multiply.accumulate(have)
        if count <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``SLICE_BYTES``."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class PrefixHashes:
    """64-bit hashes of any substrings of one text, each from two running totals."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.size = len(data)
        self._total = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * powers(_BASE, self.size)))
        self._inverse = powers(_INVERSE, self.size + 1)

    def ranks(self, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the substrings that start at ``begin``."""
        return mix((self._total[begin + length] - self._total[begin]) * self._inverse[begin])


class Words:
    """Borders, owners and hashes of the words of some texts.

    ``word_bytes`` marks the 256 byte values that words are made of. ``begin`` and
    ``end`` are byte positions in ``data``; ``owner`` is the index of a word's text.
    """

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray):
        self.n_texts = len(texts)
        gap = bytes([int(np.flatnonzero(~word_bytes)[0])])
        self.data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
        self.is_word = word_bytes[self.data]
        edges = np.flatnonzero(self.is_word[1:] != self.is_word[:-1]) + 1
        self.begin, self.end = edges[::2], edges[1::2]
        self.text_start = 1 + np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first_word = np.searchsorted(self.begin, self.text_start)
        self.count = np.diff(self.first_word)
        self.owner = np.repeat(np.arange(self.n_texts), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        if not len(self.begin):
            return np.empty(0, np.uint64)
        total = np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)))
        inside = total[self.end - 1] - total[self.begin - 1]
        return mix(inside * powers(_INVERSE, len(self.data))[self.begin])

    def runs(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``length`` consecutive words of one text, and their first words."""
        n = len(hashes) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        first = np.flatnonzero(self.owner[:n] == self.owner[length - 1:])
        value = np.zeros(n, np.uint64)
        for k in range(length):
            value = value * np.uint64(_BASE) + hashes[k:k + n]
        return mix(value[first]), first


def per_text(values: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum of ``values`` per text."""
    return np.bincount(owner, values, n_texts).astype(np.int64)
