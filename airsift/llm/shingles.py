"""Hashed word shingles and one-permutation signatures of whole texts, in numpy.

Runs inside tasks on Arrow batches. A word is a run of bytes other than white space
(space and ``\\t``-``\\r``) with A-Z lower-cased; a shingle is five consecutive words. A
text with one to four words has its whole word sequence as its only shingle; a text
without words has none.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
# Bytes hashed at a time, which bounds the working memory of one very long text.
BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_ODD = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 256), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of every word in ``data`` (bytes as uint8)."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data):  # never cut a word: go on to the next white space
            gap = np.flatnonzero(_SPACE[data[end:end + 4096]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(len(data), end + 4096)
        block = _LOWER[data[at:end]]
        inside = ~_SPACE[block]
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edge[::2], edge[1::2]
        if len(first):
            length = last - first
            index = np.flatnonzero(inside)
            place = index - np.repeat(first, length)
            powers = _powers_to(int(length.max()))
            value = (block[index].astype(np.uint64) + np.uint64(1)) * powers[place]
            offset = np.concatenate(([0], np.cumsum(length)[:-1]))
            starts.append(first + at)
            hashes.append(mix(np.add.reduceat(value, offset)))
        at = end
    if not starts:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_set(text: bytes | memoryview) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes."""
    words = word_hashes(np.frombuffer(text, dtype=np.uint8))[1]
    if len(words) == 0:
        return words
    n = min(WIDTH, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _ODD[k]
    hashes = np.sort(mix(total))
    return hashes[np.flatnonzero(np.diff(hashes, prepend=~hashes[0]))]


class Signature:
    """One-permutation hashing with optimal densification, cut into bands.

    The hash range is split into ``bands * rows`` equal bins and each bin keeps its
    smallest shingle. An empty bin copies a bin chosen uniformly among the filled ones by
    a fixed random order, so equal sets agree everywhere and two sets agree in a bin with
    a probability near their Jaccard similarity, however small they are.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        cells = np.arange(self.bins * self.bins, dtype=np.uint64).reshape(self.bins, self.bins)
        # Each bin's own random order of all bins, as ranks.
        order = mix(cells + np.uint64(_BASE)).argsort(axis=1).argsort(axis=1)
        self.order = order.astype(np.uint16)
        self.salt = mix(np.arange(1, self.bins + 1, dtype=np.uint64))

    def bands_of(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band for a sorted, non-empty shingle set."""
        bin_of = ((shingles >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(bin_of, prepend=np.uint64(self.bins)))
        filled = bin_of[first].astype(np.int64)
        source = np.zeros(self.bins, dtype=np.int64)
        source[filled] = np.arange(len(filled))
        if len(filled) < self.bins:
            empty = np.ones(self.bins, dtype=bool)
            empty[filled] = False
            source[empty] = self.order[empty][:, filled].argmin(axis=1)
        values = mix(shingles[first][source] ^ self.salt)
        keys = values.reshape(self.bands, self.rows)
        return mix(np.add.reduce(keys * self.salt[:self.rows], axis=1))
