"""Words and word windows of texts as arrays of 64-bit hashes.

A word is a run of characters other than the space and the control
characters tab to carriage return; the letters A-Z count as a-z. Both rules
concern ASCII only, so they are applied to the UTF-8 bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GOLDEN = 0x9E3779B97F4A7C15
BASE = 0xD6E8FEB86659FD93
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: a bijection on 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_chunks(texts: list[str | None], size: int = CHUNK) -> Iterator[list[bytes]]:
    """The texts in UTF-8, in order, in lists of about ``size`` bytes; a longer text has its own list."""
    chunk, total = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if chunk and total + len(data) > size:
            yield chunk
            chunk, total = [], 0
        chunk.append(data)
        total += len(data) + 1
    if chunk:
        yield chunk


class WordHasher:
    """Hashes every word of a list of texts without a Python step per word.

    A word's hash is the polynomial of its bytes' random codes in ``BASE``,
    read off running sums, then mixed.
    """

    def __init__(self):
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(GOLDEN))
        self.codes[65:91] = self.codes[97:123]
        self.space = np.zeros(256, bool)
        self.space[[32, 9, 10, 11, 12, 13]] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, CHUNK + CHUNK // 4)
            self.powers, self.inverses = (np.full(n, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
            for p in (self.powers, self.inverses):
                p[0] = 1
                np.multiply.accumulate(p, out=p)

    def spans(self, chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All bytes of the chunk, each word's start and end in them, and the first word of each text (plus the end)."""
        data = np.frombuffer(b"\n".join([b"", *chunk, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(self.space[data]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        begins = np.cumsum([1, *(len(t) + 1 for t in chunk)])
        return data, starts, ends, np.searchsorted(starts, begins)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span of ``data``."""
        self._grow(len(data))
        sums = np.cumsum(self.codes[data] * self.powers[:len(data)])
        return mix((sums[ends - 1] - sums[starts - 1]) * self.inverses[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    out = np.full(max(n, 0), size, np.uint64)
    for k in range(size if n > 0 else 0):
        out += words[k:k + n] * np.uint64(pow(GOLDEN, k + 1, 1 << 64))
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0] if len(values) else values


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer than ``size`` words is one shingle as a whole; one
    without words has none.
    """
    hasher = WordHasher()
    for chunk in in_chunks(texts):
        data, starts, ends, firsts = hasher.spans(chunk)
        words = hasher.hashes(data, starts, ends)
        shingles = windows(words, size)
        for first, end in zip(firsts[:-1], firsts[1:]):
            if end - first >= size:
                yield distinct(shingles[first:end - size + 1])
            else:
                yield windows(words[first:end], int(end - first)) if end > first else words[:0]
