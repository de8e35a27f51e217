"""Words of many texts at once, as flat numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab and line breaks; bytes of longer characters
are never white space, so words are the same as in the decoded text. Hashes are 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19
#: Bytes hashed at once, which take 44 times as much memory for a moment.
WINDOW_BYTES = 1 << 18

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A random number for each byte, the same for A-Z as for a-z.
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


def _power(base: np.uint64, n: int) -> np.ndarray:
    return _powers(int(base), 1 << max(n, 2).bit_length())[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Texts:
    """Texts laid end to end: ``data`` holds their bytes, ``bounds`` where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n = data, bounds, len(bounds) - 1
        space = np.ones(len(data) + 1, bool)
        space[:-1] = _IS_SPACE[data]
        before = np.ones(len(data) + 1, bool)
        before[1:] = space[:-1]
        before[bounds] = True
        after = space.copy()
        after[bounds] = True
        word = ~space
        self.starts = np.flatnonzero(word & before)
        self.ends = np.flatnonzero(word[:-1] & after[1:]) + 1
        #: First word of each text, and the end of the last.
        self.word_bounds = np.searchsorted(self.starts, bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.word_bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges in ascending order, A-Z and a-z alike.

        A range's hash is the same wherever it stands, so long texts are hashed window by window.
        """
        sums = np.zeros(len(starts), np.uint64)
        long = ends - starts > WINDOW_BYTES
        for i in np.flatnonzero(long):
            sums[i] = self._long_sum(int(starts[i]), int(ends[i]))
        short = np.flatnonzero(~long)
        first = 0
        while first < len(short):
            base = int(starts[short[first]])
            last = int(np.searchsorted(starts[short], base + WINDOW_BYTES))
            here = short[first:last]
            begin, end = starts[here] - base, ends[here] - base
            data = self.data[base:base + int(end.max())]
            running = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=running[1:])
            sums[here] = (running[end] - running[begin]) * _power(_INVERSE, len(data) + 1)[begin]
            first = last
        return mixed(sums + (ends - starts).astype(np.uint64))

    def _long_sum(self, start: int, end: int) -> int:
        total = 0
        for at in range(start, end, WINDOW_BYTES):
            data = self.data[at:min(at + WINDOW_BYTES, end)]
            part = int(np.sum(_CODES[data] * _power(_BASE, len(data)), dtype=np.uint64))
            total += part * pow(int(_BASE), at - start, 1 << 64)
        return total % (1 << 64)

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 bounds between them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """``(first, last + 1, Texts)`` of consecutive texts with about CHUNK_BYTES together."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last, Texts(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def distinct_counts(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each of ``n`` owners has."""
    keys = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=n)
