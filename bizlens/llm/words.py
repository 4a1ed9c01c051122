"""Words and shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). Those blanks and A-Z never
occur inside a multi-byte UTF-8 character, so working on bytes gives the same
words as working on characters. Hashes depend on the bytes alone: they agree
between workers, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = (32, 9, 10, 11, 12, 13)
STEP = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BLANK = np.zeros(256, dtype=bool)
_BLANK[list(BLANKS)] = True
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, STEP), _powers(_INVERSE, STEP)


def byte_slices(texts: pa.Array, step: int = STEP) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``step`` bytes of text.

    Yields first row, end row, the bytes, and each row's offset in them. Nulls
    are empty texts. A row longer than ``step`` is a run of its own.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + step, side="right")) - 1)
        yield first, end, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def hash_words(raw: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows in ``raw``, and where each row's words begin.

    The second array has one entry more than there are rows. ``lower`` treats
    A-Z as a-z.
    """
    n = len(raw)
    blank = _BLANK[raw]
    inside = np.empty(n + 1, dtype=bool)
    inside[0] = False
    np.logical_not(blank, out=inside[1:])
    begin = inside[1:] & ~inside[:-1]
    cut = offsets[(offsets > 0) & (offsets < n)]
    begin[cut] = inside[1:][cut]
    starts = np.flatnonzero(begin)
    stop = inside[1:].copy()
    stop[:-1] &= ~inside[2:] | begin[1:]
    ends = np.flatnonzero(stop) + 1
    up, down = (_UP, _DOWN) if n <= STEP else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[raw] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; of the whole text if it has fewer words, none without words."""
    n = len(words)
    if not n:
        return words
    width = min(size, n)
    out = words[: n - width + 1].copy()
    for i in range(1, width):
        out = mix(out * np.uint64(_BASE) + words[i : n - width + 1 + i])
    return out
