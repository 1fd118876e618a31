"""Words, n-grams and duplicate tests over whole batches of texts, in numpy.

A batch is the UTF-8 bytes of many texts laid end to end, as Arrow stores a
string column, with the offsets where each text starts. Every function works
on the batch at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = 1 << 64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, _WORD), _BLOCK)
_CODES = np.random.default_rng(20240229).integers(1, _WORD - 1, 256, dtype=np.uint64)

#: Bytes of words between white space, and of words made of letters, digits and non-ASCII characters.
SPACED = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that each input bit changes half of the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def text_batches(column: pa.Array, limit: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (index of the first text, bytes, offsets). A longer text comes alone; a null
    text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _prefix_sums(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Polynomial sums over data[:x] for each x of the ascending positions ``at``."""
    out = np.zeros(len(at), dtype=np.uint64)
    total, scale = 0, 1
    step = pow(_BASE, _BLOCK, _WORD)
    cuts = np.searchsorted(at, np.arange(0, len(data) + _BLOCK, _BLOCK), side="right")
    out[: cuts[0]] = 0
    for k, b in enumerate(range(0, len(data), _BLOCK)):
        part = data[b : b + _BLOCK]
        sums = np.cumsum(_CODES[part] * _POWER[: len(part)], dtype=np.uint64)
        lo, hi = cuts[k], cuts[k + 1]
        out[lo:hi] = sums[at[lo:hi] - b - 1] * np.uint64(scale) + np.uint64(total)
        total = (total + int(sums[-1]) * scale) % _WORD
        scale = scale * step % _WORD
    return out


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each segment; starts and ends both ascend."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    h = (_prefix_sums(data, ends) - _prefix_sums(data, starts)) * _INVERSE[starts % _BLOCK]
    if len(data) > _BLOCK:
        step = pow(pow(_BASE, -1, _WORD), _BLOCK, _WORD)
        h *= _powers(step, int(starts[-1]) // _BLOCK + 1)[starts // _BLOCK]
    return mix(h)


@dataclass
class Words:
    """The words of a batch: byte ranges, the text each belongs to, and a hash of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED) -> Words:
    """Maximal runs of bytes of one kind, never across two texts."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(offsets, start, side="right") - 1, segment_hashes(data, start, end))


def ngrams(words: Words, n: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of n words inside one text.

    ``among`` limits the runs to those that start at the given words.
    """
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    if among is None:
        at = np.flatnonzero(words.text[:m] == words.text[n - 1 :])
    else:
        at = among[among < m]
        at = at[words.text[at] == words.text[at + n - 1]]
    h = words.hash[at]
    for j in range(1, n):
        h = h * np.uint64(_BASE) + words.hash[at + j]
    return at, mix(h)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once; every occurrence is marked."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def covered(n: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Which of n positions lie in any run [start, start + length)."""
    if not len(starts):
        return np.zeros(n, dtype=bool)
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(change[:-1]) > 0


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte values for each text."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each window of ``width`` bytes."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    for low in range(0, n, _BLOCK - width):
        part = data[low : low + _BLOCK - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * _POWER[: len(part)], out=sums[1:])
        own = (sums[width:] - sums[:-width]) * _INVERSE[: len(part) - width + 1]
        out[low : low + len(own)] = own
    return mix(out)
