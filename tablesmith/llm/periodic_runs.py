"""Find every stretch of a text that repeats one group of words over and over.

Words become numbers, and the suffixes of a whole batch of texts are sorted by prefix
doubling. Neighbouring suffixes that share exactly q words split a range of the suffix array in
two; a suffix of the smaller half whose partner q words further on or back lies in the other
half starts a square, a group of q words twice in a row that does not go on. These squares are
the right ends of all runs. Each is moved left as far as its period holds, and squares that
cover the same stretch merge into one run with the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.text import covered, find_words, mix, text_batches

#: Fewest words in a run.
MIN_WORDS = 12

RUNS = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


@dataclass
class SuffixOrder:
    """Suffixes in sorted order, their ranks, and a name for each block of 1, 2, 4, ... symbols."""

    order: np.ndarray
    rank: np.ndarray
    names: list[np.ndarray]

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols from a and b on (or, with ``back``, before them) agree."""
        n = len(self.order)
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            width = 1 << k
            if back:
                same = np.minimum(a, b) >= width
                same[same] = self.names[k][a[same] - width] == self.names[k][b[same] - width]
            else:
                same = np.maximum(a, b) < n
                same[same] = self.names[k][a[same]] == self.names[k][b[same]]
            step = np.where(same, width, 0)
            a, b, total = (a - step, b - step, total + step) if back else (a + step, b + step, total + step)
        return total


def sort_suffixes(symbols: np.ndarray) -> SuffixOrder:
    """Prefix doubling; from the second round on only suffixes that still tie are sorted."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    names, width = [], 1
    rank = np.zeros(n, np.int32)
    ordered = symbols[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:n]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        names.append(rank.copy())
        tied = ~new | np.append(~new[1:], False)[:n]
        places = np.flatnonzero(tied)
        if not len(places):
            return SuffixOrder(order, rank, names)
        suffix = order[places]
        beyond = np.where(suffix + width < n, rank[np.minimum(suffix + width, n - 1)].astype(np.int64) + 1, 0)
        keys = rank[suffix].astype(np.int64) * (n + 1) + beyond
        by = np.argsort(keys, kind="stable")
        keys, suffix = keys[by], suffix[by]
        order[places] = suffix
        new[places] = np.append(True, keys[1:] != keys[:-1])
        rank[suffix] = np.maximum.accumulate(np.where(new[places], places, 0))
        width *= 2


def _nearest_lower(values: np.ndarray, at: np.ndarray, equal: bool, back: bool) -> np.ndarray:
    """For each place, the nearest one before it (after it, unless ``back``) with a lower value, or also an equal one.

    Minima over blocks of 1, 2, 4, ... places let each search skip whole blocks. The ends of
    ``values`` must hold the lowest value.
    """
    n, blocks = len(values), [values]
    while 2 << (len(blocks) - 1) <= n:
        half, last = 1 << (len(blocks) - 1), blocks[-1]
        blocks.append(np.minimum(last[:-half], last[half:]))
    own = values[at] + (0 if equal else -1)
    place = at.copy()
    for k in reversed(range(len(blocks))):
        width = 1 << k
        start = place - width if back else place + 1
        inside = (start >= 0) & (start < len(blocks[k]))
        skip = inside & (blocks[k][np.clip(start, 0, len(blocks[k]) - 1)] > own)
        place = np.where(skip, place - width if back else place + width, place)
    return place - 1 if back else place + 1


def find_squares(suffixes: SuffixOrder) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of each square whose next symbol breaks the period."""
    order, rank = suffixes.order, suffixes.rank
    n = len(order)
    shared = np.zeros(n + 1, np.int64)
    shared[1:n] = suffixes.common(order[:-1], order[1:])
    splits = np.flatnonzero(shared)
    low = _nearest_lower(shared, splits, equal=True, back=True)
    high = _nearest_lower(shared, splits, equal=False, back=False)
    left = splits - low <= high - splits
    first, size = np.where(left, low, splits), np.where(left, splits - low, high - splits)
    starts, periods = [], []
    block = max(1, int(np.ceil(size.sum() / (4 * n + 1))))  # pieces of about four places per suffix
    cuts = np.searchsorted(np.cumsum(size), np.linspace(0, size.sum(), block + 1)[1:-1])
    for part in np.split(np.arange(len(splits)), cuts):
        if not len(part):
            continue
        before = np.cumsum(size[part]) - size[part]
        place = np.repeat(first[part] - before, size[part]) + np.arange(int(size[part].sum()))
        split = np.repeat(part, size[part])
        suffix, q = order[place], shared[splits[split]]
        other_low = np.where(left[split], splits[split], low[split])
        other_high = np.where(left[split], high[split], splits[split])
        for partner, start in ((suffix + q, suffix), (suffix - q, suffix - q)):
            inside = (partner >= 0) & (partner < n)
            r = rank[np.where(inside, partner, 0)]
            hit = inside & (r >= other_low) & (r < other_high)
            starts.append(start[hit])
            periods.append(q[hit])
    return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *periods])


def find_runs(symbols: np.ndarray, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, smallest period) of all runs of at least ``least`` symbols and two periods, by start, then period."""
    if len(symbols) < 2:
        none = np.zeros(0, np.int64)
        return none, none, none
    suffixes = sort_suffixes(symbols)
    square, period = find_squares(suffixes)
    start = square - suffixes.common(square, square + period, back=True)
    end = square + 2 * period
    long = end - start >= least
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort([period, end, start])
    start, end, period = start[by], end[by], period[by]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    by = np.lexsort([period, start])
    return start[by], (end - start)[by], period[by]


def _collapse(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[tuple[np.ndarray, ...], np.ndarray, list[str]]:
    """(runs by word number in their text, how many each text has, texts without the repeats)."""
    words = find_words(data, offsets)
    texts = len(offsets) - 1
    start, length, period = find_runs(mix(words.hash + words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), least)
    kept = np.flatnonzero(~covered(len(words), start + period, length - period))
    last = np.append(words.text[kept][1:] != words.text[kept][:-1], True)[: len(kept)]
    size = words.end[kept] - words.start[kept] + ~last  # a word and the space that follows, unless it is the last
    inside = covered(len(data), words.start[kept], size)
    out = np.where((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), 0x20, data).astype(np.uint8)[inside].tobytes()
    cuts = np.append(0, np.cumsum(np.bincount(words.text[kept], weights=size, minlength=texts).astype(np.int64))).tolist()
    first_word = np.searchsorted(words.text, np.arange(texts))
    text = words.text[start]
    runs = start - first_word[text], length, period
    return runs, np.bincount(text, minlength=texts), [out[a:b].decode(errors="replace") for a, b in zip(cuts, cuts[1:])]


def periodic_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed): the periodic runs of every text, and the text with one period left of each.

    Words lie between white space and are numbered from 0. A run is a longest stretch of at
    least ``least`` words in which words q apart are equal, q being the smallest such number and
    at most half of the length. ``runs`` lists (start, length, period) by start, then period.
    ``collapsed`` joins by single spaces the words that no run holds after its first period.
    A null text has no words. Repeated rows and null ids are treated like any other row; further
    columns are ignored. Memory grows with the longest text, not with the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data, offsets in text_batches(batch.column(1)):
                runs, counts, texts = _collapse(data, offsets, least)
                held = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), held)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(texts)), lists, pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, RUNS)
