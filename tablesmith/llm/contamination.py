"""Find benchmark text inside documents by Wu-Manber multi-pattern search over words.

The patterns are the benchmark's word windows. A shift table, indexed by the hash
of a block of two words, says how far a search can jump because no pattern has that
block near its end. Where it cannot jump, the block picks the bucket of patterns
that end with it, and comparing all their words confirms an occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.text import ALPHANUMERIC, Words, covered, find_words, lower_ascii, mix, ngrams, text_batches
from tablesmith.sources.tables import ensure_checkpoint_dir

WINDOW = 10
#: Benchmark bytes that one pass over the documents searches for; a larger benchmark takes more passes.
PASS_BYTES = 16 << 20
#: Words that one lane of the search walks through; all lanes of a batch advance together.
_LANE = 256


def _block(words: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Hash of the block that ends at each position: two words, or one where patterns have only one."""
    return words[end] if length == 1 else mix(words[end - 1] * np.uint64(31) + words[end])


@dataclass
class Patterns:
    """All windows of one length: their words, ordered by last block, and the shift table."""

    length: int
    words: np.ndarray
    last: np.ndarray
    shift: np.ndarray
    first_item: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, items: np.ndarray) -> Patterns:
        """``words`` has a row per window and ``items`` the item it comes from."""
        length, width = words.shape[1], min(2, words.shape[1])
        order = np.lexsort([items, *words.T])
        words, items = words[order], items[order]
        new = np.append(True, (words[1:] != words[:-1]).any(axis=1))
        counts = np.diff(np.append(np.flatnonzero(new), len(new)))
        flat, rows = words.ravel(), np.flatnonzero(new)
        last = _block(flat, rows * length + length - 1, length)
        by_last = np.argsort(last, kind="stable")
        starts = np.flatnonzero(new)[by_last]
        counts = counts[by_last]
        first_item = np.append(0, np.cumsum(counts))
        gather = np.arange(first_item[-1]) - np.repeat(first_item[:-1] - starts, counts)
        shift = np.full(1 << max(12, int(len(rows) * length * 4).bit_length()), length - width + 1, dtype=np.int32)
        for end in range(width - 1, length):  # ends ascend, so the smallest shift is written last
            shift[_block(flat, rows * length + end, length) & np.uint64(len(shift) - 1)] = length - 1 - end
        return cls(length, words[rows[by_last]], last[by_last], shift, first_item, items[gather])

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, pattern) of every occurrence inside one text."""
        n, m = len(words), self.length
        lane = np.arange(0, n, _LANE)
        at, stop = lane + m - 1, np.minimum(lane + _LANE + m - 1, n)
        found = []
        while len(at := at[(go := at < stop)]):
            stop = stop[go]
            jump = self.shift[_block(words.hash, at, m) & np.uint64(len(self.shift) - 1)]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
        ends = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        ends = ends[words.text[ends] == words.text[ends - m + 1]]
        blocks = _block(words.hash, ends, m)
        low, high = np.searchsorted(self.last, blocks), np.searchsorted(self.last, blocks, side="right")
        count = high - low
        starts = np.repeat(ends - m + 1, count)
        pattern = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        for j in range(m):
            same = words.hash[starts + j] == self.words[pattern, j]
            starts, pattern = starts[same], pattern[same]
        return starts, pattern


@dataclass
class Benchmark:
    """Search tables for a set of items, one per window length."""

    names: np.ndarray
    tables: list[Patterns]

    @classmethod
    def build(cls, names: list[str], texts: list[str], window: int) -> Benchmark:
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for first, data, offsets in text_batches(pa.array(texts, pa.string())):
            words = find_words(lower_ascii(data), offsets, ALPHANUMERIC)
            sizes = np.bincount(words.text, minlength=len(offsets) - 1)
            for m in np.unique(np.minimum(sizes[sizes > 0], window)):
                at, _ = ngrams(words, int(m))
                at = at[(sizes[words.text[at]] == m) | (m == window)]
                found.setdefault(int(m), []).append((words.hash[at[:, None] + np.arange(m)], first + words.text[at]))
        return cls(np.array(names, dtype=object), [Patterns.build(*map(np.concatenate, zip(*found[m]))) for m in sorted(found)])

    def scan(self, column: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[list[str]]]:
        """For each text: its number of words, the words inside occurrences, and the items that occur."""
        n_words, hits, items = [], [], []
        for _, data, offsets in text_batches(column):
            n = len(offsets) - 1
            words = find_words(lower_ascii(data), offsets, ALPHANUMERIC)
            inside = np.zeros(len(words), dtype=bool)
            pairs = []
            for table in self.tables:
                starts, pattern = table.search(words)
                inside |= covered(len(words), starts, table.length)
                count = table.first_item[pattern + 1] - table.first_item[pattern]
                item = table.items[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - table.first_item[pattern], count)]
                pairs.append(np.unique(np.repeat(words.text[starts], count) * len(self.names) + item))
            pairs = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *pairs]))
            sizes = np.bincount(words.text, minlength=n)
            firsts = np.cumsum(sizes) - sizes
            at = np.flatnonzero(inside)
            hits += np.split(at - firsts[words.text[at]], np.searchsorted(words.text[at], np.arange(1, n)))
            found = [[] for _ in range(n)]
            for text, item in zip((pairs // len(self.names)).tolist(), self.names[pairs % len(self.names)]):
                found[text].append(item)
            items += found
            n_words.append(sizes)
        return np.concatenate(n_words), hits, items


def _passes(benchmark: DataFrame, window: int, pass_bytes: int) -> Iterator[Benchmark]:
    """Search tables for the whole benchmark, in parts of about ``pass_bytes``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / pass_bytes))
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        yield Benchmark.build([r.item_id for r in rows], [r.text for r in rows], window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, hit_words (positions inside occurrences) and items.

    Texts are compared in lower case by their words of letters and digits. An item of fewer
    words than the window must occur whole; items without words, text or id never occur. A
    null text has no words. Items that share an id count as one. Repeated documents each get
    a row, and further input columns are ignored.
    """
    state = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    for k, tables in enumerate(_passes(benchmark, window, pass_bytes)):
        if k:
            ensure_checkpoint_dir(docs.sparkSession)
            state = state.checkpoint()
        state = _scan(state, tables)
    return state.drop("text")


def _scan(state: DataFrame, tables: Benchmark) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n_words, hits, items = tables.scan(batch.column("text"))
                old = [batch.column(c) for c in ("doc_id", "text", "hit_words", "items")]
                new = [pa.array(n_words), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*old, *new], ["doc_id", "text", "hit_words", "items", "n_words", "new_hits", "new_items"])

    schema = "doc_id bigint, text string, hit_words array<int>, items array<string>, n_words bigint, new_hits array<int>, new_items array<string>"
    return state.mapInArrow(run, schema).select("doc_id", "text", "n_words", F.array_union("hit_words", "new_hits").alias("hit_words"), F.array_union("items", "new_items").alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words hit, items found, a digest of their sorted ids, and the verdict."""
    found = find_contamination(docs, benchmark, window)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents, with all their columns, in which no benchmark window occurs."""
    at, schema = docs.columns.index("text"), docs.schema
    for k, tables in enumerate(_passes(benchmark, window, pass_bytes)):
        if k:
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()

        def run(batches: Iterator[pa.RecordBatch], tables: Benchmark = tables) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield batch.filter(pa.array([not len(h) for h in tables.scan(batch.column(at))[1]]))

        docs = docs.mapInArrow(run, schema)
    return docs
