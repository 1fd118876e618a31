"""Remove every byte inside a long string that also starts earlier in the corpus.

Each window of 100 bytes picks the smallest hash of its short substrings, so equal windows
pick the same place. These places are the sampled suffixes of the corpus; neighbouring
windows with the same place form one entry. A batch of documents gives a sorted suffix
array of entries. Hash ranges of it go to different tasks, and each task keeps a family of
arrays whose sizes grow geometrically: a new batch is scanned against all of them, and
arrays of similar size merge. Equal entries are repeated text. Where suffixes start alike
but their entries differ, a repeat begins or ends, and only there single windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.marked_texts import MARK, beside_marks, text_ranges, with_marks
from tablesmith.llm.text import mix, text_batches, window_hashes
from tablesmith.sources.tables import ensure_checkpoint_dir

LENGTH = 100
_SUFFIX = 32
_SPAN = LENGTH - _SUFFIX + 1
_PLACE_BITS = np.uint64((1 << 27) - 1)
_LOW = np.uint64((1 << 24) - 1)
#: Documents looked at for very common suffixes, and the share of them that makes a suffix common.
_SAMPLE_DOCUMENTS = 20_000
_COMMON = 0.005

#: One entry: the hash of its whole content, the document, the first window, how many follow, and the hash of its suffix (upper 40 bits).
ENTRY = np.dtype([*MARK.descr, ("suffix", "<u8")])
_MARKS = "doc_id bigint, at int, size int, key bigint"


def suffix_entries(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The entries of a batch of texts. Windows of a common suffix get an entry each, so that they spread over all tasks."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, ENTRY)
    suffixes = window_hashes(data, _SUFFIX)
    least = (suffixes & ~_PLACE_BITS) | np.arange(len(suffixes), dtype=np.uint64)
    width = 1
    while width < _SPAN:
        step = min(width, _SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(docs)), np.diff(offsets))
    valid = np.flatnonzero(text[:n] == text[LENGTH - 1 :])
    place = (least[valid] & _PLACE_BITS).astype(np.int64)
    alone = np.isin(suffixes[place] & ~_LOW, common)
    new = np.ones(len(valid), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1] + 1) | alone[1:]
    first = np.flatnonzero(new)
    start, size = valid[first], np.diff(np.append(first, len(valid)))
    out = np.empty(len(first), ENTRY)
    content = window_hashes(data, LENGTH)
    out["key"] = mix(mix(content[start]) + np.uint64(3) * content[start + size - 1] + size.astype(np.uint64))
    out["suffix"] = np.where(alone[first], content[start], suffixes[place[first]]) & ~_LOW
    out["doc"], out["at"], out["size"] = docs[text[start]], start - offsets[text[start]], size
    return out


def _split_copies(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(earliest entry of each key in key order, all later ones); a place given twice, by repeated rows, counts once."""
    entries = entries[np.lexsort([entries["at"], entries["doc"], entries["key"]])]
    entries = entries[np.append(True, entries[1:] != entries[:-1])[: len(entries)]]
    later = np.append(False, entries["key"][1:] == entries["key"][:-1])[: len(entries)]
    return entries[~later], entries[later]


class SuffixLevels:
    """Sorted arrays of distinct entries, each at least twice as long as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Scan a sorted batch of distinct entries against every level, then merge it in. Returns the later ones of equal entries."""
        losers = []
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["key"], batch["key"]), len(level) - 1)
            same = level["key"][at] == batch["key"]
            at, mine = at[same], batch[same]
            theirs = level[at]
            moved = (mine["doc"] != theirs["doc"]) | (mine["at"] != theirs["at"])
            earlier = (mine["doc"] < theirs["doc"]) | ((mine["doc"] == theirs["doc"]) & (mine["at"] < theirs["at"]))
            losers.append(np.where(earlier, theirs, mine)[moved])
            level[at[earlier]] = mine[earlier]
            batch = batch[~same]
        while self.levels and len(self.levels[-1]) < 2 * len(batch):
            both = np.concatenate([self.levels.pop(), batch])
            batch = both[np.argsort(both["key"], kind="stable")]
        if len(batch):
            self.levels.append(batch)
        return np.concatenate(losers) if losers else np.zeros(0, ENTRY)

    def entries(self) -> np.ndarray:
        both = np.concatenate([np.zeros(0, ENTRY), *self.levels])
        return both[np.argsort(both["key"], kind="stable")]


def _packed(entries: np.ndarray, ranges: int, kind: int) -> pa.RecordBatch:
    """Entries as one row per hash range."""
    part = (mix(entries["suffix"] >> np.uint64(24)) % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    rows = [x.tobytes() for x in np.split(entries[order], starts[1:])] if len(entries) else []
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.full(len(names), kind, np.int32)), pa.array(rows, pa.binary())], ["part", "kind", "entries"])


def _marks(entries: np.ndarray, keyed: bool = False) -> pa.RecordBatch:
    key = (entries["suffix"] | np.uint64(1)).view(np.int64) if keyed else np.zeros(len(entries), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(entries["doc"]), pa.array(entries["at"]), pa.array(entries["size"]), pa.array(key)], ["doc_id", "at", "size", "key"])


def _joined(entries: np.ndarray) -> np.ndarray:
    """Merge entries of one document that follow each other."""
    if not len(entries):
        return entries
    entries = entries[np.lexsort([entries["at"], entries["doc"]])]
    new = np.append(True, (entries["doc"][1:] != entries["doc"][:-1]) | (entries["at"][1:] > entries["at"][:-1] + entries["size"][:-1]))
    first = np.flatnonzero(new)
    out = entries[first]
    out["size"] = np.maximum.reduceat(entries["at"] + entries["size"], first) - out["at"]
    return out


def _index(batches: Iterable[pa.RecordBatch], ranges: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffix array of each batch; copies inside it are settled here and pass through."""
    for batch in batches:
        docs = batch.column(0).to_numpy() if batch.num_rows else ()
        found = [suffix_entries(data, offsets, docs[i : i + len(offsets) - 1], common) for i, data, offsets in text_batches(batch.column(1))]
        if found:
            first, later = _split_copies(np.concatenate(found))
            yield _packed(first, ranges, 0)
            yield _packed(_joined(later), ranges, 1)


def _by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes, bool]]:
    """(part, kind, payload, whether the part is new) of rows that arrive ordered by part."""
    last = None
    for batch in batches:
        for part, kind, payload in zip(*(c.to_pylist() for c in batch.columns)):
            yield part, kind, payload, part != last
            last = part


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle each hash range: marks of repeated entries, and keyed marks where alike suffixes go on differently."""

    def differing(levels: SuffixLevels) -> pa.RecordBatch:
        entries = levels.entries()
        entries = entries[np.argsort(entries["suffix"], kind="stable")]
        same = entries["suffix"][1:] == entries["suffix"][:-1]
        return _marks(entries[np.append(same, False)[: len(entries)] | np.append(False, same)[: len(entries)]], keyed=True)

    levels = SuffixLevels()
    for _, kind, payload, new in _by_part(batches):
        if new:
            yield differing(levels)
            levels = SuffixLevels()
        entries = np.frombuffer(payload, ENTRY)
        yield _marks(entries if kind else levels.add(entries.copy()))
    yield differing(levels)


def _edges(batches: Iterable[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """The text of the marked entries, sent to the hash range of their suffix."""
    for docs, texts, marks, (low, high) in with_marks(batches):
        rows: dict[int, list[bytes]] = {}
        for doc, text, i, j in zip(docs, texts, low, high):
            part = (mix(marks["key"][i:j] >> np.uint64(24)) % np.uint64(ranges)).tolist()
            for p, mark in zip(part, marks[i:j]):
                at, size = int(mark["at"]), int(mark["size"])
                rows.setdefault(p, []).append(mark.tobytes() + text[at : at + size + LENGTH - 1].ljust(size + LENGTH - 1, b"\0"))
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array([0] * len(rows), pa.int32()), pa.array([b"".join(x) for x in rows.values()], pa.binary())], ["part", "kind", "entries"])


def _windows(payload: bytes) -> np.ndarray:
    """A single-window entry for each window of the packed texts."""
    marks, pieces, at = [], [], 0
    while at < len(payload):
        mark = np.frombuffer(payload, MARK, 1, at)
        end = at + MARK.itemsize + int(mark["size"][0]) + LENGTH - 1
        marks.append(mark)
        pieces.append(payload[at + MARK.itemsize : end])
        at = end
    marks = np.concatenate(marks)
    sizes = marks["size"].astype(np.int64)
    starts = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros(len(inner), ENTRY)
    out["key"] = window_hashes(np.frombuffer(b"".join(pieces), np.uint8), LENGTH)[np.repeat(starts, sizes) + inner]
    out["doc"], out["at"], out["size"] = np.repeat(marks["doc"], sizes), np.repeat(marks["at"], sizes) + inner, 1
    return out


def _scan_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of the windows that also start earlier."""
    levels, found = SuffixLevels(), []
    for _, _, payload, new in _by_part(batches):
        if new:
            yield _marks(_joined(np.concatenate([np.zeros(0, ENTRY), *found])))
            levels, found = SuffixLevels(), []
        first, later = _split_copies(_windows(payload))
        found += [later, levels.add(first)]
    yield _marks(_joined(np.concatenate([np.zeros(0, ENTRY), *found])))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes, list[tuple[int, int]]]]:
    """(document, text, removed byte ranges) of every document."""
    for docs, texts, marks, (low, high) in with_marks(batches):
        for doc, text, i, j in zip(docs.tolist(), texts, low, high):
            spans: list[tuple[int, int]] = []
            own = marks[i:j]
            for at, size in sorted(zip(own["at"].tolist(), own["size"].tolist())):
                end = min(at + size + LENGTH - 1, len(text))
                if spans and at <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                elif at < end:
                    spans.append((at, end))
            yield doc, text, spans


def _kept(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(x for s in spans for x in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def _common_suffixes(texts: DataFrame) -> np.ndarray:
    """Suffixes that a bounded sample shows in many documents. They only decide how work is spread, not what is found."""
    every = max(1, texts.count() // _SAMPLE_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = np.arange(batch.num_rows)
            for i, data, offsets in text_batches(batch.column(1)):
                entries = suffix_entries(data, offsets, docs[i : i + len(offsets) - 1], np.zeros(0, np.uint64))
                pairs = np.unique(np.rec.fromarrays([entries["doc"], entries["suffix"]]))
                yield pa.RecordBatch.from_arrays([pa.array(pairs["f1"].view(np.int64))], ["suffix"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    least = max(50, int(_COMMON * _SAMPLE_DOCUMENTS))
    rows = sample.mapInArrow(run, "suffix bigint").groupBy("suffix").count().where(F.col("count") >= least).collect()
    return np.sort(np.array([r.suffix for r in rows], np.int64).view(np.uint64))


def _without_repeats(docs: DataFrame, result: Callable[[int, bytes, list[tuple[int, int]]], tuple], schema: pa.Schema, ddl: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    named = texts.where("doc_id is not null")
    ranges = text_ranges(named)
    common = _common_suffixes(named)
    packed = "part int, kind int, entries binary"
    arrays = named.mapInArrow(lambda b: _index(b, ranges, common), packed)
    marks = arrays.repartition("part").sortWithinPartitions("part").mapInArrow(_scan, _MARKS).checkpoint()
    edges = beside_marks(named, marks.where("key != 0")).mapInArrow(lambda b: _edges(b, ranges), packed)
    windows = edges.repartition("part").sortWithinPartitions("part").mapInArrow(_scan_windows, _MARKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc, text, spans in _cut(batches):
            rows.append(result(doc, text, spans))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                rows = []
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    def unnamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, result(None, (t or "").encode(), []))) for t in batch.column(1).to_pylist()], schema)

    cut = beside_marks(named, marks.where("key = 0").union(windows)).mapInArrow(run, ddl)
    return cut.union(texts.where("doc_id is null").mapInArrow(unnamed, ddl))


def repeated_text_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay.

    A byte goes if a string of 100 bytes over it also starts earlier: in a document with a
    smaller id, or further up in the same one. A null text is empty. Rows that repeat an id
    and its text are one document and each get its row. Documents without an id stay whole
    and are compared with nothing. Further columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def result(doc: int, text: bytes, spans: list[tuple[int, int]]) -> tuple:
        return doc, len(text), sum(b - a for a, b in spans), len(spans), hashlib.sha256(_kept(text, spans)).hexdigest()

    return _without_repeats(docs, result, schema, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) without the repeated bytes; characters that a cut leaves incomplete go too."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return _without_repeats(docs, lambda doc, text, spans: (doc, _kept(text, spans).decode(errors="ignore")), schema, "doc_id bigint, text string")
